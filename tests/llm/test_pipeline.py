from collections import defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from airloom.llm.queries import pack_documents


def test_sequences_hold_the_tokens_of_kept_documents(spark, data_root, tokenizer_dir):
    tables_dir = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    sequences, documents = defaultdict(list), defaultdict(list)
    for row in corpus_pipeline.run(spark, tables_dir).collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == row.length and crc32(row.ids) == row.ids_crc32
        sequences[row.sequence_id].append((row.offset, row.length))
        documents[row.doc_id].append((row.start, ids))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(texts) / 4 < len(documents) < len(texts)
    for doc_id, pieces in documents.items():
        *ids, end = np.concatenate([ids for _, ids in sorted(pieces, key=lambda p: p[0])]).tolist()
        text = tokenizer.decode(ids, skip_special_tokens=False)
        assert end == 1 and set(text.split("\n")) <= set(texts[doc_id].split("\n")) | {""}


def test_token_ids_are_shuffled_only_once(odd_docs, tokenizer_dir, capsys):
    packed = pack_documents(odd_docs, with_ids=True)
    packed.explain("formatted")
    steps = capsys.readouterr().out.split("\n\n")
    assert sum(") Exchange\n" in step and " ids#" in step.replace("[", " ") for step in steps) <= 1
    assert packed.count() == pack_documents(odd_docs).count()
    assert all(crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in packed.collect())
