import os
import random

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from airloom.config import new_workspace
from airloom.llm.byte_bpe import ByteBpeEncoder, token_ids
from airloom.llm.packing import cut_pieces, pack_pieces, solve_patterns
from airloom.llm.sentencepiece_codec import decode_ids, encode_texts
from airloom.llm.token_files import read_token_files, write_token_files
from airloom.llm.vector_search import nearest


def test_byte_bpe_equals_the_library(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    plain, own = Tokenizer.from_file(path), ByteBpeEncoder(path)
    rng = random.Random(1)
    texts = ["", " ", "  a", "a \n b", "\n\n x  ", "don't 's", "a\x00b \x00", "a　b 　c", "<|endoftext|> x", "a\x1c b \x85y"]
    texts += ["".join(rng.choices("ab 's\n\t.é1", k=60)) for _ in range(500)]
    parts = ["word", "Zé", "ª", "Ж", "́", "'s", "'", "1", "\n", "\n\n", " ", "\t", "\xa0", "\x00", ".", "&&", "<|endoftext|>", "×", "\xad"]
    texts += ["".join(rng.choices(parts, k=12)) for _ in range(2_000)]
    expected = [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(b, "<u4").tolist() for b in own.encode(texts)] == expected


def test_sentencepiece_round_trip_equals_the_library(spark, tokenizer_dir, odd_docs):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    rng = random.Random(2)
    texts = ["".join(rng.choices("aetinors  ▁\n.é日😀", k=80)) for _ in range(300)] + ["    x", "<s> ", "▁"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    model = SentencePieceProcessor(model_file=path)
    for frame in (docs, odd_docs.select("doc_id", "text")):
        for row in decode_ids(encode_texts(frame, path), path).collect():
            ids = model.encode(row.text or "")
            assert row.piece_ids == ids and row.decoded == model.decode(ids)


def test_token_files_hold_every_document_in_order(spark, tokenizer_dir, odd_docs, no_docs):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    folder = new_workspace(spark, "test_files")
    write_token_files(odd_docs, folder, path, end_id=2)
    found = read_token_files(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in odd_docs.collect()), key=lambda i: -1 if i is None else i)
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    plain = Tokenizer.from_file(path)
    expected = sorted(plain.encode(r.text or "", add_special_tokens=False).ids + [2] for r in odd_docs.collect())
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in found) == expected
    empty = new_workspace(spark, "test_files")
    write_token_files(no_docs, empty, path, end_id=2)
    assert read_token_files(spark, empty).count() == 0


def test_patterns_hold_all_pieces_with_few_sequences():
    rng = np.random.default_rng(4)
    demand = rng.integers(0, 5000, 64)
    demand[60] = 0
    patterns = solve_patterns(demand)
    assert (sum(p * n for p, n in patterns) == demand).all()
    assert all((p * np.arange(1, 65)).sum() <= 64 for p, _ in patterns)
    bound = max((demand * np.arange(1, 65)).sum() / 64, demand[32:].sum())
    assert sum(n for _, n in patterns) <= 1.01 * bound + 70


def test_packed_pieces_fill_sequences_without_gaps(odd_docs, no_docs, tokenizer_dir):
    ids = token_ids(F.col("text"), os.path.join(tokenizer_dir, "byte_bpe_50k.json"), end_id=1)
    pieces = cut_pieces(odd_docs.select("doc_id", "source", ids.alias("ids")), capacity=100)
    packed = pack_pieces(pieces, capacity=100).collect()
    assert len(packed) == pieces.count() and sum(r.length for r in packed) == pieces.agg({"length": "sum"}).first()[0]
    sequences = {}
    for row in packed:
        assert len(row.ids) == 4 * row.length
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 100
    assert pack_pieces(cut_pieces(no_docs.select("doc_id", F.lit(b"").alias("ids")))).count() == 0


def test_search_finds_the_nearest_and_orders_ties(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(900, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), rows[3]]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = nearest(table.where("vec_id % 50 = 0"), table, k=5, shard_rows=250)
    by_query = {}
    for row in found.orderBy("query_id", "rank").collect():
        by_query.setdefault(row.query_id, []).append((row.vec_id, row.score))
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    assert set(by_query) == set(range(0, 900, 50))
    for query, got in by_query.items():
        scores = unit @ unit[query]
        scores[query] = -2
        expected = np.lexsort((np.arange(900), -scores.round(9)))[:5]
        hits += len(set(expected.tolist()) & {i for i, _ in got})
        assert np.allclose([s for _, s in got], scores[[i for i, _ in got]], atol=1e-9)
    assert hits >= 0.9 * 5 * len(by_query)
    assert [i for i, _ in by_query[100]] == [101, 102, 103, 104, 105]
    assert nearest(table.where("false"), table).count() == 0 == nearest(table, table.where("false")).count()
