"""Token ids of a corpus as flat binary files that training code can map into memory.

Documents are written in the order of their ids. Every part of the data makes three
files: ``tokens`` (unsigned integers, 16 bits if the vocabulary allows it, else 32),
``offsets`` (64-bit positions of the documents in it, with the end last) and ``ids``
(64-bit document ids). Prefix sums over the parts' sizes give each part's base, its
first token's position in the whole corpus; ``manifest.json`` lists parts and bases.
"""

from __future__ import annotations

import json
import uuid
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.llm.byte_bpe import encoder
from airloom.llm.frames import slices

READ_TOKENS = 4_000_000


class TokenPart(NamedTuple):
    """One part's files (their common name), its counts and the corpus position of its first token."""

    name: str
    n_docs: int
    n_tokens: int
    base: int


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, text_col: str = "text", id_col: str = "doc_id"
) -> list[TokenPart]:
    """Encode every whole text, append ``end_id`` and write the files; returns the parts in order.

    ``folder`` must be shared by all executors. A null text counts as an empty one
    and has the end id alone. Null ids come first and are written as the smallest
    64-bit number; rows that share an id stand side by side. A task that runs again
    writes files under new names, and only those of finished tasks are listed.
    """
    wide = encoder(tokenizer_path).vocabulary_size > 1 << 16 or end_id >= 1 << 16
    kind = "<u4" if wide else "<u2"
    rows = docs.select(
        F.coalesce(F.col(f"`{id_col}`").cast("bigint"), F.lit(-(1 << 63))).alias("id"), F.col(f"`{text_col}`").alias("text")
    )
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))

    def written(batches):
        system, path = _open(folder)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
        offsets, total, ids = [np.zeros(1, np.int64)], 0, []
        end = np.array([end_id], "<u4").tobytes()
        out = None
        for batch in batches:
            if out is None and batch.num_rows:
                out = system.open_output_stream(f"{path}/{name}.tokens")
            for texts in slices(batch["text"]):
                encoded = [found + end for found in encoder(tokenizer_path).encode([t or "" for t in texts])]
                sizes = np.cumsum([len(e) // 4 for e in encoded])
                out.write(np.frombuffer(b"".join(encoded), "<u4").astype(kind).tobytes())
                offsets.append(total + sizes)
                total += int(sizes[-1])
            ids.append(batch["id"].to_numpy(zero_copy_only=False))
        if out is None:
            return
        out.close()
        for what, values in (("offsets", offsets), ("ids", ids)):
            with system.open_output_stream(f"{path}/{name}.{what}") as file:
                file.write(np.concatenate(values).astype("<i8").tobytes())
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "docs": [sum(map(len, ids))], "tokens": [total]})

    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    parts = rows.mapInArrow(written, "part bigint, name string, docs bigint, tokens bigint").collect()
    parts.sort(key=lambda r: r["part"])
    bases = accumulate((r["tokens"] for r in parts), initial=0)
    found = [TokenPart(r["name"], r["docs"], r["tokens"], base) for r, base in zip(parts, bases, strict=False)]
    with system.open_output_stream(f"{path}/manifest.json") as file:
        file.write(json.dumps({"dtype": kind, "parts": [p._asdict() for p in found]}).encode())
    return found


def _values(system: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file's numbers, mapped into memory if the store is a mounted one, else read."""
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with system.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` in the corpus, ``n_tokens`` and ``ids``.

    ``ids`` holds the tokens as little-endian unsigned 32-bit integers. An id that was null is null again.
    """
    system, path = _open(folder)
    with system.open_input_file(f"{path}/manifest.json") as file:
        manifest = json.loads(file.read())
    kind = manifest["dtype"]

    def documents(batches):
        system, path = _open(folder)
        for batch in batches:
            for name, base in zip(batch["name"].to_pylist(), batch["base"].to_pylist(), strict=True):
                tokens, offsets, ids = (
                    _values(system, f"{path}/{name}.{what}", k)
                    for what, k in (("tokens", kind), ("offsets", "<i8"), ("ids", "<i8"))
                )
                at = 0
                while at < len(ids):
                    to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + READ_TOKENS, "right")) - 1)
                    some, ends = tokens[offsets[at] : offsets[to]].astype("<u4"), offsets[at : to + 1]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(ids[at:to]),
                            pa.array(ends[:-1] + base),
                            pa.array(np.diff(ends)),
                            pa.array([some[a:b].tobytes() for a, b in zip(ends[:-1] - ends[0], ends[1:] - ends[0], strict=True)], pa.binary()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )
                    at = to

    parts = [(p["name"], p["base"]) for p in manifest["parts"]]
    listed = spark.createDataFrame(parts, "name string, base bigint").repartition(max(1, len(parts)))
    found = listed.mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 63))))
