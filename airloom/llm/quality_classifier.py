"""Text quality from supervised subword embeddings.

Every word and its character n-grams (three and four characters, with word ends)
are hashed to learned vectors. A document is the average of all its vectors, and
a softmax over that average gives the class. Training is stochastic gradient
descent in numpy with a step size of its own for every vector.

The output is linear in the average, so each distinct word has one fixed
contribution, which scoring computes once and remembers.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airloom.llm.frames import slices, smallest_by_hash, with_struct

BUCKETS = 1 << 16
DIMENSIONS = 8
EPOCHS = 6
STEP = 0.2
#: Labelled documents of each class that the model learns from, those with the smallest hashes of their ids.
MAX_DOCS_PER_CLASS = 2_000
MAX_REMEMBERED = 150_000
MAX_WORD_BYTES = 64


def word_features(word: bytes) -> list[int]:
    """Buckets of a word and of its 3- and 4-byte-grams."""
    ended = b"<" + word + b">"
    found = [crc32(word) & BUCKETS - 1]
    for size in (3, 4):
        found += [crc32(ended[i : i + size], size) & BUCKETS - 1 for i in range(len(ended) - size + 1)]
    return found


def split_words(text: bytes) -> list[bytes]:
    """White-space words; longer ones than MAX_WORD_BYTES come in parts."""
    words = text.split()
    if words and max(map(len, words)) > MAX_WORD_BYTES:
        words = [w[i : i + MAX_WORD_BYTES] for w in words for i in range(0, len(w), MAX_WORD_BYTES)]
    return words


def document_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a document and their shares of all its features."""
    counts: Counter[int] = Counter()
    for word, n in Counter(split_words(text)).items():
        for bucket in word_features(word):
            counts[bucket] += n
    buckets = np.fromiter(counts, np.int32, len(counts))
    shares = np.fromiter(counts.values(), np.float32, len(counts))
    return buckets, shares / max(shares.sum(), 1)


@dataclass(frozen=True)
class SubwordModel:
    """For every bucket the logits of the classes that it adds to a document's average, and the bias."""

    classes: tuple[int, ...]
    bucket_logits: np.ndarray
    bias: np.ndarray

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        weights = np.exp(logits + self.bias - (logits + self.bias).max(-1, keepdims=True))
        return weights / weights.sum(-1, keepdims=True)


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 7) -> SubwordModel:
    """Fit the vectors and the softmax to (buckets, shares, label) rows; classes may be any integers."""
    classes = tuple(sorted({label for _, _, label in rows}))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output = np.zeros((DIMENSIONS, len(classes)), np.float32)
    bias = np.zeros(len(classes), np.float32)
    vector_sum, output_sum = np.full(BUCKETS, 1e-8, np.float32), np.full(output.shape, 1e-8, np.float32)
    steps = EPOCHS * len(rows)
    for step, at in enumerate(np.concatenate([rng.permutation(len(rows)) for _ in range(EPOCHS)]) if rows else []):
        buckets, shares, label = rows[at]
        rate = STEP * (1 - step / steps)
        hidden = shares @ vectors[buckets]
        logits = hidden @ output + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[classes.index(label)] -= 1
        back = output @ error
        change = np.outer(hidden, error)
        output_sum += change**2
        output -= rate * change / np.sqrt(output_sum)
        bias -= 0.1 * rate * error
        vector_sum[buckets] += shares**2 * (back @ back)
        vectors[buckets] -= np.outer(rate * shares / np.sqrt(vector_sum[buckets]), back)
    return SubwordModel(classes, vectors @ output, bias)


def learn_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    text_col: str = "text",
    id_col: str = "doc_id",
    max_docs: int = MAX_DOCS_PER_CLASS,
) -> SubwordModel:
    """A model of ``label_col``, learned from at most ``max_docs`` labelled documents of each class.

    Null labels and ids are left out, and so are ids with two different labels. Of
    documents that share an id, one counts. A model without any labelled document
    scores every text 0.5.
    """
    marked = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label")).dropna()
    marked = marked.groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("_most"))
    known = marked.where(F.col("label") == F.col("_most")).select("id", "label")
    known = known.join(documents.select(F.col(f"`{id_col}`").alias("id")), "id", "left_semi")
    picked = smallest_by_hash(known, "label", max_docs)
    texts = documents.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("label", T.IntegerType()),
            T.StructField("buckets", T.BinaryType()),
            T.StructField("shares", T.BinaryType()),
        ]
    )

    def featured(batches):
        for batch in batches:
            made = [document_features(text or b"") for some in slices(batch["text"]) for text in some]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].cast(pa.int64()),
                    batch["label"],
                    pa.array([b.tobytes() for b, _ in made], pa.binary()),
                    pa.array([s.tobytes() for _, s in made], pa.binary()),
                ],
                names=["id", "label", "buckets", "shares"],
            )

    # Bounded: at most max_docs ids of each class.
    sample = texts.join(F.broadcast(picked), "id").select("id", "label", "text").mapInArrow(featured, schema)
    once = sample.groupBy("id", "label").agg(F.min(F.struct("buckets", "shares")).alias("made"))
    rows = sorted(once.select("id", "label", "made.*").collect(), key=lambda r: r["id"])
    return train(
        [(np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["shares"], np.float32), r["label"]) for r in rows]
    )


class Scorer:
    """Class probabilities of texts; the summed logits and feature counts of distinct words are remembered."""

    def __init__(self, model: SubwordModel):
        self._model = model
        self._forget()

    def _forget(self) -> None:
        self._at: dict[bytes, int] = {}
        self._sums = np.zeros((1024, len(self._model.classes) + 1))

    def _learn(self, new: list[bytes]) -> None:
        features = [word_features(w) for w in new]
        sizes = np.fromiter(map(len, features), np.int64, len(new))
        flat = self._model.bucket_logits[np.concatenate([np.array(f, np.int64) for f in features])]
        start, end = len(self._at), len(self._at) + len(new)
        if end > len(self._sums):
            self._sums = np.concatenate((self._sums, np.zeros((max(end, len(self._sums)), self._sums.shape[1]))))
        self._sums[start:end, :-1] = np.add.reduceat(flat, np.concatenate(([0], np.cumsum(sizes)[:-1])))
        self._sums[start:end, -1] = sizes
        self._at.update(zip(new, range(start, end), strict=True))

    def probabilities(self, texts: list[bytes | None]) -> np.ndarray:
        if len(self._at) > MAX_REMEMBERED:
            self._forget()
        split = [split_words(text or b"") for text in texts]
        new = [w for w in set().union(*split) if w not in self._at]
        if new:
            self._learn(new)
        totals = np.array([self._sums[[self._at[w] for w in words]].sum(0) if words else self._sums[0] * 0 for words in split])
        return self._model.probabilities(totals[:, :-1] / np.maximum(totals[:, -1:], 1))


def score_quality(docs: DataFrame, model: SubwordModel, text_col: str = "text", good: int = 1) -> DataFrame:
    """``docs`` with ``score``, the probability of class ``good`` for each whole text.

    Null and empty texts have no vectors and get the score of the bias alone. Equal
    texts get equal scores. A column ``score`` of ``docs`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scorers: list[Scorer] = []

    @F.arrow_udf("struct<score:double>")
    def scored(texts: pa.Array) -> pa.Array:
        if good not in shared.value.classes:
            values = np.full(len(texts), 0.0 if shared.value.classes else 0.5)
        else:
            if not scorers:
                scorers.append(Scorer(shared.value))
            at = shared.value.classes.index(good)
            parts = [scorers[0].probabilities(some)[:, at] for some in slices(texts)]
            values = np.concatenate(parts) if parts else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(values, pa.float64())], ["score"])

    return with_struct(docs, scored(F.col(f"`{text_col}`").cast("binary")), ["score"])
