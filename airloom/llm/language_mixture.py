"""Language identification by mixture: which languages a text holds, and how much of each.

Every language has a profile of hashed character n-grams (one to three letters).
For a text, expectation-maximisation finds the proportions of the languages that
make its n-grams likeliest. Languages are added one at a time, as long as the
likelihood gains more than a penalty that grows with the text's length; the
language with the largest proportion is the answer.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airloom.llm.frames import slices, smallest_by_hash, with_struct

BUCKETS = 1 << 15
UNKNOWN = "und"
ROUNDS = 25
#: Log-likelihood that a further language must gain for each n-gram of the text, besides half a logarithm.
GAIN_PER_GRAM = 0.01
#: Documents of each language that profiles are learned from, those with the smallest hashes of their ids.
MAX_DOCS_PER_LANGUAGE = 2_000

_NO_LETTERS = re.compile(r"[\W\d_]+")


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and counts of the hashed 1-, 2- and 3-grams of a text's letters, words parted by one mark."""
    letters = f" {_NO_LETTERS.sub(' ', text.lower()).strip()} "
    codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    two = codes[:-1] * np.uint64(0x1F123BB5) + codes[1:]
    three = two[:-1] * np.uint64(0x1F123BB5) + codes[2:]
    single = codes[codes != 32]
    every = np.concatenate((single, two + np.uint64(1 << 40), three + np.uint64(1 << 41)))
    mixed = (every * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)
    counts = np.bincount(mixed.astype(np.int64), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass(frozen=True)
class LanguageProfiles:
    """Names of the languages, sorted, and the likelihood of every bucket in each."""

    names: tuple[str, ...]
    likelihood: np.ndarray

    def proportions(self, buckets: np.ndarray, counts: np.ndarray) -> tuple[list[int], np.ndarray]:
        """The chosen languages (positions in ``names``) and their proportions, by penalised likelihood."""
        rows = self.likelihood[:, buckets].astype(np.float64)
        alone = np.log(rows) @ counts
        chosen, shares, best = [int(alone.argmax())], np.ones(1), float(alone.max())
        total = counts.sum()
        penalty = 0.5 * math.log(total) + GAIN_PER_GRAM * total
        while len(chosen) < len(self.names):
            rest = [k for k in range(len(self.names)) if k not in chosen]
            mixed = shares @ rows[chosen]
            gains = [float(np.log(0.8 * mixed + 0.2 * rows[k]) @ counts) for k in rest]
            trial = [*chosen, rest[int(np.argmax(gains))]]
            weights = np.append(shares * 0.8, 0.2)
            for _ in range(ROUNDS):
                parts = weights[:, None] * rows[trial]
                new = (parts / parts.sum(0)) @ counts / total
                done = np.abs(new - weights).max() < 1e-4
                weights = new
                if done:
                    break
            reached = float(np.log(weights @ rows[trial]) @ counts)
            if reached - best <= penalty:
                break
            chosen, shares, best = trial, weights, reached
        return chosen, shares

    def predict(self, text: str | None) -> tuple[str, float, dict[str, float]]:
        if not text or not self.names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, {}
        buckets, counts = gram_counts(text)
        chosen, shares = self.proportions(buckets, counts)
        top = min(range(len(chosen)), key=lambda i: (-shares[i], self.names[chosen[i]]))
        mixture = {self.names[k]: float(s) for k, s in zip(chosen, shares, strict=True)}
        return self.names[chosen[top]], min(1.0, float(shares[top])), mixture


def learn_profiles(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    max_docs: int = MAX_DOCS_PER_LANGUAGE,
) -> LanguageProfiles:
    """Profiles from labelled texts: at most ``max_docs`` a language, chosen by the hash of their ids.

    Rows with a null text, language or id are left out. Without any row, every text is unknown.
    """
    rows = labelled.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{lang_col}`").alias("lang"), F.col(f"`{text_col}`").alias("text")
    ).dropna()
    picked = smallest_by_hash(rows.select("id", "lang").distinct(), "lang", max_docs)
    schema = T.StructType([T.StructField("lang", T.StringType()), T.StructField("counts", T.BinaryType())])

    def counted(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                buckets, counts = gram_counts(text)
                np.add.at(sums.setdefault(lang, np.zeros(BUCKETS)), buckets, counts)
        yield pa.RecordBatch.from_pydict(
            {"lang": list(sums), "counts": [c.tobytes() for c in sums.values()]},
            schema=pa.schema([("lang", pa.string()), ("counts", pa.binary())]),
        )

    def summed(key: tuple[pa.Scalar, ...], batch: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c) for c in batch["counts"].to_pylist())
        return pa.table({"lang": [key[0].as_py()], "counts": [total.tobytes()]}, schema=batch.schema)

    sample = rows.join(F.broadcast(picked), ["id", "lang"])
    parts = sample.select("lang", "text").mapInArrow(counted, schema)
    sums = parts.groupBy("lang").applyInArrow(summed, schema).orderBy("lang").collect()
    if not sums:
        return LanguageProfiles((), np.zeros((0, BUCKETS), np.float32))
    counts = np.array([np.frombuffer(r["counts"]) for r in sums])
    common = counts.sum(0) / counts.sum()
    smooth = counts + 200.0 * (0.5 * common + 0.5 / BUCKETS)
    return LanguageProfiles(
        tuple(r["lang"] for r in sums), (smooth / smooth.sum(1, keepdims=True)).astype(np.float32)
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its proportion ``score`` and ``lang_mixture``, the proportions of all found.

    Texts that are null or hold no letter get ``und``, score 0 and an empty mixture.
    Equal proportions go to the language first in the alphabet. Columns of ``docs``
    that bear a result's name are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.arrow_udf("struct<lang_pred:string,score:double,lang_mixture:map<string,double>>")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text) for some in slices(texts) for text in some]
        return pa.StructArray.from_arrays(
            [
                pa.array([f[0] for f in found], pa.string()),
                pa.array([f[1] for f in found], pa.float64()),
                pa.array([list(f[2].items()) for f in found], pa.map_(pa.string(), pa.float64())),
            ],
            ["lang_pred", "score", "lang_mixture"],
        )

    return with_struct(docs, predicted(F.col(f"`{text_col}`")), ["lang_pred", "score", "lang_mixture"])
