"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, each set if more than half of the hashes of a text's
word shingles have it set. Two fingerprints that differ in three bits at most have
a half that differs in one bit at most. Every half is therefore a table key, and
also looks up the keys that differ from it in one bit; only keys with that bit
cleared need a look, as the other side looks back for the rest. What meets under a
key is then compared over all 64 bits.

Equal fingerprints are merged before anything is linked, and the members of a key
are linked to a tree instead of all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.config import ensure_checkpoint_dir
from airloom.llm.components import connected_components
from airloom.llm.frames import slices

HALF_BITS = 32
SHINGLES_AT_ONCE = 50_000
#: Members of a key that are compared in one piece of work; larger keys are split into pairs of such blocks.
BLOCK = 20_000


def simhash(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit integer; a text without words gets 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    begins, ends = starts[: len(words) - size + 1].tolist(), (starts[size:] - 1).tolist()
    counts, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(begins), SHINGLES_AT_ONCE):
        some = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[b:e], seed) for b, e in zip(begins[some], ends[some], strict=True)], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(begins)).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The SimHash of a text column as a long."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle_words) for some in slices(texts) for t in some], pa.int64())

    return hashed(text.cast("binary"))


def tree_of_near(members: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect what fingerprints at most ``max_distance`` bits apart connect; one for each but the first."""
    links, left = [], np.unique(members)
    while left.size:
        front, left = [left[0]], left[1:]
        while front and left.size:
            one = front.pop()
            near = np.bitwise_count((left ^ one).view(np.uint64)) <= max_distance
            found, left = left[near], left[~near]
            links += [(int(one), int(other)) for other in found]
            front.extend(found)
    return links


def _table_and_lookups(distinct: DataFrame, max_distance: int) -> DataFrame:
    """(half, key, is_entry, fingerprint): each half's own key and, for distances over 1, those with a bit cleared."""
    halves = F.array(
        F.shiftrightunsigned("fingerprint", HALF_BITS), F.col("fingerprint").bitwiseAND(F.lit((1 << HALF_BITS) - 1))
    )
    rows = distinct.select("fingerprint", F.posexplode(halves).alias("half", "value"))
    keys = "array(value)"
    if max_distance > 1:
        bits = f"filter(sequence(0, {HALF_BITS - 1}), b -> getbit(value, b) = 1)"
        keys = f"concat(array(value), transform({bits}, b -> value - shiftleft(1L, b)))"
    return rows.select("fingerprint", "half", F.posexplode(F.expr(keys)).alias("at", "key")).select(
        "half", "key", (F.col("at") == 0).alias("is_entry"), "fingerprint"
    )


def near_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """(a, b) links between distinct fingerprints that connect all those within ``max_distance`` bits, 3 at most."""
    if not 0 <= max_distance <= 3:
        raise ValueError("two halves with one changed bit each find distances from 0 to 3")
    keyed = _table_and_lookups(distinct, max_distance).repartition("half", "key")
    met = keyed.groupBy("half", "key").agg(
        F.count("*").alias("n"), F.max("is_entry").alias("has_entry"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")
    )
    met = met.where("n > 1 and has_entry")
    pairs = met.where(f"n = 2 and bit_count(a ^ b) <= {max_distance}").select("a", "b")

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    crowded = keyed.join(met.where("n > 2").select("half", "key", "n"), ["half", "key"]).select(
        "half", "key", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    )
    groups = crowded.groupBy("half", "key", F.least("own", "other"), F.greatest("own", "other")).agg(
        F.collect_list("fingerprint").alias("members")
    )

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def linked(members: pa.Array) -> pa.Array:
        links = [tree_of_near(np.array(m.as_py(), np.int64), max_distance) for m in members]
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        return pa.array([[{"a": a, "b": b} for a, b in some] for some in links], kind)

    trees = groups.select(F.explode(linked("members")).alias("link")).select("link.a", "link.b")
    return pairs.union(trees).distinct()


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """(id, text_key, fingerprint, component_id) of every row of ``docs``.

    ``component_id`` is the smallest id that links of at most ``max_distance`` bits
    reach. ``text_key``, a hash of the text, tells rows apart that share an id.
    Null and empty texts have fingerprint 0 and link like any other. Null ids never
    name a component, unless it has no other. Repeated rows stay, in one component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col(f"`{text_col}`")
    marked = docs.select(
        F.col(f"`{id_col}`").alias(id_col),
        F.xxhash64(text).alias("text_key"),
        fingerprints(text, shingle_words).alias("fingerprint"),
    ).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min(id_col).alias("least")).checkpoint()
    members = connected_components(near_links(distinct, max_distance))
    named = distinct.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_print = named.join(least, "component").select("fingerprint", "component_id", "component")
    return marked.join(by_print, "fingerprint").select(id_col, "text_key", "fingerprint", "component_id", "component")


def keep_one_of_each_group(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """The rows of ``docs`` without near copies: each component keeps the row with its smallest id.

    Ids that are null come last; of rows that share the id, the one with the smallest text hash stays, once.
    """
    found = simhash_groups(docs, shingle_words, max_distance, text_col, id_col)
    first = F.min(F.struct(F.col(id_col).isNull(), F.col(id_col).alias("id"), F.col("text_key").alias("key")))
    stay = found.groupBy("component").agg(first.alias("x")).select("x.id", "x.key")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select(F.struct(*columns).alias("row"), F.xxhash64(F.col(f"`{text_col}`")).alias("key"))
    rows = rows.withColumn("id", F.col(f"row.`{id_col}`"))
    kept = rows.join(stay.withColumnRenamed("id", "id2").withColumnRenamed("key", "key2"),
                     F.col("id").eqNullSafe(F.col("id2")) & (F.col("key") == F.col("key2")), "left_semi")
    return kept.dropDuplicates(["id", "key"]).select("row.*")
