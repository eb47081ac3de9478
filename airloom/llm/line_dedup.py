"""Removal of repeated and nearly repeated lines, by deletion neighbourhoods.

Two lines are near copies when few words inserted, deleted or replaced turn one
into the other: one word, and in lines of 40 words or more one for every 20 words.
Only the line that comes first in the corpus stays.

Lines one word apart share a variant with one word deleted. All variants are
emitted as hashed keys, equal keys are joined, and the edit distance is verified on
the words.

Emitting variants is dear, and most lines have no near copy. One edit leaves the
first or the last half of the words as it was, so only lines that share such a half
with another distinct line emit variants. Every key keeps just its earliest member,
so large groups of copies never form pairs among themselves.

Long lines may differ in more words than can be deleted in every combination. Such
edits leave one run of 13 words as it was, so only long lines that share such a run
with another distinct line go on. Of these, near copies are found by their single words
and by pairs of neighbouring ones. An edit changes one word and two pairs at most, so if
all lines rank their words in one common order, near copies share one of the first few: one
more than the edits can change. The same holds for pairs, and each line looks for others by
what is rarer in it. Rare ones rank first, so a passage that many lines quote makes no
candidates of lines with enough words of their own. A line is compared with the earliest
line under each of its keys and, if all are too far off, with the other earlier ones.

Texts are read once for the keys of all lines and once for the few lines to compare;
everything in between works on keys. Intermediate tables go to the shared workspace.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airloom.config import new_workspace
from airloom.llm.frames import slices, stored
from airloom.llm.line_keys import Lines, half_keys, line_keys, read_lines, run_keys, word_keys

#: In shorter lines a single word is too large a part to call them near copies.
MIN_WORDS_NEAR = 8
#: Near copies may differ in one word for every so many words of the longer line, and always in one.
WORDS_PER_EDIT = 20
#: From this length on two edits are allowed, and near copies are found by their rarest words.
LONG_WORDS = 2 * WORDS_PER_EDIT
#: Lines a little shorter than LONG_WORDS can be near copies of long ones.
MIN_WORDS_RUNS = LONG_WORDS - 2
#: Two edits in 40 words, or one more for every 20 further ones, leave a run of so many words unchanged.
RUN_WORDS = 13
PIECE_WORDS = 4
#: Long lines are looked up by single words and by pairs.
SIZES = (1, 2)
#: Bits of a key that choose its counter, and how many counters are added up in one group.
COUNTER_BITS = 20
COUNTERS_AT_ONCE = 1 << 14
#: Bits of the map that tells, before a shuffle, which lines' texts may be needed: 16 MB at most.
MAP_BITS = 1 << 27

_FACTOR = 0x9E3779B97F4A7C15


def deletion_keys(line: str) -> np.ndarray:
    """Keys of a line's variants.

    The first stands for the whole line. Then, for every word, comes one key of the
    line without it, equal to that of the whole shorter line, and one that also
    names the deleted place, equal for lines that differ in that word only.
    """
    words = line.split()
    n = len(words)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    factors = np.multiply.accumulate(np.full(n + 1, _FACTOR, np.uint64))
    here, shifted = hashes * factors[1:], hashes * factors[:-1]
    without = np.cumsum(here) - here + np.cumsum(shifted[::-1])[::-1] - shifted
    places = without ^ (np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    places = (places ^ (places >> np.uint64(31))) * np.uint64(0xFF51AFD7ED558CCD)
    return np.concatenate((here.sum(dtype=np.uint64, keepdims=True), without, places)).view(np.int64)


def within_one_word(one: str, other: str) -> bool:
    """Whether at most one inserted, deleted or replaced word turns one line into the other."""
    a, b = sorted((one.split(), other.split()), key=len)
    if len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def within_edits(one: str, other: str) -> bool:
    """Whether one line turns into the other by as many edited words as the longer one's length allows.

    For every number of edits and every shift between the lines, it keeps how far they can be matched.
    """
    a, b = one.split(), other.split()
    most, end = max(1, max(len(a), len(b)) // WORDS_PER_EDIT), len(b) - len(a)
    missing = (Counter(a) - Counter(b)).total()
    if abs(end) > most or max(missing, missing + end) > most:
        return False
    reached = {0: -1}
    for edits in range(most + 1):
        now = {}
        for shift in range(-edits, edits + 1):
            at = max(reached.get(shift, -2) + 1, reached.get(shift - 1, -2), reached.get(shift + 1, -2) + 1, -shift, 0)
            at = min(at, len(a), len(b) - shift)
            while at < len(a) and at + shift < len(b) and a[at] == b[at + shift]:
                at += 1
            now[shift] = at
        if now.get(end, -1) >= len(a):
            return True
        reached = now
    return False


def _read(text: str, made: str, values) -> Column:
    """An array for every text, of structs ``made`` of what ``values`` returns.

    ``values(lines)`` gets the lines of several joined texts and returns the line of each
    value, ascending, and the fields after the first, which is the line's number in its own text.
    """

    @F.arrow_udf(f"array<struct<line_no int, {made}>>")
    def read(texts: pa.Array) -> pa.Array:
        names = ["line_no", *(field.split()[0] for field in made.split(", "))]
        done = []
        for some in slices(texts.cast(pa.binary())):
            joined = b"\n".join([t for t in some if t is not None])
            bounds = np.cumsum([0] + [0 if t is None else t.count(b"\n") + 1 for t in some])
            line, fields = values(read_lines(joined))
            offsets = np.searchsorted(line, bounds)
            line_no = (line - np.repeat(bounds[:-1], np.diff(offsets))).astype(np.int32)
            rows = pa.StructArray.from_arrays([pa.array(line_no), *fields], names)
            done.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows))
        return pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.struct([(n, pa.int32()) for n in names])))

    # Spark would else read each text a second time, to leave out those without lines.
    return read.asNondeterministic()(text)


def _keyed(lines: Lines, min_words: int) -> tuple[np.ndarray, list[pa.Array]]:
    """Every line that may be removed, with its keys and those that it shares with near copies."""
    line, n = np.flatnonzero(lines.n_words >= max(1, min_words)), lines.n_words
    short = line[(n[line] >= MIN_WORDS_NEAR) & (n[line] < LONG_WORDS)]
    halves, of_half = half_keys(lines, short)
    runs, of_run = run_keys(lines, line[n[line] >= MIN_WORDS_RUNS], RUN_WORDS, PIECE_WORDS)
    keys, owner = np.concatenate((halves, runs)), np.concatenate((of_half, of_run))
    order = np.argsort(owner, kind="stable")
    ends = np.append(np.searchsorted(owner[order], line), len(owner))
    shared = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[order]))
    one, other = line_keys(lines)
    return line, [pa.array(one[line]), pa.array(other[line]), pa.array(n[line].astype(np.int32)), shared]


def _lines(docs: DataFrame, text_col: str, id_col: str, read: Column) -> DataFrame:
    """One row for every line that ``read`` returns, with its ``place`` in corpus order."""
    id_, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    rows = docs.select(id_.alias("id"), F.xxhash64(text).alias("text_key"), read.alias("lines"))
    return rows.select("id", "text_key", F.explode("lines").alias("line")).select(_place("line.line_no"), "line.*").drop("line_no")


def _place(line_no: str) -> Column:
    return F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key", F.col(line_no).alias("line_no")).alias("place")


def _line_texts(docs: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """(place, line) of all lines."""
    id_, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    rows = docs.select(id_.alias("id"), F.xxhash64(text).alias("text_key"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    return rows.select(_place("line_no"), "line")


def _compared_lines(distinct: DataFrame, lines: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """The distinct lines that may have a near copy, with their texts, numbered ``at`` in corpus order."""
    keys = lines.select("a", F.explode("shared").alias("key")).repartition("key")
    met = keys.groupBy("key").agg(F.min("a").alias("least"), F.max("a").alias("most")).where("least < most")
    sharing = keys.join(met.select("key"), "key").select("a").distinct()
    chosen = distinct.join(sharing, "a", "left_semi").select("a", "b", F.col("first").alias("place"), "n_words")
    chosen = stored(chosen.orderBy("place").withColumn("at", F.monotonically_increasing_id()), f"{folder}/chosen")

    slot = F.pmod(F.xxhash64("place"), F.lit(MAP_BITS)) + 1
    bucket, bit = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    bitmap = chosen.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    maybe = texts.withColumn("bucket", bucket).withColumn("bit", bit).join(F.broadcast(bitmap), "bucket")
    maybe = maybe.where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).select("place", "line")
    found = maybe.join(chosen, "place").dropDuplicates(["at"])
    return stored(found.select("at", "a", "b", "n_words", "line"), f"{folder}/texts")


def _near(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(at) of the lines in ``pairs`` (at, other_at) that are near copies of their partner."""

    @F.arrow_udf("boolean")
    def near(some: pa.Array, others: pa.Array) -> pa.Array:
        both = zip(some.to_pylist(), others.to_pylist(), strict=True)
        return pa.array([within_one_word(a, b) or within_edits(a, b) for a, b in both], pa.bool_())

    others = texts.select(F.col("at").alias("other_at"), F.col("line").alias("other"))
    both = pairs.distinct().join(texts.select("at", "line"), "at").join(others, "other_at")
    return both.where(near("line", "other")).select("at").distinct()


def _short_pairs(texts: DataFrame) -> DataFrame:
    """(at, other_at) of the shorter lines among ``texts`` and the earlier ones that may be near copies."""

    @F.arrow_udf("array<bigint>")
    def keys_of(some: pa.Array) -> pa.Array:
        return pa.array([deletion_keys(line) for line in some.to_pylist()], pa.list_(pa.int64()))

    short = texts.where(F.col("n_words") < LONG_WORDS)
    variants = (
        short.select("at", "n_words", F.posexplode(keys_of("line")).alias("place", "key"))
        .select("key", "at", F.when(F.col("place") == 0, "whole").when(F.col("place") <= F.col("n_words"), "without").otherwise("place").alias("kind"))
        .repartition("key")
    )
    met = variants.groupBy("key").agg(
        F.count("*").alias("n"),
        F.min("at").alias("earliest"),
        F.min(F.when(F.col("kind") == "whole", F.col("at"))).alias("earliest_whole"),
    )
    # Two lines that each miss another word differ in two places; only the whole shorter line is near to them.
    partner = F.when(F.col("kind") == "without", F.col("earliest_whole")).otherwise(F.col("earliest"))
    return variants.join(met.where("n > 1"), "key").select("at", partner.alias("other_at")).where("other_at < at")


def _counter(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - COUNTER_BITS)).view(np.int64)


def _word_counts(long: DataFrame) -> np.ndarray:
    """How often words and pairs of them occur in the lines ``long``, in counters that their keys choose.

    Keys may share a counter. Counts only decide which words are looked at first, never what is found.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for some in slices(batch.column(0).cast(pa.binary())):
                lines = read_lines(b"\n".join(some))
                for size in SIZES:
                    counts += np.bincount(_counter(word_keys(lines, size)[0]), minlength=len(counts))
        if counts.any():
            parts = [part.tobytes() for part in counts.astype(np.uint32).reshape(-1, COUNTERS_AT_ONCE)]
            yield pa.record_batch([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_buffer(), np.uint32).astype(np.int64) for c in rows["counts"])
        total = np.minimum(total, (1 << 32) - 1).astype(np.uint32)
        return pa.table({"part": rows["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    made = "part int, counts binary"
    found = long.select("line").mapInArrow(count, made).groupBy("part").applyInArrow(add, made).collect()
    return np.frombuffer(b"".join(r.counts for r in sorted(found)), np.uint32)


def _rarest_words(long: DataFrame) -> DataFrame:
    """(key, asks, at, n_words) of the rarest words and pairs in each line, so many of either that near copies share one.

    ``asks`` marks those of the kind that is rarer in the line.
    """
    counts = _word_counts(long)

    def rarest(lines: Lines) -> tuple[np.ndarray, list[pa.Array]]:
        each, keys, owner, often = np.arange(len(lines.first)), [], [], []
        for size in SIZES:
            found, line = word_keys(lines, size)
            seen = np.minimum(counts[_counter(found)], (1 << 20) - 1).astype(np.uint64)
            ranked = (seen << np.uint64(43) | found & np.uint64((1 << 43) - 1)).view(np.int64)
            ends = np.searchsorted(line, np.arange(len(each) + 1))
            # A near copy may be longer, and allow an edit for every WORDS_PER_EDIT words of its own.
            needed = size * (lines.n_words // (WORDS_PER_EDIT - 1)) + 1
            keys.append(np.concatenate([np.partition(ranked[a:b], n)[:n] for a, b, n in zip(ends, ends[1:], needed, strict=False)]))
            owner.append(np.repeat(each, needed))
            often.append(np.bincount(owner[-1], keys[-1] >> 43))
        rarer = np.argmin(often, axis=0)
        asks = np.concatenate([rarer[line] == kind for kind, line in enumerate(owner)])
        keys, owner = np.concatenate(keys), np.concatenate(owner)
        order = np.argsort(owner, kind="stable")
        return owner[order], [pa.array(keys[order]), pa.array(asks[order])]

    rows = long.select("at", "n_words", F.explode(_read("line", "key bigint, asks boolean", rarest)).alias("word"))
    return rows.select("word.key", "word.asks", "at", "n_words")


def _near_copies(texts: DataFrame, folder: str) -> DataFrame:
    """(at) of the lines among ``texts`` of which an earlier near copy exists."""
    long = texts.where(F.col("n_words") >= MIN_WORDS_RUNS)
    keyed = stored(_rarest_words(long), f"{folder}/words")
    met = keyed.groupBy("key").agg(F.min("at").alias("earliest"), F.max("at").alias("latest")).where("earliest < latest")
    keyed = stored(keyed.join(met.select("key", "earliest"), "key"), f"{folder}/keyed")
    later = keyed.where("asks and earliest < at").drop("asks")
    pairs = later.select("at", F.col("earliest").alias("other_at"))
    found = stored(_near(_short_pairs(texts).union(pairs), texts), f"{folder}/near_earliest")

    left = later.join(found, "at", "left_anti")
    earlier = keyed.select("key", F.col("at").alias("other_at"), F.col("n_words").alias("other_words"))
    edits = F.floor(F.greatest("n_words", "other_words") / WORDS_PER_EDIT)
    close = (F.col("other_at") < F.col("at")) & (F.abs(F.col("n_words") - F.col("other_words")) <= edits)
    pairs = left.join(earlier, "key").where(close & (F.col("other_at") > F.col("earliest"))).select("at", "other_at")
    return found.union(_near(pairs, long))


def drop_repeated_lines(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", min_words: int = 1) -> DataFrame:
    """``docs`` with later copies and near copies of lines cut out of the texts, and ``n_dropped_lines``.

    Corpus order is that of the ids, null ids last, then of the lines. A line goes if
    an earlier one, kept or not, has the same words or is a near copy. Lines without
    words always stay, and so do those under ``min_words`` words. Rows repeated under one id count as one
    document and keep the same lines. A null text stays null, and a text that loses
    all its lines becomes empty.
    """
    folder = new_workspace(docs.sparkSession, "line_dedup")
    made = "a bigint, b bigint, n_words int, shared array<bigint>"
    keyed = _read(f"`{text_col}`", made, lambda lines: _keyed(lines, min_words))
    lines = stored(_lines(docs, text_col, id_col, keyed), f"{folder}/lines")
    distinct = lines.groupBy("a", "b").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.min("n_words").alias("n_words"))
    distinct = stored(distinct, f"{folder}/distinct")
    texts = _compared_lines(distinct, lines, _line_texts(docs, text_col, id_col), folder)
    near = _near_copies(texts, folder).distinct()
    near = stored(texts.join(near, "at", "left_semi").select("a", "b", F.lit(True).alias("near")), f"{folder}/near")
    marked = (
        distinct.join(near, ["a", "b"], "left")
        .where("near or first < last")
        .select("a", "b", "first", F.coalesce("near", F.lit(False)).alias("near"))
    )
    gone = (
        lines.select("a", "b", "place")
        .join(marked, ["a", "b"])
        .where(F.col("near") | (F.col("place") > F.col("first")))
        .groupBy("place.id", "place.text_key")
        .agg(F.collect_set("place.line_no").alias("gone"))
        .select(F.col("id").alias("id2"), F.col("text_key").alias("key2"), "gone")
    )
    gone = stored(gone, f"{folder}/gone")
    names = [c for c in docs.columns if c.lower() != "n_dropped_lines"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"))
    text, own = F.col(f"row.`{text_col}`"), F.col(f"row.`{id_col}`")
    joined = rows.join(gone, own.eqNullSafe(F.col("id2")) & (F.xxhash64(text) == F.col("key2")), "left")
    left = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("gone", i))
    cleaned = F.when(F.col("gone").isNull(), text).otherwise(F.array_join(left, "\n"))
    return joined.select(
        *[cleaned.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in names],
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_dropped_lines"),
    )
