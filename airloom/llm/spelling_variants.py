"""Spelling variants: words one edit apart, grouped under their most frequent form.

All words form a trie, kept as a table of edges. A state (word, position, node, edits)
says how much of a word has been read on the way to a node. Joining the states with the
edges, level by level, moves each along every edge that costs no more than one edit in
all. A state that has read its whole word where another word ends has found a neighbour.

Branches near the root fit almost any word with one edit, so walks begin in the middle:
the half before it must be equal. Pairs that differ in their first half are found
in the same way in a trie of the reversed words. Nodes lie only where words part or
walks begin, so an edge may bear many letters and few levels are needed, however long
a word is. Nodes are named by a hash of their prefix; equal hashes could only
add candidates, and every pair found is compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.config import ensure_checkpoint_dir
from airloom.llm.frames import slices

#: Letters of Western European languages, after A-Z became a-z.
_LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Distinct words that a Python worker counts before it hands them on.
COUNTED_AT_ONCE = 200_000
#: So many states, of some tens of bytes each, are sent to every executor instead of moving all edges.
BROADCAST_STATES = 100_000


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) of all runs of letters in the whole texts, A-Z lower-cased, that are long and frequent enough.

    Null and empty texts have no words; repeated rows count again.
    """

    def handed_on(counts: Counter) -> pa.RecordBatch:
        columns = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for some in slices(batch.column(0)):
                for text in some:
                    counts.update(_LETTERS.findall((text or b"").lower().decode("utf-8", "replace")))
                if len(counts) > COUNTED_AT_ONCE:
                    yield handed_on(counts)
                    counts.clear()
        yield handed_on(counts)

    parts = docs.select(F.col(f"`{text_col}`").cast("binary").alias("text")).mapInArrow(counted, "word string, n bigint")
    long = parts.where(F.length("word") >= min_letters)
    return long.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _node(at: Column) -> Column:
    """The name of the node that the first ``at`` letters of a spelling lead to."""
    return F.xxhash64("backwards", F.substring("spelled", F.lit(1), at))


def _ahead(at: Column) -> Column:
    """The two letters after the first ``at``, with blanks for letters that are missing."""
    return F.rpad(F.substring("spelled", at + 1, F.lit(2)), 2, " ")


def _trie(spellings: DataFrame) -> DataFrame:
    """(node, label, child, ends, onward) edges.

    ``ends`` is the spelling that ends at the child, if one does, and ``onward`` lists the
    letters that can follow there, null for none. Walks reach words one letter shorter
    or longer than their own, so every spelling has edges from half the length of a
    shorter one on.
    """
    size = F.length("spelled")
    first, middle = F.floor((size - 1) / 2).cast("int"), F.floor(size / 2).cast("int")
    prefixes = spellings.select("*", F.explode(F.sequence(first, size)).alias("at")).select(
        "*", _node(F.col("at")).alias("node"), (F.col("at") == middle).alias("begins"), _ahead(F.col("at")).alias("ahead")
    )
    nodes = prefixes.groupBy("node").agg(
        F.max("begins").alias("begins"),
        F.min(F.substring("ahead", 1, 1)).alias("least"),
        F.max(F.substring("ahead", 1, 1)).alias("most"),
        F.collect_set("ahead").alias("onward"),
    )
    nodes = nodes.where("begins or least < most").select("node", "onward").checkpoint()
    stops = prefixes.where(F.col("at") < size).select("backwards", "spelled", "node", "at").join(nodes.select("node"), "node")
    stops = stops.groupBy("backwards", "spelled").agg(F.sort_array(F.collect_list("at")).alias("stops"))
    edge = F.posexplode(F.concat(F.slice("stops", F.lit(2), F.size("stops")), F.array(size))).alias("i", "end")
    edges = stops.select("*", edge).withColumn("begin", F.get("stops", F.col("i")))
    label = F.substring("spelled", F.col("begin") + 1, F.col("end") - F.col("begin"))
    edges = (
        edges.select(
            _node(F.col("begin")).alias("node"),
            label.alias("label"),
            _node(F.col("end")).alias("child"),
            F.when(F.col("end") == size, F.col("spelled")).alias("ends"),
        )
        .groupBy("node", "label", "child")
        .agg(F.max("ends").alias("ends"))
    )
    return edges.join(nodes.withColumnRenamed("node", "child"), "child", "left")


def _walk(states: DataFrame, edges: DataFrame) -> DataFrame:
    """The states one edge further, with what ends there.

    Left out are those that cost more edits than are left, and those with an edit whose next letters cannot follow.
    """
    size = F.length("label")
    shifts = F.array(size - 1, size, size + 1)
    moved = states.join(edges, "node").where((F.col("edits") == 0) | (F.substring("spelled", F.col("at") + 1, size) == F.col("label")))
    tried = moved.select("*", F.explode(F.when(F.col("edits") == 0, shifts).otherwise(F.array(size))).alias("read"))
    end = F.col("at") + F.col("read")
    can_follow = F.coalesce(F.array_contains("onward", _ahead(end)), _ahead(end) == "  ")
    tried = tried.where(end <= F.length("spelled"))
    cost = F.levenshtein(F.substring("spelled", F.col("at") + 1, F.col("read")), F.col("label"), 1)
    tried = tried.select(
        "backwards", "spelled", end.alias("at"), F.col("child").alias("node"), (F.col("edits") + cost).alias("edits"), "ends", cost.alias("cost"), can_follow.alias("can_follow")
    )
    return tried.where("cost >= 0 and (edits = 0 or can_follow)").drop("cost", "can_follow")


def neighbours(words: DataFrame) -> DataFrame:
    """(word, near) for every ordered pair of different ``words`` that one inserted, deleted or replaced letter tells apart."""
    ensure_checkpoint_dir(words.sparkSession)
    forwards = words.select(F.lit(False).alias("backwards"), F.col("word").alias("spelled"))
    spellings = forwards.union(words.select(F.lit(True), F.reverse("word")))
    edges = _trie(spellings).repartition("node").checkpoint()
    middle = F.floor(F.length("spelled") / 2).cast("int")
    states = spellings.select("*", middle.alias("at"), _node(middle).alias("node"), F.lit(0).alias("edits"))
    found, many = [], True
    while True:
        reached = _walk(states if many else F.broadcast(states), edges).checkpoint()
        done = (F.col("edits") == 1) & (F.col("at") == F.length("spelled"))
        found.append(reached.where(done & F.col("ends").isNotNull()).select("backwards", "spelled", "ends"))
        states = reached.where(~done).drop("ends")
        left = states.limit(BROADCAST_STATES + 1).count()
        if not left:
            break
        many = left > BROADCAST_STATES
    pairs = reduce(DataFrame.union, found)
    as_word = [F.when(F.col("backwards"), F.reverse(c)).otherwise(F.col(c)).alias(name) for c, name in (("spelled", "word"), ("ends", "near"))]
    return pairs.select(*as_word).where(F.levenshtein("word", "near", 1) == 1).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form) links: the end of each word's chain. Every pass doubles the links that are followed."""
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = links.join(further, "root", "left").checkpoint()
        if joined.where("next is not null").isEmpty():
            return links
        links = joined.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(words: DataFrame, times_as_frequent: int = 2) -> DataFrame:
    """``words``, distinct with their counts n, each with its more frequent form: (word, n, n_near, form, form_n, root).

    A word's form is its most frequent neighbour, of equally frequent ones the first in
    code-point order, if that occurs at least ``times_as_frequent`` times as often as the
    word. ``root`` follows forms to their end. Words without one are their own root.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = neighbours(words).join(counts, "near").groupBy("word").agg(F.count("*").alias("n_near"), best)
    marked = words.join(near, "word", "left").withColumn("form_n", -F.col("best.less")).checkpoint()
    is_form = F.col("form_n") >= times_as_frequent * F.col("n")
    roots = _roots(marked.where(is_form).select("word", "best.form"))
    return marked.join(roots, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"),
        F.when(is_form, F.col("form_n")).alias("form_n"),
        F.coalesce("root", "word").alias("root"),
    )
