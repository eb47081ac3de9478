import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from airloom.llm import queries, whitening
from airloom.llm.spelling_variants import count_words, group_variants


def near_words(words: set[str]) -> dict[str, set[str]]:
    """All pairs one letter apart, by trying every change."""
    letters = {c for w in words for c in w}
    near = defaultdict(set)
    for w in words:
        cuts = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        tried = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
        tried |= {a + c + b[1:] for a, b in cuts if b for c in letters}
        near[w] = (tried & words) - {w}
    return near


def test_groups_equal_trying_every_change(spark):
    rng = random.Random(11)
    words = {"".join(rng.choices("abcé", k=rng.randint(5, 8))): rng.choice([1, 2, 3, 7, 20, 20, 55]) for _ in range(900)}
    words |= {"aaaaa": 3, "aaaaaa": 3, "aaaaaaa": 6, "x" * 3000: 4, "x" * 3001: 9, "y" + "x" * 2999: 1}
    near = near_words(set(words))
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        if best and words[best] >= 2 * words[w]:
            forms[w] = best

    def root(w):
        return root(forms[w]) if w in forms else w

    expected = {w: (n, len(near[w]), forms.get(w), words.get(forms.get(w)), root(w)) for w, n in words.items()}
    found = group_variants(spark.createDataFrame(list(words.items()), "word string, n bigint").repartition(3)).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == expected
    assert len(found) == len(words) and len({root(w) for w in forms}) > 1


def test_word_counts_bear_odd_documents(spark, odd_docs, no_docs):
    texts = [r.text or "" for r in odd_docs.collect()]
    plain = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    found = {r.word: r.n for r in count_words(odd_docs).collect()}
    assert found == {w: n for w, n in plain.items() if len(w) >= 5 and n >= 3}
    assert queries.word_forms(no_docs).count() == 0
    few = spark.createDataFrame([("Straße " * 2 + "ÀÉÎÕÜ",), ("STRASSE straße",), (None,)], "text string")
    assert count_words(few).collect() == [("straße", 3)]


@pytest.mark.parametrize("n", [1, 2, 700, 2500])
def test_whitened_components_equal_those_of_numpy(spark, n):
    rng = np.random.default_rng(n)
    whole = np.floor(rng.normal(size=(n, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 1_000_000
    whole[:, 5] = 7  # no variance
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(whole)], "vec_id bigint, vector array<bigint>")
    found = queries.whitened_components(rows.repartition(3)).orderBy("vec_id", "component").collect()
    assert len(found) == n * 6
    sums = whole.sum(0)
    assert [r.deviation for r in found[::6]] == ((n * whole - sums) ** 2).sum(1).tolist()
    centred = (n * whole - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    rank = int((values > 1e-9 * max(values[0], 1)).sum())
    got = np.array([[np.nan if r.whitened is None else r.whitened for r in found[i : i + 6]] for i in range(0, 6 * n, 6)])
    assert np.isnan(got[:, rank:]).all()
    expected = centred @ vectors[:, :rank] / np.sqrt(values[:rank])
    assert np.allclose(np.abs(got[:, :rank]), np.abs(expected), atol=1e-7)
    assert np.allclose([r.explained for r in found[:6]], values / max(values.sum(), 1e-300), atol=1e-9)
    assert rank == 0 or found[0].identity_error < 1e-9


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, 1.0]), (3, None), (4, []), (5, [1.0, None]), (6, [float("nan"), 1.0])]
    rows += [(7, [float("inf"), 1.0]), (8, [1.0, 2.0, 3.0]), (9, [-4.0, 0.5])]
    vectors = spark.createDataFrame(rows, "whitened int, vector array<double>")  # the id bears a result's name
    usable = whitening.usable_vectors(vectors, "vector").withColumnRenamed("whitened", "id").withColumn("explained", F.lit("old"))
    found = whitening.whiten(usable, whitening.moments_of(usable, "vector")).orderBy("id").collect()
    assert [r.id for r in found] == [1, 1, 2, 9] and found[0].whitened == found[1].whitened
    assert np.isclose(sum(found[0].explained), 1)
    none = usable.where("false")
    assert whitening.whiten(none, whitening.moments_of(none, "vector")).count() == 0
