import itertools
import random

import numpy as np
import xxhash

from airloom.llm import line_dedup
from airloom.llm.components import connected_components
from airloom.llm.line_dedup import MIN_WORDS_NEAR, drop_repeated_lines, within_edits, within_one_word
from airloom.llm.simhash_dedup import keep_one_of_each_group, near_links, simhash, simhash_groups


def plain_groups(nodes, linked) -> dict:
    """Smallest reachable node of every node, by comparing all pairs."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(nodes, 2):
            if linked(a, b) and least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return least


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_fingerprint_bits_equal_a_plain_vote():
    text = "The quick brown fox Jumps over\tthe lazy dog"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash(text.encode()) % (1 << 64) == expected
    assert simhash(None) == simhash(b" \n") == 0


def test_near_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(5)
    prints = set()
    for _ in range(25):
        base = rng.getrandbits(64)
        for _ in range(12):
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
            prints.add(int(np.uint64(base).astype(np.int64)))
    distinct = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    links = near_links(distinct, 3)
    found = dict(connected_components(links).collect())
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3
    assert {p: found.get(p, p) for p in prints} == plain_groups(sorted(prints), near)


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    groups = simhash_groups(odd_docs).collect()
    assert len(groups) == odd_docs.count()
    component = {(r.doc_id, r.text_key): r.component_id for r in groups}
    assert {c for (i, _), c in component.items() if i in (30, 0)} == {0}
    assert {c for (i, _), c in component.items() if i in (32, 33, 34)} == {32}
    kept = keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({r.component for r in groups})
    assert keep_one_of_each_group(no_docs).count() == 0


def plain_line_dedup(docs: list[tuple]) -> dict:
    """Every line against all earlier ones."""
    earlier, out = [], {}
    for doc_id, text in docs:
        left = []
        for line in text.split("\n"):
            words = line.split()
            close = len(words) >= MIN_WORDS_NEAR
            again = any(
                e.split() == words or (close and len(e.split()) >= MIN_WORDS_NEAR and within_one_word(e, line)) for e in earlier
            )
            earlier.append(line)
            if not again:
                left.append(line)
        out[doc_id] = "\n".join(left)
    return out


def test_line_dedup_equals_comparing_every_pair_of_lines(spark, odd_docs, no_docs):
    rng = random.Random(9)
    lines = [[f"w{rng.randint(0, 500)}" for _ in range(rng.randint(1, 16))] for _ in range(40)]

    def changed(words):
        words, at = list(words), rng.randrange(len(words))
        kind = rng.randint(0, 4)
        if kind == 1:
            words[at] = "new"
        elif kind == 2 and len(words) > 1:
            del words[at]
        elif kind == 3:
            words.insert(at, "more")
        return " ".join(words)

    docs = [(i, "\n".join(changed(rng.choice(lines)) for _ in range(6))) for i in range(60)]
    found = drop_repeated_lines(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5))
    assert {r.doc_id: r.text for r in found.collect()} == plain_line_dedup(docs)
    odd = drop_repeated_lines(odd_docs)
    assert odd.count() == odd_docs.count() and odd.where("text is null").count() == 1
    assert drop_repeated_lines(no_docs).count() == 0


def test_space_around_lines_and_a_common_passage_do_not_matter(spark):
    # Made-up lines: equal but for white space, then thousands that share a long passage and are else different.
    texts = ["one two\n}\n\nlast words here", "\tone two\r\n}\r\n\r\nlast words here \t", "one  two\x0c"]
    passage = " ".join(f"p{i}" for i in range(30))
    texts += [f"{passage} " + " ".join(f"w{i}x{k}" for k in range(15)) for i in range(3000)] + [passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert [found[i] for i in range(3)] == [texts[0], "\r", ""] and [found[i] for i in range(3, len(texts))] == texts[3:]
    kept = {r.doc_id: r.text for r in drop_repeated_lines(docs.where("doc_id < 3"), min_words=3).collect()}
    assert kept == {0: texts[0], 1: "\tone two\r\n}\r\n\r", 2: texts[2]}


def word_distance(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_long_lines_may_differ_in_one_word_of_twenty(spark):
    # Made-up lines; all share a passage, and most are edited copies of a few.
    rng = random.Random(4)
    passage = [f"p{i}" for i in range(14)]
    bases = [passage + [f"w{rng.randint(0, 900)}" for _ in range(n)] for n in (20, 24, 25, 26, 27, 45, 46, 66, 90, 140)]
    lines = []
    for _ in range(150):
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, 9)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = [f"n{rng.randint(0, 900)}"] * rng.randint(0, 1)
        lines.append(words)
    expected = []
    for at, words in enumerate(lines):
        near = [word_distance(words, e) <= max(1, max(len(words), len(e)) // 20) for e in lines[:at]]
        assert near == [within_edits(" ".join(words), " ".join(e)) for e in lines[:at]]
        expected.append("" if any(near) else " ".join(words))
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(lines)], "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs.repartition(5)).collect()}
    assert [found[i] for i in range(len(lines))] == expected
    assert 20 < expected.count("") < 130


def test_lines_that_end_alike_are_not_all_compared(spark, monkeypatch):
    # Made-up lines: each has 40 words of its own and then the same long, repetitive end; the last is a near copy.
    texts = [" ".join([f"w{i}x{k}" for k in range(40)] + ["and so on"] * 100) for i in range(300)]
    texts.append(texts[70].replace("w70x5 ", "new ").replace("w70x20 ", ""))
    compared, near = [], line_dedup._near

    def counted(pairs, *rest):
        compared.append(pairs.distinct().count())
        return near(pairs, *rest)

    monkeypatch.setattr(line_dedup, "_near", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert [found[i] for i in range(len(texts))] == [*texts[:-1], ""]
    assert 0 < sum(compared) < len(texts)
