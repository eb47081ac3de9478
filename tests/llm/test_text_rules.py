import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from airloom.llm import language_mixture, quality_classifier, quality_rules
from airloom.llm.frames import smallest_by_hash
from airloom.llm.url_filter import UrlRule, filter_urls, train_url_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text: str) -> tuple:
    """Words, their characters, symbols, repeated lines and words in repeated five-word windows, one by one."""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_repetition_measures_equal_a_plain_count(odd_docs):
    found = quality_rules.repetition_quality(odd_docs).collect()
    assert len(found) == odd_docs.count()
    for row in found:
        expected = plain_measures(row.text or "")
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        failed = expected[0] < 10 or 100 * expected[4] > 20 * expected[0]
        assert row.base_failed == failed and not (failed and row.kept)
    assert {r.text: r.kept for r in found}["one two\n" * 40] is False


def test_repeated_run_share_counts_later_copies_once():
    text = " ".join(f"w{i}" for i in range(10)) + " " + " ".join(f"w{i}" for i in range(10))
    shares = quality_rules.measure(text.encode())[-1]
    assert np.allclose(shares, 0.5)


def test_language_mixture_finds_both_languages(spark, no_docs):
    # Made-up sentences.
    english = "the weather is fine today and we will walk through the old town with friends "
    german = "das wetter ist heute schön und wir gehen mit freunden durch die alte stadt "
    rows = [(i, (english if i % 2 else german) * 5, "en" if i % 2 else "de") for i in range(20)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    profiles = language_mixture.learn_profiles(labelled)
    asked = [(1, english * 2), (2, german), (3, english * 4 + german * 2), (4, None), (5, "12 34 !"), (6, "")]
    found = language_mixture.identify_languages(spark.createDataFrame(asked, "doc_id bigint, text string"), profiles)
    by_id = {r.doc_id: r for r in found.collect()}
    assert [by_id[i].lang_pred for i in range(1, 7)] == ["en", "de", "en", "und", "und", "und"]
    assert set(by_id[3].lang_mixture) == {"en", "de"} and 0.55 < by_id[3].score < 0.8
    nothing = language_mixture.learn_profiles(labelled.where("false"))
    assert language_mixture.identify_languages(labelled, nothing).select("lang_pred").distinct().collect() == [("und",)]
    assert language_mixture.identify_languages(no_docs, profiles).count() == 0


def test_smallest_by_hash_equals_ranking_whole_groups(spark):
    rows = spark.range(3000).selectExpr("id", "if(id % 100 = 0, 'rare', 'common') label", "id % 7 other")
    hashes = rows.selectExpr("label", "id", "xxhash64(id) h").collect()
    for most in (1, 200):
        expected = {label: sorted((r.h, r.id) for r in hashes if r.label == label)[:most] for label in ("rare", "common")}
        found = smallest_by_hash(rows, "label", most)
        assert found.columns == rows.columns
        assert sorted((r.label, r.id) for r in found.collect()) == sorted((k, i) for k, v in expected.items() for _, i in v)


def test_classifier_counts_an_id_once(spark):
    # Made-up texts; one document is repeated many times under its id.
    docs = [(1, "fine plain words"), (2, "junk %%% marks")]
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, quality int")
    once, often = (spark.createDataFrame(rows, "doc_id bigint, text string") for rows in (docs, docs + docs[:1] * 50))
    one, other = (quality_classifier.learn_quality(d, labels) for d in (once, often))
    assert np.array_equal(one.bucket_logits, other.bucket_logits) and np.array_equal(one.bias, other.bias)


def test_classifier_separates_held_out_texts(spark, odd_docs):
    # Made-up texts: plain words are good, words with junk marks are bad.
    words = ["tree", "river", "stone", "cloud", "garden", "window", "letter", "summer"]
    texts = [" ".join(words[(i * 7 + k * k) % 8] + ("%%%" if i % 3 == 0 else "") for k in range(30)) for i in range(120)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(90)] + [(None, 1), (4, None)], "doc_id bigint, quality int")
    model = quality_classifier.learn_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality_classifier.score_quality(docs.where("doc_id >= 90"), model).collect()}
    assert all((score > 0.5) == (i % 3 > 0) for i, score in scores.items())
    odd = quality_classifier.score_quality(odd_docs, model)
    assert odd.columns.count("score") == 1 and odd.where("score between 0 and 1").count() == odd_docs.count()
    untaught = quality_classifier.learn_quality(docs, labels.where("false"))
    assert quality_classifier.score_quality(docs, untaught).select("score").distinct().collect() == [(0.5,)]


def test_pipeline_keeps_only_documents_that_are_predicted_good(spark, data_root, monkeypatch):
    monkeypatch.setattr(quality_classifier, "learn_quality", lambda docs, labels: None)
    monkeypatch.setattr(quality_classifier, "score_quality", lambda docs, model: docs.withColumn("score", F.col("doc_id") / 10))
    docs = spark.range(11).selectExpr("id doc_id", "'' text", "'en' lang", "'' source", "0L n_chars")
    kept = corpus_pipeline.drop_low_quality(spark, docs, f"{data_root}/sf0.001")
    assert sorted(r.doc_id for r in kept.collect()) == [7, 8, 9, 10]


def test_url_rules_then_model(spark):
    rules = [UrlRule("allow", "com", "/"), UrlRule("block", "example.com", "/en/")]
    urls = [
        ("HTTP://Sub.EXAMPLE.com/en/1?x=/", "sub.example.com", "/en/1", "example.com/en/", "block"),
        ("https://example.com/de", "example.com", "/de", "com/", "allow"),
        ("https://notexample.com?/en/", "notexample.com", "", None, "allow"),
        ("https://casino-bets.net/win#x", "casino-bets.net", "/win", None, "block"),
        ("no scheme", "", "", None, None),
        (None, "", "", None, None),
    ]
    taught = [(f"https://casino{i}-bets.org/win", "block") for i in range(20)]
    taught += [(f"https://notes{i}.example.org/read", "allow") for i in range(20)]
    model = train_url_model(spark.createDataFrame(taught, "url string, verdict string"))
    pages = spark.createDataFrame([(i, u[0], "old") for i, u in enumerate(urls)], "page_id int, url string, host string")
    found = filter_urls(pages, rules, model).orderBy("page_id").collect()
    for row, (_, host, path, rule, verdict) in zip(found, urls, strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    assert filter_urls(pages, [], train_url_model(pages.selectExpr("url", "'block' verdict"))).where("verdict = 'block'").count() == 6
