import re

import pytest

from airloom.llm import queries
from airloom.llm.license_scan import TemplateAutomaton, scan_licenses, words_of
from airloom.llm.license_templates import PHRASES, TEXTS

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def as_pattern(template: str) -> re.Pattern:
    """The template as a regular expression over words, each with a blank after it."""
    parts = re.split(r"(<<.*?>>)", template)
    out = ""
    for part in parts:
        if part.startswith("<<begin"):
            out += "(?:"
        elif part.startswith("<<end"):
            out += ")?"
        elif part.startswith("<<var"):
            least, most = re.search(r'words="(\d+)-(\d+)"', part).groups()
            out += rf"(?:\S+ ){{{least},{most}}}"
        else:
            out += "".join(re.escape(w.decode()) + " " for w in words_of(part.encode()))
    return re.compile(out)


def filled(template: str, optional: bool, replacement: str) -> str:
    text = re.sub(r"<<var.*?>>", replacement, template)
    if optional:
        return re.sub(r"<<.*?>>", " ", text)
    while "<<begin" in text:
        text = re.sub(r"<<beginOptional>>(?:(?!<<beginOptional>>).)*?<<endOptional>>", " ", text, flags=re.S)
    return text


@pytest.mark.parametrize("name", TEXTS)
def test_every_template_accepts_its_wording_and_no_other(name):
    automaton = TemplateAutomaton({name: TEXTS[name]})
    for optional in (True, False):
        words = words_of(("Some words. " + filled(TEXTS[name], optional, "Ada Example") + " The end.").encode())
        joined = " ".join(w.decode() for w in words) + " "
        expected = as_pattern(TEXTS[name]).search(joined)
        (match,) = automaton.find(words)
        assert match[1] == joined[: expected.start()].count(" ") and match[2] >= expected[0].count(" ")
        changed = [w for i, w in enumerate(words) if i != match[1] + match[2] // 2]
        within = [m for m in automaton.find(changed) if m[2] >= match[2]]
        assert not within


def test_regions_may_be_nested_missing_and_replaced():
    automaton = TemplateAutomaton({"x": 'a <<beginOptional>>b <<beginOptional>>c<<endOptional>> d<<endOptional>> <<var;name="n";words="1-2">> e'})
    for text, length in {"a z e": 3, "a b d z e": 5, "a b c d y z e": 7, "a b z e": 4, "a e": None, "a b c z z e": None, "a e e": 3}.items():
        found = automaton.find(text.encode().split())
        assert found == ([("x", 0, length)] if length else []), text
    for bad in ('<<var;words="1-2">> a', "<<beginOptional>>a<<endOptional>>", "a <<beginOptional>> b"):
        with pytest.raises(ValueError):
            TemplateAutomaton({"x": bad})


def test_scan_bears_odd_documents(odd_docs, no_docs):
    rows = scan_licenses(odd_docs, PHRASES).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert row.n_words == len(_WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), row.text or "")))
        assert row.license_matches == [] and row.license_words == 0
    assert scan_licenses(no_docs, PHRASES).count() == 0


def test_findings_equal_a_plain_search(spark, tmp_path):
    # Made-up documents.
    texts = [
        "Released under the MIT License. See the mit-license, the Apache  License and the MIT\nLICENSE",
        filled(TEXTS["mit"], True, "Ada Example"),
        "GNU General Public License licensed under CC BY-NC 4.0", "permit license", "", None, "mit licenses É mit",
        "word " * 30_000 + "general public license",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.license_findings(spark, str(tmp_path)).collect()}
    for doc_id, text in enumerate(texts):
        words = _WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = sorted(
            (i, label) for label, phrase in PHRASES.items() for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.lower().split()
        )
        row = found[doc_id]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert found[1].score == 1.0 and found[2].labels == "cc-by-nc-4.0,gpl"
