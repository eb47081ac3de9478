"""Licence texts and notices in documents, found by templates with optional and replaceable wording.

A template is a licence's wording with two kinds of marks::

    <<beginOptional>>The<<endOptional>> MIT License Copyright <<var;name="holders";words="1-40">>

Words between ``beginOptional`` and ``endOptional`` may be missing, and these regions may be
nested. A ``var`` stands for any words, as many as its range says. All other words are
mandatory: they must stand in the text in this order with nothing between them. Case,
punctuation and line breaks don't matter, as texts and templates are compared word by word.

All templates form one token automaton. From every word that can begin a template, the
set of template places reached is followed word by word until none is left. Sets and
the moves between them are remembered, so most words cost one dictionary lookup.
"""

from __future__ import annotations

import re
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.llm.frames import slices, with_struct

#: ASCII letters and digits and everything beyond ASCII, in lower-cased UTF-8.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_MARK = re.compile(r"<<(beginOptional|endOptional|var)(?:;[^>]*?words=\"(\d+)-(\d+)\")?[^>]*>>")

MATCH_TYPE = "struct<template:string,first_word:bigint,n_words:bigint>"
FIELDS = {"n_words": "bigint", "license_words": "bigint", "license_matches": f"array<{MATCH_TYPE}>"}


def words_of(text: bytes) -> list[bytes]:
    return _WORD.findall(text.lower())


class TemplateAutomaton:
    """One automaton for many templates; :meth:`find` returns where a text meets them."""

    def __init__(self, templates: dict[str, str]):
        self._steps: list[list[tuple[bytes | None, int]]] = []  # (word, or None for any, next place)
        self._skips: list[list[int]] = []  # places reached without a word
        self._accepts: dict[int, str] = {}
        starts = [self._compile(name, text) for name, text in templates.items()]
        self._known = {word for steps in self._steps for word, _ in steps if word is not None}
        self._sets: dict[frozenset[int], int] = {}
        self._places: list[frozenset[int]] = []
        self._names: list[tuple[str, ...]] = []
        self._moves: list[dict[bytes | None, int]] = []
        self._nowhere = self._number(frozenset())
        self._start = self._number(self._closure(starts))
        begins = [step for place in self._places[self._start] for step in self._steps[place]]
        if self._names[self._start] or any(word is None for word, _ in begins):
            raise ValueError("a template must begin with a word of its own")
        self._first = {word for word, _ in begins}

    def _place(self) -> int:
        self._steps.append([])
        self._skips.append([])
        return len(self._steps) - 1

    def _add_words(self, at: int, text: str) -> int:
        for word in words_of(text.encode()):
            new = self._place()
            self._steps[at].append((word, new))
            at = new
        return at

    def _compile(self, name: str, template: str) -> int:
        start = at = self._place()
        opened, read = [], 0
        for mark in _MARK.finditer(template):
            at, read = self._add_words(at, template[read : mark.start()]), mark.end()
            if mark[1] == "beginOptional":
                opened.append(at)
            elif mark[1] == "endOptional":
                end = self._place()
                self._skips[at].append(end)
                self._skips[opened.pop()].append(end)
                at = end
            else:
                least, most = int(mark[2]), int(mark[3])
                end = self._place()
                for used in range(most):
                    if used >= least:
                        self._skips[at].append(end)
                    new = self._place()
                    self._steps[at].append((None, new))
                    at = new
                self._skips[at].append(end)
                at = end
        if opened:
            raise ValueError(f"an optional region of template {name} has no end")
        self._accepts[self._add_words(at, template[read:])] = name
        return start

    def _closure(self, places: list[int]) -> frozenset[int]:
        found, left = set(places), list(places)
        while left:
            for place in self._skips[left.pop()]:
                if place not in found:
                    found.add(place)
                    left.append(place)
        return frozenset(found)

    def _number(self, places: frozenset[int]) -> int:
        if places not in self._sets:
            self._sets[places] = len(self._places)
            self._places.append(places)
            self._names.append(tuple(self._accepts[p] for p in places if p in self._accepts))
            self._moves.append({})
        return self._sets[places]

    def _next(self, state: int, word: bytes | None) -> int:
        """The set after ``word``, which is None for every word that no template has."""
        after = self._moves[state].get(word)
        if after is None:
            reached = [to for place in self._places[state] for w, to in self._steps[place] if w is None or w == word]
            after = self._moves[state][word] = self._number(self._closure(reached))
        return after

    def find(self, words: list[bytes]) -> list[tuple[str, int, int]]:
        """(template, first word, number of words) of every match, by first word.

        A match is as long as the template allows. Of overlapping matches of one
        template the first counts.
        """
        found, used = [], {}
        for first in [at for at, word in enumerate(words) if word in self._first]:
            state, at, ends = self._start, first, {}
            while at < len(words):
                word = words[at]
                state, at = self._next(state, word if word in self._known else None), at + 1
                if state == self._nowhere:
                    break
                for name in self._names[state]:
                    ends[name] = at
            for name in sorted(ends):
                if first >= used.get(name, 0):
                    used[name] = ends[name]
                    found.append((name, first, ends[name] - first))
        return found


@cache
def _automaton(templates: tuple[tuple[str, str], ...]) -> TemplateAutomaton:
    return TemplateAutomaton(dict(templates))


def scan_text(text: bytes, automaton: TemplateAutomaton) -> tuple[int, int, list[dict]]:
    """The values of FIELDS for one UTF-8 text."""
    words = words_of(text)
    matches, covered, end = automaton.find(words), 0, 0
    for _, first, length in matches:
        covered += max(0, first + length - max(first, end))
        end = max(end, first + length)
    return len(words), covered, [{"template": n, "first_word": f, "n_words": k} for n, f, k in matches]


def scan_licenses(docs: DataFrame, templates: dict[str, str], text_col: str = "text") -> DataFrame:
    """``docs`` with every place where a template's wording stands in the whole text.

    ``license_matches`` lists template, first word (from 0) and number of words,
    ``n_words`` counts the text's words and ``license_words`` those inside matches, once
    each. A null text counts as an empty one, which has no words and no matches. Repeated
    rows get equal values. Columns of ``docs`` that bear a result's name are replaced.
    """
    compiled = tuple(templates.items())
    match = pa.struct([("template", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])

    def scan(texts: pa.Array) -> pa.Array:
        automaton = _automaton(compiled)
        rows = [scan_text(text or b"", automaton) for some in slices(texts) for text in some]
        columns = zip(*rows, strict=True) if rows else [[] for _ in FIELDS]
        kinds = (pa.int64(), pa.int64(), pa.list_(match))
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], list(FIELDS))

    found = F.arrow_udf(scan, "struct<" + ",".join(f"{k}:{v}" for k, v in FIELDS.items()) + ">")
    return with_struct(docs, found(F.col(f"`{text_col}`").cast("binary")), list(FIELDS))
