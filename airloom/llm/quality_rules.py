"""Repetition rules: how much of a text stands inside repeated word runs and lines.

Words are runs of characters other than ASCII white space. Every word becomes a
64-bit number, and the numbers of all runs of 2 to 10 words are rolled from those
of the runs one word shorter, so a run of any length costs one multiplication and
one addition per word in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.llm.frames import slices, with_struct

WINDOW = 5
LENGTHS = range(2, 11)
MEASURES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "dup_line_share": "double",
    "dup_line_char_share": "double",
    "top_run_char_shares": "array<double>",
    "repeat_run_char_shares": "array<double>",
}


@dataclass(frozen=True)
class RepetitionLimits:
    """Largest allowed shares. Runs: the most frequent run of 2-4 words, later copies of runs of 5-10 words."""

    min_words: int = 10
    repeat_word_percent: int = 20
    dup_lines: float = 0.30
    dup_line_chars: float = 0.20
    top_runs: dict[int, float] = field(default_factory=lambda: {2: 0.20, 3: 0.18, 4: 0.16})
    repeat_runs: dict[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )


_SPACE, _SYMBOL, _FIRST_BYTE = 1, 2, 4
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] |= _SPACE
_KIND[list(b"#*$%&|<>")] |= _SYMBOL
_KIND[[b for b in range(256) if b & 0xC0 != 0x80]] |= _FIRST_BYTE
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: A run of 2-4 words is no repetition before it was met this often: short clean texts repeat common pairs.
MIN_TOP_RUN = 4


def _covered(starts: np.ndarray, length: int, chars_before: np.ndarray) -> int:
    """Characters of the words that runs of ``length`` words at the sorted ``starts`` cover, each word once."""
    ends = np.minimum(starts + length, np.append(starts[1:], chars_before.size))
    return int((chars_before[ends] - chars_before[starts]).sum())


def measure(text: bytes) -> tuple:
    """The values of MEASURES for one UTF-8 text."""
    words = text.split()
    kinds = _KIND[np.frombuffer(text, np.uint8)]
    n_symbols = int(np.count_nonzero(kinds & _SYMBOL))
    first = kinds & (_FIRST_BYTE | _SPACE) == _FIRST_BYTE
    word_chars = int(np.count_nonzero(first))

    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    n_dup_lines = len(lines) - len(set(lines))
    dup_chars = 0
    if n_dup_lines:
        seen: set[bytes] = set()
        for line in lines:
            if line in seen:
                dup_chars += len(b"".join(line.split()).decode("utf-8", "replace"))
            seen.add(line)

    top, repeated, n_repeat_words = [0.0] * 3, [0.0] * 6, 0
    n = len(words)
    if n >= 2:
        one = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
        one = (one ^ (one >> np.uint64(29))) * _STEP
        breaks = np.flatnonzero(kinds & _SPACE == 0)
        word_of_char = np.cumsum(np.diff(breaks, prepend=breaks[0]) > 1)
        sizes = np.bincount(word_of_char[first[breaks]], minlength=n)
        chars_before = np.concatenate(([0], np.cumsum(sizes)))
        run = one
        for length in LENGTHS:
            if n < length:
                break
            run = run[:-1] * _STEP + one[length - 1 :]
            in_order = np.sort(run)
            same = in_order[1:] == in_order[:-1]
            if not same.any():
                if length >= WINDOW:
                    break
                continue
            if length < WINDOW:
                edges = np.flatnonzero(np.concatenate(([True], ~same, [True])))
                counts = np.diff(edges)
                if counts.max() >= MIN_TOP_RUN:
                    at = np.flatnonzero(run == in_order[edges[counts.argmax()]])
                    top[length - 2] = _covered(at, length, chars_before) / word_chars
                continue
            order = np.argsort(run, kind="stable")
            later = np.sort(order[1:][same])
            repeated[length - WINDOW] = _covered(later, length, chars_before) / word_chars
            if length == WINDOW:
                every = np.zeros(n + 1, np.int64)
                at = np.union1d(later, order[:-1][same])
                every[at] += 1
                np.subtract.at(every, at + length, 1)
                n_repeat_words = int(np.count_nonzero(np.cumsum(every)[:n]))
    line_share = n_dup_lines / len(lines) if lines else 0.0
    char_share = dup_chars / word_chars if word_chars else 0.0
    return n, word_chars, n_symbols, n_dup_lines, n_repeat_words, line_share, char_share, top, repeated


def _measures(texts: pa.Array) -> pa.Array:
    rows = [measure(text or b"") for some in slices(texts) for text in some]
    columns = zip(*rows, strict=True) if rows else [[] for _ in MEASURES]
    kinds = {"bigint": pa.int64(), "double": pa.float64(), "array<double>": pa.list_(pa.float64())}
    return pa.StructArray.from_arrays(
        [pa.array(c, kinds[k]) for c, k in zip(columns, MEASURES.values(), strict=True)], list(MEASURES)
    )


def repetition_quality(docs: DataFrame, text_col: str = "text", limits: RepetitionLimits | None = None) -> DataFrame:
    """``docs`` with the repetition measures of each whole text, ``base_failed`` and the verdict ``kept``.

    A text fails the base rule with fewer than ``min_words`` words or with too many
    words inside repeated five-word runs; it is kept when it passes that rule and
    every share stays within its limit. A null text counts as an empty one, which
    has no words and fails. Repeated rows get equal values. Columns of ``docs`` that
    bear a result's name are replaced.
    """
    limits = limits or RepetitionLimits()
    measures = F.arrow_udf(_measures, "struct<" + ",".join(f"{k}:{v}" for k, v in MEASURES.items()) + ">")
    measured = with_struct(docs, measures(F.col(f"`{text_col}`").cast("binary")), list(MEASURES))
    failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.repeat_word_percent * F.col("n_words")
    )
    fine = (F.col("dup_line_share") <= limits.dup_lines) & (F.col("dup_line_char_share") <= limits.dup_line_chars)
    for length, most in limits.top_runs.items():
        fine &= F.col("top_run_char_shares")[length - 2] <= most
    for length, most in limits.repeat_runs.items():
        fine &= F.col("repeat_run_char_shares")[length - WINDOW] <= most
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & fine)
