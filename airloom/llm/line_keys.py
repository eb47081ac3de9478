"""Keys of lines and of parts of them, computed for many texts at a time.

A line is what stands between two newlines. Its words are separated by the other ASCII
white space, so space around a line, such as the carriage return of some line ends, is
no part of it. All keys are 64-bit sums of word hashes weighted by powers of a factor:
the key of any run of words is the difference of two prefix sums.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bytes hashed at a time; a block ends at white space.
BLOCK_BYTES = 1 << 20

_SPACE = np.isin(np.arange(256), list(b" \t\n\r\f\v"))
_BYTES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
_FACTOR = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def _powers_of(factor: int, n: int) -> np.ndarray:
    """At least the first ``n`` powers of ``factor``, modulo 2**64."""
    if len(_powers.get(factor, ())) < n:
        rest = np.full(max(n, BLOCK_BYTES), factor, np.uint64)
        rest[0] = 1
        _powers[factor] = np.multiply.accumulate(rest)
    return _powers[factor]


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes of 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(32))


class RunHashes:
    """Hashes of any runs of ``values``."""

    def __init__(self, values: np.ndarray, factor: int = _FACTOR):
        n = len(values)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * _powers_of(factor, n)[:n], out=self.sums[1:])
        self.inverse = _powers_of(pow(factor, -1, 1 << 64), n + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverse[starts]


@dataclass
class Lines:
    """The lines of a text: hashes of all words, and for each line its first word and number of words."""

    words: np.ndarray
    first: np.ndarray
    n_words: np.ndarray


def read_lines(text: bytes) -> Lines:
    data = np.frombuffer(text + b"\n", np.uint8)
    spaces = _SPACE[data]
    edges = np.flatnonzero(np.diff(spaces, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    hashes = []
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, "right")))
        base = starts[at]
        block = RunHashes(_BYTES[data[base : ends[to - 1]]])
        hashes.append(mixed(block.of(starts[at:to] - base, ends[at:to] - base)))
        at = to
    bounds = np.searchsorted(starts, np.flatnonzero(data == 10))
    first = np.concatenate(([0], bounds[:-1]))
    return Lines(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), first, bounds - first)


def line_keys(lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of the words of every line."""
    ends = lines.first + lines.n_words
    one = RunHashes(lines.words).of(lines.first, ends)
    other = RunHashes(mixed(lines.words + np.uint64(1)), 0xD6E8FEB86659FD93).of(lines.first, ends)
    return mixed(one).view(np.int64), mixed(other).view(np.int64)


def half_keys(lines: Lines, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of both halves of the ``chosen`` lines, and the line of each.

    One edited word leaves the first or the last half of the shorter line's words as
    it was. As a line may be the longer one, its halves are also taken as if it had a word less.
    """
    runs, keys = RunHashes(lines.words), []
    first, n = lines.first[chosen], lines.n_words[chosen]
    for shorter in (n, n - 1):
        half = shorter // 2
        for side, start, end in ((0, first, first + half), (1, first + n - shorter + half, first + n)):
            keys.append(mixed(runs.of(start, end) + (2 * shorter + side).astype(np.uint64)))
    return np.concatenate(keys).view(np.int64), np.tile(chosen, 4)


def _least_pieces(lines: Lines, run_words: int, piece_words: int) -> np.ndarray:
    """The smallest hash of the pieces in each run of ``run_words`` words, by the run's first word."""
    at = np.arange(max(0, len(lines.words) - piece_words + 1))
    least = mixed(RunHashes(lines.words).of(at, at + piece_words))
    reach, wanted = 1, run_words - piece_words + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def _runs_within(lines: Lines, chosen: np.ndarray, run_words: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """The first words of every ``step``-th run of the ``chosen`` lines, and the line of each."""
    n = np.maximum(lines.n_words[chosen] - run_words + step, 0) // step
    line = np.repeat(chosen, n)
    return (np.arange(len(line)) - np.repeat(np.cumsum(n) - n, n)) * step + np.repeat(lines.first[chosen], n), line


def run_keys(lines: Lines, chosen: np.ndarray, run_words: int, piece_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of ``run_words`` words in the ``chosen`` lines, and the line of each.

    A run's key is the smallest hash of the pieces in it, so neighbouring runs mostly share
    theirs; it is given once for them.
    """
    run, line = _runs_within(lines, chosen, run_words, 1)
    keys = _least_pieces(lines, run_words, piece_words)[run]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (line[1:] != line[:-1])
    return keys[new].view(np.int64), line[new]


def block_keys(lines: Lines, run_words: int, piece_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the runs that lie end to end from each line's start, and the line of each."""
    run, line = _runs_within(lines, np.arange(len(lines.first)), run_words, run_words)
    return _least_pieces(lines, run_words, piece_words)[run].view(np.int64), line


def word_keys(lines: Lines, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of ``size`` words, and the line of each, ascending.

    A run that comes again in its line gets another key each time, the same in all lines.
    """
    at, line = _runs_within(lines, np.arange(len(lines.first)), size, 1)
    keys = mixed(RunHashes(lines.words).of(at, at + size) + np.uint64(size))
    in_line = keys ^ mixed(line.astype(np.uint64) + np.uint64(1))
    order = np.argsort(in_line)
    new = np.diff(in_line[order], prepend=~in_line[order[:1]]) != 0
    rank = np.arange(len(order))
    again = np.zeros(len(order), np.uint64)
    again[order] = rank - np.maximum.accumulate(np.where(new, rank, 0))
    return np.where(again > 0, mixed(keys + again), keys), line
