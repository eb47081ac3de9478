"""Exact BPE encoding with SentencePiece models by backtracking, and decoding.

Merge-type BPE joins neighbouring symbols in the order of their ranks. The same
tokens are found from left to right: take the longest piece that matches here (an
Aho-Corasick automaton lists all matches), accept it if merging its text together
with the previous token's text gives back these two tokens, else try the next
shorter piece. Where no piece fits, the position is marked as failed and the
previous token is shortened. Which neighbours are compatible is remembered, so
most steps are one lookup.

No piece of such models continues over a blank, so a text is cut into words, and
the ids of repeated words are remembered.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from airloom.llm.frames import slices, with_struct

BLANK = "▁"
NEVER = float("-inf")
#: Words remembered by one Python worker before it starts afresh; about 200 bytes each.
MAX_REMEMBERED = 600_000
MAX_WORD_CHARS = 64
_WORDS = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
_LETTER_END = re.compile(r"[^\W\d_][\W\d_]")
_LETTER_RUNS = re.compile(r"[\W\d_]*[^\W\d_]+|[\W\d_]+")


class BacktrackingEncoder:
    """Encodes with the pieces and scores of a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        model, size = self.model, self.model.get_piece_size()
        plain = [
            i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        self._id_bytes = {model.id_to_piece(i): i.to_bytes(4, "little") for i in plain}
        self._scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self._byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._longest = max(map(len, self._scores))
        self._matches = ahocorasick.Automaton()
        for piece in self._scores:
            self._matches.add_word(piece, len(piece))
        self._matches.make_automaton()
        self._next: defaultdict[str, dict[str, tuple[str, ...]]] = defaultdict(dict)
        self._compatible: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self._known: dict[str, bytes | None] = {"": None}
        self._runs: dict[str, bytes] = {}
        #: True if no piece continues from a letter to another character, so that words can be cut there.
        self._cut_at_letters = not any(_LETTER_END.search(piece) for piece in self._scores)

    def merge(self, text: str) -> list[str]:
        """Tokens by the merge rule itself: join the best-scored neighbours, the leftmost first among equals."""
        if len(text) > MAX_WORD_CHARS:
            return self._merge_long(text)
        parts, scores = list(text), self._scores
        pairs = [scores.get(a + b, NEVER) for a, b in pairwise(parts)]
        while pairs and (best := max(pairs)) > NEVER:
            at = pairs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = scores.get(parts[at - 1] + parts[at], NEVER)
            if at < len(pairs):
                pairs[at] = scores.get(parts[at] + parts[at + 1], NEVER)
        return parts

    def _merge_long(self, text: str) -> list[str]:
        """The same with a queue of neighbours, for texts where scanning them again and again would take long."""
        parts: list[str] = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(parts):
                joined = parts[left] + parts[after[left]]
                if joined in self._scores:
                    heapq.heappush(queue, (-self._scores[joined], left, joined))

        for at in range(len(parts) - 1):
            offer(at)
        while queue:
            _, left, joined = heapq.heappop(queue)
            right = after[left]
            if not parts[left] or right >= len(parts) or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right] = joined, ""
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            offer(before[left])
            offer(left)
        return [p for p in parts if p]

    def _fits(self, last: str, piece: str) -> bool:
        """Whether merging the text of two tokens gives back these two; for the first token, whether it gives itself."""
        fits = self._compatible[last][piece] = self.merge(last + piece) == ([last, piece] if last else [piece])
        return fits

    def _followers(self, last: str, path: str) -> tuple[str, ...]:
        """The pieces that start ``path`` and may follow ``last``, longest first."""
        compatible = self._compatible[last]
        found = []
        for size in range(len(path), 0, -1):
            piece = path[:size]
            if size == 1 or piece in self._scores:
                fits = compatible.get(piece)
                if fits or (fits is None and self._fits(last, piece)):
                    found.append(piece)
        self._next[last][path] = tuple(found)
        return self._next[last][path]

    def backtrack(self, word: str) -> list[str]:
        """The same tokens as ``merge``, from left to right with longest matches first."""
        longest_match, longest, following = self._matches.longest_prefix, self._longest, self._next
        tokens: list[str] = []
        last, pos, n, failed = "", 0, len(word), 0
        shorter_than = n + 1
        while pos < n:
            part = word[pos : pos + longest]
            path = part[: longest_match(part) or 1]
            pieces = following[last].get(path)
            for piece in self._followers(last, path) if pieces is None else pieces:
                size = len(piece)
                if size < shorter_than and not failed >> (pos + size) & 1:
                    tokens.append(piece)
                    last, pos, shorter_than = piece, pos + size, n + 1
                    break
            else:
                failed |= 1 << pos
                shorter_than = len(tokens.pop())
                pos -= shorter_than
                last = tokens[-1] if tokens else ""
        return tokens

    def _word_ids(self, word: str) -> bytes:
        # A run of blanks holds pieces of equal score, which only the merge rule itself puts in order.
        tokens = self.merge(word) if word.startswith(BLANK * 2) else self.backtrack(word)
        return b"".join([self._id_bytes.get(t) or self._spelled(t) for t in tokens])

    def _spelled(self, char: str) -> bytes:
        """A character that no piece has, as the ids of its UTF-8 bytes."""
        return np.array([self._byte_ids[b] for b in char.encode("utf-8", "replace")], "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers, without begin and end ids; no ids for an empty text."""
        if not text:
            return b""
        if len(self._known) > MAX_REMEMBERED:
            self._known = {"": None}
            self._runs.clear()
            self._compatible.clear()
            self._next.clear()
        known = self._known
        words = text.split(" ")
        if BLANK not in text:
            try:
                return b"".join([known[w] for w in words])
            except (KeyError, TypeError):
                pass
            if "" not in words:
                return b"".join([known.get(w) or self._remember(w) for w in words])
        return b"".join([self._word_ids(w) for w in _WORDS.findall(BLANK + text.replace(" ", BLANK))])

    def _remember(self, word: str) -> bytes:
        """Ids of a word after a blank, from those of its runs of letters and of other characters."""
        if not self._cut_at_letters:
            ids = self._word_ids(BLANK + word)
        else:
            runs = self._runs
            ids = b"".join([runs.get(r) or self._remember_run(r) for r in _LETTER_RUNS.findall(BLANK + word)])
        if len(word) <= MAX_WORD_CHARS:
            self._known[word] = ids
        return ids

    def _remember_run(self, run: str) -> bytes:
        ids = self._word_ids(run)
        if len(run) <= MAX_WORD_CHARS:
            self._runs[run] = ids
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


@lru_cache(maxsize=2)
def encoder(path: str) -> BacktrackingEncoder:
    """The worker's encoder of a model file, loaded once."""
    return BacktrackingEncoder(path)


def encode_texts(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids``, the ids of each whole text; a null or empty text has none.

    ``model_path`` must be readable on every executor. A column ``piece_ids`` of ``docs`` is replaced.
    """

    @F.arrow_udf("struct<piece_ids:array<int>>")
    def encoded(texts: pa.Array) -> pa.Array:
        found = [encoder(model_path).encode(text or "") for some in slices(texts) for text in some]
        ends = np.cumsum([0] + [len(f) // 4 for f in found], dtype=np.int64).astype(np.int32)
        values = pa.array(np.frombuffer(b"".join(found), "<i4"))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), values)], ["piece_ids"])

    return with_struct(docs, encoded(F.col(f"`{text_col}`")), ["piece_ids"])


def decode_ids(docs: DataFrame, model_path: str, ids_col: str = "piece_ids") -> DataFrame:
    """``docs`` with ``decoded``, the text that the ids stand for; null or no ids give an empty text."""

    @F.arrow_udf("struct<decoded:string>")
    def decoded(ids: pa.Array) -> pa.Array:
        model = encoder(model_path)
        texts = [model.decode(ids[i].as_py() or []) for i in range(len(ids))]
        return pa.StructArray.from_arrays([pa.array(texts, pa.string())], ["decoded"])

    return with_struct(docs, decoded(F.col(f"`{ids_col}`")), ["decoded"])
