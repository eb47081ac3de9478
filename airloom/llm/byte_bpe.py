"""Byte-level BPE token ids of whole texts, with the ids of repeated words remembered.

The tokenizer's own split rule never lets a token reach over a blank that is
followed by a visible character. A text is therefore cut at its blanks, each
distinct piece is encoded once by the ``tokenizers`` library, and the ids of the
pieces are joined. Most pieces are a word with a few marks behind it; the word goes
straight to the library's BPE model, as the split rule keeps it whole, and the ids of
the marks are remembered too. Results equal encoding the text in one call.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airloom.llm.frames import slices

#: Pieces remembered by one Python worker before it starts afresh; about 200 bytes each.
MAX_REMEMBERED = 500_000
MAX_PIECE_CHARS = 64
PIECES_PER_CALL = 2_000

_CUT = re.compile(r" (?=\S)")
_MARK = "\x00"
_LATIN = "A-Za-zÀ-ÖØ-öø-ƿ"
#: A word and then nothing or an ASCII character that is no letter, where the split rule ends the word.
_WORD_AND_REST = re.compile(f"([{_LATIN}]+)((?:[\x01-@\\[-`{{-\x7f].*)?)", re.DOTALL)
#: Between a single line break and a word, which the split rule parts.
_LINE_START = re.compile(f"(?<=\\S\n)(?=[{_LATIN}])")
#: Byte-level models spell these bytes with the characters from 256 on, and others with the character of their number.
_RESPELLED = [*range(33), *range(127, 161), 173]
_SPELLED = "".join(chr(256 + _RESPELLED.index(b) if b in _RESPELLED else b) for b in range(256))


class ByteBpeEncoder:
    """Token ids as little-endian unsigned 32-bit integers, one ``bytes`` value per text."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        (self._mark_id,) = self._tokenizer.encode(_MARK, add_special_tokens=False).ids
        self._known: dict[str, bytes | None] = {"": None}
        self._rests: dict[str, bytes] = {"": b""}
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._raw = [i.to_bytes(4, "little") for i in range(self.vocabulary_size)]

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _word_ids(self, word: str, blank: str = _SPELLED[32]) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_SPELLED)
        raw = self._raw
        return b"".join([raw[t.id] for t in self._model.tokenize(blank + word)])

    def _by_words(self, piece: str) -> bytes | None:
        """Ids of a piece after a blank if it consists of words with marks behind them, else None."""
        if piece.isascii() and piece.isalpha():
            return self._word_ids(piece)
        if "\n" in piece:
            first, *others = _LINE_START.split(piece)
            if others:
                parts = [self._by_part(first), *[self._by_part(part, "") for part in others]]
                return None if None in parts else b"".join(parts)
        return self._by_part(piece)

    def _by_part(self, part: str, blank: str = _SPELLED[32]) -> bytes | None:
        match = _WORD_AND_REST.fullmatch(part)
        if not match:
            return None
        word, rest = match.groups()
        if rest not in self._rests:
            if len(rest) > MAX_PIECE_CHARS:
                return None
            (self._rests[rest],) = self._encode_each([rest])
        return self._word_ids(word, blank) + self._rests[rest]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces. Of those that are not plain words, many share one call, parted by a mark that no token reaches over.

        A piece that starts with white space belongs to the piece before it and gets no ids of its own.
        """
        known = self._known
        plain, single = [], []
        for piece in pieces:
            if piece[0].isspace():
                known[piece] = None
            elif piece[-1].isspace() or _MARK in piece:
                single.append(piece)
            elif ids := self._by_words(piece):
                known[piece] = ids
            else:
                plain.append(piece)
        known.update(zip(single, self._encode_each([" " + p for p in single]), strict=True))
        for at in range(0, len(plain), PIECES_PER_CALL):
            some = plain[at : at + PIECES_PER_CALL]
            joined = " " + f"{_MARK} ".join(some) + _MARK
            ids = np.array(self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = np.flatnonzero(ids == self._mark_id).tolist()
            raw, start = ids.tobytes(), 0
            for piece, end in zip(some, ends, strict=True):
                known[piece] = raw[4 * start : 4 * end]
                start = end + 1

    def encode(self, texts: list[str]) -> list[bytes]:
        whole = {i for i, text in enumerate(texts) if any(t in text for t in self._special)}
        if whole:
            rest = iter(self.encode([text for i, text in enumerate(texts) if i not in whole]))
            return [self._encode_each([text])[0] if i in whole else next(rest) for i, text in enumerate(texts)]
        split = [text.split(" ") for text in texts]
        heads = self._encode_each([pieces[0] for pieces in split])
        if len(self._known) > MAX_REMEMBERED:
            self._known = {"": None}
            self._rests = {"": b""}
        known = self._known
        new = {p for pieces in split for p in pieces[1:] if p not in known}
        long = {p for p in new if len(p) > MAX_PIECE_CHARS}
        self._learn(list(new))
        out = []
        for text, head, pieces in zip(texts, heads, split, strict=True):
            try:
                out.append(head + b"".join(map(known.__getitem__, pieces[1:])))
            except TypeError:
                out.append(self._encode_spaced(text))
        for piece in long:
            del known[piece]
        return out

    def _encode_spaced(self, text: str) -> bytes:
        """A text with white space after a blank: cut only where a visible character follows."""
        head, *rest = _CUT.split(text)
        new = [p for p in dict.fromkeys(rest) if p not in self._known]
        self._learn(new)
        return self._encode_each([head])[0] + b"".join([self._known[p] for p in rest])


@lru_cache(maxsize=2)
def encoder(path: str) -> ByteBpeEncoder:
    """The worker's encoder of a tokenizer file, loaded once."""
    return ByteBpeEncoder(path)


def token_ids(text: Column, path: str, end_id: int) -> Column:
    """Ids of each whole text and then ``end_id``, as little-endian unsigned 32-bit integers in one binary value.

    A null text counts as an empty one. ``path`` must be readable on every executor.
    """

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        end = int(end_id).to_bytes(4, "little")
        return pa.array(
            [ids + end for some in slices(texts) for ids in encoder(path).encode([t or "" for t in some])], pa.binary()
        )

    return encoded(text)
