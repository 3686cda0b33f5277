"""Byte-level BPE over whole text columns, each distinct piece of text encoded once.

Texts are cut only where the tokenizer itself always starts a new word: before
white space that follows something else, and between a letter and the ASCII
punctuation after it. The ids of a text are then the ids of its pieces in a
row, whatever surrounds them. Apostrophes start contractions and vertical bars
end special tokens, so nothing is cut before those.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from txnscope.llm.text import byte_view, distinct

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[[ord(c) for c in '!"#$%&()*+,-./:;<=>?@[\\]^_`{}~']] = True

#: Latin letters with a single code point: no normalisation applies to them.
_LAST_LATIN = "ɏ"


def cut(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which pieces start: every text's start and the safe cuts inside it."""
    before = np.concatenate([[np.uint8(0)], data[:-1]])
    lead = np.concatenate([np.zeros(min(2, len(data)), np.uint8), data[:-2]])
    two_bytes = (lead >= 0xC3) & (lead <= 0xDF) & (before >= 0x80)
    # Some longer characters are white space themselves, so nothing is cut after those.
    starts = _SPACE[data] & ~_SPACE[before] & ((before < 0x80) | two_bytes)
    accented = (lead == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7)
    starts |= _PUNCTUATION[data] & (_LETTER[before] | accented)
    starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(starts)


def pieces(column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Texts as positions in an array of distinct pieces: positions, their range per text, the pieces."""
    data, offsets = byte_view(column)
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64), pa.array([], pa.large_binary())
    at = cut(data, offsets)
    codes, values = distinct(data, np.append(at, len(data)))
    return codes, np.searchsorted(at, offsets), values


def byte_characters() -> dict[int, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {b: b for b in own} | {b: 256 + i for i, b in enumerate(rest)}


def piece_encoder(path: str) -> Callable[[bytes], list[int]]:
    """A function from a piece to its ids, as the tokenizer file defines them.

    A plain Latin word goes straight to the file's merge model; whatever needs
    normalising or splitting, special tokens included, goes through the whole tokenizer.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    characters = byte_characters()
    lower = tokenizer.normalizer is not None
    merge = tokenizer.model.tokenize

    def encode(piece: bytes) -> list[int]:
        text = piece.decode("utf-8", "replace")
        word = text.strip(" ").lower() if lower else text.removeprefix(" ")
        if word.isalpha() and max(word) <= _LAST_LATIN:
            return [t.id for t in merge((word if lower else text).encode().decode("latin-1").translate(characters))]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return encode


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Encoder:
    """Encodes text columns and remembers up to ``remembered`` distinct pieces between calls."""

    def __init__(self, path: str, remembered: int = 1_000_000):
        self._encode, self._most = piece_encoder(path), remembered
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._ids, self._ends = np.zeros(1 << 20, np.int32), np.zeros(1 << 19, np.int64)

    def _learn(self, new: list[bytes]) -> None:
        ids = [self._encode(x) for x in new]
        first, start = len(self._known), int(self._ends[len(self._known)])
        ends = start + np.cumsum([len(x) for x in ids])
        flat = np.fromiter((i for x in ids for i in x), np.int32, int(ends[-1]) - start)
        for name, least in (("_ids", ends[-1]), ("_ends", first + len(new) + 1)):
            old = getattr(self, name)
            if least > len(old):
                setattr(self, name, np.concatenate([old, np.zeros(max(int(least) - len(old), len(old)), old.dtype)]))
        self._ids[start : ends[-1]] = flat
        self._ends[first + 1 : first + len(new) + 1] = ends
        self._known.update(zip(new, range(first, first + len(new))))

    def _found(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each piece of the texts its number among the known ones, and the pieces' range per text."""
        codes, bounds, values = pieces(column)
        values = values.to_pylist()
        if len(self._known) + len(values) > self._most:
            self._forget()
        if new := [x for x in values if x not in self._known]:
            self._learn(new)
        return np.fromiter((self._known[x] for x in values), np.int64, len(values))[codes], bounds

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column and the offsets of each text's ids."""
        known, bounds = self._found(column)
        lengths = self._ends[known + 1] - self._ends[known]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self._ids[spread(self._ends[known], lengths)], ends[bounds]

    def count(self, column: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        known, bounds = self._found(column)
        ends = np.concatenate([[0], np.cumsum(self._ends[known + 1] - self._ends[known])])
        return np.diff(ends[bounds])


@functools.lru_cache(maxsize=2)
def shared_encoder(path: str) -> Encoder:
    """One encoder per tokenizer file and worker process, so that tasks share what it remembers."""
    return Encoder(path)
