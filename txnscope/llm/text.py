"""Splitting whole Arrow text columns into words with array operations.

A word is a run of bytes of one class (UTF-8 bytes from 0x80 up count as the
class says), so no text is decoded or looped over in Python. Each word is
stored once in a vocabulary and texts become arrays of vocabulary positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are processed in groups of about this many bytes, which bounds memory; a longer text is a group of its own.
GROUP_BYTES = 8 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Everything but ASCII space and the five control characters that are white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False

#: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


@dataclass
class Words:
    """Words of a group of texts: text i has the words ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offsets of its values; nulls have no bytes."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column over the given bytes, without copying them."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    )


def groups(column: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``group_bytes`` each."""
    _, offsets = byte_view(column)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + group_bytes, side="right")) - 1)
        yield start, min(end, len(column))
        start = end


def distinct(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """For each value its position among the distinct values, and those values."""
    found = binary_array(data, offsets).dictionary_encode()
    return found.indices.to_numpy(zero_copy_only=False), found.dictionary


def split_words(column: pa.Array, word_bytes: np.ndarray) -> Words:
    """Words of each text, with ASCII capitals lower-cased."""
    data, offsets = byte_view(column)
    inside = word_bytes[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[firsts] = inside[firsts]
    at = np.flatnonzero(starts)
    if not len(at):
        return Words(np.zeros(0, np.int32), np.zeros(len(offsets), np.int64), pa.array([], pa.large_binary()))
    # A word with what separates it from the next one is a value; the separators go once per distinct value.
    codes, values = distinct(data, np.append(at, len(data)))
    raw, ends = byte_view(values)
    kept = word_bytes[raw]
    lengths = np.add.reduceat(kept, ends[:-1], dtype=np.int64)
    again, vocabulary = distinct(LOWER[raw[kept]], np.concatenate([[0], np.cumsum(lengths)]))
    return Words(again[codes], np.searchsorted(at, offsets), vocabulary)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_values(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each (non-empty) binary value, the same in every task."""
    data, offsets = byte_view(values)
    if not len(values):
        return np.zeros(0, np.uint64)
    lengths = np.diff(offsets)
    powers = np.cumprod(np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64))
    place = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
    return mix(np.add.reduceat((data + np.uint64(1)) * powers[place], offsets[:-1]) + lengths.astype(np.uint64))
