"""Words of many texts at once, found in their UTF-8 bytes with whole-array operations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes worked on at once.  The arrays about them take some eighty times as much memory.
PART = 1 << 20
LINE_FEED = 10
# Any odd multiplier has an inverse modulo 2**64, which lets a word's hash forget where the word stands.
BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each ended by a line feed, and where each text begins.  A null is empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    lines = pc.binary_join_element_wise(binary, pa.scalar(b"", pa.large_binary()),
                                        pa.scalar(b"\n", pa.large_binary()))
    _, offsets, data = lines.buffers()
    at = np.frombuffer(offsets, np.int64)[lines.offset:lines.offset + len(lines) + 1]
    values = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return values[at[0]:at[-1]], at[:-1] - at[0]


def slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``PART`` bytes of text in ``column``, or one row."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[column]), 0)
        turns = np.flatnonzero(np.diff(np.cumsum(np.asarray(size), dtype=np.int64) // PART, prepend=0))
        start = 0
        for end in (*map(int, turns), batch.num_rows):
            if end > start:
                yield batch.slice(start, end - start)
                start = end


def parts(data: np.ndarray, is_break: np.ndarray, size: int | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Cut bytes into parts of about ``size``, each ending with a byte that ``is_break`` marks, with their places."""
    size, start = size or PART, 0
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data) and not is_break[data[end - 1]]:
            found = np.flatnonzero(is_break[data[end:end + 4096]])
            end = end + int(found[0]) + 1 if len(found) else min(end + 4096, len(data))
        yield start, data[start:end]
        start = end


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return powers(BASE), powers(pow(BASE, -1, 1 << 64))


_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def mixed(value: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values over all their bits."""
    value = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(29))


def find(data: np.ndarray, is_word: np.ndarray) -> Words:
    """Runs of bytes that ``is_word`` marks, with a 64-bit hash of each."""
    inside = is_word[data].view(np.int8)
    edges = np.flatnonzero(np.diff(inside, prepend=np.int8(0), append=np.int8(0)))
    start, end = edges[::2], edges[1::2]
    power, inverse = _powers(1 << max(1, len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[:len(data)], out=sums[1:])
    return Words(start, end, mixed((sums[end] - sums[start]) * inverse[start]))


def cut(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The bytes from each ``start`` to its ``end``; stretches may overlap."""
    length = end - start
    offsets = np.zeros(len(length) + 1, np.int32)
    np.cumsum(length, out=offsets[1:])
    taken = data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], length)]
    return pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(taken)])


def marked(chars: bytes) -> np.ndarray:
    """A table over all byte values that marks those in ``chars``."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


def small_letters() -> np.ndarray:
    """A table over all byte values that turns A-Z into a-z and leaves the rest."""
    return np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
