"""Words of many texts at once, as NumPy arrays over the bytes of an Arrow batch.

A word is a run of bytes other than the space and the control characters tab,
line feed, vertical tab, form feed and carriage return. Letters A-Z count as
a-z. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 20

IS_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(fold_case: bool) -> np.ndarray:
    """A random 64-bit value for each byte, the same for both cases of a letter if asked."""
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


class PrefixHasher:
    """Polynomial hashes modulo 2**64 of any span of a byte string, from one running sum."""

    BASE = 0x9E3779B97F4A7C15 | 1

    def __init__(self, fold_case: bool = False):
        self.values = byte_values(fold_case)
        self.up = self.down = np.ones(1, np.uint64)

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        """Running sums whose differences are hashes; one more entry than ``data``."""
        if len(self.up) <= len(data):
            size = max(len(data), CHUNK_BYTES) + 1
            up, down = np.full(size, self.BASE, np.uint64), np.full(size, pow(self.BASE, -1, 1 << 64), np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[: len(data)], out=sums[1:])
        return sums

    def spans(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each span [start, end): equal for equal bytes, wherever they stand."""
        return mix((sums[end] - sums[start]) * self.down[start] + (end - start).astype(np.uint64))


class Words(NamedTuple):
    """Words in reading order; those of row i are ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each row begins (one entry more)."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(column: pa.Array, hasher: PrefixHasher) -> Words:
    """All words of a string column with their hashes."""
    data, offsets = text_bytes(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return Words(data, start, end, hasher.spans(hasher.prefixes(data), start, end), np.searchsorted(start, offsets))


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of about ``limit`` bytes of text, never inside a row."""
    for batch in batches:
        sizes = np.cumsum(text_lengths(batch.column(text)))
        row = 0
        while row < batch.num_rows:
            done = sizes[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(sizes, done + limit, "right")))
            yield batch.slice(row, stop - row)
            row = stop


def text_lengths(column: pa.Array) -> np.ndarray:
    """Bytes of each text."""
    return np.diff(text_bytes(column)[1])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words and where each row's runs begin (one entry more).

    A text with fewer words gives one hash of all its words; without words, none.
    """
    count = np.diff(words.first)
    runs = np.where(count == 0, 0, np.maximum(count - size + 1, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    last = np.repeat(words.first[1:], runs)
    out = np.zeros(len(at), np.uint64)
    for i in range(size):
        here = at + i < last
        out = out * np.uint64(0xD6E8FEB86659FD93) + np.where(here, words.hashes[np.where(here, at + i, 0)], np.uint64(0)) if len(at) else out
    return mix(out), first
