"""Words of whole text columns as numpy arrays, read straight from Arrow's buffers.

A word is a run of bytes other than blank, tab, LF, VT, FF and CR. Hashes have 64
bits and depend on the word alone, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
BASE = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def byte_codes(fold: bool) -> np.ndarray:
    """A random-looking odd code for each byte, 0 for white space; ``fold`` gives A-Z the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    codes[SPACE] = 0
    if fold:
        codes[65:91] = codes[97:123]
    return codes


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, for positions below ``size``."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    up, down = np.full(size, BASE), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offset at which each text begins (one more for the end); null is empty."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and len(column) else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


class Words:
    """The words of some texts: ``start`` and ``end`` in ``data``, and the ``first`` word of each text (one more for the end)."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = text_bytes(column)
        gap = SPACE[self.data]
        edge = np.zeros(len(gap) + 1, bool)
        edge[self.offsets] = True
        before, after = edge[:-1].copy(), edge[1:].copy()
        before[1:] |= gap[:-1]
        after[:-1] |= gap[1:]
        self.start = np.flatnonzero(before & ~gap)
        self.end = np.flatnonzero(after & ~gap) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    def hashes(self, fold: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``fold`` ignores the case of A-Z."""
        out, codes, i = np.empty(len(self.start), np.uint64), byte_codes(fold), 0
        while i < len(out):
            low = self.start[i]
            j = max(i + 1, int(np.searchsorted(self.end, low + BLOCK, "right")))
            size = int(self.end[j - 1] - low)
            up, down = powers(max(BLOCK, 1 << (size - 1).bit_length()))
            begins = self.start[i:j] - low
            out[i:j] = np.add.reduceat(codes[self.data[low : low + size]] * up[:size], begins) * down[begins]
            i = j
        return mix(out)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each position on; shorter than the input by size - 1."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    total, done, block, width = None, 0, hashes, 1
    left = size
    while left:
        if left & 1:
            part = block[done : done + len(hashes) - size + 1]
            total = part.copy() if total is None else total * powers(BLOCK)[0][width] + part
            done += width
        left >>= 1
        if left:
            block = block[:-width] * powers(BLOCK)[0][width] + block[width:]
            width *= 2
    return mix(total)


def byte_alphabet() -> dict[str, int]:
    """The byte for each character of a byte-level vocabulary: printable bytes stand for themselves, others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``size`` bytes of text each, to bound memory; a longer text comes alone."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        i = 0
        while i < len(batch):
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j
