"""Words of whole texts as 64-bit hashes, computed for many texts at once with NumPy.

Two kinds of words are in use: :data:`BLANK_SEPARATED` takes everything between blanks, and
:data:`ALPHANUMERIC` takes digits, letters and all characters beyond ASCII.  Both read A-Z as a-z.
A kind is a table over byte values that gives 0 for bytes outside words; it works on UTF-8 because every
byte of a character beyond ASCII lies beyond ASCII too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _byte_table(outside: list[int]) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[outside] = 0
    return table


BLANK_SEPARATED = _byte_table([0x20, *range(0x09, 0x0E)])
ALPHANUMERIC = _byte_table([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

#: An odd number has an inverse modulo 2^64, so hashes can be cut out of running sums.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
HASHED_BYTES = 1 << 20


class Words(NamedTuple):
    """Words of consecutive texts; text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; distinct values stay distinct."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins; NULL is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def find_words(texts: pa.Array, kind: np.ndarray) -> Words:
    """All words of ``texts``; starts and ends count bytes from the start of the first text."""
    data, at = text_bytes(texts)
    data = kind[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = data != 0
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    # A word ends with its text, also where the next text begins with a word.
    heads = at[:-1][at[:-1] < at[1:]]
    begins[heads] = inside[1:-1][heads]
    tails = at[1:][at[:-1] < at[1:]] - 1
    ends[tails] = inside[1:-1][tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(starts), np.uint64)
    powers, inverses = _powers(BASE, 0), _powers(INVERSE, 0)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + HASHED_BYTES, "right")))
        size = int(ends[j - 1] - low)
        if size > len(powers):
            powers, inverses = _powers(BASE, size), _powers(INVERSE, size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(data[low : low + size] * powers[:size], out=sums[1:])
        hashes[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * inverses[starts[i:j] - low]
        i = j
    return Words(mixed(hashes), starts, ends, np.searchsorted(starts, at))


def in_small_blocks(batches: Iterator[pa.RecordBatch], text: str, block_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in blocks of up to ``block_bytes`` of text; a longer text is a block of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, row = np.cumsum(sizes), 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + block_bytes, "right")))
            yield batch.slice(row, stop - row)
            row = stop
    pa.default_memory_pool().release_unused()  # an idle worker process holds no freed memory
