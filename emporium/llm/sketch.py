"""Word shingles of texts and their similarity sketches.

The sketch throws all elements of a set into ``t`` bins, round after round, each round with a new hash
function.  A bin keeps the smallest hash of the first round that reaches it.  From round ``t`` on, every
element goes into bin ``round - t``, so after at most ``2 * t`` rounds no bin is empty, however small the
set.  Two sets agree in a bin with a probability equal to their Jaccard similarity, and because the first
rounds draw without replacement, the share of equal bins lies as close to it as with ``t`` independent
hash functions, at the price of about one pass over a large set.
"""

from __future__ import annotations

import numpy as np

from emporium.llm.words import BASE, Words, mixed


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of ``size`` words in a row; a shorter text is one shingle."""
    rolled = np.zeros(max(0, len(words.hashes) - size + 1), np.uint64)
    for i in range(size):
        rolled = mixed(rolled * np.uint64(BASE) + words.hashes[i : i + len(rolled)])
    sets = []
    for low, high in zip(words.first[:-1], words.first[1:]):
        if high - low >= size:
            sets.append(np.unique(rolled[low : high - size + 1]))
        else:
            short = np.zeros(min(1, high - low), np.uint64)
            for word in words.hashes[low:high]:
                short = mixed(short * np.uint64(BASE) + word)
            sets.append(short)
    return sets


def sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` values per set; a row of zeros for an empty one."""
    found = np.zeros(len(sets) * bins, np.uint64)
    of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate([*sets, np.zeros(0, np.uint64)])
    for turn in range(2 * bins):
        if not len(elements):
            break
        hashes = mixed(elements + np.uint64((turn + 1) * BASE % 2**64)) | np.uint64(1)
        bin_ = ((hashes >> np.uint64(32)) % np.uint64(bins)).astype(np.int64) if turn < bins else turn - bins
        slots = of * bins + bin_
        free = found[slots] == 0
        slots, hashes = slots[free], hashes[free]
        found[slots] = np.uint64(2**64 - 1)
        np.minimum.at(found, slots, hashes)
        open_ = ~(found.reshape(-1, bins) != 0).all(axis=1)[of]
        elements, of = elements[open_], of[open_]
    return found.reshape(-1, bins)


def band_keys(rows: np.ndarray, bands: int) -> np.ndarray:
    """``bands`` hashes per sketch, each of an equal share of its values."""
    parts = rows.reshape(len(rows), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(parts.shape[2]):
        keys = mixed(keys * np.uint64(BASE) + parts[:, :, i])
    return keys.view(np.int64)
