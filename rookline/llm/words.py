"""Words of a text, and their 64-bit hashes.

A word is a run of characters other than ASCII white space. On UTF-8 bytes
``bytes.split()`` finds exactly these runs, several times faster than a
regular expression on the decoded text.
"""

from __future__ import annotations

import numpy as np
import xxhash

LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# Entries a memo may hold before it is emptied; bounds a worker's memory.
MEMO_ENTRIES = 1 << 18


class Memo(dict):
    """A dictionary that computes what it lacks and starts anew when it is full."""

    def __init__(self, compute, entries: int = MEMO_ENTRIES):
        super().__init__()
        self.compute = compute
        self.entries = entries

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.entries:
            self.clear()
        self[key] = value
        return value


def lower_words(text: bytes) -> list[bytes]:
    """Words with A-Z in lower case; other letters stay as they are."""
    return text.translate(LOWER_ASCII).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter an array of 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words (of the whole text if it is shorter)."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    joined = hashes[:count] + np.uint64(size)
    for shift in range(1, size):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + hashes[shift:shift + count]
    joined = np.sort(mix(joined))
    return joined[np.concatenate([[True], joined[1:] != joined[:-1]])]
