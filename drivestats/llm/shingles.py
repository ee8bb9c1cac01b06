"""Word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

#: Distinct words that a worker remembers before it starts anew.
REMEMBERED_WORDS = 100_000


class WordHashes(dict):
    """The 64-bit hash of a word, computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = WordHashes()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each value; one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words.

    A-Z count as lower case and words are parted by ASCII white space.  A
    shorter text is one shingle; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    if not words:
        return hashes
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = mixed(runs + hashes[i:len(hashes) - width + 1 + i])
    return np.unique(runs)
