"""Words and word shingles of texts, as 64-bit fingerprints.

A word is a maximal run of characters other than the six ASCII white-space
characters (space and code points 9 to 13).  Upper-case A-Z is lowered; no other
character changes.  A text with fewer words than a shingle takes has one shingle,
its whole word sequence; a text without words has none.
"""

from __future__ import annotations

import numpy as np
import xxhash

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
MIX = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.uint64(0xD6E8FEB86659FD93)


class WordHashes(dict):
    """64-bit hash of each word, remembered for the words seen lately."""

    limit = 200_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def scramble(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit ``values`` so that any of them can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * SPREAD
    return values ^ (values >> np.uint64(29))


def word_hashes(text: str | None, known: WordHashes) -> np.ndarray:
    """Hash of each word of ``text`` in order; none for a null text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def shingle_set(text: str | None, width: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct fingerprints of the ``width``-word shingles of ``text``."""
    words = word_hashes(text, known)
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    out = np.full(count, width, np.uint64)
    for i in range(width):
        out = scramble(out * MIX + words[i:i + count])
    return np.unique(out)
