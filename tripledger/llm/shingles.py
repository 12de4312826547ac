"""Words and word windows of a text as 64-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

WINDOW = 5

# Odd factors that give each place of a window its own weight.
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                     0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word; words are separated by ASCII white space."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def window_hashes(words: np.ndarray) -> np.ndarray:
    """One hash per window of five words, in text order; none for shorter texts."""
    count = len(words) - WINDOW + 1
    if count < 1:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for place, factor in enumerate(_FACTORS):
        total += words[place:place + count] * factor
    return mixed(total)


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted distinct five-word shingles of a text, A-Z taken as a-z.

    A text of one to four words is one shingle of all its words. A missing text and one without
    words have none.
    """
    words = word_hashes((text or "").encode().lower())
    if 0 < len(words) < WINDOW:
        padded = np.concatenate([words, np.arange(1, WINDOW - len(words) + 1, dtype=np.uint64)])
        return window_hashes(padded)
    return np.unique(window_hashes(words))
