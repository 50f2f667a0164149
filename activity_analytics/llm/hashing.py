"""Vectorised word and n-gram hashing for code that runs inside tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd

BASE = np.uint64(0x9E3779B97F4A7C15)
PLAIN = bytes((c + 32 if 65 <= c <= 90 else c) if c > 127 or chr(c).isalnum() else 32 for c in range(256))
"""Lower-cases A-Z and turns ASCII characters other than letters and digits into spaces."""


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not words:
        return np.zeros(0, dtype=np.uint64)
    column = np.empty(len(words), dtype=object)
    column[:] = words
    return pd.util.hash_array(column, categorize=False)


def ngram_hashes(units: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive values; none if there are fewer."""
    if len(units) < n:
        return np.zeros(0, dtype=np.uint64)
    out = units[:len(units) - n + 1].copy()
    for j in range(1, n):
        out *= BASE
        out += units[j:len(units) - n + 1 + j]
    return mix(out)
