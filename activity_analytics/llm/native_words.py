"""Word arrays and their shingle hashes as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_KEPT = set(_LOWER + _LOWER.upper() + "0123456789")
_SEPARATORS = "".join(chr(c) for c in range(128) if chr(c) not in _KEPT)


def plain_words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A-Z lower-cased; none for null."""
    spaced = F.translate(text, _LOWER.upper() + _SEPARATORS, _LOWER + " " * len(_SEPARATORS))
    return F.coalesce(F.array_remove(F.split(spaced, " "), ""), F.array().cast("array<string>"))


def shingle_starts(words: Column, size: int) -> Column:
    """The 0-based starts of all runs of ``size`` words; none in shorter arrays."""
    return F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(
        F.array().cast("array<int>"))


def shingle_hashes(words: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` consecutive words, in order."""
    return F.transform(shingle_starts(words, size),
                       lambda start: F.xxhash64(*[F.get(words, start + j) for j in range(size)]))
