"""SuperMinHash signatures of shingle sets.

Each element puts its values into the signature's slots in its own random
order, the ``j``-th one between ``j`` and ``j + 1``.  These correlated ranks
give estimates of lower variance than independent hash functions.  Once every
slot of a set holds a value below ``j``, the rounds from ``j`` on cannot lower
any, so large sets stop after a few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from activity_analytics.llm.hashing import BASE, mix

CHUNK = 50_000
"""Elements whose orders are held at once; a larger set is a chunk of its own."""


def signatures(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """One row of ``slots`` values for each non-empty set of distinct 64-bit hashes."""
    return np.concatenate([np.zeros((0, slots), dtype=np.uint64), *(_signatures(c, slots) for c in _chunks(sets))])


def _chunks(sets: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    chunk, elements = [], 0
    for s in sets:
        if chunk and elements + len(s) > CHUNK:
            yield chunk
            chunk, elements = [], 0
        chunk.append(s)
        elements += len(s)
    if chunk:
        yield chunk


def _signatures(sets: list[np.ndarray], slots: int) -> np.ndarray:
    least = np.full((len(sets), slots), np.iinfo(np.uint64).max, dtype=np.uint64)
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.tile(np.arange(slots, dtype=np.uint8), (len(elements), 1))
    for j, seed in enumerate(BASE * np.arange(1, slots + 1, dtype=np.uint64)):
        draw = mix(elements + seed)
        other = j + ((draw >> np.uint64(32)) % np.uint64(slots - j)).astype(np.int64)
        rows = np.arange(len(elements))
        slot = order[rows, other]
        order[rows, other] = order[:, j]
        np.minimum.at(least.reshape(-1), owner * slots + slot, np.uint64(j) << np.uint64(56) | draw >> np.uint64(8))
        open_sets = least.max(axis=1) >> np.uint64(56) > j
        if not open_sets.any():
            break
        if not (going := open_sets[owner]).all():
            elements, owner, order = elements[going], owner[going], order[going]
    return least
