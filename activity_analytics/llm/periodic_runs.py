"""Finds periodic runs: stretches of text that say the same few words over and over.

1. Each word of a run occurs in it at least ``REPEATS`` times.  A word that is
   rarer than that in a segment cannot be in a run there, so it splits the segment.  The
   parts are split again until none changes.  Of ordinary prose nothing is left.
2. Surviving segments are scanned lag by lag.  A run of period ``q`` covers
   ``REPEATS`` of the words at multiples of ``q`` in a row, and these are equal.  Where
   they are, the run is followed in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

REPEATS = 4
SHORTEST = 6
CHUNK_BYTES = 1 << 20


def frequent_segments(words: np.ndarray, starts: np.ndarray) -> list[tuple[int, int]]:
    """The stretches of ``words`` in which runs can lie; documents begin at ``starts``.

    ``words`` are numbers from 0.
    """
    place = np.arange(len(words))
    segment = np.zeros(len(words), dtype=np.int64)
    segment[starts[starts < len(words)]] = 1
    segment = np.cumsum(segment)
    while len(place):
        _, which, counts = np.unique(segment * (words.max() + 1) + words[place], return_inverse=True, return_counts=True)
        stays = counts[which] >= REPEATS
        # A segment begins where the document changes or words are missing before.
        kept, before = place[stays], segment[stays]
        new = np.ones(len(kept), dtype=bool)
        new[1:] = (np.diff(kept) > 1) | (np.diff(before) > 0)
        begins = np.flatnonzero(new)
        long_enough = np.repeat(np.diff(np.append(begins, len(kept))) >= SHORTEST, np.diff(np.append(begins, len(kept))))
        segment, place, size = np.cumsum(new)[long_enough], kept[long_enough], len(place)
        if len(place) == size:
            begins = np.flatnonzero(np.diff(segment, prepend=-1))
            return list(zip(place[begins].tolist(), (place[np.append(begins[1:], size) - 1] + 1).tolist()))
    return []


def matching(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of ``a`` and ``b`` are equal."""
    size, done, step = min(len(a), len(b)), 0, 64
    a, b = a[:size], b[:size]
    while done < size:
        differs = np.flatnonzero(a[done:done + step] != b[done:done + step])
        if len(differs):
            return done + int(differs[0])
        done, step = done + step, step * 2
    return size


def scan_lags(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a segment as (start, length, period)."""
    n, runs = len(words), []
    # Of the runs found so far that hold a word, the one that reaches furthest.
    reach, reach_period = np.zeros(n, dtype=np.int64), np.ones(n, dtype=np.int64)
    for lag in range(1, n // REPEATS + 1):
        grid = words[::lag]
        same = grid[1:] == grid[:-1]
        for _ in range(REPEATS - 2):
            same = same[1:] & same[:-1]
        done = 0
        for at in (np.flatnonzero(same) * lag).tolist():
            # What repeats with a divisor of the lag is part of a run that is known.
            if at < done or (reach[at] > at + (REPEATS - 1) * lag and lag % reach_period[at] == 0):
                continue
            end = at + lag + matching(words[at:], words[at + lag:])
            start = at - matching(words[:at][::-1], words[:at + lag][::-1])
            done = end - lag
            if end - start >= max(SHORTEST, REPEATS * lag) and not (reach[start] == end and lag % reach_period[start] == 0):
                runs.append((start, end - start, lag))
                further = reach[start:end] < end
                reach[start:end][further], reach_period[start:end][further] = end, lag
    return runs


def word_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Per text its runs as (start, length, period), by start, then period."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    starts = np.cumsum(sizes) - sizes
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if sizes.sum():
        column = np.empty(int(sizes.sum()), dtype=object)
        column[:] = [w for words in texts for w in words]
        words = pd.factorize(column)[0]
        for begin, end in frequent_segments(words, starts):
            text = int(np.searchsorted(starts, begin, side="right")) - 1
            first = begin - int(starts[text])
            found[text] += [(first + start, length, period) for start, length, period in scan_lags(words[begin:end])]
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document its runs, the longest one, and its text with each run cut to one period.

    Words are separated by ASCII white space and compared unchanged.  A run is
    a stretch whose words repeat with a smallest period ``q`` for at least ``REPEATS``
    periods and ``SHORTEST`` words, and which no neighbouring word continues.  Runs
    may overlap.  A word goes if a run holds it after the run's first ``q`` words.

    Columns: doc_id, n_runs, start, length, period (of the longest run; of equally
    long ones the first, then that of the smaller period; null without runs), runs (every run
    as ``start,length,period`` and a line feed) and collapsed, the other words joined by
    spaces.  Null and empty texts have no runs.  Repeated rows give repeated results.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = (text.as_py() or "").encode()
                ids.append(doc_id)
                texts.append(data.split())
                size += len(data)
                if size >= CHUNK_BYTES:
                    yield rows(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield rows(ids, texts)

    def rows(ids: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
        found = word_runs(texts)
        longest = [max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None, None, None)) for runs in found]
        collapsed = []
        for words, runs in zip(texts, found):
            kept = np.ones(len(words), dtype=bool)
            for start, length, period in runs:
                kept[start + period:start + length] = False
            collapsed.append(b" ".join(words if kept.all() else [w for w, k in zip(words, kept.tolist()) if k]).decode())
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array(ids, pa.int64()), "n_runs": pa.array(map(len, found), pa.int64()),
            **{name: pa.array([r[i] for r in longest], pa.int64()) for i, name in enumerate(("start", "length", "period"))},
            "runs": pa.array(["".join(f"{s},{n},{q}\n" for s, n, q in runs) for runs in found], pa.string()),
            "collapsed": pa.array(collapsed, pa.string())})

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_runs long, start long, length long, period long, runs string, collapsed string")
