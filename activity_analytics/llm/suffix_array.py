"""Suffix arrays of byte strings by induced sorting, a bucket at a time.

Suffixes are classified as smaller or larger than their successor.  The
leftmost smaller ones are sorted first.  All others follow from them in two
linear passes.  Numpy handles all suffixes of a bucket that are known at once.
"""

from __future__ import annotations

import numpy as np


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the last one is larger than the empty suffix."""
    n = len(text)
    differs = np.append(text[:-1] != text[1:], True)
    at = np.where(differs, np.arange(n), n)
    at = np.minimum.accumulate(at[::-1])[::-1]
    return np.append(text[:-1] < text[1:], False)[at]


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order.

    If those are only ordered by their first byte, the result orders the
    substrings between them.
    """
    n = len(text)
    ends = np.cumsum(np.bincount(text, minlength=256))
    starts = np.concatenate(([0], ends[:-1]))
    seeds = np.split(leftmost, np.cumsum(np.bincount(text[leftmost], minlength=256))[:-1])
    order = np.full(n, -1, dtype=np.int64)

    def place(known: np.ndarray, edge: np.ndarray, wanted: bool) -> None:
        before = known[known > 0] - 1
        before = before[smaller[before] == wanted]
        if not len(before):
            return
        byte = text[before]
        by_byte = np.argsort(byte, kind="stable")
        counts = np.bincount(byte, minlength=256)
        nth = np.arange(len(before)) - np.repeat(np.cumsum(counts) - counts, counts)
        byte = byte[by_byte]
        if wanted:
            order[edge[byte] - 1 - nth] = before[by_byte]
            edge -= counts
        else:
            order[edge[byte] + nth] = before[by_byte]
            edge += counts

    heads = starts.copy()
    place(np.array([n]), heads, False)
    for b in range(256):
        done = starts[b]
        while done < heads[b]:
            known, done = order[done:heads[b]], heads[b]
            place(known, heads, False)
        place(seeds[b], heads, False)
    tails = ends.copy()
    for b in range(255, -1, -1):
        done = ends[b]
        while done > tails[b]:
            known, done = order[tails[b]:done][::-1], tails[b]
            place(known, tails, True)
        place(order[starts[b]:heads[b]][::-1], tails, True)
    return order


def _names(text: np.ndarray, leftmost: np.ndarray, in_order: np.ndarray) -> np.ndarray:
    """Ranks of the substrings that begin at ``leftmost`` (ascending), equal for equal ones."""
    stop = np.append(leftmost[1:] + 1, len(text))
    size_at = np.zeros(len(text), dtype=np.int64)
    size_at[leftmost] = stop - leftmost
    one, two = in_order[:-1], in_order[1:]
    same = size_at[one] == size_at[two]
    open_pairs, offset = np.flatnonzero(same), 0
    while len(open_pairs):
        open_pairs = open_pairs[offset < size_at[one[open_pairs]]]
        equal = text[one[open_pairs] + offset] == text[two[open_pairs] + offset]
        same[open_pairs[~equal]] = False
        open_pairs, offset = open_pairs[equal], offset + 1
    # The last substring ends with the text, so it equals no other.
    same &= (one != leftmost[-1]) & (two != leftmost[-1])
    rank_at = np.zeros(len(text), dtype=np.int64)
    rank_at[in_order] = np.concatenate(([0], np.cumsum(~same)))
    return rank_at[leftmost]


def _sort_ranks(ranks: np.ndarray, depth: int | None) -> np.ndarray:
    """The order of the suffixes of a string of ranks, at least as far as their first ``depth`` symbols.

    Each step replaces a rank by that of twice as many symbols, until all differ.
    """
    span, n = 1, len(ranks)
    while True:
        following = np.zeros(n, dtype=np.int64)
        following[:max(0, n - span)] = ranks[span:] + 1
        pairs = ranks * (n + 1) + following
        order = np.argsort(pairs)
        ranks = np.empty(n, dtype=np.int64)
        ranks[order] = np.concatenate(([0], np.cumsum(pairs[order][1:] != pairs[order][:-1])))
        span *= 2
        if ranks[order[-1]] == n - 1 or depth and span >= depth:
            return order


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """The starts of all suffixes of an array of bytes, in the suffixes' order.

    With a ``depth``, suffixes that share so many bytes may stand in any order.
    """
    if not len(text):
        return np.zeros(0, dtype=np.int64)
    smaller = _smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        by_byte = leftmost[np.argsort(text[leftmost], kind="stable")]
        rough = _induce(text, smaller, by_byte)
        is_leftmost = np.zeros(len(text), dtype=bool)
        is_leftmost[leftmost] = True
        in_order = leftmost[_sort_ranks(_names(text, leftmost, rough[is_leftmost[rough]]), depth)]
    else:
        in_order = leftmost
    return _induce(text, smaller, in_order)


def common_prefixes(text: np.ndarray, order: np.ndarray, enough: int) -> np.ndarray:
    """For each position of the text, how many bytes its suffix shares with the one before it in order.

    Counting stops at ``enough``.
    """
    before = np.full(len(text), -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(text), dtype=np.int64)
    going = np.flatnonzero(before >= 0)
    padded = np.concatenate([text, np.zeros(enough + 8, dtype=np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view("<u8")[:, 0]
    while len(going):
        at = shared[going]
        differ = eight[going + at] ^ eight[before[going] + at]
        equal = np.where(differ == 0, 8, _low_zero_bytes(differ))
        shared[going] = np.minimum(at + equal, enough)
        going = going[(equal == 8) & (at + 8 < enough)]
    return np.minimum(shared, len(text) - np.maximum(np.arange(len(text)), before))


def _low_zero_bytes(values: np.ndarray) -> np.ndarray:
    lowest = values & (~values + np.uint64(1))
    return (np.frexp(lowest.astype(np.float64))[1] - 1) // 8
