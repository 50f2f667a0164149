"""Repeated phrases, repeated bytes and near duplicates against brute force."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Row

from activity_analytics.llm.near_duplicates import near_duplicates, without_near_duplicates
from activity_analytics.llm.repeated_bytes import remove_repeated_bytes
from activity_analytics.llm.repeated_phrases import remove_repeated_phrases, without_repeated_phrases
from activity_analytics.llm.suffix_array import suffix_array


def repeated(units: dict, length: int) -> dict[int, list[bool]]:
    """Which units are covered by a window that also starts under a smaller id."""
    first: dict = {}
    for i in sorted(units):
        for at in range(len(units[i]) - length + 1):
            first.setdefault(tuple(units[i][at:at + length]), i)
    gone = {i: [False] * len(u) for i, u in units.items()}
    for i, u in units.items():
        for at in range(len(u) - length + 1):
            if first[tuple(u[at:at + length])] < i:
                gone[i][at:at + length] = [True] * length
    return gone


def test_repeated_phrases(docs, texts, no_docs):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    gone = repeated(words, 13)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_phrases(docs).collect()}
    assert got == {i: (len(w), sum(gone[i]), b" ".join(x for x, g in zip(w, gone[i]) if not g).decode())
                   for i, w in words.items()}
    assert sum(n for _, n, _ in got.values()) > 0
    assert remove_repeated_phrases(no_docs).count() == 0


def test_cut_documents_keep_their_columns(docs, texts):
    left = without_repeated_phrases(docs)
    assert left.columns == docs.columns
    kept = {r.doc_id: r for r in left.collect()}
    want = {r.doc_id: r.kept if r.n_removed else texts[r.doc_id] for r in remove_repeated_phrases(docs).collect()
            if not r.n_removed or r.kept}
    assert {i: r.text for i, r in kept.items()} == want
    assert all((r.n_chars, r.lang, r.source, r.block, r.key, r.start) == (len(r.text or ""), "xx", None, 1, "k", None)
               for r in kept.values())


def test_phrases_of_documents_with_equal_or_no_ids(spark):
    phrase = " ".join("abcdefghijklmnop")
    docs = spark.createDataFrame([(7, phrase, ["x"]), (7, phrase, None), (None, phrase + " end", ["y"]), (None, None, [])],
                                 "doc_id long, text string, kept array<string>").coalesce(1)
    assert sorted(map(repr, without_repeated_phrases(docs).collect())) == sorted(map(repr, [
        Row(doc_id=7, text=phrase, kept=["x"]), Row(doc_id=7, text=phrase, kept=None),
        Row(doc_id=None, text="end", kept=["y"]), Row(doc_id=None, text=None, kept=[])]))


def test_repeated_bytes(docs, texts, no_docs):
    data = {i: (t or "").encode() for i, t in texts.items()}
    gone = repeated(data, 50)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(docs).collect()}
    assert got == {i: (len(b), sum(gone[i]), sum(g and not p for p, g in zip([False, *gone[i]], gone[i])),
                       bytes(x for x, g in zip(b, gone[i]) if not g)) for i, b in data.items()}
    assert remove_repeated_bytes(no_docs).count() == 0


@given(st.binary(max_size=60) | st.text("ab", max_size=60).map(str.encode))
def test_suffix_array_is_sorted(data):
    order = suffix_array(np.frombuffer(data, dtype=np.uint8))
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_near_duplicates(docs, texts, no_docs):
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[a:a + 5]) for a in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:  # as many rounds as any chain can need
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 85).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert sum(not kept for _, _, kept in got.values()) >= 2
    assert near_duplicates(no_docs).count() == 0


def test_split_clusters_find_the_same_groups(docs, monkeypatch):
    from activity_analytics.llm import near_duplicates as module

    whole = {tuple(r) for r in near_duplicates(docs, 80).collect()}
    monkeypatch.setattr(module, "BLOCK", 1)
    assert {tuple(r) for r in near_duplicates(docs, 80).collect()} == whole
    assert without_near_duplicates(docs).columns == docs.columns
