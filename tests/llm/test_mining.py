"""Collocations, periodic runs and nearest vectors against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from activity_analytics.llm import vector_search
from activity_analytics.llm.collocations import collocations
from activity_analytics.llm.periodic_runs import collapse_periodic_runs, word_runs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def all_collocations(rows, longest, min_count, top):
    """Every phrase, counted and cut in plain Python."""
    n, held = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            held[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = set()
    for lang, f in held.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for p, a in frequent.items():
            longer = [b for q, b in frequent.items() if len(q) > len(p)
                      and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if 100 * max(longer, default=0) < 50 * a:
                score, _, left, right = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        found |= {(lang, i, p.decode(), -a, left, right, n[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)}
    return found


def test_collocations(spark, docs, no_docs):
    rng = random.Random(1)
    vocabulary = ["a", "B", "c", "É", "the", "of", "x-y", "\x1f"]
    texts = ["".join(w + rng.choice([" ", " ", "  ", "\t", ", ", "\n", ". "]) for w in rng.choices(vocabulary, [9, 5, 3, 2, 9, 4, 2, 1], k=80))
             for _ in range(60)]
    rows = [(rng.choice(["en", "", None]), t) for t in texts] + [("en", None), ("xx", ""), ("en", "The of " * 300), ("en", "q" * 50)]
    table = spark.createDataFrame([(lang, t, 1, "k") for lang, t in rows], "lang string, text string, n int, prefix string").repartition(3)
    for longest, top in ((3, 2000), (3, 7), (4, 50)):
        got = {tuple(r) for r in collocations(table, longest, top=top).collect()}
        assert got == all_collocations(rows, longest, 10, top)
    own = [(r.lang, r.text) for r in docs.collect()]
    assert {tuple(r) for r in collocations(docs, min_count=3).collect()} == all_collocations(own, 3, 3, 2000)
    assert collocations(no_docs).count() == 0


def all_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - q:
            end = at
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(6, 4 * q):
                found.setdefault((at, end + q - at), q)  # the smallest period comes first
            at = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


@given(st.lists(st.one_of(
    st.text("ab", max_size=40), st.text("abc", max_size=80),
    st.lists(st.tuples(st.text("abcd", min_size=1, max_size=5), st.integers(1, 9)), max_size=6).map(
        lambda parts: "".join(t * n for t, n in parts))), max_size=4))
def test_runs_of_a_few_texts(texts):
    assert word_runs([[c.encode() for c in t] for t in texts]) == [all_runs(t) for t in texts]


def test_periodic_runs(spark, docs, texts, no_docs):
    extra = {-1: "a b c " * 5 + "d", -2: "x y x y x y x y z z z z z z", -3: "w " * 200_000, -4: None,
             -5: " ".join(f"w{i % 5000}" for i in range(40_000))}
    table = docs.select("doc_id", "text", "start").union(spark.createDataFrame(
        [(i, t, None) for i, t in extra.items()], "doc_id long, text string, start long"))
    got = {r.doc_id: r for r in collapse_periodic_runs(table).collect()}
    assert len(got) == len(texts) + len(extra)
    for i, text in (texts | extra).items():
        words = (text or "").encode().split()
        if len(words) > 20_000:
            continue
        runs, gone = all_runs(words), set()
        for start, length, q in runs:
            gone |= set(range(start + q, start + length))
        assert got[i].runs == "".join(f"{s},{n},{q}\n" for s, n, q in runs) and got[i].n_runs == len(runs)
        assert got[i].collapsed.encode() == b" ".join(w for at, w in enumerate(words) if at not in gone)
    assert got[-2].runs == "0,8,2\n8,6,1\n" and (got[-2].start, got[-2].length, got[-2].period) == (0, 8, 2)
    assert got[-3].runs == "0,200000,1\n" and got[-5].runs == "0,40000,5000\n" and got[-4].start is None
    assert collapse_periodic_runs(no_docs).count() == 0


def test_nearest_vectors(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = {i: v for i, v in enumerate(rng.normal(size=(300, 24)).astype(np.float32).tolist())}
    vectors |= {i: vectors[7] for i in range(300, 360)} | {i: [x * 1.0001 for x in vectors[9]] for i in range(360, 380)}
    unusable = {400: None, 401: [0.0] * 24, 402: [float("nan")] * 24, 403: [None, *[1.0] * 23], 404: [float("inf")] * 24, 420: [], 440: [1.0, 2.0]}
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in (vectors | unusable).items()],
                                  "vec_id long, embedding array<float>, rank int, block int").repartition(3)
    ids = np.array(sorted(vectors))
    data = np.array([vectors[i] for i in ids.tolist()], dtype=np.float32).astype(float)
    want = {}
    for query in ids[ids % 20 == 0].tolist():
        scores = (data * data[query]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)).tolist() if i != query][:20]
        want |= {(query, rank): (int(ids[i]), scores[i]) for rank, i in enumerate(order, 1)}
    for block in (64, 8192):  # several tiles, and one
        monkeypatch.setattr(vector_search, "VECTOR_BLOCK", block)
        monkeypatch.setattr(vector_search, "QUERY_BLOCK", block // 8)
        got = vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()
        assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in got} == want and len(got) == len(want)
    assert vector_search.nearest_vectors(table.limit(0), F.lit(True)).count() == 0
    few = vector_search.nearest_vectors(table.where("vec_id < 5"), F.col("vec_id") == 0).collect()
    assert len(few) == 4
