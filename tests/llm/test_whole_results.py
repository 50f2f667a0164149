"""Chats, license notices, fingerprints and components: whole results against plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from activity_analytics.llm import chat, fingerprints
from activity_analytics.llm.components import connected_components
from activity_analytics.llm.hashing import BASE, mix
from activity_analytics.llm.license_notices import NOTICES
from activity_analytics.llm.license_scan import CONTAINMENT, scan_licenses


def test_chat_digests(spark):
    # Made-up chats; some texts hold the marks of the format, backslashes, nothing or null.
    rng = random.Random(5)
    pieces = ["<turn:", "</turn>", "\\", "\n", ">", "hello", "é𝄞", " ", "### Assistant:"]
    rows = [(conv, rng.choice([None, 0, 1, 2, 3]), rng.choice(["user", "assistant", "system", None]),
             rng.choice([None, "".join(rng.choices(pieces, k=rng.randint(0, 8)))])) for conv in range(60) for _ in range(5)]
    rows += rows[:20]

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    want = {}
    for conv in range(60):
        turns = sorted((-1 if turn is None else turn, role or "", text or "") for c, turn, role, text in rows if c == conv)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        marks = sum(len(f"<turn:{role}>\n{text}</turn>\n") + len(re.findall(r"\\|<turn:|</turn>", text)) for _, role, text in turns)
        want[conv] = (len(turns), sha("".join(f"{role}\n{text}\n" for _, role, text in turns)), len(loss), sha(loss), marks)
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    assert {r[0]: tuple(r)[1:] for r in chat.chat_digests(chats).collect()} == want


def shingle_set(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def test_license_notices_of_many_documents(spark):
    rng = random.Random(9)
    texts: list[str | None] = [None, ""]
    for notice in NOTICES.values():
        words = notice.split()
        changed = [*words[:len(words) // 2], "changed", *words[len(words) // 2 + 1:]]
        for part in (words, changed, words[:-1], words[len(words) // 2:], [w.upper() for w in words]):
            filler = [f"w{rng.randrange(999)}" for _ in range(rng.randint(0, 300))]
            texts.append(" ".join([*filler, *part, *filler[::-1]]))
    want = {}
    for name, notice in NOTICES.items():
        wanted = shingle_set(notice, 5)
        for i, text in enumerate(texts):
            share = len(wanted & shingle_set(text, 5)) / len(wanted)
            if share >= CONTAINMENT:
                want[i, name] = pytest.approx(share)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.notice): r.containment for r in scan_licenses(docs).collect()} == want


def plain_fingerprint(text: str | None, lexicon: set[int]) -> str:
    """Each part hashes the terms in the smallest subset of its family that holds any."""
    terms = fingerprints.terms(text).tolist()
    known = [t for t in terms if t in lexicon]
    known = known if len(known) >= fingerprints.LEAST_TERMS else terms
    parts = []
    for number in range(1, fingerprints.PARTS + 1) if known else ():
        ranks = {t: int(mix(np.array([(t + int(BASE) * number) % 2**64], dtype=np.uint64))[0]) for t in known}
        zeros = max(z for z in range(64) if any(r < 2 ** (64 - z) for r in ranks.values()))
        combined = 0
        for t in known:
            if ranks[t] < 2 ** (64 - zeros):
                combined ^= int(mix(np.array([t], dtype=np.uint64))[0])
        parts.append(f"{max(combined >> 48, 1):04x}")
    return "".join(parts) or "0000" * fingerprints.PARTS


def test_fingerprints_of_all_documents(docs, texts):
    lexicon = fingerprints.build_lexicon(docs, min_share=0.05, max_share=0.9)
    got = {r.doc_id: r.fingerprint for r in fingerprints.add_fingerprints(docs, lexicon, {"text": "fingerprint"}).collect()}
    assert got == {i: plain_fingerprint(t, set(lexicon.tolist())) for i, t in texts.items()}


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(501, 900)] + [(7, 7), (None, 3), (3, None)]
    edges += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    rng.shuffle(edges)
    label = {v: v for a, b in edges if a is not None and b is not None and a != b for v in (a, b)}
    for _ in label:
        for a, b in edges:
            if a in label and b in label:
                label[a] = label[b] = min(label[a], label[b])
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len(label)
    assert {r.vertex: r.component for r in got} == label
