"""Duplicate contacts and merged links against brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from activity_analytics import jobs
from activity_analytics.functions.text import fold_text
from activity_analytics.operators import skew
from activity_analytics.plans import duplicates


def keys_by_contact(contact, email, signup):
    names, addresses = defaultdict(set), defaultdict(set)
    for r in [*(c for c in contact if c.is_deleted != 1), *signup]:
        names[r.id].add(fold_text(r.sort_name, strip="both") or None)
    for i, address in [*((e.contact_id, e.email) for e in email), *((s.id, s.email) for s in signup)]:
        key = (address or "").strip().lower()
        if re.fullmatch("[^@]+@[^@]+", key):
            addresses[i].add(key)
    return {i: (n - {None}, addresses[i]) for i, n in names.items()}


def pairs_of(keys):
    meet = defaultdict(set)
    for i, (_, addresses) in keys.items():
        for a in addresses:
            meet[a].add(i)
    found = {}
    for members in meet.values():
        for a, b in combinations(sorted(members), 2):
            if keys[a][0] & keys[b][0]:
                found[a, b] = (sorted(keys[a][0] & keys[b][0]), sorted(keys[a][1] & keys[b][1]))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_candidates_and_merged_links(spark, data_root, scale, monkeypatch):
    d = f"{data_root}/{scale}"
    tables = [spark.read.parquet(f"{d}/{n}.parquet").collect() for n in ("contact", "email", "signup", "activity_contact")]
    want = pairs_of(keys_by_contact(*tables[:3]))
    got = {(r.contact_a, r.contact_b): (r.name_keys, r.email_keys) for r in jobs.contact_merge_candidates(spark, d).collect()}
    assert got == want and want

    survivor = {i: i for pair in want for i in pair}
    while any(survivor[a] != survivor[b] for a, b in want):
        for a, b in want:
            survivor[a] = survivor[b] = min(survivor[a], survivor[b])
    links = defaultdict(set)
    for r in tables[3]:
        new = survivor.get(r.contact_id, r.contact_id)
        links[r.activity_id, new, r.record_type_id] |= {r.contact_id} - {new}
    expected = Counter((*k, tuple(sorted(v))) for k, v in links.items())
    assert Counter((*r[:3], tuple(r[3])) for r in map(tuple, jobs.merged_participant_links(spark, d).collect())) == expected
    # The same with every frequent key split over tasks.
    monkeypatch.setattr(skew, "SAMPLED_ONE_IN", 1)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(duplicates, "MEMBERS_PER_SALT", 2)
    assert jobs.contact_merge_candidates(spark, d).count() == len(want)
    assert Counter((*r[:3], tuple(r[3])) for r in map(tuple, jobs.merged_participant_links(spark, d).collect())) == expected


def test_a_shared_mailbox_alone_forms_no_pair(spark):
    # Made-up people at one address, two of them the same under other spellings.
    contact = spark.createDataFrame([(i, f"Person {i}", 0) for i in range(2000)] + [(5000, " PERSON 7", None), (5001, "Person 7", 1)],
                                    "id long, sort_name string, is_deleted int")
    email = contact.select(F.col("id").alias("contact_id"), F.lit("Info@example.org ").alias("email"))
    signup = spark.createDataFrame([], "id long, sort_name string, email string")
    found = duplicates.contact_merge_candidates(contact, email, signup).collect()
    assert [tuple(r) for r in found] == [(7, 5000, ["person 7"], ["info@example.org"])]
