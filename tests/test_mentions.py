"""Contacts named in subjects and notes, against a plain search."""

from __future__ import annotations

import unicodedata

import pytest

from activity_analytics import jobs
from activity_analytics.plans import mentions


def key(text):
    plain = "".join(c for c in unicodedata.normalize("NFD", text or "") if not unicodedata.combining(c))
    return " ".join(plain.casefold().split())


def wordy(c):
    return unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd"


def mentioned(text, name):
    at = text.find(name)
    while at >= 0:
        end = at + len(name)
        if not (at and wordy(text[at - 1])) and not (end < len(text) and wordy(text[end])):
            return True
        at = text.find(name, at + 1)
    return False


def searched(activities, links, contacts):
    """``activities``: (id, subject, details); ``links``: (activity, contact); ``contacts``: (id, name)."""
    names = {}
    for i, name in contacts:
        if any(map(wordy, key(name))):
            names.setdefault(key(name), []).append(i)
    linked, rows = set(links), set()
    for a, subject, details in activities:
        subject, details = key(subject), key(details)
        for name, ids in names.items():
            if name in subject or name in details:
                hits = mentioned(subject, name), mentioned(details, name)
                rows |= {(a, i, *hits, (a, i) in linked) for i in ids if any(hits)}
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("broadcast", [True, False])
def test_tables(spark, data_root, scale, broadcast, monkeypatch):
    if not broadcast:
        monkeypatch.setattr(mentions, "fits_broadcast", lambda *_: False)
    d = f"{data_root}/{scale}"
    columns = {"activity": ("id", "subject", "details"), "activity_contact": ("activity_id", "contact_id"), "contact": ("id", "display_name")}
    want = searched(*([tuple(r) for r in spark.read.parquet(f"{d}/{t}.parquet").select(*c).collect()] for t, c in columns.items()))
    got = [tuple(r) for r in jobs.contact_mentions(spark, d).collect()]
    assert want and len(got) == len(set(got)) and set(got) == want


def test_odd_names(spark):
    # Made-up people and notes.
    contacts = [(1, "Ana  Österby"), (2, "ANA OSTERBY"), (3, "Li"), (4, "..."), (5, None), (6, "(Foo) Inc."), (7, r"a\Eb"), (8, "Straße 7"),
                (9, "one two three four"), (10, "x.x"), (11, "'s Hof"), (12, "")]
    activities = [
        (1, "Call ana\n österby", None), (2, "Liam, Li2 and Oli", "(li)"), (3, "... ''", ""), (4, "the (foo) inc. and (FOO) inc.x", "foo inc"),
        (5, None, "A\\eB"), (6, "STRASSE 7", "Strasse 77"), (7, "one two three five", "zero one two three four"), (8, "x.x.x", "xx.x"),
        (9, "at's Hof", "at 's Hof"), (10, None, None), (11, "li " * 50_000, "ana osterby's")]
    links = [(1, 1), (1, 1), (2, 9)]
    got = mentions.contact_mentions(
        spark.createDataFrame(activities, "id long, subject string, details string"),
        spark.createDataFrame(links, "activity_id long, contact_id long"),
        spark.createDataFrame(contacts, "id long, display_name string")).collect()
    want = searched(activities, links, contacts)
    assert sorted(map(tuple, got)) == sorted(want)
    assert {r[:2] for r in want} == {(1, 1), (1, 2), (2, 3), (4, 6), (5, 7), (6, 8), (7, 9), (8, 10), (9, 11), (11, 1), (11, 2), (11, 3)}


def test_only_phrases_that_begin_a_name_are_looked_up(spark):
    # Made-up people and notes.
    people = spark.createDataFrame([("ana osterby",), ("(li)",), ("one two three four",)], "name string")
    notes = [(1, "zero one two three five"), (2, "one two ana. li2 liam"), (3, "ana osterby, li and li"), (4, "..."), (5, "東京 li"), (6, "one two"), (7, "three")]
    names = people.withColumn("opening", mentions.opening("name"))
    got = mentions.with_openings(spark.createDataFrame(notes, "id long, text string").coalesce(1), names).collect()
    opening = {r.name: r.opening for r in names.collect()}
    assert {r.id: set(r.openings) for r in got} == {
        1: {opening["one two three four"]}, 3: {opening["ana osterby"], opening["(li)"]}, 5: {opening["(li)"]}}


def test_no_rows(spark):
    empty = [spark.createDataFrame([], s) for s in (
        "id long, subject string, details string", "activity_id long, contact_id long", "id long, display_name string")]
    assert mentions.contact_mentions(*empty).collect() == []
