"""Queries checked by laws, brute force or error bounds rather than SQL."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from activity_analytics import SEPARATOR, jobs
from activity_analytics.functions.dates import day_window, parse_compact
from activity_analytics.operators.skew import salted_join
from activity_analytics.plans import contacts
from activity_analytics.plans.reports import LIST_COLUMNS

from .oracle import duck


def _key(text: str) -> str:
    d = unicodedata.normalize("NFD", text)
    return "".join(c for c in d if not unicodedata.combining(c)).casefold().rstrip(" ")


def _split(v):
    return [] if v is None else v.split(SEPARATOR)


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_collated_report_laws(spark, odd):
    plain = {r["civicrm_activity_id"]: r for r in jobs.activity_report(spark, odd).collect()}
    collated = {r["civicrm_activity_id"]: r for r in jobs.collated_activity_report(spark, odd).collect()}
    assert plain.keys() == collated.keys()
    folded = {LIST_COLUMNS[i] for i in (0, 1, 5, 6)}
    for aid, row in collated.items():
        for c in row.asDict():
            if c in folded:
                keys = [_key(v) for v in _split(row[c])]
                assert len(keys) == len(set(keys)), (aid, c)
                assert set(keys) == {_key(v) for v in _split(plain[aid][c])}, (aid, c)
            else:
                assert row[c] == plain[aid][c], (aid, c)


def test_staged_report_is_a_page_of_resolvable_activities(spark, odd):
    page = jobs.staged_report(spark, odd).collect()
    collated = {r["civicrm_activity_id"]: r for r in jobs.collated_activity_report(spark, odd).collect()}
    resolvable = {aid for aid, r in collated.items() if any(r[c] is not None for c in LIST_COLUMNS)}
    assert len(page) == min(50, len(resolvable))
    for r in page:
        assert r["total_rows"] == len(resolvable)
        assert r["civicrm_activity_id"] in resolvable
        assert r.asDict() | {} == collated[r["civicrm_activity_id"]].asDict() | {"total_rows": r["total_rows"]}


def test_report_pages_partition_the_report(spark, odd):
    report = {r["civicrm_activity_id"] for r in jobs.activity_report(spark, odd).collect()}
    seen = []
    for offset in range(0, len(report) + 50, 50):
        page = jobs.report_page(spark, odd, offset=offset, size=50).collect()
        seen += [r["civicrm_activity_id"] for r in page]
        assert all(r["total_rows"] == len(report) for r in page)
    assert seen == sorted(report)


def test_contact_name_variants_brute_force(spark, odd):
    names = [r["sort_name"] for r in spark.read.parquet(f"{odd}/contact.parquet").collect()]
    groups = defaultdict(Counter)
    for n in names:
        if n is not None:
            k = unicodedata.normalize("NFD", n)
            k = "".join(c for c in k if not unicodedata.combining(c)).casefold().strip()
            groups[k][n] += 1
    want = {k: (len(v), sum(v.values())) for k, v in groups.items() if len(v) >= 2}
    got = {r["name_key"]: (r["spellings"], r["contacts"]) for r in jobs.contact_name_variants(spark, odd).collect()}
    assert got == want


def test_email_clusters_are_connected_components(spark):
    # Made-up contacts and addresses for the test; 6 has only an invalid address.
    contact = spark.createDataFrame([(i,) for i in range(1, 9)], "id bigint")
    email = spark.createDataFrame([
        (1, " A@x.org"), (2, "a@X.org "), (2, "b@y.org"), (3, "B@y.org"), (4, "c@z.org"),
        (5, "c@z.org"), (6, "n/a"), (7, "n/a"), (8, "x@"), (99, "c@z.org"), (None, "a@x.org"),
    ], "contact_id bigint, email string")
    got = {r["contact_id"]: (r["cluster_id"], r["size"])
           for r in contacts.contact_email_clusters(spark, contact, email).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2)}


def test_approx_daily_distinct_contacts_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).execute("""
        WITH q AS (SELECT id, CAST(activity_date_time AS DATE) AS day FROM activity
          WHERE is_test = 0 AND is_deleted = 0 AND is_current_revision = 1 AND activity_type_id IN (35, 36, 7)
            AND activity_date_time >= TIMESTAMP '2021-01-01' AND activity_date_time < TIMESTAMP '2025-01-01')
        SELECT q.day, count(DISTINCT l.contact_id) FROM q JOIN activity_contact l ON l.activity_id = q.id
        WHERE l.record_type_id IN (1, 2, 3) AND l.contact_id IN (SELECT id FROM contact) GROUP BY q.day
    """).fetchall())
    got = {r["day"]: r["contacts_estimate"] for r in jobs.approx_daily_distinct_contacts(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_busiest_contacts_shares(spark, sf001):
    rows = duck(sf001).execute("""
        WITH q AS (SELECT id FROM activity
          WHERE is_test = 0 AND is_deleted = 0 AND is_current_revision = 1 AND activity_type_id IN (35, 36, 7)
            AND activity_date_time >= TIMESTAMP '2021-01-01' AND activity_date_time < TIMESTAMP '2025-01-01'),
        l AS (SELECT contact_id FROM activity_contact WHERE record_type_id IN (1, 2, 3) AND activity_id IN (SELECT id FROM q))
        SELECT contact_id, count(*) / (SELECT count(*) FROM l) FROM l GROUP BY contact_id
    """).fetchall()
    share = dict(rows)
    got = {r["contact_id"]: r["share_estimate"] for r in jobs.approx_busiest_contacts(spark, sf001).collect()}
    assert {c for c, s in share.items() if s >= 0.01} <= got.keys()
    assert all(share[c] >= 0.009 and abs(share[c] - s) <= 0.001 for c, s in got.items())


def test_approx_list_size_quantiles_ranks(spark, sf001):
    sizes = defaultdict(list)
    for role, n in duck(sf001).execute("""
        WITH q AS (SELECT id FROM activity
          WHERE is_test = 0 AND is_deleted = 0 AND is_current_revision = 1 AND activity_type_id IN (35, 36, 7)
            AND activity_date_time >= TIMESTAMP '2021-01-01' AND activity_date_time < TIMESTAMP '2025-01-01'),
        p AS (SELECT DISTINCT activity_id, record_type_id, contact_id FROM activity_contact
              WHERE record_type_id IN (1, 2, 3) AND contact_id IN (SELECT id FROM contact))
        SELECT r.role, (SELECT count(*) FROM p WHERE p.activity_id = q.id AND p.record_type_id = r.role)
        FROM q CROSS JOIN (VALUES (1), (2), (3)) r(role)
    """).fetchall():
        sizes[role].append(n)
    for r in jobs.approx_list_size_quantiles(spark, sf001).collect():
        vals = sorted(sizes[r["record_type_id"]])
        assert r["max_size"] == vals[-1]
        for p, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            lo = sum(v < r[col] for v in vals)
            hi = sum(v <= r[col] for v in vals)
            target = p * len(vals)
            assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals) + 1, (r, col)


def test_report_store_diff_counts_copies(spark, odd):
    cols = ["Assignee_Name_act", "Target_Name_act", "Source_Email_act", "Target_Email_act", "Activity_Type_act",
            "Subject_act", "Activity_Date_act", "Activity_Status_act", "Activity_Details_act"]
    old = Counter(tuple(r) for r in spark.read.parquet(f"{odd}/report_store.parquet").select(cols).collect())
    new = Counter(tuple(r) for r in jobs.downstream_report(spark, odd).collect())
    want = Counter()
    for row in old.keys() | new.keys():
        a, b = old[row], new[row]
        if a != b:
            want[row + ("added" if b > a else "removed", abs(b - a))] += 1
    got = Counter(tuple(r) for r in jobs.report_store_diff(spark, odd).collect())
    assert got == want


@pytest.mark.parametrize("rows_per_salt", [1_000_000, 10])
def test_salted_join_equals_plain_join_under_skew(spark, monkeypatch, rows_per_salt):
    from activity_analytics.operators import skew

    monkeypatch.setattr(skew, "SAMPLED_ONE_IN", 1)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", rows_per_salt)
    # Made-up links where contact 1 holds most rows.
    links = spark.range(0, 5000).select(
        F.col("id").alias("activity_id"),
        F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id") % 97).cast("bigint").alias("contact_id"))
    people = spark.range(0, 90).select(F.col("id").alias("contact_id"), (F.col("id") * 2).alias("v"))
    for how in ("inner", "left"):
        salted = salted_join(links, people, "contact_id", how, spread_by=F.col("activity_id"))
        plain = links.join(people, "contact_id", how)
        assert Counter(tuple(r) for r in salted.select(plain.columns).collect()) == \
            Counter(tuple(r) for r in plain.collect())


@pytest.mark.parametrize("name", ["activity_report", "target_detail", "dangling_links",
                                  "contact_co_participation", "contact_last_activity"])
def test_salted_plans_match_sql_when_every_contact_is_heavy(spark, odd, monkeypatch, name):
    from activity_analytics.operators import skew
    from activity_analytics.plans import reference_sql
    from activity_analytics.plans.reports import LIST_COLUMNS as LISTS

    from .oracle import assert_same

    monkeypatch.setattr(skew, "SAMPLED_ONE_IN", 1)
    df = getattr(jobs, name)(spark, odd)
    assert_same(df, duck(odd), reference_sql(name), LISTS if name == "activity_report" else ())


@pytest.mark.parametrize("start,end", [("2022011", "20220101"), ("2022-01-01", "20220101"),
                                        ("20221399", "20221399"), ("20220102", "20220101")])
def test_bad_windows_are_rejected(start, end):
    with pytest.raises(ValueError):
        day_window(start, end)


@pytest.mark.parametrize("bound", ["2022010100000", "20220101246000", "2022-01-01 00:00", "20220230000000"])
def test_bad_compact_bounds_are_rejected(bound):
    with pytest.raises(ValueError):
        parse_compact(bound)


def test_day_window_keeps_the_whole_last_second(spark):
    # Made-up activity times around the window edges.
    import datetime as dt
    from activity_analytics.operators import filters
    rows = [(1, dt.datetime(2022, 1, 1)), (2, dt.datetime(2022, 1, 1, 23, 59, 59, 500000)),
            (3, dt.datetime(2022, 1, 2)), (4, dt.datetime(2021, 12, 31, 23, 59, 59)), (5, None)]
    df = spark.createDataFrame(rows, "id bigint, activity_date_time timestamp_ntz")
    lo, hi = day_window("20220101", "20220101")
    assert sorted(r.id for r in filters.day_window(df, lo, hi).collect()) == [1, 2]
    inclusive = filters.time_range(df, parse_compact("20220101000000"), parse_compact("20220101235959"))
    assert sorted(r.id for r in inclusive.collect()) == [1]


def test_windowed_sql_binds_the_window(spark, odd):
    statement = """
        SELECT id FROM activity
        WHERE activity_date_time >= CAST(:start AS TIMESTAMP_NTZ)
          AND activity_date_time < CAST(:end_exclusive AS TIMESTAMP_NTZ)"""
    got = {r.id for r in jobs.windowed_sql(spark, odd, statement, "20230601", "20230601").collect()}
    assert got == {r.id for r in jobs.day_window_activities(spark, odd).collect()}


def test_email_clusters_match_union_find_on_the_tables(spark, data_root):
    import re

    d = os.path.join(data_root, "sf0.1")
    ids = {r.id for r in spark.read.parquet(f"{d}/contact.parquet").select("id").collect()}
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner: dict[str, int] = {}
    for r in spark.read.parquet(f"{d}/email.parquet").select("contact_id", "email").collect():
        if r.contact_id not in ids or r.email is None:
            continue
        key = r.email.strip().lower()
        if not re.fullmatch(r"[^@]+@[^@]+", key):
            continue
        if key in owner:
            a, b = find(owner[key]), find(r.contact_id)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            owner[key] = r.contact_id
            find(r.contact_id)
    members: dict[int, list[int]] = defaultdict(list)
    for c in parent:
        members[find(c)].append(c)
    want = {c: (min(m), len(m)) for m in members.values() if len(m) >= 2 for c in m}
    got = {r.contact_id: (r.cluster_id, r.size) for r in jobs.contact_email_clusters(spark, d).collect()}
    assert got == want and want


def test_email_clusters_follow_a_long_chain(spark):
    # Made-up chain for the test: contact i shares one address with contact i + 1.
    n = 40
    contact = spark.createDataFrame([(i,) for i in range(1, n + 1)], "id bigint")
    rows = [(i, f"k{i}@chain.test") for i in range(1, n)] + [(i + 1, f"k{i}@chain.test") for i in range(1, n)]
    email = spark.createDataFrame(rows, "contact_id bigint, email string")
    got = {r.contact_id: (r.cluster_id, r.size) for r in
           contacts.contact_email_clusters(spark, contact, email).collect()}
    assert got == {i: (1, n) for i in range(1, n + 1)}


def test_smoke_check_fails_the_job_on_an_empty_day(spark, odd):
    from activity_analytics.plans.quality import CheckFailed

    with pytest.raises(CheckFailed, match="source_smoke"):
        jobs.run_source_smoke_check(spark, odd, day="20000101")
    row = jobs.source_smoke_check(spark, odd, day="20000101").first()
    assert (row.check, row.passed, row.observed) == ("source_smoke", False, 0)
