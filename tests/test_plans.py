"""Plan shape and invariants of the activity report."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from itertools import takewhile

import pytest

from activity_analytics import jobs
from activity_analytics.plans import reports
from activity_analytics.sources.tables import Tables


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_report_plan_is_jvm_only_and_pushes_filters(spark, sf001):
    plan = _plan(jobs.activity_report(spark, sf001))
    assert "EvalPython" not in plan
    assert "Expand" not in plan
    assert "address.parquet" not in plan
    assert "GreaterThanOrEqual(activity_date_time,2024-01-01T00:00)" in plan
    assert "EqualTo(is_test,0)" in plan


def test_report_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.activity_report(spark, sf001))
    blocks = plan.split("\n\n")
    link_scans = [b for b in blocks if "Scan parquet" in b and "activity_contact.parquet" in b]
    assert link_scans
    for b in link_scans:
        assert "ReadSchema: struct<activity_id:bigint,contact_id:bigint,record_type_id:int>" in b
    activity_scans = [b for b in blocks if "Scan parquet" in b and "/activity.parquet" in b]
    assert activity_scans and all("original_id" not in b and "modified_date" not in b for b in activity_scans)


@pytest.mark.parametrize("threshold", ["10485760", "-1"])
def test_one_day_report_does_not_shuffle_the_links(spark, sf001, threshold):
    """Its few activities are sent to the links, also where Spark takes the activities for too many."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        plan = jobs.activity_report(spark, sf001, "20240101", "20240101")._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    scan = next(i for i, line in enumerate(plan) if "Scan parquet [activity_id" in line or "FileScan parquet [activity_id" in line)
    above, level = [], depth[scan]
    for i in range(scan - 1, -1, -1):
        if depth[i] < level:
            above.append(plan[i])
            level = depth[i]
    until_join = above[:next(i for i, line in enumerate(above) if "Join" in line) + 1]
    assert "BroadcastHashJoin" in until_join[-1] and not any("Exchange" in line for line in until_join)


def test_repeated_links_and_partitioning_do_not_change_the_report(spark, odd):
    t = Tables(spark, odd)
    window = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    base = reports.activity_report(t.activity, t.activity_contact, t.contact, t.email, *window)
    doubled = reports.activity_report(
        t.activity, t.activity_contact.unionByName(t.activity_contact).repartition(3),
        t.contact.repartition(5), t.email, *window)
    assert Counter(map(tuple, doubled.collect())) == Counter(map(tuple, base.collect()))


def test_one_row_per_qualifying_activity(spark, odd):
    report = jobs.activity_report(spark, odd)
    ids = [r.civicrm_activity_id for r in report.select("civicrm_activity_id").collect()]
    assert len(ids) == len(set(ids))
    qualifying = {r.activity_id for r in jobs.excluded_activity_reasons(spark, odd).collect()
                  if r.reason == "kept"}
    assert set(ids) == qualifying


@pytest.mark.parametrize("job", [jobs.report_page, jobs.staged_report])
def test_lists_are_built_for_the_page_only(spark, odd, job):
    plan = job(spark, odd)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    lists = next(i for i, line in enumerate(plan) if "Aggregate" in line and "collect_set(CASE" in line)
    below = takewhile(lambda i: depth[i] > depth[lists], range(lists + 1, len(plan)))
    assert any("GlobalLimit" in plan[i] for i in below)
