"""Publishing: all-or-nothing sync, reconciliation, keyed merges, backfill, snapshots."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from activity_analytics import jobs
from activity_analytics.plans import refresh, reports
from activity_analytics.session import fresh_folder
from activity_analytics.sources.monthly import MonthlyTable
from activity_analytics.sources.tables import Tables
from activity_analytics.sources.versioned import VersionedTable


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_sync_replaces_rows_only_when_valid(spark, odd):
    target = fresh_folder(spark, "t-sync")
    store = spark.read.parquet(f"{odd}/report_store.parquet")
    extract = jobs.downstream_report(spark, odd)
    summary = jobs.report_sync(spark, odd, target=target).first()
    n, bad = refresh.extract_counts(extract)
    assert (summary.extracted_rows, summary.invalid_rows) == (n, bad)
    table = VersionedTable(spark, target)
    if bad == 0 and n > 0:
        assert summary.written and _bag(table.read()) == _bag(extract)
    else:
        assert not summary.written and _bag(table.read()) == _bag(store)
    assert summary.target_rows == table.read().count()
    again = jobs.report_sync(spark, odd, target=target).first()
    assert again.target_rows == summary.target_rows


def test_invalid_or_empty_extract_leaves_target_unchanged(spark, odd):
    target = VersionedTable(spark, fresh_folder(spark, "t-guard"))
    store = spark.read.parquet(f"{odd}/report_store.parquet")
    extract = jobs.downstream_report(spark, odd)
    broken = extract.withColumn("Activity_Type_act", F.lit(None).cast("int"))
    lo, hi = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
    s1 = refresh.sync(spark, broken, target, lo, hi, store).first()
    assert not s1.written and s1.invalid_rows == s1.extracted_rows
    empty = jobs.downstream_report(spark, odd, "20000101", "20000101")
    s2 = refresh.sync(spark, empty, target, lo, hi, store).first()
    assert not s2.written and s2.extracted_rows == 0
    assert _bag(target.read()) == _bag(store)


def test_dry_run_writes_nothing(spark, odd):
    target = fresh_folder(spark, "t-dry")
    s = jobs.report_sync_dry_run(spark, odd, target=target).first()
    assert not s.written and s.target_rows == spark.read.parquet(f"{odd}/report_store.parquet").count()
    assert not VersionedTable(spark, target).exists()


def test_load_reconciliation_passes(spark, odd):
    rows = {r.check: (r.passed, r.observed) for r in jobs.load_reconciliation(spark, odd).collect()}
    assert rows["column_names"] == (True, 9)
    assert rows["row_count"] == (True, jobs.downstream_report(spark, odd).count())


def test_upsert_ends_equal_to_the_full_report_and_is_idempotent(spark, odd):
    root = fresh_folder(spark, "t-upsert")
    final = jobs.report_upsert_by_activity(spark, odd, root=root)
    full = jobs.activity_report(spark, odd)
    assert final.columns == full.columns
    assert _bag(final) == _bag(full)
    again = jobs.report_upsert_by_activity(spark, odd, windows=(("20240401", "20241231"),), root=root)
    assert _bag(again) == _bag(full)


def test_backfill_equals_report_and_resumes(spark, odd):
    root = fresh_folder(spark, "t-backfill")
    t = Tables(spark, odd)
    inputs = (t.activity, t.activity_contact, t.contact, t.email)
    calls = []

    def report_for(a, b):
        calls.append((a, b))
        return reports.activity_report(*inputs, a, b)

    first, last = dt.date(2023, 1, 1), dt.date(2024, 12, 31)
    # A run that stops after its first chunk: only 2023 gets recorded.
    refresh.daily_backfill(spark, report_for, root, first, dt.date(2023, 12, 31), chunk_days=365)
    calls.clear()
    result = refresh.daily_backfill(spark, report_for, root, first, last, chunk_days=365)
    # The resumed run rebuilds only the days not yet recorded.
    assert calls[:-1] and all(a >= dt.date(2024, 1, 1) for a, _ in calls[:-1])
    full = reports.activity_report(*inputs, first, last)
    assert _bag(result.drop("report_date").select(full.columns)) == _bag(full)
    assert result.where(F.col("report_date") != F.to_date("civicrm_activity_activity_date_time")).count() == 0


def test_snapshot_counts_and_rejects_wrong_types(spark, odd):
    root = fresh_folder(spark, "t-snap")
    counts = {r.table_name: (r.rows_read, r.rows_written) for r in
              jobs.source_snapshot(spark, odd, root=root).collect()}
    for name, (read, written) in counts.items():
        assert read == written == spark.read.parquet(f"{odd}/{name}.parquet").count()
    snap = VersionedTable(spark, f"{root}/snapshot_date=2025-01-01")
    days = spark.read.parquet(f"{snap.root}/{snap.current_version()}/activity")
    assert "activity_day" in days.columns
    t = Tables(spark, odd)
    tables = {n: getattr(t, n) for n in ("activity", "activity_contact", "contact", "email", "address")}
    tables["contact"] = tables["contact"].withColumn("id", F.col("id").cast("string"))
    with pytest.raises(TypeError):
        refresh.source_snapshot(spark, tables, root, dt.date(2025, 1, 1))


def test_backfill_follows_deleted_and_moved_activities(spark, odd, tmp_path):
    tables = {n: spark.read.parquet(f"{odd}/{n}.parquet") for n in ("activity", "activity_contact", "contact", "email")}
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    window = ("20240101", "20241231")
    root = fresh_folder(spark, "t-rebuild")
    first = jobs.report_daily_backfill(spark, str(tmp_path), *window, root=root)
    per_day = {r.report_date: r["count"] for r in first.groupBy("report_date").count().collect()}
    alone = min(d for d, n in per_day.items() if n == 1)
    gone = first.where(F.col("report_date") == F.lit(alone)).first().civicrm_activity_id
    moved = first.where(F.col("report_date") != F.lit(alone)).orderBy("civicrm_activity_id").first().civicrm_activity_id
    late = F.lit("2030-01-01 00:00:00").cast("timestamp_ntz")
    is_moved = F.col("id") == moved
    changed = tables["activity"].where(F.col("id") != gone).withColumns({
        "activity_date_time": F.when(is_moved, F.lit("2024-02-29 12:00:00").cast("timestamp_ntz")).otherwise(
            F.col("activity_date_time")),
        "modified_date": F.when(is_moved, late).otherwise(F.col("modified_date"))})
    after = str(tmp_path / "after")
    changed.write.parquet(f"{after}/activity.parquet")
    for name in ("activity_contact", "contact", "email"):
        tables[name].write.parquet(f"{after}/{name}.parquet")
    again = jobs.report_daily_backfill(spark, after, *window, root=root, rebuild_since="20300101000000")
    full = jobs.activity_report(spark, after, *window)
    assert _bag(again.select(full.columns)) == _bag(full)
    progress = spark.read.parquet(f"{root}/_progress")
    assert progress.groupBy("day").count().where("count > 1").count() <= 3


def test_valid_extract_is_published_in_the_targets_own_types(spark):
    columns = refresh.DOWNSTREAM_SCHEMA
    row = ("a", "t", "s@x", "t@x", 35, "subject", dt.datetime(2024, 1, 2), 1, "details")
    target = VersionedTable(spark, fresh_folder(spark, "t-types"))
    wide = spark.createDataFrame([row], columns).withColumn("Activity_Type_act", F.col("Activity_Type_act").cast("bigint"))
    target.ensure(wide.schema, wide)
    extract = spark.createDataFrame([row, row], columns)
    for _ in range(2):
        summary = refresh.sync(spark, extract, target, dt.date(2024, 1, 1), dt.date(2024, 1, 31)).first()
        assert summary.written and summary.target_rows == 2
        assert dict(target.read().dtypes)["Activity_Type_act"] == "bigint"


def test_merge_spreads_a_month_and_publishes_all_months_at_once(spark, monkeypatch):
    schema = "id long, at timestamp_ntz, value string"
    empty = spark.createDataFrame([], schema)
    table = MonthlyTable(spark, fresh_folder(spark, "t-monthly"), empty.schema, "id", "at")
    rows = spark.range(1000).select("id", F.lit("2024-05-01 00:00:00").cast("timestamp_ntz").alias("at"),
                                    F.lit("old").alias("value"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table.merge(rows, rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(table.read().inputFiles()) > 1
    before = _bag(table.read())
    moved = rows.where("id < 10").withColumns({
        "at": F.lit("2024-06-01 00:00:00").cast("timestamp_ntz"), "value": F.lit("new")})

    def stop(*args):
        raise RuntimeError("stopped before publishing")

    with monkeypatch.context() as patched:
        patched.setattr(table._fs, "write_atomic", stop)
        with pytest.raises(RuntimeError):
            table.merge(moved, moved)
    assert _bag(table.read()) == before
    table.merge(moved, moved)
    assert _bag(table.read()) == _bag(rows.where("id >= 10").union(moved))
    table.merge(empty, rows)
    assert table.read().count() == 0
