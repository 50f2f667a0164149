"""Comparing stored reports, exact value checks and custom queries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from activity_analytics import jobs
from activity_analytics.functions.dates import compact_to_timestamp, dashed_to_timestamp
from activity_analytics.plans.reports import LIST_COLUMNS
from activity_analytics.plans.versions import KEY


def test_times_ending_in_a_line_feed_are_null(spark):
    row = spark.createDataFrame([("20240101000000\n", "2024-01-01 00:00:00\n")], "a string, b string").select(
        compact_to_timestamp(F.col("a")), dashed_to_timestamp(F.col("b"))).first()
    assert tuple(row) == (None, None)


def test_diff_matches_a_plain_comparison(spark, data_root):
    d = f"{data_root}/odd"
    old, new = ({r[KEY]: r.asDict() for r in spark.read.parquet(f"{d}/{n}.parquet").collect()}
                for n in ("report_old", "report_new"))

    def value(row, c):
        return set(row[c].split("\n\n;") if row[c] is not None else []) if c in LIST_COLUMNS else row[c]

    want = {k: ("added", []) for k in new.keys() - old.keys()} | {k: ("removed", []) for k in old.keys() - new.keys()}
    for k in old.keys() & new.keys():
        if changed := sorted(c for c in old[k] if value(old[k], c) != value(new[k], c)):
            want[k] = ("changed", changed)
    got = {r[KEY]: (r.change, r.changed_columns) for r in jobs.report_diff_by_activity(spark, d).collect()}
    assert got == want


def test_windows_agree_with_target_detail(spark, data_root):
    d = f"{data_root}/odd"
    rows = jobs.windowed_custom_query(spark, d).collect()
    last = next(r for r in rows if r.window_start == dt.datetime(2024, 1, 1))
    detail = jobs.target_detail(spark, d).where("civicrm_activity_activity_date_time <= TIMESTAMP_NTZ '2024-12-31 23:59:59'")
    assert len(rows) == 3 and last.result_columns == 15 and last.result_rows == detail.count()


def test_renamed_column_is_noticed_within_a_session(spark, tmp_path):
    from activity_analytics.sources.tables import read_table

    path = f"{tmp_path}/contact.parquet"
    schema = "id long, contact_type string, sort_name string, display_name string, is_deleted int, created_date timestamp_ntz"
    spark.createDataFrame([], schema).write.parquet(path)
    read_table(spark, str(tmp_path), "contact")
    spark.createDataFrame([], schema.replace("sort_name", "name")).write.mode("overwrite").parquet(path)
    with pytest.raises(TypeError):
        read_table(spark, str(tmp_path), "contact")


def test_empty_files_fail_the_check(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "full.csv").write_text('a,b\r\n1,"two\r\nlines"\r\n')
    got = {r.path.rsplit("/", 1)[1]: (r.passed, r.record_count) for r in jobs.validate_csv_path(spark, str(tmp_path)).collect()}
    assert got == {"empty.csv": (False, 0), "full.csv": (True, 1)}
