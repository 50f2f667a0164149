"""Declared table types: lossless widenings pass, anything else is rejected."""

from __future__ import annotations

import datetime as dt

import pytest

from activity_analytics.sources.tables import SCHEMAS, conform


def test_boolean_flags_become_integers(spark):
    # Made-up link and contact rows as a database driver might deliver them.
    df = spark.createDataFrame([(1, 2, 3)], "activity_id int, contact_id bigint, record_type_id int")
    out = conform(df, "activity_contact")
    assert out.schema == SCHEMAS["activity_contact"]
    contact = spark.createDataFrame(
        [(1, "Individual", "Doe, Jo", "Jo Doe", True, dt.datetime(2024, 1, 1), "extra")],
        "id bigint, contact_type string, sort_name string, display_name string, is_deleted boolean, "
        "created_date timestamp_ntz, unused string")
    row = conform(contact, "contact").first()
    assert row.is_deleted == 1 and "unused" not in row.asDict()


def test_wrong_or_missing_columns_are_rejected(spark):
    zoned = spark.createDataFrame([(1, "p", dt.datetime(2024, 1, 1), "b")],
                                  "file_id bigint, path string, written_at timestamp, body string")
    with pytest.raises(TypeError, match="written_at"):
        conform(zoned, "export_files")
    missing = spark.createDataFrame([(1,)], "activity_id bigint")
    with pytest.raises(TypeError, match="contact_id"):
        conform(missing, "activity_contact")


def test_bad_arguments_are_rejected(spark):
    from pyspark.sql import functions as F

    from activity_analytics.operators.skew import salted_join
    from activity_analytics.plans.reports import report_page

    df = spark.createDataFrame([(1,)], "civicrm_activity_id bigint")
    with pytest.raises(ValueError):
        report_page(df, F.lit(1), offset=-1)
    with pytest.raises(ValueError):
        salted_join(df, df, "civicrm_activity_id", "full")
