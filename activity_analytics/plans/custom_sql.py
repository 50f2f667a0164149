"""Run a caller's own SQL over the tables for a window.

The source tables are registered as temporary views under their own names
and the statement runs through ``spark.sql`` with named parameters, never by
pasting text: ``:start`` and ``:end_exclusive`` are the window bounds as
``yyyy-MM-dd HH:mm:ss`` text, so a statement compares with
``CAST(:start AS TIMESTAMP_NTZ)`` and the session time zone cannot move them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_analytics.functions.dates import ntz
from activity_analytics.sources.tables import Tables


def windowed_sql(spark: SparkSession, data_dir: str, statement: str, start: dt.date, end: dt.date,
                 tables=("activity", "activity_contact", "contact", "email", "address")) -> DataFrame:
    t = Tables(spark, data_dir)
    for name in tables:
        getattr(t, name).createOrReplaceTempView(name)
    args = {
        "start": f"{start.isoformat()} 00:00:00",
        "end_exclusive": f"{(end + dt.timedelta(days=1)).isoformat()} 00:00:00",
    }
    return spark.sql(statement, args=args)


TARGET_DETAIL_SQL = """
SELECT c.sort_name AS civicrm_contact_contact_target, c.id AS civicrm_contact_contact_target_id,
  e.email AS civicrm_email_contact_target_email, a.id AS civicrm_activity_id,
  a.source_record_id AS civicrm_activity_source_record_id, a.activity_type_id AS civicrm_activity_activity_type_id,
  a.subject AS civicrm_activity_activity_subject, a.activity_date_time AS civicrm_activity_activity_date_time,
  a.status_id AS civicrm_activity_status_id, a.details AS civicrm_activity_details,
  p.street_name AS civicrm_address_street_name, p.street_number AS civicrm_address_street_number,
  p.street_address AS civicrm_address_street_address, p.city AS civicrm_address_city,
  p.postal_code AS civicrm_address_postal_code
FROM activity a
JOIN activity_contact l ON l.activity_id = a.id AND l.record_type_id = 3
JOIN contact c ON c.id = l.contact_id
LEFT JOIN email e ON e.contact_id = c.id AND e.is_primary = 1
LEFT JOIN address p ON p.contact_id = c.id AND p.is_primary = 1
WHERE a.is_test = 0 AND a.is_deleted = 0 AND a.is_current_revision = 1 AND a.activity_type_id IN (35, 36, 7)
  AND a.activity_date_time BETWEEN CAST(:start AS TIMESTAMP_NTZ) AND CAST(:end AS TIMESTAMP_NTZ)
"""
"""Targets of the reported activities between two times, both inclusive."""


def timed_sql(spark: SparkSession, data_dir: str, statement: str, start: dt.datetime, end: dt.datetime,
              tables=("activity", "activity_contact", "contact", "email", "address")) -> DataFrame:
    """The rows of ``statement``, under its own column names, with ``:start`` and ``:end`` bound."""
    t = Tables(spark, data_dir)
    for name in tables:
        getattr(t, name).createOrReplaceTempView(name)
    return spark.sql(statement, args={"start": str(start), "end": str(end)})


def window_checks(spark: SparkSession, data_dir: str, statement: str,
                  windows: list[tuple[dt.datetime, dt.datetime]]) -> DataFrame:
    """One row per window: how many columns and rows the statement returns, and whether there are any."""
    checks = []
    for start, end in windows:
        rows = timed_sql(spark, data_dir, statement, start, end)
        checks.append(rows.agg(F.count(F.lit(1)).alias("result_rows")).select(
            ntz(start).alias("window_start"), ntz(end).alias("window_end"),
            F.lit(len(rows.columns)).alias("result_columns"), "result_rows", (F.col("result_rows") > 0).alias("passed")))
    return reduce(DataFrame.union, checks)
