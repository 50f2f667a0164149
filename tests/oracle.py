"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

from activity_analytics import SEPARATOR

TABLES = ("activity", "activity_contact", "contact", "email", "address", "export_files", "report_store", "report_build",
          "link_change", "contact_change", "email_change")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, is_list: bool):
    if is_list and isinstance(value, str):
        return tuple(sorted(value.split(SEPARATOR)))
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records, columns, list_columns=()) -> Counter:
    idx = [c in list_columns for c in columns]
    return Counter(tuple(_norm(v, f) for v, f in zip(r, idx)) for r in records)


def assert_same(spark_df, con, sql: str, list_columns=()):
    cols = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()], cols, list_columns)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == cols, f"columns differ: {names} vs {cols}"
    want = rows_of(res.fetchall(), names, list_columns)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]}, extra {list(extra)[:2]}"
    )
    return sum(got.values())
