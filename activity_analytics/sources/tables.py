"""Typed access to the CRM source tables.

Each table is read from Parquet and conformed to a declared schema.  Ids are
64-bit, codes and 0/1 flags are 32-bit integers and times are zone-less, so
the session time zone can never move a row across a window edge.  Booleans
from a database driver become 0/1; any other mismatch is an error.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, S, TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "activity": _schema(
        ("id", L), ("source_record_id", L), ("activity_type_id", I), ("subject", S),
        ("activity_date_time", TS), ("status_id", I), ("details", S), ("is_test", I),
        ("is_deleted", I), ("is_current_revision", I), ("original_id", L),
        ("created_date", TS), ("modified_date", TS),
    ),
    "activity_contact": _schema(("activity_id", L), ("contact_id", L), ("record_type_id", I)),
    "contact": _schema(
        ("id", L), ("contact_type", S), ("sort_name", S), ("display_name", S),
        ("is_deleted", I), ("created_date", TS),
    ),
    "email": _schema(
        ("id", L), ("contact_id", L), ("location_type_id", I), ("email", S),
        ("is_primary", I), ("on_hold", I),
    ),
    "address": _schema(
        ("id", L), ("contact_id", L), ("location_type_id", I), ("is_primary", I),
        ("street_address", S), ("street_number", I), ("street_name", S), ("city", S),
        ("postal_code", S),
    ),
    "export_files": _schema(("file_id", L), ("path", S), ("written_at", TS), ("body", S)),
    "link_change": _schema(
        ("change_id", L), ("arrived_at", TS), ("op", S), ("activity_id", L), ("contact_id", L), ("record_type_id", I),
    ),
    "contact_change": _schema(("change_id", L), ("arrived_at", TS), ("op", S), ("id", L), ("sort_name", S)),
    "email_change": _schema(
        ("change_id", L), ("arrived_at", TS), ("op", S), ("id", L), ("contact_id", L), ("email", S), ("is_primary", I),
    ),
    "report_build": _schema(("build_id", L), ("report_date", T.DateType()), ("built_at", TS)),
    "signup": _schema(("id", L), ("sort_name", S), ("email", S), ("form", S), ("created_date", TS)),
    "report_store": _schema(
        ("Assignee_Name_act", S), ("Target_Name_act", S), ("Source_Email_act", S),
        ("Target_Email_act", S), ("Activity_Type_act", I), ("Subject_act", S),
        ("Activity_Date_act", TS), ("Activity_Status_act", I), ("Activity_Details_act", S),
    ),
}

SOURCE_TABLES = ("activity", "activity_contact", "contact", "email", "address")

# Lossless widenings accepted on read; everything else must match exactly.
_WIDENINGS = {
    (T.BooleanType(), I), (T.ByteType(), I), (T.ShortType(), I),
    (T.IntegerType(), L), (T.ShortType(), L), (T.ByteType(), L),
}


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared schema of table ``name``.

    Columns keep their declared order; a missing column or a type that is
    neither equal nor a lossless widening raises ``TypeError``.
    """
    declared = SCHEMAS[name]
    if [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in declared.fields]:
        return df
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in declared.fields:
        if field.name not in actual:
            raise TypeError(f"{name}.{field.name} is missing")
        have = actual[field.name]
        if have == field.dataType:
            cols.append(F.col(field.name))
        elif (have, field.dataType) in _WIDENINGS:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            raise TypeError(
                f"{name}.{field.name} has type {have.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return df.select(cols)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from ``data_dir`` with its declared types, checked against its files."""
    return conform(spark.read.parquet(table_path(data_dir, name)), name)


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """Read one table as a stream of arriving files, with its declared types."""
    path = table_path(data_dir, name)
    files = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", files_per_batch)
    # A pattern, because Spark streams a plain path only if it is a folder, and a table may be one file.
    return conform(files.parquet(f"{path[:-1]}[{path[-1]}]"), name)


class Tables:
    """Lazily read tables of one data folder, each read at most once per plan."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
