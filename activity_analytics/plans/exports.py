"""Report exports: CSV publication and the checking and loading of uploaded files.

Uploaded export files are rows of ``export_files`` holding whole CSV texts.
Each text is split into records by ``csv_records``; the records are then
exploded with their position, so numbering, header matching, conversion
and quarantine are ordinary column expressions spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activity_analytics.functions.dates import compact_to_timestamp, dashed_to_timestamp
from activity_analytics.plans.reports import DOWNSTREAM_COLUMNS, DOWNSTREAM_NAMES, REPORT_COLUMNS
from activity_analytics.sources.csv_files import all_text, read_csv, write_csv
from activity_analytics.sources.csv_text import file_texts_parsed
from activity_analytics.sources.large_csv import file_records

SNAPSHOT_HEADER = ("civicrm_activity_id", "civicrm_activity_activity_date_time")
BOM = "﻿"
MAX_TEXT = 255


def export_report_csv(report: DataFrame, path: str) -> DataFrame:
    """Write ``report`` as CSV to ``path`` and return its records read back as text."""
    write_csv(report, path)
    return read_csv(report.sparkSession, path, all_text(report.schema))


def roundtrip_csv(report: DataFrame, path: str) -> DataFrame:
    """Write ``report`` as CSV to ``path`` and read it back with the report's own types."""
    write_csv(report, path)
    return read_csv(report.sparkSession, path, report.schema)


def csv_file_checks(spark: SparkSession, path: str) -> DataFrame:
    """Header and record checks for each CSV file under ``path``, of any size.

    Files are listed apart from their records, as a scan skips empty ones; those fail too.
    """
    names = spark.read.text(path).inputFiles()
    files = spark.createDataFrame([(name,) for name in names], "path string")
    records = (spark.read.schema("first_field string").option("multiLine", True).option("escape", '"').csv(path)
               .groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("records")))
    n = F.coalesce("records", F.lit(0))
    # Both listings write a path as a URI, one of them with an empty authority.
    key = F.regexp_replace("path", "^file:/+", "file:/")
    return files.withColumn("path", key).join(records.withColumn("path", key), "path", "left").select(
        F.xxhash64("path").alias("file_id"), "path", (n > 0).alias("header_present"),
        F.greatest(n - 1, F.lit(0)).cast("bigint").alias("record_count"), (n > 1).alias("passed"))


def csv_files_at(spark: SparkSession, path: str) -> DataFrame:
    """CSV files under ``path`` as upload rows (file_id, path, written_at, body), one per file.

    Each file is read whole, so a quoted field may span lines; the id is a
    hash of the file's path, stable across runs.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("written_at"),
        F.col("value").alias("body"),
    )
    return raw.select(F.xxhash64("path").alias("file_id"), "path", "written_at", "body")


def _parsed(files: DataFrame) -> DataFrame:
    return file_texts_parsed(files.select("file_id", "path", "body"), "body")


def export_file_validation(files: DataFrame) -> DataFrame:
    """Per file: a header record with a field, and at least one data record."""
    recs = F.col("records")
    n = F.coalesce(F.size(recs), F.lit(0))
    header = F.coalesce((n > 0) & (F.size(F.get(recs, 0)) > 0), F.lit(False))
    count = F.greatest(n - 1, F.lit(0)).cast("bigint")
    return _parsed(files).select(
        "file_id", "path", header.alias("header_present"), count.alias("record_count"),
        (header & (count > 0)).alias("passed"))


def _data_records(files: DataFrame) -> DataFrame:
    """One row per data record: file, 1-based number (blank lines counted), fields, header."""
    parsed = _parsed(files).where(F.size("records") > 0)
    first = F.get(F.col("records"), 0)
    header = F.concat(
        F.array(F.regexp_replace(F.get(first, 0), "^" + BOM, "")), F.slice(first, F.lit(2), F.size(first)))
    with_header = parsed.select(
        "file_id", first.alias("raw_header"), header.alias("header"),
        F.posexplode(F.slice("records", F.lit(2), F.size("records"))).alias("pos", "fields"))
    return with_header.select(
        "file_id", (F.col("pos") + 1).cast("int").alias("record_no"), "fields",
        "raw_header", "header")


def _is_header(col: Column, names) -> Column:
    return col == F.array(*[F.lit(n) for n in names])


def snapshot_timestamp_parse(files: DataFrame) -> DataFrame:
    """Records of two-column snapshot files with ids and compact times parsed."""
    recs = _data_records(files).where(_is_header(F.col("raw_header"), SNAPSHOT_HEADER))
    first, second = F.get(F.col("fields"), 0), F.get(F.col("fields"), 1)
    return recs.where(F.size("fields") > 0).select(
        "file_id", "record_no",
        F.when(first.rlike(r"\A-?[0-9]+\z"), first.try_cast("bigint")).alias("activity_id"),
        compact_to_timestamp(second).alias("activity_date_time"))


def classified_records(files: DataFrame) -> DataFrame:
    """Data records of report-shaped files in downstream form, with a rejection ``reason`` or NULL."""
    return classify(_data_records(files))


def classify(recs: DataFrame, fraction: bool = False) -> DataFrame:
    """``recs`` (file_id, record_no, fields, header) in downstream form, with a rejection ``reason`` or NULL.

    With ``fraction`` a date may have a fraction of a second.
    """
    is9 = _is_header(F.col("header"), DOWNSTREAM_NAMES)
    is14 = _is_header(F.col("header"), REPORT_COLUMNS)
    recs = recs.where(is9 | is14).where(F.size("fields") > 0)
    width = F.size("header")

    def value(name: str) -> Column:
        report_pos = REPORT_COLUMNS.index(
            next(r for r, d in DOWNSTREAM_COLUMNS if d == name))
        picked = F.when(width == 9, F.get(F.col("fields"), DOWNSTREAM_NAMES.index(name))).otherwise(
            F.get(F.col("fields"), report_pos))
        return F.when(picked != "", picked)

    vals = {n: value(n) for n in DOWNSTREAM_NAMES}
    typ, status, date = vals["Activity_Type_act"], vals["Activity_Status_act"], vals["Activity_Date_act"]

    def too_long(c: Column) -> Column:
        return F.coalesce(F.length(c) > MAX_TEXT, F.lit(False))

    reason = (
        F.when(F.size("fields") != width, "field_count")
        .when(whole_number(typ).isNull(), "type")
        .when(whole_number(status).isNull(), "status")
        .when(dashed_to_timestamp(date, fraction).isNull(), "date")
        .when(too_long(vals["Subject_act"]), "subject_length")
        .when(too_long(vals["Source_Email_act"]) | too_long(vals["Target_Email_act"]), "email_length")
    )
    out = []
    for n in DOWNSTREAM_NAMES:
        v = vals[n]
        if n in ("Activity_Type_act", "Activity_Status_act"):
            v = whole_number(v)
        elif n == "Activity_Date_act":
            v = dashed_to_timestamp(v, fraction)
        out.append(v.alias(n))
    return recs.select("file_id", "record_no", reason.alias("reason"), *out)


def whole_number(text: Column, dtype: str = "int") -> Column:
    """A decimal integer's value; NULL for any other text."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(dtype))


def report_records(files: DataFrame) -> DataFrame:
    """Typed records of files in the report's own form: file_id, record_no, written_at and its 14 columns.

    Records of another width, or without a valid activity id, type, status or date, are left out.
    Text may have any length.
    """
    recs = _data_records(files).where(_is_header(F.col("header"), REPORT_COLUMNS) & (F.size("fields") == len(REPORT_COLUMNS)))
    raw = {c: F.get(F.col("fields"), i) for i, c in enumerate(REPORT_COLUMNS)}
    types = {"civicrm_activity_id": "bigint", "civicrm_activity_source_record_id": "bigint",
             "civicrm_activity_activity_type_id": "int", "civicrm_activity_status_id": "int"}
    typed = {c: whole_number(v, types[c]) if c in types else dashed_to_timestamp(v)
             if c == "civicrm_activity_activity_date_time" else F.when(v != "", v) for c, v in raw.items()}
    no_source = raw["civicrm_activity_source_record_id"] == ""
    rows = recs.select("file_id", "record_no", no_source.alias("no_source"), *[v.alias(c) for c, v in typed.items()])
    valid = rows.where("no_source OR civicrm_activity_source_record_id IS NOT NULL").dropna(subset=[
        "civicrm_activity_id", "civicrm_activity_activity_type_id", "civicrm_activity_status_id",
        "civicrm_activity_activity_date_time"])
    return valid.drop("no_source").join(files.select("file_id", "written_at"), "file_id")


def export_file_import(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the data records of report-shaped files into (loaded, quarantined)."""
    rows = classified_records(files)
    loaded = rows.where(F.col("reason").isNull()).drop("reason")
    quarantined = rows.where(F.col("reason").isNotNull()).select("file_id", "record_no", "reason")
    return loaded, quarantined


def load_export_files(spark: SparkSession, files: DataFrame, staging: str, quarantine: str) -> DataFrame:
    """Write loaded records to ``staging`` and rejects to ``quarantine``, replacing both.

    Returns the staging table as re-read, so a rerun replaces rather than adds.
    """
    # Parsed once and kept for both writes; a lost block is recomputed from the files.
    rows = classified_records(files).persist()
    try:
        rows.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(staging)
        rows.where(F.col("reason").isNotNull()).select("file_id", "record_no", "reason").write.mode(
            "overwrite").parquet(quarantine)
    finally:
        rows.unpersist()
    return spark.read.schema(IMPORT_SCHEMA).parquet(staging)


def load_large_csv(spark: SparkSession, path: str, staging: str, quarantine: str) -> DataFrame:
    """Load one report-shaped CSV file of any size into ``staging``, and its misfits into ``quarantine``.

    Many tasks read the file.  ``record_no`` counts its data records from 1.
    A file without the report's header or without data records raises ``ValueError``.
    """
    records = file_records(spark, path)
    head = [r.fields for r in records.where("record_no < 2").orderBy("record_no").collect()]
    header = [head[0][0].removeprefix(BOM), *head[0][1:]] if head and head[0] else []
    if header not in ([*DOWNSTREAM_NAMES], [*REPORT_COLUMNS]):
        raise ValueError(f"{path} does not begin with the header of a report")
    if len(head) < 2:
        raise ValueError(f"{path} has no data records")
    rows = classify(records.where("record_no > 0").select(
        F.lit(0).alias("file_id"), "record_no", "fields", F.array(*map(F.lit, header)).alias("header")), fraction=True)
    rows.where("reason IS NULL").drop("file_id", "reason").write.mode("errorifexists").parquet(staging)
    rows.where("reason IS NOT NULL").select("record_no", "reason").write.mode("errorifexists").parquet(quarantine)
    return spark.read.parquet(staging)


IMPORT_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("record_no", T.IntegerType())]
    + [T.StructField(n, T.IntegerType() if n in ("Activity_Type_act", "Activity_Status_act")
                     else T.TimestampNTZType() if n == "Activity_Date_act" else T.StringType())
       for n in DOWNSTREAM_NAMES]
)
