"""CSV publication, round trips and the parsing of uploaded export files."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from activity_analytics import jobs
from activity_analytics.plans import exports
from activity_analytics.plans.reports import DOWNSTREAM_NAMES, REPORT_COLUMNS
from activity_analytics.session import fresh_folder
from activity_analytics.sources import csv_files
from activity_analytics.sources.csv_files import quote_field, write_csv
from activity_analytics.sources.csv_text import file_texts_parsed, parse_records
from activity_analytics.sources.large_csv import file_records

from .oracle import rows_of


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_roundtrip_keeps_values_except_empty_text(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    report = jobs.activity_report(spark, d)
    back = jobs.csv_roundtrip(spark, d)
    assert back.schema == report.schema
    empty_to_null = report.select([
        F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string"
        else F.col(f.name) for f in report.schema.fields])
    assert rows_of(back.collect(), back.columns) == rows_of(empty_to_null.collect(), back.columns)


def test_export_bytes_follow_the_exchange_format(spark, tmp_path):
    # Made-up rows for the test: text with every character that needs quoting.
    rows = [
        ("a,b", 'say "hi"', "line\nbreak", "cr\r\nlf", " outer ", "", None,
         dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 1, 2, 3, 4, 5, 500000), 7),
    ]
    df = spark.createDataFrame(
        rows, "c1 string, c2 string, c3 string, c4 string, c5 string, c6 string, c7 string, "
              "t1 timestamp_ntz, t2 timestamp_ntz, n bigint")
    out = str(tmp_path / "export")
    write_csv(df, out)
    text = "".join(open(p, newline="").read() for p in sorted(glob.glob(out + "/part-*"))
                   if os.path.getsize(p) > len("c1,c2,c3,c4,c5,c6,c7,t1,t2,n\r\n"))
    assert text == ('c1,c2,c3,c4,c5,c6,c7,t1,t2,n\r\n'
                    '"a,b","say ""hi""","line\nbreak","cr\r\nlf", outer ,,,'
                    '2024-01-02 03:04:05,2024-01-02 03:04:05.500000,7\r\n')


def test_empty_export_still_writes_the_header(spark, data_root, tmp_path):
    out = str(tmp_path / "empty")
    back = jobs.activity_report_csv_export(spark, os.path.join(data_root, "sf0.001"),
                                           "20000101", "20000101", output=out)
    assert back.count() == 0
    files = [p for p in glob.glob(out + "/part-*") if os.path.getsize(p) > 0]
    assert files and all(open(p, newline="").read() == ",".join(REPORT_COLUMNS) + "\r\n" for p in files)


def test_export_records_are_the_report_as_text(spark, data_root):
    d = os.path.join(data_root, "odd")
    records = jobs.activity_report_csv_export(spark, d)
    report = jobs.activity_report(spark, d)
    assert records.columns == list(REPORT_COLUMNS)
    assert all(t == "string" for _, t in records.dtypes)
    got = {r["civicrm_activity_id"]: r for r in records.collect()}
    for r in report.collect():
        g = got[str(r["civicrm_activity_id"])]
        assert g["civicrm_activity_activity_subject"] == (r["civicrm_activity_activity_subject"] or None)
        assert g["civicrm_contact_contact_target"] == r["civicrm_contact_contact_target"]
        ts = r["civicrm_activity_activity_date_time"]
        want = ts.strftime("%Y-%m-%d %H:%M:%S") + (f".{ts.microsecond:06d}" if ts.microsecond else "")
        assert g["civicrm_activity_activity_date_time"] == want
    assert len(got) == report.count()


def test_parse_records_rules():
    assert parse_records("") == []
    assert parse_records("a,b\r\nc\n") == [["a", "b"], ["c"]]
    assert parse_records("h\n\nx\n") == [["h"], [], ["x"]]
    assert parse_records('"q ""x""\r\ny",z') == [['q "x"\r\ny', "z"]]
    assert parse_records("a\rb") == [["a\rb"]]
    assert parse_records('h\n"open, never\nclosed') == [["h"], ["open, never\nclosed"]]
    assert parse_records("﻿a,b") == [["﻿a", "b"]]
    assert parse_records(",\n") == [["", ""]]
    for value in ["plain", "a,b", 'q"q', "x\r\ny", " s "]:
        assert parse_records(quote_field(value) + "\r\n") == [[value]]


# Made-up export uploads for the test: good, blank-first, header-only, BOM and broken files.
DOWN = ",".join(DOWNSTREAM_NAMES)
FILES = [
    (1, "ok.csv", DOWN + "\r\n" + 'a,"t1\n\n;t2",s@x,t@x,35,subj,2024-01-02 03:04:05,2,det\r\n'),
    (2, "blank-first.csv", "\n" + DOWN + "\n"),
    (3, "header-only.csv", DOWN + "\n"),
    (4, "empty.csv", ""),
    (5, "null.csv", None),
    (6, "bom.csv", "﻿" + DOWN + "\n" + ",,,,7,,2023-02-03 00:00:00,1,\n\n" + "x,y\n"
        + ",,,,x,s,2023-02-03 00:00:00,1,d\n" + ",,,,7,s,2023-02-30 00:00:00,1,d\n"
        + ",,,,7,s,2023-02-03 00:00:00,,d\n" + ",,,,7," + "s" * 256 + ",2023-02-03 00:00:00,1,d\n"),
    (7, "snap.csv", "civicrm_activity_id,civicrm_activity_activity_date_time\r\n"
        "12,20220101120000\r\n\r\nx,20221399000000\r\n13\r\n"),
    (8, "other.csv", "a,b\n1,2\n"),
]


@pytest.fixture
def uploads(spark):
    return spark.createDataFrame(
        [(i, p, dt.datetime(2024, 1, 1), b) for i, p, b in FILES],
        "file_id bigint, path string, written_at timestamp_ntz, body string")


def test_export_file_validation(uploads):
    got = {r["file_id"]: (r["header_present"], r["record_count"], r["passed"])
           for r in exports.export_file_validation(uploads).collect()}
    assert got == {1: (True, 1, True), 2: (False, 1, False), 3: (True, 0, False),
                   4: (False, 0, False), 5: (False, 0, False), 6: (True, 7, True),
                   7: (True, 4, True), 8: (True, 1, True)}


def test_snapshot_timestamp_parse(uploads):
    got = sorted(tuple(r) for r in exports.snapshot_timestamp_parse(uploads).collect())
    assert got == [(7, 1, 12, dt.datetime(2022, 1, 1, 12)), (7, 3, None, None), (7, 4, 13, None)]


def test_export_file_import_loads_and_quarantines(spark, uploads):
    loaded, rejected = exports.export_file_import(uploads)
    rows = {(r["file_id"], r["record_no"]): r for r in loaded.collect()}
    assert set(rows) == {(1, 1), (6, 1)}
    one = rows[(1, 1)]
    assert one["Target_Name_act"] == "t1\n\n;t2" and one["Activity_Type_act"] == 35
    assert one["Activity_Date_act"] == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert rows[(6, 1)]["Assignee_Name_act"] is None
    reasons = {(r["file_id"], r["record_no"]): r["reason"] for r in rejected.collect()}
    assert reasons == {(6, 3): "field_count", (6, 4): "type", (6, 5): "date",
                       (6, 6): "status", (6, 7): "subject_length"}
    staging = fresh_folder(spark, "t-import")
    first = exports.load_export_files(spark, uploads, staging, staging + "-q").count()
    again = exports.load_export_files(spark, uploads, staging, staging + "-q").count()
    assert first == again == 2


def test_exported_files_validate_and_import_back(spark, data_root):
    d = os.path.join(data_root, "odd")
    checks = jobs.exported_csv_validation(spark, d).collect()
    assert checks and all(r.header_present for r in checks)
    assert sum(r.record_count for r in checks) >= jobs.activity_report(spark, d).count()
    out = fresh_folder(spark, "t-csv-import")
    jobs.activity_report_csv_export(spark, d, output=out)
    loaded = jobs.import_csv_path(spark, out, out + "-staging", out + "-quarantine")
    report = jobs.downstream_report(spark, d)
    rejected = report.where(
        F.col("Activity_Type_act").isNull() | F.col("Activity_Status_act").isNull()
        | F.col("Activity_Date_act").isNull()
        | (F.length("Subject_act") > 255) | (F.length("Source_Email_act") > 255)
        | (F.length("Target_Email_act") > 255)
        | (F.date_format("Activity_Date_act", "SSSSSS") != "000000"))
    assert loaded.count() == report.count() - rejected.count()


def test_many_tasks_read_one_file(spark, tmp_path, monkeypatch):
    # Made-up values that look like ends of records or fields.
    values = ["a", "", "two\nlines", "cr\r\nlf", '"', '""\n""', ",\n,", "x" * 700, "\r\n\r\n", '"\n' * 40, None]
    rows = [(i, values[i % 11], values[i * 7 % 11]) for i in range(400)]
    write_csv(spark.createDataFrame(rows, "id long, a string, b string").repartition(5), str(tmp_path / "one"), one_file_by="id")
    assert len(glob.glob(str(tmp_path / "one" / "part-*"))) == 1
    for size in ("1000", "128m"):
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            tasks = spark.read.text(str(tmp_path / "one")).rdd.getNumPartitions()
            got = {r.record_no: r.fields for r in file_records(spark, str(tmp_path / "one")).collect()}
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert got == {0: ["id", "a", "b"]} | {i + 1: [str(i), a or "", b or ""] for i, a, b in rows}
        assert tasks > 10 or size == "128m"


def test_many_tasks_write_one_file(spark, tmp_path, monkeypatch):
    # Each record names the task that formatted it.
    monkeypatch.setattr(csv_files, "csv_lines", lambda df: df.select(F.concat_ws(",", "id", F.spark_partition_id()).alias("value")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_csv(spark.range(1000).repartition(5), str(tmp_path / "one"), one_file_by="id")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    (file,) = glob.glob(str(tmp_path / "one" / "part-*"))
    with open(file, newline="") as f:
        header, *records = f.read().removesuffix("\r\n").split("\r\n")
    assert header == "id" and [int(r.split(",")[0]) for r in records] == list(range(1000))
    assert len({r.split(",")[1] for r in records}) > 2


def test_files_are_parsed_one_at_a_time(spark):
    # Made-up files.
    bodies = ['a,b\n1,"x\ny"\n', None, "", "c\r\n\r\n2"]
    files = spark.createDataFrame(list(enumerate(bodies)), "file_id long, body string").coalesce(1)
    got = {r.file_id: r.records for r in file_texts_parsed(files, "body").collect()}
    assert got == {0: [["a", "b"], ["1", "x\ny"]], 1: None, 2: [], 3: [["c"], [], ["2"]]}


def test_single_file_import(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    loaded = {r.record_no: tuple(r)[1:] for r in jobs.single_file_import(spark, d, output=str(tmp_path)).collect()}
    rejected = {r.record_no for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()}
    report = jobs.activity_report(spark, d, "20210101", "20241231").orderBy("civicrm_activity_id")
    rows = [tuple(v if v != "" else None for v in r) for r in jobs.reports.downstream(report).collect()]
    assert loaded.keys() | rejected == set(range(1, len(rows) + 1)) and not loaded.keys() & rejected
    lists = [n.endswith(("Name_act", "Email_act")) for n in DOWNSTREAM_NAMES]

    def plain(row):
        return tuple(sorted(v.split("\n\n;")) if many and v else v for v, many in zip(row, lists))

    assert all(plain(row) == plain(rows[n - 1]) for n, row in loaded.items()) and len(loaded) > len(rejected)
    with pytest.raises(ValueError):
        jobs.single_file_import(spark, d, "19990101", "19990101", output=str(tmp_path / "none"))
