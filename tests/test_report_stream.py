"""The report kept current over a stream of activity records."""

from __future__ import annotations

import datetime as dt
import glob

from pyspark.sql import functions as F

from activity_analytics.plans.reports import activity_report
from activity_analytics.sources.tables import SCHEMAS
from activity_analytics.streaming import report_stream


def test_each_record_is_stored_once(spark, tmp_path):
    links, contact, email = (spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in (
        ("activity_contact", []), ("contact", []), ("email", [])))
    source, store = f"{tmp_path}/in", f"{tmp_path}/store"
    year = dt.date(2024, 1, 1), dt.date(2024, 12, 31)

    def records(ids, modified, **changed):
        values = {"id": F.col("id"), "activity_type_id": F.lit(35), "activity_date_time": F.lit("2024-05-01 10:00:00"),
                  "is_test": F.lit(0), "is_deleted": F.lit(0), "is_current_revision": F.lit(1), "details": F.lit("old"),
                  "modified_date": F.lit(modified)} | {k: F.lit(v) for k, v in changed.items()}
        return spark.range(*ids).select(*[
            values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["activity"].fields])

    arrivals = [records((0, 100), "2024-06-01"), records((100, 200), "2024-06-02"),
                records((0, 10), "2024-06-03", details="new"), records((10, 20), "2024-06-03", is_current_revision=0),
                records((20, 30), "2024-05-03", details="overtaken"), records((5, 6), "2024-06-04", activity_type_id=1)]
    for rows in arrivals:
        rows.coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMAS["activity"]).parquet(source)
        got = report_stream.consume(spark, stream, links, contact, email, store, f"{tmp_path}/checkpoint", *year)
    found = {r.civicrm_activity_id: r.civicrm_activity_details for r in got.collect()}
    assert found == {i: "new" if i < 10 else "old" for i in range(200) if i != 5 and not 10 <= i < 20}
    assert got.dtypes == activity_report(arrivals[0], links, contact, email, *year).dtypes
    files = glob.glob(f"{store}/**/*.parquet", recursive=True)
    stored = sum(spark.read.parquet(f).count() for f in files)
    # The records, and for each batch a report row of those of its activities that then qualified.
    assert stored == 231 + 220
