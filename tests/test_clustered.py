"""Tables stored in buckets by activity."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from activity_analytics import jobs
from activity_analytics.operators import participants
from activity_analytics.sources.clustered import store_clustered
from activity_analytics.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_report_from_buckets(spark, data_root, folder):
    def rows(report):
        return Counter(tuple(tuple(sorted(v.split(";"))) if isinstance(v, str) else v for v in r) for r in report.collect())

    data_dir = os.path.join(data_root, folder)
    assert rows(jobs.clustered_activity_report(spark, data_dir, buckets=5)) == rows(jobs.activity_report(spark, data_dir))


def test_links_meet_their_activities_without_a_shuffle(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(participants, "fits_broadcast", lambda ids: False)  # as for a window of very many activities
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plain = Tables(spark, sf0001)
        clustered = store_clustered(plain, "clustered_links", str(tmp_path / "tables"), 4)
        plans = [participants.links_of(t.activity_contact, t.activity)._jdf.queryExecution().executedPlan().toString()
                 for t in (plain, clustered)]
        with pytest.raises(AnalysisException):
            store_clustered(plain, "clustered_links", str(tmp_path / "other"), 4)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.sql("DROP DATABASE IF EXISTS clustered_links CASCADE")
    assert [plan.count("Exchange") for plan in plans] == [2, 0]
    assert "SortMergeJoin" in plans[1]
