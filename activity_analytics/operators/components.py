"""Groups rows that are connected through shared keys, without listing pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_analytics.operators.skew import salted_join
from activity_analytics.session import checkpoint_root


def linked_by_keys(spark: SparkSession, edges: DataFrame, member: str, key: str) -> DataFrame:
    """Per member that shares a key: ``label``, the least member connected to it.

    Labels are propagated as least members, alternating between keys and
    members, and then shortened by pointer jumping (a member takes its label's
    label), so a chain of shared keys converges in about log2(length) rounds
    rather than one round per link.  Rounds stop when no label changes.  Each
    round's labels are checkpointed to the session's checkpoint folder, so
    lineage stays short and a lost executor only recomputes one round.  A key
    that many members share is spread over tasks.
    """
    checkpoint_root(spark)
    edges = edges.select(member, key).distinct()
    # Only keys shared by two or more members connect anything.
    shared = edges.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select(key)
    edges = salted_join(edges, shared, key, spread_by=F.col(member)).checkpoint()
    labels = edges.select(member).distinct().withColumn("label", F.col(member)).checkpoint()
    changed = True
    while changed:  # labels only fall, so this ends
        with_label = salted_join(edges, labels, member, spread_by=F.col(key), heavy_from=edges)
        key_label = with_label.groupBy(key).agg(F.min("label").alias("label"))
        spread = salted_join(edges, key_label, key, spread_by=F.col(member), heavy_from=edges)
        hooked = spread.groupBy(member).agg(F.min("label").alias("label"))
        parents = hooked.select(F.col(member).alias("label"), F.col("label").alias("_grand"))
        new = salted_join(hooked, parents, "label", "left", spread_by=F.col(member)).select(
            member, F.least("label", F.coalesce("_grand", "label")).alias("label")).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "_old"), member).where(
            F.col("label") != F.col("_old")).limit(1).count()
        labels = new
    return labels
