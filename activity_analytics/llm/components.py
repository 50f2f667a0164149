"""Connected components by alternating star contraction, without collecting any component.

Each round points every vertex's neighbours at its least neighbour, first
those above the vertex, then the vertex itself and those below.  The edges turn into
one star per component around its least vertex within a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_analytics.llm.storage import saved

SPREAD = 64
"""Groups that the edges of one vertex are dealt over, so that the centre of a large star never meets all of them."""


def with_least(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) with ``m``, the least b of each a.

    Each group finds its own least b.  Only these meet in one place, which answers each group once.
    """
    edges = edges.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(SPREAD)))
    parts = edges.groupBy("a", "part").agg(F.min("b").alias("m"))
    least = parts.groupBy("a").agg(F.min("m").alias("m"))
    return edges.join(parts.select("a", "part").join(least, "a"), ["a", "part"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Per vertex of ``edges`` (a, b): vertex and component, its least vertex.

    Vertices are integers.  Loops, nulls and repeated edges add nothing.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a > b").distinct(), "edges")
    before = None
    while (state := edges.select(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        edges = saved(with_least(edges).select(
            F.when(F.col("b") > F.col("m"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("m").alias("b")).distinct(), "edges")
    roots = edges.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(roots)
