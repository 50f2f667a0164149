"""Activities and their links stored in matching buckets.

Both tables are dealt by activity id over the same number of buckets.  A
report over a long window then joins each bucket of links to its bucket of
activities, and neither table is shuffled.  The load pays for itself where
several reports read the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from activity_analytics.sources.tables import Tables, conform

BUCKET_KEYS = {"activity": "id", "activity_contact": "activity_id"}


class ClusteredTables(Tables):
    """The tables of a data folder, with those in ``BUCKET_KEYS`` read from their buckets in ``database``."""

    def __init__(self, tables: Tables, database: str):
        super().__init__(tables.spark, tables.data_dir)
        self._cache |= {name: conform(self.spark.table(f"`{database}`.{name}"), name) for name in BUCKET_KEYS}


def store_clustered(tables: Tables, database: str, location: str, buckets: int) -> ClusteredTables:
    """Store the clustered tables in a new ``database`` at ``location``.

    One task writes one bucket, so choose ``buckets`` for files of a few hundred megabytes.  A database that
    exists already raises an error and stays as it is.
    """
    tables.spark.sql(f"CREATE DATABASE `{database}` LOCATION '{location}'")
    for name, key in BUCKET_KEYS.items():
        table: DataFrame = getattr(tables, name)
        table.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).saveAsTable(f"`{database}`.{name}")
    return ClusteredTables(tables, database)
