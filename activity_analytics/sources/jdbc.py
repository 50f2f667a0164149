"""Source tables from, and an all-or-nothing refresh into, a relational database.

Reads are partitioned on the table's numeric key: the key's minimum and
maximum come from one pushed-down aggregate query, and Spark then opens
``num_partitions`` connections, each reading one key range.  Times are read
zone-less (``preferTimestampNTZ``) and every table is conformed to its
declared schema, so a driver's booleans become 0/1 flags.  Partitioned reads
use several connections, so unlike one SQL statement they do not see a
single snapshot of a changing database.

The refresh writes the extract to a staging table with Spark's batched JDBC
writer, validates the staged rows, and then replaces the target's rows with
``DELETE`` and ``INSERT ... SELECT`` in one transaction on one connection, so
readers see the old rows or the new ones, never a mix, and a failure rolls
back.  The target keeps its definition; it is created only when absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_analytics.plans.reports import DOWNSTREAM_NAMES
from activity_analytics.sources.tables import SCHEMAS, conform

# Column types of the downstream table, as its owners defined it.
TARGET_DDL = (
    "Assignee_Name_act TEXT, Target_Name_act TEXT, Source_Email_act VARCHAR(255), "
    "Target_Email_act VARCHAR(255), Activity_Type_act INT, Subject_act VARCHAR(255), "
    "Activity_Date_act DATETIME, Activity_Status_act INT, Activity_Details_act LONGTEXT"
)


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str, properties: dict[str, str],
                    key: str = "id", num_partitions: int = 64) -> DataFrame:
    """Read source table ``table`` as the declared table ``name``, split on ``key`` ranges."""
    props = {**properties, "preferTimestampNTZ": "true"}
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds", properties=props
    ).first()
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(url, table, column=key, lowerBound=int(bounds["lo"]),
                             upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                             properties=props)
    return conform(df, name)


class JdbcTables:
    """The source tables of one database, read as declared tables; keys of links are ``activity_id``."""

    KEYS = {"activity_contact": "activity_id"}

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str],
                 names: dict[str, str], num_partitions: int = 64):
        self.spark, self.url, self.properties = spark, url, properties
        self.names, self.num_partitions = names, num_partitions

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return read_jdbc_table(self.spark, self.url, self.names[name], name, self.properties,
                               self.KEYS.get(name, "id"), self.num_partitions)


def _connection(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def ensure_target(spark: SparkSession, url: str, target: str, properties: dict[str, str]) -> None:
    """Create the nine-column target if absent; an existing definition is kept."""
    conn = _connection(spark, url, properties)
    try:
        conn.createStatement().execute(f"CREATE TABLE IF NOT EXISTS {target} ({TARGET_DDL})")
    finally:
        conn.close()


def publish_jdbc(spark: SparkSession, extract: DataFrame, url: str, target: str, staging: str,
                 properties: dict[str, str], batch_size: int = 10_000) -> int:
    """Replace all rows of ``target`` with ``extract`` in one transaction; return the row count.

    Raises, leaving the target untouched, when the staged copy is empty or
    breaks the target's NULL and 255-character rules.
    """
    from activity_analytics.plans.refresh import invalid_row

    if list(extract.columns) != list(DOWNSTREAM_NAMES):
        raise ValueError(f"extract has columns {extract.columns}")
    ensure_target(spark, url, target, properties)
    (extract.write.mode("overwrite").option("batchsize", batch_size)
        .option("createTableColumnTypes", TARGET_DDL).jdbc(url, staging, properties=properties))
    staged = spark.read.jdbc(url, staging, properties={**properties, "preferTimestampNTZ": "true"})
    counts = staged.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(invalid_row(), True)).alias("bad")).first()
    if counts["n"] == 0 or counts["bad"] > 0:
        raise ValueError(f"staged extract not published: {counts['n']} rows, {counts['bad']} invalid")
    cols = ", ".join(DOWNSTREAM_NAMES)
    conn = _connection(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        statement = conn.createStatement()
        statement.executeUpdate(f"DELETE FROM {target}")
        inserted = statement.executeUpdate(f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging}")
        if inserted != counts["n"]:
            raise RuntimeError(f"inserted {inserted} rows, staged {counts['n']}")
        conn.commit()
        return inserted
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
