"""CSV files in the report's exchange format.

Written records end in CR LF.  A field holding a comma, double quote, CR or
LF is quoted with inner quotes doubled; other fields are written as they are,
untrimmed.  NULL is an empty field.  Times are ``yyyy-MM-dd HH:mm:ss`` with a
``.ffffff`` fraction only when there is one.

Spark's CSV writer rewrites line breaks inside values when given a CR LF
separator, so records are formatted by column expressions and written with
the text writer.  Each part file gets its own header record, so every file
is a complete CSV file: the first row of every partition carries the header
in front of its record.  That row is found in the JVM, because
``monotonically_increasing_id`` starts each partition at ``index << 33``.
An empty result still writes a header.
"""

from __future__ import annotations

import shutil
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activity_analytics.sources.versioned import hadoop_fs

CRLF = "\r\n"


def _text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        frac = F.date_format(col, "SSSSSS")
        return F.concat(
            F.date_format(col, "yyyy-MM-dd HH:mm:ss"),
            F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(F.lit("")),
        )
    if isinstance(dtype, T.StringType):
        return col
    return col.cast("string")


def _field(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text), F.lit(""))


def quote_field(value: str | None) -> str:
    """The written form of one field (for headers and tests)."""
    if value is None:
        return ""
    if any(ch in value for ch in ',"\r\n'):
        return '"' + value.replace('"', '""') + '"'
    return value


def csv_lines(df: DataFrame) -> DataFrame:
    """One ``value`` string per row: the row as a CSV record without its line end."""
    fields = [_field(_text(F.col(f.name), f.dataType)) for f in df.schema.fields]
    return df.select(F.concat_ws(",", *fields).alias("value"))


def write_csv(df: DataFrame, path: str, one_file_by: str | None = None) -> str:
    """Write ``df`` as CSV text with a header to ``path``, replacing earlier content.

    With ``one_file_by`` all records go into one file, ordered by that column.
    """
    header = ",".join(quote_field(c) for c in df.columns)
    if one_file_by and hadoop_fs(df.sparkSession, path).is_local():
        csv_lines(df.orderBy(one_file_by)).write.mode("overwrite").option("lineSep", CRLF).option("maxRecordsPerFile", 0).text(path)
        join_parts(df.sparkSession, path, header + CRLF)
        return path
    first_in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    line = F.col("value")
    # Rebalancing leaves no empty partition, which would become an empty file.  Where files can't be
    # written from several places at once, one task writes the one file, sorting on disk what memory does not hold.
    lines = csv_lines(df.repartition(1).sortWithinPartitions(one_file_by)) if one_file_by else csv_lines(df).hint("rebalance")
    records = lines.select(
        F.when(first_in_partition, F.concat(F.lit(header + CRLF), line)).otherwise(line).alias("value"))
    # One file per partition, so that every file starts with the header.
    records.write.mode("overwrite").option("lineSep", CRLF).option("maxRecordsPerFile", 0).text(path)
    spark = df.sparkSession
    if spark.read.text(path).limit(1).count() == 0:
        # No partition was written (an empty plan): the file must still hold the header.
        spark.createDataFrame([(header,)], "value string").coalesce(1).write.mode("overwrite").option(
            "lineSep", CRLF).text(path)
    return path


def join_parts(spark: SparkSession, folder: str, header: str) -> None:
    """Make one file of the parts just written to ``folder``, a mounted one, behind ``header``.

    Each part is copied to its place in the file by a task of its own.
    """
    fs = hadoop_fs(spark, folder)
    parts = sorted((s.getPath().getName(), s.getLen()) for s in fs.fs.listStatus(fs.p(folder)) if s.getPath().getName().startswith("part-"))
    root = fs.p(folder).toUri().getPath()
    # Readers skip names that begin with an underscore.
    joined, at, places = f"{root}/_joined-{uuid.uuid4().hex}", len(header.encode()), []
    for name, size in parts:
        places.append((f"{root}/{name}", at))
        at += size
    with open(joined, "wb") as out:
        out.write(header.encode())
        out.truncate(at)

    def copy(place: tuple[str, int]) -> None:
        with open(place[0], "rb") as part, open(joined, "r+b") as out:
            out.seek(place[1])
            shutil.copyfileobj(part, out, 1 << 20)

    if places:
        spark.sparkContext.parallelize(places, len(places)).foreach(copy)
    for part, _ in places:
        fs.delete_tree(part)
    fs.replace(joined, f"{root}/part-00000-{uuid.uuid4().hex}.txt")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files written by ``write_csv`` with an explicit schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("lineSep", CRLF)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def all_text(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
