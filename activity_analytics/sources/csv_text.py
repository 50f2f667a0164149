"""Parse CSV text held in a column into records of fields.

Uploaded export files arrive as whole CSV texts in one column, so Spark's
file-based CSV reader cannot see them.  ``csv_records`` splits one text per
row into an ``array<array<string>>`` in a vectorised pandas UDF; numbering,
validation, type conversion and routing of the records then happen in Spark.

Rules: comma separator; a field starting with a double quote is quoted,
with ``""`` standing for one quote, and may span lines; records end at LF or
CR LF (a lone CR is text); a final line end adds no record; a blank line is a
record with no fields; a quote left open runs to the end of the text.  A
leading byte-order mark is kept as part of the first field.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship the parser to Python workers by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPECIAL = re.compile(r"[,\r\n]")


def parse_records(text: str) -> list[list[str]]:
    """Split CSV ``text`` into records, each a list of field strings."""
    records: list[list[str]] = []
    fields: list[str] = []
    pieces: list[str] = []
    started = False
    field_start = True
    i, n = 0, len(text)
    while i < n:
        c = text[i]
        if c == '"' and field_start:
            j, buf = i + 1, []
            while True:
                k = text.find('"', j)
                if k < 0:
                    buf.append(text[j:])
                    i = n
                    break
                if k + 1 < n and text[k + 1] == '"':
                    buf.append(text[j:k + 1])
                    j = k + 2
                    continue
                buf.append(text[j:k])
                i = k + 1
                break
            pieces.append("".join(buf))
            field_start, started = False, True
        elif c == ",":
            fields.append("".join(pieces))
            pieces, field_start, started = [], True, True
            i += 1
        elif c == "\n" or (c == "\r" and i + 1 < n and text[i + 1] == "\n"):
            if started:
                fields.append("".join(pieces))
            records.append(fields)
            fields, pieces, field_start, started = [], [], True, False
            i += 2 if c == "\r" else 1
        else:
            m = _SPECIAL.search(text, i + 1)
            end = m.start() if m else n
            pieces.append(text[i:end])
            field_start, started = False, True
            i = end
    if started:
        fields.append("".join(pieces))
        records.append(fields)
    return records


RECORDS = T.ArrayType(T.ArrayType(T.StringType()))


@F.pandas_udf(RECORDS)
def _parse(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else parse_records(t))


# Spark repeats a deterministic function in a filter pushed below it; marked otherwise, each text is parsed once.
_records_udf = _parse.asNondeterministic()


def csv_records(text: Column) -> Column:
    """``array<array<string>>`` of the records of a short CSV text; NULL for NULL text."""
    return _records_udf(text)


def file_texts_parsed(files: DataFrame, text: str) -> DataFrame:
    """``files`` with ``records``, as ``csv_records`` gives them, in place of the column ``text``.

    A worker holds the fields of one text at a time, which take many times the text's own size.
    """
    kept = files.drop(text)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                body = row.column(row.num_columns - 1)[0].as_py()
                records = pa.array([None if body is None else parse_records(body)], pa.list_(pa.list_(pa.string())))
                yield pa.RecordBatch.from_arrays([*row.columns[:-1], records], [*row.schema.names[:-1], "records"])

    schema = T.StructType([*kept.schema.fields, T.StructField("records", RECORDS)])
    return files.select(*kept.columns, text).mapInArrow(parse, schema)
