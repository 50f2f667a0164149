"""Distinct participant lists.

A list holds the distinct non-NULL values of a group, sorted (text in code
point order, ids numerically) and joined by ``SEPARATOR``; an empty list is
NULL.  Lists are built from ``collect_set`` so the aggregate runs as one
``ObjectHashAggregate`` with map-side partial sets and no ``Expand``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from activity_analytics import SEPARATOR


def render(values: Column) -> Column:
    """Join a sorted array of strings; NULL when empty or NULL."""
    return F.when(F.size(values) > 0, F.array_join(values, SEPARATOR))


def text_set(value: Column) -> Column:
    """Aggregate: sorted distinct non-NULL strings."""
    return F.sort_array(F.collect_set(value))


def id_set(value: Column) -> Column:
    """Aggregate: distinct ids, sorted numerically, as decimal strings."""
    return F.sort_array(F.collect_set(value)).cast("array<string>")


def nested_text_set(values: Column) -> Column:
    """Aggregate over array values: sorted distinct non-NULL strings of all arrays."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(values))))


def keyed_set(key: Column, value: Column) -> Column:
    """Aggregate: distinct (key, value) pairs, sorted by key then value."""
    return F.sort_array(F.collect_set(F.when(value.isNotNull(), F.struct(key.alias("k"), value.alias("v")))))


def first_per_key(pairs: Column) -> Column:
    """From sorted (k, v) pairs keep the smallest value of each key, as strings."""
    kept = F.filter(
        pairs,
        lambda x, i: F.when(i == 0, F.lit(True)).otherwise(F.get(pairs, i - 1)["k"] != x["k"]),
    )
    return F.transform(kept, lambda x: x["v"])
