"""Joins that survive a hot key.

A single contact (an organisation that files most activities) can hold a large
share of all participant links.  A plain shuffle join would send every one of
those links to one task.  ``salted_join`` spreads a key's rows over one salt for each
``ROWS_PER_SALT`` of them, by a hash of another column, and repeats the key's
rows of the small side as often.  Without such keys it is a plain join, which Spark can
broadcast and whose partitioning later steps can use.

Rows per key are estimated from a fixed share of the rows, chosen by their
hash.  The estimate only sets the number of salts.  At most one key per
``ROWS_PER_SALT`` rows needs more than one, and these enter the plan as a constant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 1_000_000
"""Rows of a key that one salt (and so one task) receives, roughly."""

SAMPLED_ONE_IN = 256
"""One in so many rows is counted to estimate the rows of each key."""

_salts_memo: dict[tuple, list] = {}


def key_salts(df: DataFrame, key: str) -> list[tuple]:
    """``(value, salts)`` of the keys expected to hold more than ``ROWS_PER_SALT`` rows; remembered per plan."""
    memo = (df.semanticHash(), key, ROWS_PER_SALT, SAMPLED_ONE_IN)
    if memo not in _salts_memo:
        counted = df.where(F.col(key).isNotNull() & (F.pmod(F.xxhash64(*df.columns), F.lit(SAMPLED_ONE_IN)) == 0))
        salts = F.ceil(F.count(F.lit(1)) * SAMPLED_ONE_IN / ROWS_PER_SALT)
        _salts_memo[memo] = sorted(map(tuple, counted.groupBy(key).agg(salts.cast("int").alias("n")).where("n > 1").collect()))
    return _salts_memo[memo]


def salted_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: Column | None = None,
    heavy_from: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``large`` to ``small`` on ``key``, splitting heavy keys over tasks.

    ``spread_by`` is the column whose hash picks a heavy row's salt; it should
    vary within a heavy key (for links, the activity id).  ``how`` is
    ``inner`` or ``left`` (rows of ``large`` without a partner are kept).
    ``heavy_from`` counts keys on another frame, typically the stored table
    ``large`` was filtered from, so the count is one narrow column scan
    that is shared by every query over that table.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    heavy = key_salts(heavy_from if heavy_from is not None else large, key)
    if not heavy:
        return large.join(small, key, how)
    of_key = F.create_map(*[F.lit(x) for pair in heavy for x in pair])
    salts = F.coalesce(F.try_element_at(of_key, F.col(key)), F.lit(1))
    spread = spread_by if spread_by is not None else F.col(key)
    large_salted = large.withColumn("_salt", F.pmod(F.xxhash64(spread), salts))
    small_salted = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
    return large_salted.join(small_salted, [key, "_salt"], how).drop("_salt")
