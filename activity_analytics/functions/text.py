"""Text keys for comparing names and emails loosely.

Spark SQL has no Unicode normalisation function, so the keys are computed by
a vectorised pandas UDF over the (small) contact and email tables, never over
the links.  ``fold_key`` removes accents and case; ``name_key`` also trims
outer white space.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


# Ship these helpers to Python workers by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fold(text: str) -> str:
    if text.isascii():
        return text.lower()
    decomposed = unicodedata.normalize("NFD", text)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return stripped.casefold()


def fold_text(text: str | None, *, strip: str = "right") -> str | None:
    """Canonical decomposition, combining marks removed, full case folding.

    ``strip="right"`` then removes trailing spaces (the comparison a
    case- and accent-insensitive, pad-space collation makes); ``"both"``
    removes leading and trailing white space.
    """
    if text is None:
        return None
    folded = _fold(text)
    return folded.rstrip(" ") if strip == "right" else folded.strip()


@F.pandas_udf(StringType())
def _fold_key_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else fold_text(v, strip="right"))


@F.pandas_udf(StringType())
def _name_key_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else fold_text(v, strip="both"))


@F.pandas_udf(StringType())
def _phrase_key_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else " ".join(_fold(v).split()))


def fold_key(text: Column) -> Column:
    """Key equal for values differing only by case, accents or trailing spaces."""
    return _fold_key_udf(text)


def name_key(text: Column) -> Column:
    """Key equal for names differing only by case, accents or outer white space."""
    return _name_key_udf(text)


def phrase_key(text: Column) -> Column:
    """As ``name_key``, with each run of white space inside as one space."""
    return _phrase_key_udf(text)


def email_key(email: Column) -> Column:
    """Key equal for addresses differing only by case or outer white space; NULL unless ``name@host``."""
    trimmed = F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""))
    return F.when(trimmed.rlike(r"^[^@]+@[^@]+$"), trimmed)
