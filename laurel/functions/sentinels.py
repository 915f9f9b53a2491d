"""Decoding of the stored catalogue's text sentinels.

The stored tables write the text ``'nan'`` for a missing value and ``'1.0'``
for true. Only the exact lower-case ``'nan'`` is a sentinel; every other
text, blanks included, is a value. The conditions are never NULL and are plain
comparisons, so filters on them reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "nan"
TRUE_TEXT = "1.0"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c) -> Column:
    """The text, or NULL when it is NULL or the missing sentinel."""
    c = _col(c)
    return F.when(c != F.lit(MISSING), c)


def is_present(c) -> Column:
    """True when the text is neither NULL nor the missing sentinel."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(MISSING))


def is_true(c) -> Column:
    """True exactly when the text is ``'1.0'``; NULL and anything else are false."""
    return _col(c).eqNullSafe(F.lit(TRUE_TEXT))


def double_is_one(c) -> Column:
    """True exactly when a double is 1.0; NULL and NaN are false."""
    return _col(c).eqNullSafe(F.lit(1.0))


def double_missing(c) -> Column:
    """True when a double is NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)
