"""Null, NaN and infinity handling.

Spark treats NaN as larger than every number and as equal to itself, and ANSI mode
raises on some casts of NaN, so operators turn non-finite values into nulls (or
zeros) before comparing or aggregating.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_finite(col) -> Column:
    """True for a finite number, false for NaN or an infinity, null for null."""
    c = _c(col)
    return ~F.isnan(c) & (c != F.lit(_INF)) & (c != F.lit(-_INF))


def finite_or_null(col) -> Column:
    """The value where finite, else null."""
    c = _c(col)
    return F.when(is_finite(c), c)


def finite_or_zero(col) -> Column:
    """The value where finite, else 0.0 (null, NaN and infinities all become 0)."""
    return F.coalesce(finite_or_null(col), F.lit(0.0))


def null_if_nan(col) -> Column:
    """NaN as null; infinities kept."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def contains_benign(label) -> Column:
    """True when the label contains 'benign' in any case; false for null."""
    return F.coalesce(F.lower(_c(label)).contains("benign"), F.lit(False))


def is_attack(label) -> Column:
    """Ground truth under the default rule: an attack unless the label contains 'benign'."""
    return ~contains_benign(label)


def shortest_text(col) -> Column:
    """A double as text in shortest round-trip form ('Infinity', '-Infinity', 'NaN' kept)."""
    c = _c(col)
    return F.when(c.isNotNull(), c.cast("string"))
