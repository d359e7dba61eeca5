"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(x: Column | str) -> Column:
    """NaN becomes null, so that means and counts skip it like a missing value."""
    return F.nanvl(_col(x), F.lit(None).cast("double"))


def round_half_even(x: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals with exact halves to even (3.125 gives 3.12).

    Spark's ``round`` sends halves up; ``rint`` on the scaled value does not.
    """
    scale = float(10**places)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def to_number(x: Column | str, kind: str = "bigint") -> Column:
    """Parse text as a number; text that is not one gives null."""
    return _col(x).try_cast(kind)


def to_integer(x: Column | str) -> Column:
    """Turn a count or year into a 64-bit integer."""
    return _col(x).cast("bigint")


def fill_null(x: Column | str, value: float = 0.0) -> Column:
    """Replace a missing value."""
    return F.coalesce(_col(x), F.lit(value))


def round_significant(x: Column | str, digits: int = 10) -> Column:
    """Round to ``digits`` significant digits; null, NaN and 0 pass through.

    A mean of many doubles depends, in its last bits, on the order in which
    partitions are summed.  Reports round such values so that the same data
    gives the same figures whatever the partitioning.  The value is scaled by
    an exact power of ten, rounded to a whole number and scaled back, steps
    that IEEE arithmetic defines exactly.
    """
    v = _col(x)
    shift = F.lit(digits - 1) - F.floor(F.log10(F.abs(v)))
    up = F.pow(F.lit(10.0), shift)
    down = F.pow(F.lit(10.0), -shift)
    scaled = F.when(shift >= 0, F.round(v * up) / up).otherwise(F.round(v / down) * down)
    extreme = v.isNull() | F.isnan(v) | (v == F.lit(0.0)) | (F.abs(shift) > F.lit(300))
    return F.when(extreme, v).otherwise(scaled)
