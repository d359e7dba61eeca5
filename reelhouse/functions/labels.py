"""Rating labels.

Two labelling schemes exist side by side and deliberately disagree:

* the *tier* of the layered gold table uses right-closed bins and gives no
  tier to an average outside (0, 5], so an unrated movie (average 0) has none;
* the *category* of the batch jobs and SQL models uses lower bounds and calls
  everything below 3 (and, in one variant, a missing average) Low.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier names in display order, each with its right-closed upper bound:
# (0, 2.5] Low, (2.5, 3.5] Medium, (3.5, 4.2] High, (4.2, 5] Top.
TIER_ORDER = ["Low", "Medium", "High", "Top"]
TIER_BOUNDS = [0.0, 2.5, 3.5, 4.2, 5.0]

# Category lower bounds: >= 4 High, >= 3 Medium, anything else Low.
CATEGORY_HIGH_MIN = 4.0
CATEGORY_MEDIUM_MIN = 3.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rating_tier(avg: Column | str) -> Column:
    """Tier of an average; null outside (0, 5] and for null."""
    x = _col(avg)
    expr = None
    for name, lo, hi in zip(TIER_ORDER, TIER_BOUNDS[:-1], TIER_BOUNDS[1:]):
        cond = (x > F.lit(lo)) & (x <= F.lit(hi))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def rating_category(avg: Column | str) -> Column:
    """High, Medium or Low; a null average is Low."""
    x = _col(avg)
    return (
        F.when(x >= F.lit(CATEGORY_HIGH_MIN), F.lit("High"))
        .when(x >= F.lit(CATEGORY_MEDIUM_MIN), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def rating_category_or_unknown(avg: Column | str) -> Column:
    """As :func:`rating_category`, but a null average is Unknown."""
    x = _col(avg)
    return F.when(x.isNull(), F.lit("Unknown")).otherwise(rating_category(x))
