"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400
# Largest magnitude of epoch seconds a Spark timestamp (microseconds in a
# 64-bit integer) can hold; beyond it a conversion would overflow.
_MAX_SECONDS = 9_223_372_036_853


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _representable(seconds: Column) -> Column:
    # A two-sided range check: abs() itself overflows on the smallest long.
    return seconds.between(F.lit(-_MAX_SECONDS), F.lit(_MAX_SECONDS))


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds as a zone-less UTC wall-clock time (``timestamp_ntz``).

    Null for null and for values no Spark timestamp can hold, so that one
    corrupt value never fails a job.
    """
    s = _col(seconds)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(_representable(s), F.timestamp_add("SECOND", s, epoch))


def epoch_to_date(seconds: Column | str) -> Column:
    """The UTC calendar date of epoch seconds, whatever the session zone.

    Null for null and for values no Spark timestamp can hold.
    """
    s = _col(seconds)
    days = F.floor(s / F.lit(_SECONDS_PER_DAY)).cast("int")
    return F.when(_representable(s), F.date_from_unix_date(days))


def stamp_text(at: dt.datetime) -> str:
    """``at`` as ``YYYY-MM-DDTHH:MM:SS.ffffff``, microseconds always written."""
    return at.strftime("%Y-%m-%dT%H:%M:%S.%f")


def ingestion_stamp(at: dt.datetime | None = None) -> Column:
    """The load-time stamp shared by every row of one load."""
    return F.lit(stamp_text(at or dt.datetime.now()))


def update_stamp(at: dt.datetime | None = None) -> Column:
    """The ``last_updated`` audit value: ``at``, or the query's current time."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def current_year(at: dt.datetime | None = None) -> int:
    """The year bound used by year filters, pinned by ``at`` when given."""
    return (at or dt.datetime.now()).year
