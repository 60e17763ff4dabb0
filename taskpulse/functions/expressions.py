"""Column expressions shared by the reports.

Dates and times are handled in UTC whatever the session time zone: a timestamp is turned
into microseconds since the epoch and cut at whole days.  Ratios of counts are rounded
half up with integer arithmetic, so a value such as 0.6665 never becomes 0.666 through
binary floating point.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one status value that means done; compared exactly (case and blanks matter).
COMPLETED = "completed"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 UTC of a timestamp."""
    return F.unix_micros(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    micros = utc_micros(ts)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def is_completed(status: Column | str = "status") -> Column:
    """Status is exactly 'completed'; NULL when the status is NULL."""
    return _col(status) == F.lit(COMPLETED)


def is_active_status(status: Column | str = "status") -> Column:
    """Status is set and is not 'completed'."""
    s = _col(status)
    return s.isNotNull() & (s != F.lit(COMPLETED))


def overdue_label(as_of: dt.date, status: str = "status", end_date: str = "end_date",
                  actual_end_date: str = "actual_end_date",
                  updated_date: str = "updated_date") -> Column:
    """The recalculated overdue label.

    Completed with an actual end: finished after the planned end.  Completed without one:
    the UTC date of the last update is after the planned end.  Any other status: the
    planned end is before `as_of`.  NULL when the status or a compared value is NULL.
    """
    s, end = F.col(status), F.col(end_date)
    actual_end, updated = F.col(actual_end_date), F.col(updated_date)
    done = s == F.lit(COMPLETED)
    return (F.when(s.isNull(), F.lit(None).cast("boolean"))
            .when(done & actual_end.isNotNull(), actual_end > end)
            .when(done, utc_date(updated) > end)
            .otherwise(end < F.lit(as_of)))


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of whole numbers (b > 0), as a long."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def ratio_half_up(num: Column, den: Column, places: int = 1, scale: int = 100) -> Column:
    """`scale * num / den` rounded half up to `places`, for non-negative whole numbers.

    Returns a double; NULL when `den` is 0 or NULL.
    """
    m = 10 ** places
    n = num.cast("long")
    d = F.when(den.cast("long") > 0, den.cast("long"))
    rounded = _floor_div(F.lit(2 * scale * m) * n + d, F.lit(2) * d)
    return rounded.cast("double") / F.lit(float(m))


def signed_ratio_half_up(num: Column, den: Column, places: int = 1) -> Column:
    """`num / den` rounded half away from zero to `places`, for whole numbers, `den` > 0.

    Used for means of whole-day differences: `num` is the sum and `den` the count.
    """
    m = 10 ** places
    n = num.cast("long")
    d = F.when(den.cast("long") > 0, den.cast("long"))
    magnitude = _floor_div(F.lit(2 * m) * F.abs(n) + d, F.lit(2) * d)
    return (F.signum(n) * magnitude).cast("double") / F.lit(float(m))
