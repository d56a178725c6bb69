"""Calendar arithmetic on timestamps without time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_days(start, end) -> Column:
    """Whole calendar days from the date of ``start`` to the date of ``end``.

    The time of day is ignored: 23:59 on one day to 00:01 on the next is one
    day. Negative when ``end`` is earlier.
    """
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def month_start(ts) -> Column:
    """First day of the calendar month of ``ts``, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")
