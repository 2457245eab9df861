"""Date expressions shared by the analyses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bound of an open validity interval.
OPEN_END = dt.date(9999, 12, 31)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_number(c) -> Column:
    """Day of the week with Sunday 0 to Saturday 6."""
    return F.dayofweek(_col(c)) - 1


def weekday_name(c) -> Column:
    """Lower-case English name of the day of the week."""
    return F.lower(F.date_format(_col(c), "EEEE"))


def month_start(c) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def month_end(c) -> Column:
    """Last day of the calendar month of a date or timestamp."""
    return F.last_day(F.to_date(_col(c)))


def monthly_dates(start, end) -> Column:
    """Start plus 0, 1, 2 ... whole months, not after ``end``, as ``array<date>``.

    Each date is anchored on the start (31 January gives 29 February, then
    31 March), the day clamped to the month's last day. An empty array when
    the start lies after the end; NULL when either bound is NULL.
    """
    start, end = _col(start), _col(end)
    months = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    steps = F.sequence(F.lit(0), F.greatest(months, F.lit(0)))
    dates = F.transform(steps, lambda k: F.add_months(start, k))
    return F.when(start <= end, F.filter(dates, lambda d: d <= end)).when(
        start > end, F.array().cast("array<date>")
    )


def parse_short_date(c, fmt: str = "d/M/yy") -> Column:
    """Read text dates such as ``24/6/19``; two-digit years fall in 2000-2099.

    Text that does not match the format gives NULL rather than failing the job.
    """
    return F.try_to_date(_col(c), fmt)


def date_int_key(d, i) -> Column:
    """A ``long`` that orders like the pair (date, int): day number * 2^32 + (int + 2^31).

    Lets a "first/last by date, then id" pick run as a plain ``min``/``max``
    over a fixed-width key, which Spark aggregates by hashing rather than
    sorting. Recover the int with :func:`int_of_key`.
    """
    day = F.unix_date(_col(d)).cast("long")
    return day * F.lit(2**32) + (_col(i).cast("long") + F.lit(2**31))


def int_of_key(k) -> Column:
    """The int part of a :func:`date_int_key`."""
    return (F.pmod(_col(k), F.lit(2**32)) - F.lit(2**31)).cast("int")


def hour_start(c) -> Column:
    """The full hour of a zoneless timestamp, whatever the session's time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.to_date(c).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(c))
