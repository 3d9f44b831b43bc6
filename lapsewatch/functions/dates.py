"""Date helpers. Timestamps are ``timestamp_ntz`` and independent of the session time zone.

The billing system records the end of a term either as midnight or as 23:59:59 on the previous day.
The two are equivalent, so the *due date* is the date of the end timestamp plus one second.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_SECOND = timedelta(seconds=1)


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min)


def timestamp_ntz_lit(ts: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``lit(datetime)`` would apply the system time zone."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def day_number(ts_col: Column | str) -> Column:
    """Return days since the epoch. Unlike ``timestamp_ntz``, integers support Parquet pushdown."""
    return F.unix_date(F.to_date(ts_col))


def date_of(ts_col: str) -> Column:
    return F.col(ts_col).cast("date")


def add_one_second(ts_col: str) -> Column:
    return F.col(ts_col) + F.lit(ONE_SECOND)


def due_date(end_col: str) -> Column:
    return add_one_second(end_col).cast("date")


def days_left(end_col: str, today: date) -> Column:
    return F.datediff(due_date(end_col), F.lit(today))


def ends_after(end_col: str, ts: datetime) -> Column:
    return F.col(end_col) > timestamp_ntz_lit(ts)


def ends_at_or_after(end_col: str, ts: datetime) -> Column:
    return F.col(end_col) >= timestamp_ntz_lit(ts)


def due_by(end_col: str, last_day: date) -> Column:
    """Check whether the due date is on or before ``last_day``.

    The one-second offset is applied to the bound rather than the column to allow predicate pushdown.
    """
    return F.col(end_col) < timestamp_ntz_lit(
        start_of_day(last_day) + timedelta(days=1) - ONE_SECOND
    )


def due_between(end_col: str, first_day: date, last_day: date) -> Column:
    return ends_at_or_after(end_col, start_of_day(first_day) - ONE_SECOND) & due_by(
        end_col, last_day
    )


def due_on_day(end_col: str, day: date) -> Column:
    return due_between(end_col, day, day)


def due_within(end_col: str, now: datetime, days: int) -> Column:
    """Check whether the end is after ``now`` and no later than 00:00 on the day ``days`` ahead.

    Unlike the due date predicates, this compares the raw end timestamp.
    """
    upper_bound = start_of_day(now.date() + timedelta(days=days))
    return ends_after(end_col, now) & (F.col(end_col) <= timestamp_ntz_lit(upper_bound))


def truncate_to_hour(ts_col: str) -> Column:
    return date_of(ts_col).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(ts_col)
    )


def first_run_date(ts_col: str, run_time: time) -> Column:
    """Return the date of the first daily run that starts at or after ``ts_col``."""
    until_next_day = datetime.combine(date.min, time.max) - datetime.combine(
        date.min, run_time
    )
    return (F.col(ts_col) + F.lit(until_next_day)).cast("date")


def explode_date_range(first_day: date, last_day: date) -> Column:
    """Generate one row per day from ``first_day`` to ``last_day``, inclusive."""
    return F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
