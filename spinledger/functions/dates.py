"""Date arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    make_dt_interval,
    make_ym_interval,
    month,
    trunc,
    unix_date,
    year,
)

from spinledger.settings import Period


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz`` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return make_dt_interval(lit(num_days))


def month_interval(num_months: int) -> Column:
    """Return a calendar-month interval. Adding it keeps the time and clamps to the month's end."""
    return make_ym_interval(lit(0), lit(num_months))


def truncate_to_day(ts_col: str) -> Column:
    """Truncate the timestamp to its date."""
    return col(ts_col).cast("date")


def truncate_to_month(ts_col: str) -> Column:
    """Truncate the timestamp to the first day of its month."""
    return trunc(truncate_to_day(ts_col), "month")


def time_bucket(ts_col: str, bucket_days: int) -> Column:
    """Return the timestamp's bucket index, for epoch-aligned buckets of ``bucket_days`` days."""
    if bucket_days < 1:
        raise ValueError(
            f"a gap or window must last at least one day, not {bucket_days}"
        )
    return floor(unix_date(truncate_to_day(ts_col)) / bucket_days)


def during(ts_col: str, period: Period) -> Column:
    """Return whether the timestamp is within the period, including all of its last day."""
    end = start_of_day(period.last_day + timedelta(days=1))
    return (col(ts_col) >= start_of_day(period.first_day)) & (col(ts_col) < end)


def between_dates(ts_col: str, period: Period) -> Column:
    """Like ``during``, but end at 00:00 on the last day (inclusive), as SQL BETWEEN does."""
    return col(ts_col).between(
        start_of_day(period.first_day), start_of_day(period.last_day)
    )


def full_months_between(start: str, end: str) -> Column:
    """Count complete months from ``start`` to ``end``; 31 January to 29 February counts as 0."""
    calendar_months = (year(end) - year(start)) * 12 + month(end) - month(start)
    return calendar_months - (
        _time_since_month_start(end) < _time_since_month_start(start)
    ).cast("int")


def _time_since_month_start(ts_col: str) -> Column:
    return col(ts_col) - truncate_to_month(ts_col).cast("timestamp_ntz")
