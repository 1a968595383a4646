"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_date(day: date | None = None) -> Column:
    """Return ``day`` (default: today) as a date column."""
    return F.current_date() if day is None else F.lit(day.isoformat()).cast("date")


def start_of_day(day: date | None = None) -> Column:
    """Return the start of ``day`` (default: today) as a ``timestamp_ntz`` column."""
    return as_of_date(day).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Convert a timedelta to an interval literal for timestamp arithmetic and comparisons."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def days_between(end: Column | str, start: Column | str) -> Column:
    """Return signed calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(F.to_date(end), F.to_date(start))


def month_start(ts: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(ts), "month")


def month_index(ts: Column | str) -> Column:
    """Return an index that increases by one each calendar month, including across years."""
    return F.year(ts) * 12 + F.month(ts) - 1


def month_from_index(index: Column) -> Column:
    """Convert a ``month_index`` value to the first day of that month."""
    return F.make_date(
        F.floor(index / 12).cast("int"), F.pmod(index, F.lit(12)) + 1, F.lit(1)
    )


def last_month_index(run_date: date | None = None) -> Column:
    """Return the month index of the day before the run date."""
    return month_index(F.date_sub(as_of_date(run_date), 1))


def complete_months(start: Column, end: Column) -> Column:
    """Return the signed number of complete months between two timezone-naive timestamps.

    A month is complete once the later timestamp reaches the earlier one's day of month and time.
    Unlike ``months_between`` and ``timestamp_diff``, this does not special-case month ends.
    """

    def offset_in_month(ts: Column) -> Column:
        return ts - month_start(ts).cast("timestamp_ntz")

    months = month_index(end) - month_index(start)
    start_offset = offset_in_month(start)
    end_offset = offset_in_month(end)
    partial_month_adjustment = (
        F.when((months > 0) & (end_offset < start_offset), 1)
        .when((months < 0) & (start_offset < end_offset), -1)
        .otherwise(0)
    )
    return (months - partial_month_adjustment).cast("bigint")


def first_date_after(ts: Column, days: Sequence[date]) -> Column:
    """Return the earliest of ``days`` that starts after ``ts``, or null if there is none."""
    return F.coalesce(
        *(F.when(ts < start_of_day(day), as_of_date(day)) for day in sorted(days))
    )


def shift_month(day: date, months: int) -> date:
    """Add ``months`` to ``day`` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_starts(end_date: date, count: int) -> list[date]:
    """Return the start dates of ``count`` consecutive months, up to the month of ``end_date``."""
    return [shift_month(end_date, offset) for offset in range(1 - count, 1)]
