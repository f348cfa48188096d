"""Date expressions, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, last_day, lit, make_date, trunc, when

from starsmith.functions.numbers import integer_divide

MIN_DAYS_IN_MONTH = 28


def int_to_date(yyyymmdd: Column) -> Column:
    """Convert an eight-digit yyyyMMdd integer to a date, or null if it is invalid.

    This runs three times per order line, so it uses arithmetic instead of string parsing.
    Out-of-range parts are set to null before calling `make_date`, which would raise in ANSI mode.
    """
    year = integer_divide(yyyymmdd, 10_000)
    mmdd = yyyymmdd % 10_000
    day = yyyymmdd % 100
    is_valid_month = yyyymmdd.between(10_000_000, 99_999_999) & mmdd.between(101, 1231)
    month = when(is_valid_month, integer_divide(mmdd, 100))
    days_in_month = F.day(last_day(make_date(year, month, lit(1))))
    is_valid_day = (day >= 1) & ((day <= MIN_DAYS_IN_MONTH) | (day <= days_in_month))
    return make_date(year, month, when(is_valid_day, day))


def null_if_after(date_col: Column, cutoff: date) -> Column:
    """Replace dates after `cutoff` with null."""
    return when(date_col <= lit(cutoff), date_col)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def completed_years(start: Column | str, end: date) -> Column:
    """Count the full years from `start` to `end`, as when calculating an age."""
    before_anniversary = (
        F.month(start) * 100 + dayofmonth(start) > end.month * 100 + end.day
    )
    return end.year - F.year(start) - before_anniversary.cast("int")
