"""Date expressions, all independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from starkiln.functions.measures import integer_divide


def date_from_int(number: Column) -> Column:
    """Parse a yyyyMMdd integer as a date. Values that are not eight digits are treated as unknown and return null.

    Invalid eight-digit dates, such as 20230230, also return null.
    Arithmetic is several times faster here than casting to a string and parsing it.
    """
    year = integer_divide(number, 10_000)
    month = integer_divide(number, 100) % 100
    day = number % 100
    has_eight_digits = number.between(10_000_000, 99_999_999)
    in_month = (day <= 28) | (
        day <= F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    )
    return F.when(
        has_eight_digits & month.between(1, 12) & (day >= 1),
        F.when(in_month, F.make_date(year, month, day)),
    )


def is_impossible_date(number: Column) -> Column:
    """Check whether an integer has eight characters, including any minus sign, but is not a valid date."""
    return (F.length(number.cast("string")) == 8) & date_from_int(number).isNull()


def null_if_after(date_col: Column, max_date: date) -> Column:
    """Replace dates after ``max_date`` with null."""
    return F.when(date_col <= date_literal(max_date), date_col)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def completed_years(start: Column, end: Column) -> Column:
    """Return whole years elapsed, or null if ``end < start``. In non-leap years, 29 February rolls over to 1 March."""

    def date_to_int(date_col: Column) -> Column:
        return (
            F.year(date_col).cast("long") * 10_000
            + F.month(date_col) * 100
            + F.dayofmonth(date_col)
        )

    return F.when(
        end >= start,
        integer_divide(date_to_int(end) - date_to_int(start), 10_000).cast("int"),
    )


def date_literal(value: date) -> Column:
    """Create a date literal."""
    return F.lit(value.isoformat()).cast("date")


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, keeping the wall-clock time and dropping any time zone."""
    return F.lit(value.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
