"""Expressions for amounts and quantities. Amounts are in whole currency units, and results are 64-bit."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null if the denominator is zero."""
    return F.try_divide(numerator, denominator)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(value))


def repair_sales(sales: Column, quantity: Column, price: Column) -> Column:
    """Recompute null or zero amounts as ``quantity * abs(price)``. Other amounts are kept, even if implausible."""
    return F.when(sales != 0, sales.cast("long")).otherwise(
        quantity * F.abs(price.cast("long"))
    )


def repair_price(sales: Column, quantity: Column, price: Column) -> Column:
    """Recompute null or non-positive prices as ``sales div quantity``, or null if the quantity is null or zero."""
    return F.when(price > 0, price.cast("long")).when(
        quantity != 0, integer_divide(sales, quantity)
    )
