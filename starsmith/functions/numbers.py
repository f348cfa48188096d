"""Arithmetic on integer monetary amounts. Multiplication uses 64 bits to avoid overflow."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, least, lit, when


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def zero_if_null(col: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(col, lit(0))


def total(col: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(col))


def line_total(quantity: Column, unit_value: Column) -> Column:
    """Multiply quantity by a unit price or cost without 32-bit overflow."""
    return quantity.cast("long") * unit_value


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Return quantity * abs(price), falling back to a non-negative amount if either is null."""
    return coalesce(
        line_total(quantity, F.abs(price.cast("long"))), when(amount >= 0, amount)
    )


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Replace a null or negative price with the amount per unit (null if quantity is zero)."""
    return when(price >= 0, price).otherwise(
        integer_divide(amount, when(quantity != 0, quantity))
    )


def is_valid_amount(
    amount: Column, quantity: Column, price: Column, minimum: int = 1
) -> Column:
    """Check that amount == quantity * price and all three are at least `minimum`. Never null."""
    is_valid = (amount == line_total(quantity, price)) & (
        least(amount, quantity, price) >= minimum
    )
    return coalesce(is_valid, lit(False))
