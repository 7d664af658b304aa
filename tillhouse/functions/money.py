"""Exact monetary arithmetic.

Amounts are stored as doubles representing values with two decimal places. Floating-point
arithmetic would make totals depend on row order and round half cents incorrectly, so all
calculations use integer cents and convert back once, at the end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, greatest, lit, rint, when

from tillhouse.functions import ColumnOrName, as_column


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return rint(as_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a currency amount, represented by the nearest double."""
    return as_column(cents) / 100


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, ignoring nulls and returning 0 for an all-null group."""
    return coalesce(F.sum(value), lit(0))


def divide_rounded(numerator: Column, denominator: Column | int) -> Column:
    """Divide integers or decimals and round to the nearest integer, with ties away from zero.

    Decimal division would round at a fixed scale first, and could turn 0.4999999 into 0.5.
    Integer division of the doubled numerator avoids this double rounding.
    """
    doubled_quotient = call_function("div", numerator * 2, lit(denominator))
    return doubled_quotient - call_function("div", doubled_quotient, lit(2))


def allocate_cents(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Prorate ``amount`` by ``weight / total_weight``, all in cents.

    Returns 0 if ``total_weight`` is null or zero. Decimals are much slower than 64-bit integers,
    so they are used only when the product could overflow (amounts above roughly twenty million).
    """
    fits_in_bigint = greatest(F.abs(amount), F.abs(weight)) < 2**31
    return (
        when(total_weight.isNull() | (total_weight == 0), 0)
        .when(fits_in_bigint, divide_rounded(amount * weight, total_weight))
        .otherwise(divide_rounded(amount.cast("decimal(19,0)") * weight, total_weight))
    )
