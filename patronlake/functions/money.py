"""Monetary expressions. Amounts are summed as decimals and cast to double only on output.

Floating-point sums are order-dependent, so their results would vary with partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, concat, count, format_number, lit


def to_exact_decimal(money: Column) -> Column:
    """Cast a published double back to decimal for further arithmetic."""
    return money.cast("decimal(28,2)")


def published(amount: Column) -> Column:
    """Cast a decimal amount to double, replacing null with 0."""
    return coalesce(amount.cast("double"), lit(0.0))


def total(amount: Column | str) -> Column:
    """Sum decimal amounts exactly and return a double, or 0 if there are no values."""
    return published(F.sum(amount))


def mean(amount: Column | str) -> Column:
    """Average decimal amounts, returning the double nearest to the exact mean.

    Whole cents convert to a double without loss, which leaves the division as the only inexact step.
    """
    return (F.sum(amount) * 100).cast("double") / (count(amount) * 100)


def round_to_cents(money: Column) -> Column:
    """Round a double to two decimal places using half-even rounding, replacing null with 0."""
    return coalesce(bround(money, 2), lit(0.0))


def dollar_text(money: Column) -> Column:
    """Format an amount in dollars, such as $1,234.50, regardless of locale."""
    return concat(lit("$"), format_number(to_exact_decimal(money), 2))
