"""Sums, ratios and arithmetic with consistent handling of nulls and zero denominators.

Monetary values keep their decimal type through every sum, so totals are exact and independent of
partitioning. Only ratios are floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.functions.columns import ColumnOrName, as_column


def total(value: ColumnOrName) -> Column:
    """Aggregate function: sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(as_column(value)), F.lit(0))


def total_if(condition: Column, value: ColumnOrName) -> Column:
    """Aggregate function: return the ``total`` of the rows that match ``condition``."""
    return total(F.when(condition, as_column(value)))


def total_if_or_null(condition: Column, value: ColumnOrName) -> Column:
    """Aggregate function: like ``total_if``, but return null if no row matches ``condition``.

    This distinguishes a period with zero sales from one that was never reported.
    """
    return F.sum(F.when(condition, F.coalesce(as_column(value), F.lit(0))))


def mean(value: ColumnOrName) -> Column:
    """Aggregate function: return the mean of the non-null values, avoiding the decimal rounding of ``avg``."""
    return ratio(F.sum(as_column(value)), F.count(as_column(value)))


def zero_to_null(value: ColumnOrName) -> Column:
    """Replace zero with null."""
    return F.nullif(as_column(value), F.lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null for a zero or null denominator. Never returns negative zero."""
    return (
        F.try_divide(
            as_column(numerator).cast("double"), as_column(denominator).cast("double")
        )
        + 0.0
    )


def percent_of(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``whole``."""
    return ratio(part, whole) * 100


def pct_change(current: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percent change from ``base``. A negative base keeps its sign: -10 to -20 is +100."""
    return percent_of(as_column(current) - as_column(base), base)


def line_revenue(
    price: ColumnOrName = "price", quantity: ColumnOrName = "quantity"
) -> Column:
    """Multiply price by quantity, returning null if either is null."""
    return as_column(price) * as_column(quantity)


def checked_add(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the exact sum, raising an error on overflow even when ANSI mode is disabled."""
    left, right = as_column(left), as_column(right)
    return _raise_on_overflow(F.try_add(left, right), left, right)


def checked_multiply(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the exact product, raising an error on overflow even when ANSI mode is disabled."""
    left, right = as_column(left), as_column(right)
    return _raise_on_overflow(F.try_multiply(left, right), left, right)


def _raise_on_overflow(result: Column, left: Column, right: Column) -> Column:
    message = F.format_string("Arithmetic overflow on %s and %s", left, right)
    return F.when(
        left.isNotNull() & right.isNotNull(), F.coalesce(result, F.raise_error(message))
    )
