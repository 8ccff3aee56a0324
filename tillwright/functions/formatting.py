"""Display formatting. Reports stay numeric; exports apply formatting as the final step."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.functions.columns import ColumnOrName, as_column


def format_label(name: ColumnOrName, value: ColumnOrName) -> Column:
    """Format as ``name: value``, returning null if either is null."""
    return F.concat(as_column(name), F.lit(": "), as_column(value).cast("string"))


def format_amount(value: ColumnOrName) -> Column:
    """Format as an integer with half-even rounding and thousands separators: ``1,234,568``."""
    return F.format_number(as_column(value), 0)


def format_pct_change(current: ColumnOrName, base: ColumnOrName) -> Column:
    """Format the exact percent change between two decimal amounts using ``format_amount``.

    Division rounds the quotient before formatting, so double rounding could turn 2.5000001 into 2.
    To avoid this, the quotient is split into an integer part and a remainder, and the remainder
    only determines whether the fractional part is below, at or above 0.5.
    """
    current = as_column(current)
    base = as_column(base)
    dividend = F.abs(current - base) * 100
    divisor = F.abs(base)
    remainder = F.try_mod(dividend, divisor)
    integer_part = F.try_divide(dividend - remainder, divisor).cast("decimal(32,0)")
    fraction = (
        F.when(remainder == 0, Decimal("0.0"))
        .when(remainder * 2 < divisor, Decimal("0.1"))
        .when(remainder * 2 == divisor, Decimal("0.5"))
        .otherwise(Decimal("0.9"))
    )
    is_negative = (current < base) != (base < 0)
    return format_amount(
        F.when(is_negative, -(integer_part + fraction)).otherwise(
            integer_part + fraction
        )
    )
