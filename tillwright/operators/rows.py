"""Row-level transformations that require no shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, FractionalType

from tillwright.functions.columns import named
from tillwright.functions.formatting import format_amount


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true where all ``columns`` are non-null."""
    return reduce(and_, (named(name).isNotNull() for name in columns), F.lit(True))


def any_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true where at least one of ``columns`` is non-null."""
    return reduce(or_, (named(name).isNotNull() for name in columns), F.lit(False))


def drop_missing(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the file scan."""
    return rows.filter(all_not_null(columns))


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, so that it doesn't propagate through sums."""
    float_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    if not float_columns:
        return rows
    return rows.withColumns(
        {name: F.when(~F.isnan(named(name)), named(name)) for name in float_columns}
    )


def cast_decimals_to_double(report: DataFrame) -> DataFrame:
    """Cast decimal columns to double for final output. Sort and compare first, while the values are exact."""
    decimal_columns = [
        field.name for field in report.schema if isinstance(field.dataType, DecimalType)
    ]
    return report.withColumns(
        {name: named(name).cast("double") for name in decimal_columns}
    )


def format_for_display(report: DataFrame) -> DataFrame:
    """Format amounts and percentages with comma thousands separators and no decimal places."""
    fractional_columns = [
        field.name
        for field in report.schema
        if isinstance(field.dataType, FractionalType)
    ]
    return report.withColumns(
        {name: format_amount(name) for name in fractional_columns}
    )


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every downstream filter that uses it. It doesn't
    inline through generators, so the columns are produced by a single-row generator.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(values)))
