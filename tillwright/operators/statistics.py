"""Exact descriptive statistics, computed without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from tillwright.functions.columns import named
from tillwright.functions.measures import ratio
from tillwright.operators.grouping import group_by_non_null_keys
from tillwright.operators.rows import nan_to_null
from tillwright.operators.running import add_running_totals

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Build a cumulative histogram per group, from which any order statistic can be derived.

    Each row has a distinct ``value``, its frequency (``copies``), the count of values up to and including it
    (``running_count``), and the group totals ``whole_count`` and ``whole_sum``.
    """
    value_expr = named(value_col)
    if isinstance(df.schema[value_col].dataType, IntegralType):
        value_expr = value_expr.cast("decimal(20,0)")
    values_df = nan_to_null(df.select(*keys, value_expr.alias("value")))
    histogram_df = group_by_non_null_keys(values_df, [*keys, "value"]).agg(
        F.count("*").alias("copies")
    )
    measures = {"count": F.col("copies"), "sum": F.col("value") * F.col("copies")}
    return add_running_totals(histogram_df, keys, ["value"], measures)


def group_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``n_values`` and ``median`` per group. The median of a decimal column remains an exact decimal."""
    lower, upper = _quantile_bounds(0.5)
    return (
        rank_distinct_values(df, keys, value_col)
        .groupBy(*keys)
        .agg(F.sum("copies").alias("n_values"), ((lower + upper) / 2).alias("median"))
    )


def group_statistics(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max, interpolated quartiles and mode per group.

    Groups with no values are omitted. Ties for the mode resolve to the lowest value.
    """
    count = F.sum("copies")
    mean = ratio("whole_sum", "whole_count")
    sum_of_squares = F.sum(
        F.col("copies") * F.pow(F.col("value").cast("double") - mean, 2)
    )
    variance = ratio(
        F.when(F.min("value") == F.max("value"), 0.0).otherwise(sum_of_squares),
        count - 1,
    )
    return (
        rank_distinct_values(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            count.alias("n_values"),
            F.max(mean).alias("mean"),
            F.sqrt(variance).alias("std"),
            F.min("value").cast("double").alias("min_value"),
            *[
                _quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
            F.max("value").cast("double").alias("max_value"),
            F.min_by("value", F.struct(-F.col("copies"), "value"))
            .cast("double")
            .alias("mode"),
        )
    )


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row of exact statistics for each of ``columns``, which defaults to all numeric columns."""
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
    if not columns:
        raise ValueError("There is no numeric column to describe.")
    values_df = df.unpivot(
        [], [named(name) for name in columns], "column_name", "value"
    )
    stats_df = group_statistics(values_df, ["column_name"], "value").drop("mode")
    column_names_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    return column_names_df.join(stats_df, "column_name", "left").fillna({"n_values": 0})


def _quantile_position(probability: float) -> Column:
    return (F.col("whole_count") - 1) * probability


def _quantile_bounds(probability: float) -> tuple[Column, Column]:
    """Return aggregate expressions for the sorted values on either side of a quantile's zero-based position."""

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("running_count") > position, F.col("value")))

    return value_at(F.floor(_quantile_position(probability))), value_at(
        F.ceil(_quantile_position(probability))
    )


def _quantile(probability: float) -> Column:
    lower, upper = _quantile_bounds(probability)
    return lower.cast("double") + (upper - lower).cast("double") * F.max(
        _quantile_position(probability) % 1
    )
