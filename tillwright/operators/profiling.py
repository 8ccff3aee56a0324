"""Single-pass profiling of table shape and column completeness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.columns import named


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows`` and ``n_cols``."""
    return df.agg(F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_cols"))


def profile_columns(df: DataFrame, is_clean: Column) -> DataFrame:
    """Return each column's position, type and non-null counts, for all rows and for those matching ``is_clean``."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count(named(name)).alias("non_null"),
            F.count_if(is_clean).alias("n_clean_rows"),
            F.count_if(is_clean & named(name).isNotNull()).alias("non_null_clean"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
