"""Price elasticity of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.measures import ratio
from tillwright.operators.grouping import group_by_non_null_keys
from tillwright.plans.weekly.cleaning import CATEGORY_KEYS, read_clean_weekly

# Smaller values are treated as floating-point error from the logarithms.
EPSILON = 1e-9


def price_elasticity(clean: DataFrame) -> DataFrame:
    """Estimate the slope of log units on log price per category; null where prices never varied.

    SKU fixed effects keep lower sales of expensive items from being mistaken for a price response.
    Each SKU's centred sums come from a single aggregation, which avoids joining rows back to their means.
    """
    priced = clean.filter((F.col("demand_usd") > 0) & (F.col("demand_units") > 0))
    points = priced.withColumns(
        {"x": F.log(ratio("demand_usd", "demand_units")), "y": F.log("demand_units")}
    )
    sku_stats = group_by_non_null_keys(points, [*CATEGORY_KEYS, "sku"]).agg(
        F.count("*").alias("n_points"),
        (F.covar_pop("x", "y") * F.count("*")).alias("xy"),
        (F.var_pop("x") * F.count("*")).alias("xx"),
    )
    slope = F.when(F.sum("xx") >= EPSILON, ratio(F.sum("xy"), F.sum("xx")))
    return sku_stats.groupBy(*CATEGORY_KEYS).agg(
        F.sum("n_points").alias("n_points"),
        F.count("*").alias("n_skus"),
        F.when(F.abs(slope) < EPSILON, 0.0).otherwise(slope).alias("elasticity"),
    )


def price_elasticity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return price_elasticity(read_clean_weekly(spark, data_dir))
