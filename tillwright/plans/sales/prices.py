"""Per-product price statistics and price outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators.rows import drop_missing
from tillwright.operators.skew import salted_join
from tillwright.operators.statistics import describe, group_medians, group_statistics
from tillwright.sources.tables import read_table
from tillwright.workspace import materialize


def product_price_profile(lines_df: DataFrame) -> DataFrame:
    """Compute exact price statistics per product. Rows are not weighted by quantity."""
    column_mapping = {
        "n_values": "n_prices",
        "min_value": "min_price",
        "max_value": "max_price",
        "mode": "usual_price",
    }
    return group_statistics(lines_df, ["product"], "price").withColumnsRenamed(
        column_mapping
    )


def price_outlier_lines(
    lines_df: DataFrame, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Find likely data entry errors: lines priced more than ``factor`` times above or below the product median.

    ``revenue_effect`` is the line's revenue gain or loss relative to the median price. Lines are deduplicated
    first. Products with fewer than ``min_lines`` lines or a non-positive median price are excluded.
    """
    valid_df = drop_missing(lines_df, ["product", "price"]).select(
        "line_id", "product", "price", "quantity"
    )
    deduplicated_df = materialize(valid_df.distinct())
    price, median = F.col("price"), F.col("median")
    medians_df = group_medians(deduplicated_df, ["product"], "price").filter(
        (F.col("n_values") >= min_lines) & (median > 0)
    )
    joined_df = salted_join(
        deduplicated_df, materialize(medians_df), ["product"], spread_by=["line_id"]
    )
    return joined_df.filter(
        (price > median * factor) | (price * factor < median)
    ).select(
        *deduplicated_df.columns,
        median.cast("double").alias("median_price"),
        ((price - median) * F.col("quantity")).cast("double").alias("revenue_effect"),
    )


def describe_numeric_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for till line prices and quantities."""
    return describe(read_table(spark, data_dir, "till_lines"), ["price", "quantity"])


def product_price_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price statistics and the most frequent price for each product."""
    return product_price_profile(read_table(spark, data_dir, "till_lines"))


def price_outlier_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return till lines whose price is likely a data entry error, with their revenue impact."""
    return price_outlier_lines(read_table(spark, data_dir, "till_lines"))
