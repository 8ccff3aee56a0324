"""Rule-based labels for weekly store metrics. A null metric produces a null label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.formatting import format_label
from tillwright.functions.labels import (
    GRADE,
    SALES_REVIEW,
    WEATHER,
    WEEK_STRENGTH,
    sign_label,
)
from tillwright.functions.measures import checked_add, checked_multiply, mean, total
from tillwright.operators.grouping import group_by_non_null_keys
from tillwright.sources.tables import read_table


def threshold_flags(reports_df: DataFrame) -> DataFrame:
    """Return each report's week strength, sales review, weather and inspection grade labels."""
    return reports_df.select(
        "report_id",
        WEEK_STRENGTH.label("sales").alias("week_strength"),
        format_label(SALES_REVIEW.label("sales"), "sales").alias("review"),
        WEATHER.label("temperature").alias("weather"),
        GRADE.label("score").alias("grade"),
    )


def profit_sign_label(reports_df: DataFrame) -> DataFrame:
    """Label each report's profit as Positive, Zero or Negative."""
    return reports_df.select(
        "report_id",
        "store_id",
        "week_end",
        "profit",
        sign_label("profit").alias("profit_sign"),
    )


def column_arithmetic(reports_df: DataFrame) -> DataFrame:
    """Return each report's doubled in-store sales and the sum of its in-store and web sales."""
    return reports_df.select(
        "report_id",
        checked_multiply("sales", F.lit(2)).alias("doubled_sales"),
        checked_add("sales", "web_sales").alias("combined_sales"),
    )


def store_review_summary(reports_df: DataFrame) -> DataFrame:
    """Aggregate by store: rule match counts, total profit, and average sales in warm and cooler weeks.

    Duplicate reports are removed before aggregation.
    """
    is_warm = WEATHER.reaches("temperature", "Warm")
    sales = F.col("sales")
    deduplicated_df = reports_df.select(
        "report_id", "store_id", "sales", "profit", "temperature", "score"
    ).distinct()
    return group_by_non_null_keys(deduplicated_df, ["store_id"]).agg(
        F.count("*").alias("n_reports"),
        F.count_if(WEEK_STRENGTH.reaches("sales", "Strong Week")).alias("n_strong"),
        F.count_if(~SALES_REVIEW.reaches("sales", "Strong")).alias("n_needs_review"),
        F.count_if(F.col("profit") < 0).alias("n_loss"),
        F.count_if(~GRADE.reaches("score", "Pass")).alias("n_failed"),
        total("profit").alias("total_profit"),
        mean(F.when(is_warm, sales)).alias("warm_avg_sales"),
        mean(F.when(~is_warm, sales)).alias("cooler_avg_sales"),
    )


def threshold_flags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store week's strength, sales review, weather and grade labels."""
    return threshold_flags(read_table(spark, data_dir, "store_weeks"))


def profit_sign_label_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each store week's profit as Positive, Zero or Negative."""
    return profit_sign_label(read_table(spark, data_dir, "store_weeks"))


def column_arithmetic_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store week's doubled in-store sales and the sum of its in-store and web sales."""
    return column_arithmetic(read_table(spark, data_dir, "store_weeks"))


def store_review_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per store with the threshold and profit rule results."""
    return store_review_summary(read_table(spark, data_dir, "store_weeks"))
