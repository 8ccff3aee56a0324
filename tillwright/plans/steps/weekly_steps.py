"""Intermediate queries from the raw weekly sales table to the category reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.formatting import format_amount
from tillwright.functions.labels import PERFORMANCE_TIER, sign_label
from tillwright.functions.measures import pct_change, zero_to_null
from tillwright.operators.grouping import group_by_non_null_keys, group_totals
from tillwright.operators.periods import filter_before_period, filter_to_periods
from tillwright.operators.profiling import table_shape
from tillwright.operators.ranking import TOP_TEN, sort_descending
from tillwright.operators.rows import cast_decimals_to_double, drop_missing
from tillwright.plans.weekly.categories import (
    category_prior_week,
    category_summary,
    category_totals,
)
from tillwright.plans.weekly.cleaning import (
    CATEGORY_KEYS,
    ITEM_KEYS,
    REQUIRED_COLUMNS,
    SKU_WEEK_KEYS,
    read_clean_weekly,
    read_clean_with_weeks,
)
from tillwright.sources.tables import read_table


def rows_with_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``weekly_revenue`` and drop rows missing a dept, SKU or item."""
    return drop_missing(read_table(spark, data_dir, "weekly_revenue"), REQUIRED_COLUMNS)


def sheet_without_metrics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``weekly_revenue`` and drop the unused ``metrics`` column."""
    return read_table(spark, data_dir, "weekly_revenue").drop("metrics")


def clean_shape_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts after cleaning."""
    return table_shape(read_clean_weekly(spark, data_dir))


def week_dates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week start and end dates of each cleaned row."""
    return read_clean_weekly(spark, data_dir).select("week_start", "week_end")


def distinct_week_dates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of week start and end dates."""
    return week_dates_query(spark, data_dir).distinct()


def latest_week_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the latest reporting week (null if there is none)."""
    return read_clean_weekly(spark, data_dir).agg(
        F.max("week_end").alias("latest_week")
    )


def prior_week_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the prior reporting week (null if there is none)."""
    return rows_before_latest_week_query(spark, data_dir).agg(
        F.max("week_end").alias("prior_week")
    )


def latest_week_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows for the latest week."""
    clean_df, weeks = read_clean_with_weeks(spark, data_dir)
    return filter_to_periods(clean_df, weeks.latest)


def prior_week_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows for the prior week."""
    clean_df, weeks = read_clean_with_weeks(spark, data_dir)
    return filter_to_periods(clean_df, weeks.prior)


def rows_before_latest_week_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows for all weeks before the latest."""
    clean_df, weeks = read_clean_with_weeks(spark, data_dir)
    return filter_before_period(clean_df, weeks.latest)


def category_dollar_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time totals per category, with demand in dollars to match the weekly reports."""
    return cast_decimals_to_double(
        category_totals(read_clean_weekly(spark, data_dir), demand="demand_usd")
    )


def category_sku_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact all-time distinct SKU count per category."""
    return group_by_non_null_keys(
        read_clean_weekly(spark, data_dir), CATEGORY_KEYS
    ).agg(F.count_distinct("sku").alias("sku_count"))


def latest_beside_prior_week_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join latest-week category net sales to prior-week net sales, which are null if unmatched."""
    clean_df, weeks = read_clean_with_weeks(spark, data_dir)
    latest_df = group_totals(
        filter_to_periods(clean_df, weeks.latest),
        CATEGORY_KEYS,
        dtc_netsales="netsales",
    )
    return cast_decimals_to_double(latest_df).join(
        category_prior_week(clean_df, weeks), list(CATEGORY_KEYS), "left"
    )


def items_by_netsales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total net sales per item in descending order."""
    totals_df = group_totals(read_clean_weekly(spark, data_dir), ITEM_KEYS, "netsales")
    return cast_decimals_to_double(sort_descending(totals_df, "netsales", ITEM_KEYS))


def category_summary_preview_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the all-time category summary."""
    return category_summary(read_clean_weekly(spark, data_dir)).limit(TOP_TEN)


def usable_last_year_bases_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's prior-year sales as a comparison baseline, replacing zero with null."""
    return read_clean_weekly(spark, data_dir).select(
        "row_id", zero_to_null("netsales_ly").alias("base")
    )


def row_yoy_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's year-over-year percentage change in net sales."""
    return read_clean_weekly(spark, data_dir).select(
        "row_id", pct_change("netsales", "netsales_ly").alias("yoy_pct")
    )


def row_signs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row's net sales as positive, zero or negative (due to returns)."""
    return read_clean_weekly(spark, data_dir).select(
        "row_id", sign_label("netsales").alias("netsales_sign")
    )


def row_display_amounts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's net sales in the display format used by exports."""
    return read_clean_weekly(spark, data_dir).select(
        "row_id", format_amount("netsales").alias("netsales")
    )


def sku_week_tiers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net sales and the performance tier for each SKU and week pair in the data."""
    totals_df = group_totals(
        read_clean_weekly(spark, data_dir), SKU_WEEK_KEYS, "netsales"
    )
    return cast_decimals_to_double(
        totals_df.withColumn("tier", PERFORMANCE_TIER.label("netsales"))
    )
