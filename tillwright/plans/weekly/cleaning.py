"""Data cleaning shared by all weekly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwright.operators.periods import (
    RecentPeriods,
    filter_to_periods,
    collect_latest_periods,
    get_recent_periods,
)
from tillwright.operators.rows import drop_missing, nan_to_null
from tillwright.sources.tables import read_table

REQUIRED_COLUMNS = ("dept", "sku", "item")
CATEGORY_KEYS = ("dept", "class", "subclass")
CATEGORY_WEEK_KEYS = (*CATEGORY_KEYS, "week_end")
ITEM_KEYS = ("sku", "item")
SKU_WEEK_KEYS = ("sku", "week_end")
MEASURES = ("netsales", "netsales_ly", "demand_usd", "demand_units")
SHEET_COLUMNS = (*CATEGORY_KEYS, *ITEM_KEYS, "week_start", "week_end", *MEASURES)

_CANDIDATE_WEEKS = 6


def clean_weekly(raw_df: DataFrame) -> DataFrame:
    """Drop rows missing a dept, SKU or item (subtotal, blank and plan rows) and any ``metrics`` column.

    NaNs become nulls. Rows missing a class or week are kept for item rankings and all-time totals.
    """
    return nan_to_null(drop_missing(raw_df, REQUIRED_COLUMNS).drop("metrics"))


def get_recent_weeks(raw_df: DataFrame) -> RecentPeriods:
    """Return the latest and prior weeks that have valid rows in the raw weekly data.

    Validating rows requires reading wide string columns, so the date column is scanned first to
    limit that read to a few recent candidate weeks. Falls back to a full scan only if fewer than
    two candidates have valid rows (e.g. the rest hold only plan rows) and older weeks may exist.
    """
    clean_df = clean_weekly(raw_df)
    candidate_weeks = collect_latest_periods(raw_df, _CANDIDATE_WEEKS)
    weeks = get_recent_periods(filter_to_periods(clean_df, *candidate_weeks))
    return (
        get_recent_periods(clean_df)
        if weeks.prior is None and len(candidate_weeks) == _CANDIDATE_WEEKS
        else weeks
    )


def read_clean_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean ``weekly_revenue``."""
    return clean_weekly(read_table(spark, data_dir, "weekly_revenue"))


def read_clean_with_weeks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RecentPeriods]:
    """Return the cleaned ``weekly_revenue`` rows and the weeks from ``get_recent_weeks``."""
    raw_df = read_table(spark, data_dir, "weekly_revenue")
    return clean_weekly(raw_df), get_recent_weeks(raw_df)


def clean_weekly_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly data with subtotal, blank and plan rows and the ``metrics`` column removed."""
    return read_clean_weekly(spark, data_dir)
