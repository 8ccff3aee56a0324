"""Data quality checks on the weekly sheet: excluded rows, duplicates and last-year reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.dates import (
    DAYS_PER_RETAIL_YEAR,
    DAYS_PER_WEEK,
    calendar_date,
)
from tillwright.functions.measures import total, total_if, total_if_or_null
from tillwright.operators.profiling import profile_columns
from tillwright.operators.rows import (
    all_not_null,
    cast_decimals_to_double,
    drop_missing,
)
from tillwright.operators.skew import repartition_by_key
from tillwright.plans.weekly.cleaning import (
    CATEGORY_KEYS,
    REQUIRED_COLUMNS,
    SHEET_COLUMNS,
    SKU_WEEK_KEYS,
    read_clean_weekly,
)
from tillwright.sources.tables import read_table

LATE_AFTER_DAYS = 7


def column_profile(weekly: DataFrame) -> DataFrame:
    """Return the name, type and completeness of each column, before and after cleaning."""
    return profile_columns(weekly, all_not_null(REQUIRED_COLUMNS))


def weekly_load_quality(weekly: DataFrame) -> DataFrame:
    """Return row counts and net sales per load date for dropped, uncategorized and reported rows.

    This accounts for the rows that cleaning and category grouping silently exclude. Among the rows
    that pass cleaning, it also counts missing dates, invalid date ranges and late arrivals.
    """
    is_clean = all_not_null(REQUIRED_COLUMNS)
    has_category = all_not_null(CATEGORY_KEYS)
    status_conditions = {
        "dropped": ~is_clean,
        "unclassed": is_clean & ~has_category,
        "reported": is_clean & has_category,
    }
    issue_conditions = {
        "undated": F.isnull("week_end"),
        "bad_range": F.datediff("week_end", "week_start") != DAYS_PER_WEEK - 1,
        "late": F.datediff(calendar_date("loaded_at"), "week_end") > LATE_AFTER_DAYS,
    }
    daily_metrics = weekly.groupBy(calendar_date("loaded_at").alias("load_date")).agg(
        *[
            F.count_if(condition).alias(f"n_{status}")
            for status, condition in status_conditions.items()
        ],
        *[
            total_if(condition, "netsales").alias(f"netsales_{status}")
            for status, condition in status_conditions.items()
        ],
        *[
            F.count_if(is_clean & condition).alias(f"n_{issue}")
            for issue, condition in issue_conditions.items()
        ],
    )
    return cast_decimals_to_double(daily_metrics)


def repeated_sku_weeks(clean: DataFrame) -> DataFrame:
    """Return SKU weeks with multiple rows, and their net sales with and without exact duplicates."""
    grouped = drop_missing(clean, ["week_end"]).groupBy(*SHEET_COLUMNS)
    distinct_rows = grouped.agg(
        F.count("*").alias("copies"), F.sum("netsales").alias("netsales_of_copies")
    )
    sku_weeks = distinct_rows.groupBy(*SKU_WEEK_KEYS).agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_distinct"),
        total("netsales_of_copies").alias("netsales"),
        total("netsales").alias("netsales_distinct"),
    )
    return cast_decimals_to_double(sku_weeks.filter(F.col("n_rows") > 1))


def last_year_reconciliation(clean: DataFrame) -> DataFrame:
    """Return SKU weeks whose stated last-year sales differ from the sales recorded 52 weeks earlier.

    Weeks without rows a year earlier can't be checked and are excluded. Each row is exploded into entries
    for its own week and the same week a year later, so one scan and one shuffle replace a self-join.
    Rows are shuffled into bounded-size partitions by SKU and day of the retail year, which both entries share.
    """
    keys = [*SKU_WEEK_KEYS, "day_of_year"]
    amount_columns = ["netsales_ly", "netsales"]

    def aggregate_by_week(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(
            *[total(name).alias(name) for name in amount_columns]
        )

    def build_entry(offset_days: int, amount_column: str) -> Column:
        week_end = F.date_add("week_end", offset_days).alias("week_end")
        return F.struct(
            week_end,
            F.lit(offset_days == 0).alias("is_stated"),
            F.col(amount_column).alias("amount"),
        )

    entries = F.array(
        build_entry(0, "netsales_ly"), build_entry(DAYS_PER_RETAIL_YEAR, "netsales")
    )
    day_of_year = F.pmod(
        F.unix_date(F.col("week_end").cast("date")), F.lit(DAYS_PER_RETAIL_YEAR)
    )
    dated_rows = (
        drop_missing(clean, ["week_end"])
        .withColumn("day_of_year", day_of_year)
        .select(*keys, *amount_columns)
    )
    sku_weeks = (
        repartition_by_key(dated_rows, ["sku", "day_of_year"], aggregate_by_week)
        .select("sku", "day_of_year", F.inline(entries))
        .groupBy(*keys)
        .agg(
            total_if_or_null(F.col("is_stated"), "amount").alias("stated_ly"),
            total_if_or_null(~F.col("is_stated"), "amount").alias("actual_ly"),
        )
        .drop("day_of_year")
    )
    difference = F.col("stated_ly") - F.col("actual_ly")
    return cast_decimals_to_double(
        sku_weeks.withColumn("difference", difference).filter(difference != 0)
    )


def column_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and completeness of the weekly sheet's columns, before and after cleaning."""
    return column_profile(read_table(spark, data_dir, "weekly_revenue"))


def weekly_load_quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts and net sales excluded from the category reports, per load date."""
    return weekly_load_quality(read_table(spark, data_dir, "weekly_revenue"))


def repeated_sku_weeks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKU weeks with multiple rows, and their net sales with and without exact duplicates."""
    return repeated_sku_weeks(read_clean_weekly(spark, data_dir))


def last_year_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKU weeks whose stated last-year sales don't match the sheet's historical data."""
    return last_year_reconciliation(read_clean_weekly(spark, data_dir))
