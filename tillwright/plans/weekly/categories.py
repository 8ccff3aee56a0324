"""Category reports with year-over-year (YoY) and week-over-week (WoW) net sales comparisons.

``dtc_demand`` is in dollars in the weekly reports but in units in the all-time summary, as its
consumers expect. Use the ``demand`` parameter to select a different column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.measures import (
    pct_change,
    percent_of,
    total,
    total_if,
    total_if_or_null,
)
from tillwright.operators.grouping import group_by_non_null_keys, group_totals
from tillwright.operators.periods import (
    RecentPeriods,
    filter_to_periods,
    is_period,
    get_recent_periods,
)
from tillwright.operators.ranking import sort_descending
from tillwright.operators.rows import cast_decimals_to_double
from tillwright.plans.weekly.cleaning import (
    CATEGORY_KEYS,
    read_clean_weekly,
    read_clean_with_weeks,
)


def category_measures(demand: str) -> list[Column]:
    """Return aggregate expressions for net sales, prior-year net sales, demand and exact distinct SKU count."""
    return [
        total("netsales").alias("dtc_netsales"),
        total("netsales_ly").alias("dtc_netsales_ly"),
        total(demand).alias("dtc_demand"),
        F.count_distinct("sku").alias("sku_count"),
    ]


def with_yoy(totals_df: DataFrame) -> DataFrame:
    """Add the YoY percentage change, computed as a ratio of sums rather than a mean of ratios."""
    return totals_df.withColumn(
        "sales_yoy_pct", pct_change("dtc_netsales", "dtc_netsales_ly")
    )


def category_totals(clean_df: DataFrame, demand: str = "demand_units") -> DataFrame:
    """Aggregate ``category_measures`` by category, unsorted and at full precision."""
    return group_by_non_null_keys(clean_df, CATEGORY_KEYS).agg(
        *category_measures(demand)
    )


def format_category_report(totals_df: DataFrame) -> DataFrame:
    """Sort category totals by net sales descending and cast decimals to doubles for output."""
    return cast_decimals_to_double(
        sort_descending(totals_df, "dtc_netsales", CATEGORY_KEYS)
    )


def category_summary(clean_df: DataFrame, demand: str = "demand_units") -> DataFrame:
    """Return totals per category across all rows, including those with a null week."""
    return format_category_report(category_totals(clean_df, demand))


def category_summary_yoy(
    clean_df: DataFrame, demand: str = "demand_units"
) -> DataFrame:
    """Return ``category_summary`` with the YoY change."""
    return format_category_report(with_yoy(category_totals(clean_df, demand)))


def category_latest_yoy(
    clean_df: DataFrame, weeks: RecentPeriods | None = None, demand: str = "demand_usd"
) -> DataFrame:
    """Return latest-week category totals with the YoY change."""
    weeks = weeks or get_recent_periods(clean_df)
    return category_summary_yoy(filter_to_periods(clean_df, weeks.latest), demand)


def category_prior_week(
    clean_df: DataFrame, weeks: RecentPeriods | None = None
) -> DataFrame:
    """Return prior-week net sales per category, or no rows if the table has fewer than two weeks."""
    weeks = weeks or get_recent_periods(clean_df)
    return cast_decimals_to_double(
        group_totals(
            filter_to_periods(clean_df, weeks.prior),
            CATEGORY_KEYS,
            dtc_netsales_pw="netsales",
        )
    )


def week_over_week_totals(
    clean_df: DataFrame, weeks: RecentPeriods, demand: str = "demand_usd"
) -> DataFrame:
    """Return unsorted, full-precision ``category_wow`` rows. Both weeks are aggregated in one pass without a join."""
    is_latest = is_period(weeks.latest)
    totals_df = group_by_non_null_keys(
        filter_to_periods(clean_df, *weeks), CATEGORY_KEYS
    ).agg(
        total_if(is_latest, "netsales").alias("dtc_netsales"),
        total_if(is_latest, "netsales_ly").alias("dtc_netsales_ly"),
        total_if(is_latest, demand).alias("dtc_demand"),
        F.count_distinct(F.when(is_latest, F.col("sku"))).alias("sku_count"),
        total_if_or_null(~is_latest, "netsales").alias("prior"),
    )
    wow_columns = {
        "dtc_netsales_pw": F.col("prior"),
        "wow_pct": pct_change("dtc_netsales", "prior"),
    }
    return (
        with_yoy(totals_df.filter(F.col("sku_count") > 0))
        .withColumns(wow_columns)
        .drop("prior")
    )


def category_wow(
    clean_df: DataFrame, weeks: RecentPeriods | None = None, demand: str = "demand_usd"
) -> DataFrame:
    """Return the main weekly report: latest-week category totals with YoY and WoW changes.

    Prior-week values are null for a category with no rows in that week, even if it has earlier sales.
    """
    return format_category_report(
        week_over_week_totals(clean_df, weeks or get_recent_periods(clean_df), demand)
    )


def category_rollup_yoy(
    clean_df: DataFrame, weeks: RecentPeriods | None = None
) -> DataFrame:
    """Roll up the latest week to class, dept and company level, with each row's share of its parent.

    Distinct SKUs are recounted at each level because a SKU can appear in multiple categories.
    Rows are pre-aggregated by category and SKU before the rollup expands them.
    """
    weeks = weeks or get_recent_periods(clean_df)
    sku_totals_df = group_totals(
        filter_to_periods(clean_df, weeks.latest),
        [*CATEGORY_KEYS, "sku"],
        "netsales",
        "netsales_ly",
        "demand_usd",
    )
    level = F.coalesce(
        *[F.when(F.isnotnull(name), name) for name in reversed(CATEGORY_KEYS)],
        F.lit("total"),
    )
    rollup_df = with_yoy(
        sku_totals_df.rollup(*CATEGORY_KEYS).agg(*category_measures("demand_usd"))
    ).select(level.alias("level"), "*")
    parent_window = Window.partitionBy(
        "level",
        F.when(F.isnotnull("class"), F.col("dept")),
        F.when(F.isnotnull("subclass"), F.col("class")),
    )
    parent_share = F.when(
        F.isnotnull("dept"),
        percent_of("dtc_netsales", F.sum("dtc_netsales").over(parent_window)),
    )
    return cast_decimals_to_double(
        rollup_df.withColumn("parent_share_pct", parent_share)
    )


def category_wow_bridge(
    clean_df: DataFrame, weeks: RecentPeriods | None = None
) -> DataFrame:
    """Break down each category's WoW change by new, lost and continuing SKUs.

    ``netsales_latest = netsales_prior + new_sales - lost_sales + continuing_change``. Unlike
    ``category_wow``, this includes prior-week categories that are absent from the latest week.
    """
    weeks = weeks or get_recent_periods(clean_df)
    is_latest = is_period(weeks.latest)
    sku_totals_df = group_by_non_null_keys(
        filter_to_periods(clean_df, *weeks), [*CATEGORY_KEYS, "sku"]
    ).agg(
        total_if_or_null(is_latest, "netsales").alias("latest"),
        total_if_or_null(~is_latest, "netsales").alias("prior"),
    )
    is_new = F.isnull("prior")
    is_lost = F.isnull("latest")
    bridge_df = sku_totals_df.groupBy(*CATEGORY_KEYS).agg(
        F.count_if(is_new).alias("n_new"),
        F.count_if(is_lost).alias("n_lost"),
        F.count_if(~is_new & ~is_lost).alias("n_continuing"),
        total("prior").alias("netsales_prior"),
        total_if(is_new, "latest").alias("new_sales"),
        total_if(is_lost, "prior").alias("lost_sales"),
        total(F.col("latest") - F.col("prior")).alias("continuing_change"),
        total("latest").alias("netsales_latest"),
    )
    return cast_decimals_to_double(bridge_df)


def category_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time net sales, demand in units and SKU count per category."""
    return category_summary(read_clean_weekly(spark, data_dir))


def category_summary_yoy_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time category totals with the YoY change."""
    return category_summary_yoy(read_clean_weekly(spark, data_dir))


def category_latest_yoy_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latest-week category totals with the YoY change."""
    return category_latest_yoy(*read_clean_with_weeks(spark, data_dir))


def category_prior_week_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net sales per category in the prior reporting week."""
    return category_prior_week(*read_clean_with_weeks(spark, data_dir))


def category_wow_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main weekly report: latest-week category totals with YoY and WoW changes."""
    return category_wow(*read_clean_with_weeks(spark, data_dir))


def category_rollup_yoy_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up latest-week category totals to class, department and company level."""
    return category_rollup_yoy(*read_clean_with_weeks(spark, data_dir))


def category_wow_bridge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's WoW change by new, lost and continuing SKUs."""
    return category_wow_bridge(*read_clean_with_weeks(spark, data_dir))
