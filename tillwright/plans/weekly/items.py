"""Rankings of the best and worst selling items.

An *item* is a (SKU, name) pair, so a renamed SKU counts as two items. Ties are broken by SKU, then
name, in ascending order, so a top-k list never exceeds k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.measures import pct_change, percent_of, total_if
from tillwright.operators.grouping import group_by_non_null_keys, group_totals
from tillwright.operators.periods import (
    RecentPeriods,
    filter_to_periods,
    is_period,
    build_period_calendar,
    get_recent_periods,
)
from tillwright.operators.ranking import (
    TOP_TEN,
    descending_sort_keys,
    top_k,
    top_k_per_group,
)
from tillwright.operators.rows import cast_decimals_to_double
from tillwright.operators.running import add_running_totals
from tillwright.plans.weekly.cleaning import (
    CATEGORY_KEYS,
    ITEM_KEYS,
    read_clean_weekly,
    read_clean_with_weeks,
)
from tillwright.workspace import materialize

# A SKU is class A if higher-ranked SKUs account for less than 80% of net sales, or B if less than 95%.
CLASS_A_PCT = 80
CLASS_B_PCT = 95


def top_items(clean_df: DataFrame, k: int = TOP_TEN) -> DataFrame:
    """Return the top ``k`` items by net sales, including rows with a null class or week."""
    return cast_decimals_to_double(
        top_k(group_totals(clean_df, ITEM_KEYS, "netsales"), "netsales", ITEM_KEYS, k)
    )


def top_items_latest(
    clean_df: DataFrame, weeks: RecentPeriods | None = None, k: int = TOP_TEN
) -> DataFrame:
    """Return the top ``k`` items by net sales in the latest week."""
    weeks = weeks or get_recent_periods(clean_df)
    return top_items(filter_to_periods(clean_df, weeks.latest), k)


def top_items_per_category(clean_df: DataFrame, k: int = TOP_TEN) -> DataFrame:
    """Return the top ``k`` items per category across all weeks, with their share of category net sales."""
    totals_df = group_totals(clean_df, [*CATEGORY_KEYS, *ITEM_KEYS], "netsales")
    top_items_df = top_k_per_group(totals_df, CATEGORY_KEYS, "netsales", ITEM_KEYS, k)
    report_df = top_items_df.join(
        group_totals(totals_df, CATEGORY_KEYS, category_netsales="netsales"),
        list(CATEGORY_KEYS),
    )
    share = percent_of("netsales", "category_netsales").alias("share_pct")
    return cast_decimals_to_double(
        report_df.select(*CATEGORY_KEYS, "rank", *ITEM_KEYS, "netsales", share)
    )


def top_items_by_week(clean_df: DataFrame) -> DataFrame:
    """Return each week's top ten items with their prior-week rank and cumulative weeks in the top ten.

    To avoid ranking entire weeks, a top item's prior rank (even outside the top ten) is computed by
    counting the prior-week items that sort at or before it. Both broadcasts are bounded by ten rows
    per week, and each item is compared with at most ten top items.
    """
    totals_df = materialize(
        group_totals(clean_df, ["week_end", *ITEM_KEYS], "netsales")
    )
    ranked_df = top_k_per_group(totals_df, ["week_end"], "netsales", ITEM_KEYS)
    top_items_df = materialize(
        ranked_df.join(build_period_calendar(totals_df), "week_end")
    )

    sort_key = F.struct((-F.col("netsales")).alias("shortfall"), *ITEM_KEYS)
    sort_keys_df = totals_df.select(
        F.col("week_end").alias("prior_period"), *ITEM_KEYS, sort_key.alias("standing")
    )
    join_keys = ["prior_period", *ITEM_KEYS]
    top_sort_keys_df = sort_keys_df.join(
        F.broadcast(top_items_df.select(*join_keys)), join_keys, "left_semi"
    )
    comparison_df = sort_keys_df.select(
        "prior_period", F.col("standing").alias("rival")
    )
    prior_ranks_df = (
        comparison_df.join(F.broadcast(top_sort_keys_df), "prior_period")
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("prior_rank"))
    )

    weeks_in_top = (
        F.count("*")
        .over(Window.partitionBy(*ITEM_KEYS).orderBy("week_end"))
        .alias("weeks_in_top")
    )
    report_df = top_items_df.join(prior_ranks_df, join_keys, "left")
    return cast_decimals_to_double(
        report_df.select(
            "week_end", "rank", *ITEM_KEYS, "netsales", "prior_rank", weeks_in_top
        )
    )


def sku_wow_movers(
    clean_df: DataFrame, weeks: RecentPeriods | None = None, k: int = TOP_TEN
) -> DataFrame:
    """Return the SKUs with the ``k`` largest week-over-week gains and ``k`` largest losses in net sales."""
    weeks = weeks or get_recent_periods(clean_df)
    sku_totals_df = group_by_non_null_keys(
        filter_to_periods(clean_df, *weeks), ["sku"]
    ).agg(
        total_if(is_period(weeks.prior), "netsales").alias("netsales_prior"),
        total_if(is_period(weeks.latest), "netsales").alias("netsales_latest"),
    )
    difference = F.col("netsales_latest") - F.col("netsales_prior")
    movers_df = sku_totals_df.filter(difference != 0).withColumns(
        {
            "direction": F.when(difference > 0, "gain").otherwise("loss"),
            "magnitude": F.abs(difference),
        }
    )
    report_df = top_k_per_group(
        movers_df, ["direction"], "magnitude", ["sku"], k
    ).select(
        "direction",
        "rank",
        *sku_totals_df.columns,
        difference.alias("difference"),
        pct_change("netsales_latest", "netsales_prior").alias("wow_pct"),
    )
    return cast_decimals_to_double(report_df)


def sku_abc_classes(clean_df: DataFrame) -> DataFrame:
    """Rank all SKUs by net sales and classify them as A, B or C by cumulative share.

    Shares are based on positive totals only. A SKU whose returns match or exceed its sales is class C.
    """
    has_positive_sales = F.col("netsales") > 0
    ranked_df = add_running_totals(
        group_totals(clean_df, ["sku"], "netsales"),
        keys=[],
        order=descending_sort_keys("netsales", ["sku"]),
        measures={
            "skus": F.lit(1),
            "sales": F.when(has_positive_sales, F.col("netsales")),
        },
    )
    # Cast to a lower precision so Spark does not reduce the decimal scale when multiplying.
    running_sales, total_sales = (
        F.col(name).cast("decimal(32,4)") for name in ("running_sales", "whole_sales")
    )
    preceding_sales_x100 = (running_sales - F.col("netsales")) * 100
    abc_class = (
        F.when(
            has_positive_sales & (preceding_sales_x100 < total_sales * CLASS_A_PCT), "A"
        )
        .when(
            has_positive_sales & (preceding_sales_x100 < total_sales * CLASS_B_PCT), "B"
        )
        .otherwise("C")
    )
    report_df = ranked_df.select(
        "sku",
        "netsales",
        F.col("running_skus").alias("rank"),
        F.when(has_positive_sales, percent_of(running_sales, total_sales)).alias(
            "cumulative_pct"
        ),
        abc_class.alias("abc_class"),
    )
    return cast_decimals_to_double(report_df)


def top_items_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items with the highest net sales over all weeks."""
    return top_items(read_clean_weekly(spark, data_dir))


def top_items_latest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by net sales in the latest week."""
    return top_items_latest(*read_clean_with_weeks(spark, data_dir))


def top_items_per_category_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items per category with their share of category net sales."""
    return top_items_per_category(read_clean_weekly(spark, data_dir))


def top_items_by_week_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items per week with their prior-week rank."""
    return top_items_by_week(read_clean_weekly(spark, data_dir))


def sku_wow_movers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKUs with the ten largest week-over-week gains and ten largest losses in net sales."""
    return sku_wow_movers(*read_clean_with_weeks(spark, data_dir))


def sku_abc_classes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all SKUs by net sales and classify them as A, B or C by cumulative share."""
    return sku_abc_classes(read_clean_weekly(spark, data_dir))
