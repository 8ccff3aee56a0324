"""SKU transitions between performance tiers across consecutive reporting weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.labels import PERFORMANCE_TIER, TOP_SELLER
from tillwright.operators.grouping import group_by_non_null_keys, group_totals
from tillwright.operators.periods import prior_period_value, build_period_calendar
from tillwright.operators.rows import cast_decimals_to_double
from tillwright.plans.weekly.cleaning import SKU_WEEK_KEYS, read_clean_weekly

ABSENT = "Absent"


def tier_transitions(clean: DataFrame) -> DataFrame:
    """Count the SKUs per tier-to-tier transition for every week except the first.

    A SKU without rows in a week is ``Absent``. Absent weeks are never gap-filled: each SKU week
    emits an inbound transition, plus an outbound one if the SKU is missing from the next week.
    """

    def build_transition(
        week_end: Column, from_tier: Column, to_tier: Column
    ) -> Column:
        return F.struct(
            week_end.alias("week_end"),
            from_tier.alias("from_tier"),
            to_tier.alias("to_tier"),
        )

    next_reported_week = F.lead("week_end").over(
        Window.partitionBy("sku").orderBy("period_no")
    )
    sku_weeks = _aggregate_sku_weeks(clean).withColumn(
        "tier", PERFORMANCE_TIER.label("netsales")
    )
    transition_inputs = sku_weeks.withColumns(
        {
            "arrives": F.when(F.isnotnull("prior_period"), F.col("week_end")),
            "earlier_tier": F.coalesce(
                prior_period_value("tier", ["sku"]), F.lit(ABSENT)
            ),
            "leaves": F.nullif(F.col("next_period"), next_reported_week),
        }
    )
    inbound = build_transition(F.col("arrives"), F.col("earlier_tier"), F.col("tier"))
    outbound = build_transition(F.col("leaves"), F.col("tier"), F.lit(ABSENT))
    transitions = transition_inputs.select(F.inline(F.array(inbound, outbound)))
    return group_by_non_null_keys(transitions, transitions.columns).agg(
        F.count("*").alias("n_skus")
    )


def top_seller_streaks(clean: DataFrame) -> DataFrame:
    """Return each streak of consecutive reporting weeks in which a SKU was a Top Seller.

    A week with no rows for the SKU ends its streak, but a week missing from the whole table doesn't.
    """
    top_weeks = _aggregate_sku_weeks(clean).filter(
        PERFORMANCE_TIER.reaches("netsales", TOP_SELLER)
    )
    # Gaps and islands: the period number minus the row number is constant within a streak.
    streak_id = F.col("period_no") - F.row_number().over(
        Window.partitionBy("sku").orderBy("period_no")
    )
    streaks = (
        top_weeks.withColumn("run", streak_id)
        .groupBy("sku", "run")
        .agg(
            F.min("week_end").alias("first_week"),
            F.max("week_end").alias("last_week"),
            F.count("*").alias("n_weeks"),
            F.sum("netsales").alias("netsales"),
            F.bool_or(F.isnull("next_period")).alias("is_current"),
        )
    )
    return cast_decimals_to_double(streaks.drop("run"))


def _aggregate_sku_weeks(clean: DataFrame) -> DataFrame:
    return group_totals(clean, SKU_WEEK_KEYS, "netsales").join(
        build_period_calendar(clean), "week_end"
    )


def tier_transitions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly SKU counts for each transition between performance tiers."""
    return tier_transitions(read_clean_weekly(spark, data_dir))


def top_seller_streaks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaks of consecutive weeks in which a SKU was a Top Seller."""
    return top_seller_streaks(read_clean_weekly(spark, data_dir))
