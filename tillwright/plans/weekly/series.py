"""Weekly time series per SKU.

A SKU recorded at order level can heavily skew the table. Rows are first reduced to one per SKU
and week, so the length of a series is bounded by the number of calendar weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.measures import total
from tillwright.operators.grouping import (
    group_by_non_null_keys,
    group_totals,
    latest_per_key,
)
from tillwright.operators.periods import build_period_calendar
from tillwright.operators.rows import cast_decimals_to_double
from tillwright.plans.weekly.cleaning import (
    CATEGORY_KEYS,
    SKU_WEEK_KEYS,
    read_clean_weekly,
)

SMOOTHING_FACTOR = 0.3


def sku_attribute_history(clean: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each SKU's name and category, since changes split its sales in reports.

    Each week uses its last loaded row. A version is valid until ``valid_to``, the week in which
    the next begins; reverting to earlier values starts a new version.
    """
    attributes = ("item", *CATEGORY_KEYS)
    sku_weeks = latest_per_key(
        clean.select(*SKU_WEEK_KEYS, "row_id", *attributes), SKU_WEEK_KEYS, ["row_id"]
    )
    sku_window = Window.partitionBy("sku").orderBy("week_end")
    unbounded_window = sku_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    attribute_struct = F.struct(*attributes)
    version_starts = sku_weeks.withColumns(
        {
            "is_start": ~attribute_struct.eqNullSafe(
                F.lag(attribute_struct).over(sku_window)
            ),
            "weeks_left": F.count("*").over(unbounded_window)
            - F.row_number().over(sku_window)
            + 1,
        }
    ).filter("is_start")
    return version_starts.select(
        "sku",
        F.row_number().over(sku_window).alias("version"),
        *attributes,
        F.col("week_end").alias("valid_from"),
        F.lead("week_end").over(sku_window).alias("valid_to"),
        (F.col("weeks_left") - F.lead("weeks_left", default=0).over(sku_window)).alias(
            "n_weeks"
        ),
    )


def sku_week_gap_fill(clean: DataFrame) -> DataFrame:
    """Return a row for every reporting week from each SKU's first to its last, filling gaps with zeros.

    The item name is forward-filled into the missing weeks.
    """
    calendar = build_period_calendar(clean).select("week_end", "period_no")
    sku_weeks = group_by_non_null_keys(clean, SKU_WEEK_KEYS).agg(
        F.max_by("item", "row_id").alias("item"),
        total("netsales").alias("netsales"),
        total("demand_units").alias("demand_units"),
    )
    numbered = (
        cast_decimals_to_double(sku_weeks)
        .join(calendar, "week_end")
        .withColumnRenamed("period_no", "first_no")
    )
    next_reported_no = F.lead("first_no").over(
        Window.partitionBy("sku").orderBy("first_no")
    )
    period_ranges = numbered.withColumn(
        "last_no", F.coalesce(next_reported_no - 1, "first_no")
    ).drop("week_end")
    all_weeks = period_ranges.withColumn(
        "period_no", F.explode(F.sequence("first_no", "last_no"))
    ).join(calendar, "period_no")
    is_filled = F.col("period_no") > F.col("first_no")
    measures = [
        F.when(is_filled, 0).otherwise(F.col(name)).alias(name)
        for name in ("netsales", "demand_units")
    ]
    return all_weeks.select(
        *SKU_WEEK_KEYS, "item", *measures, is_filled.alias("is_filled")
    )


def sku_smoothed_demand(
    clean: DataFrame, smoothing: float = SMOOTHING_FACTOR
) -> DataFrame:
    """Compute exponentially smoothed units per SKU and week, a more stable baseline than the prior week alone.

    ``smoothing`` is the weight of the latest week, and ``expected_units`` is the smoothed level before that week.
    Missing weeks are not filled and cause no decay.
    """

    def append_level(levels: Column, units: Column) -> Column:
        level = F.coalesce(
            smoothing * units + (1 - smoothing) * F.element_at(levels, -1), units
        )
        return F.concat(levels, F.array(level))

    sorted_weeks = F.sort_array(
        F.collect_list(F.struct("week_end", "demand_units"))
    ).alias("weeks")
    series = (
        group_totals(clean, SKU_WEEK_KEYS, "demand_units")
        .groupBy("sku")
        .agg(sorted_weeks)
    )
    # The initial level is null because there is no forecast for the first week.
    levels = F.aggregate(
        "weeks.demand_units", F.array(F.lit(None).cast("double")), append_level
    )
    exploded = series.withColumn("levels", levels).select(
        "sku", "levels", F.posexplode("weeks").alias("index", "week")
    )
    return exploded.select(
        "sku",
        "week.*",
        F.get("levels", F.col("index")).alias("expected_units"),
        F.get("levels", F.col("index") + 1).alias("smoothed_units"),
    )


def sku_attribute_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's name and category history, with the validity period of each version."""
    return sku_attribute_history(read_clean_weekly(spark, data_dir))


def sku_week_gap_fill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled weekly series for every SKU, with zeros for missing weeks."""
    return sku_week_gap_fill(read_clean_weekly(spark, data_dir))


def sku_smoothed_demand_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's weekly units and their exponentially smoothed level."""
    return sku_smoothed_demand(read_clean_weekly(spark, data_dir))
