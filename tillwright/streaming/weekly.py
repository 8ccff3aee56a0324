"""Streaming jobs that update the weekly reports as sheet rows arrive.

Each job stores running totals in the same layout as cleaned sheet rows, so the batch reports run
on them unchanged. The input is append-only, so the latest and prior weeks can only advance, and
per-week totals for older weeks are evicted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.measures import total
from tillwright.operators.grouping import group_totals
from tillwright.operators.periods import (
    filter_to_periods,
    is_period,
    get_recent_periods,
)
from tillwright.operators.ranking import top_k_per_group
from tillwright.operators.rows import cast_decimals_to_double
from tillwright.plans.weekly.categories import (
    format_category_report,
    week_over_week_totals,
)
from tillwright.plans.weekly.cleaning import (
    CATEGORY_KEYS,
    ITEM_KEYS,
    SKU_WEEK_KEYS,
    clean_weekly,
)
from tillwright.sources.store import Load, Store
from tillwright.streaming.runner import StreamJob
from tillwright.workspace import materialize

RECENT_TOTALS = "recent_sku_totals"
CATEGORY_WOW = "category_wow"
ITEM_SUMS, TOP_ITEMS = "item_sums", "top_items"
LATEST_WEEK = "latest week"

_AMOUNTS = ("netsales", "netsales_ly", "demand_usd")


def category_rows(weekly: DataFrame) -> DataFrame:
    """Clean the weekly rows and select the columns needed for the category report."""
    return clean_weekly(weekly).select(*CATEGORY_KEYS, *SKU_WEEK_KEYS, *_AMOUNTS)


def update_category_wow(batch: DataFrame, store: Store, load: Load) -> None:
    """Merge a batch of ``category_rows`` into ``CATEGORY_WOW``, which rolls over when a new week appears.

    Totals are stored per SKU to keep SKU counts exact. Unclassified rows are included because they
    also determine which weeks are the latest.
    """
    combined = batch.unionByName(store.read(RECENT_TOTALS, like=batch))
    weeks = get_recent_periods(combined)
    totals = (
        filter_to_periods(combined, *weeks)
        .groupBy(*CATEGORY_KEYS, *SKU_WEEK_KEYS)
        .agg(*[total(name).alias(name) for name in _AMOUNTS])
    )
    load.replace(RECENT_TOTALS, totals)
    load.replace(
        CATEGORY_WOW, week_over_week_totals(load.written(RECENT_TOTALS), weeks)
    )


def item_rows(weekly: DataFrame) -> DataFrame:
    """Clean the weekly rows and select the columns needed for the item rankings."""
    return clean_weekly(weekly).select(*ITEM_KEYS, "week_end", "netsales")


def update_top_items(batch: DataFrame, store: Store, load: Load) -> None:
    """Merge a batch of ``item_rows`` into ``TOP_ITEMS``, the top ten for the ``latest`` week and for ``all`` time.

    Each batch appends its per-item sums to ``ITEM_SUMS``. Only the batch's items and the current top items
    are ranked, unless returns have reduced a top item's net sales, in which case any item may qualify.
    """
    stored_week = store.note(LATEST_WEEK)
    latest_week = max(
        filter(
            None,
            [
                get_recent_periods(batch).latest,
                stored_week and date.fromisoformat(stored_week),
            ],
        ),
        default=None,
    )
    load.note(LATEST_WEEK, latest_week and latest_week.isoformat())

    def sum_by_item(df: DataFrame) -> DataFrame:
        week_end = F.when(is_period(latest_week), F.col("week_end")).alias("week_end")
        return df.groupBy(*ITEM_KEYS, week_end).agg(
            total("netsales").cast("decimal(38,4)").alias("netsales")
        )

    batch_totals = materialize(sum_by_item(batch))
    sums = load.accumulate(ITEM_SUMS, batch_totals, sum_by_item)
    current_top = store.read(TOP_ITEMS, like=batch).select(*ITEM_KEYS)
    if current_top.join(
        batch_totals.filter(F.col("netsales") < 0), list(ITEM_KEYS)
    ).isEmpty():
        sums = sums.join(
            batch_totals.select(*ITEM_KEYS).union(current_top),
            list(ITEM_KEYS),
            "left_semi",
        )

    scoped = sums.withColumn(
        "scope",
        F.explode(F.array(F.lit("all"), F.when(is_period(latest_week), "latest"))),
    )
    ranked = top_k_per_group(
        group_totals(scoped, ["scope", *ITEM_KEYS], "netsales"),
        ["scope"],
        "netsales",
        ITEM_KEYS,
    )
    load.replace(
        TOP_ITEMS,
        cast_decimals_to_double(ranked.select("scope", "rank", *ITEM_KEYS, "netsales")),
    )


CATEGORY_WOW_JOB = StreamJob("weekly_revenue", category_rows, update_category_wow)
TOP_ITEMS_JOB = StreamJob("weekly_revenue", item_rows, update_top_items)


def stream_category_wow_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the weekly sheet into the store at ``output`` and return its week-over-week report."""
    return format_category_report(
        CATEGORY_WOW_JOB.run(spark, data_dir, output).read(CATEGORY_WOW)
    )


def stream_top_items_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the weekly sheet into the store at ``output`` and return its two top-ten lists."""
    return TOP_ITEMS_JOB.run(spark, data_dir, output).read(TOP_ITEMS)
