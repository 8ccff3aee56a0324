"""Category trends over time.

Rows are always aggregated to one per week before window functions are applied, so a window
partition is bounded by the number of calendar weeks, regardless of category or SKU size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.dates import DAYS_PER_WEEK, month_start
from tillwright.functions.measures import (
    pct_change,
    percent_of,
    ratio,
    total,
    total_if_or_null,
)
from tillwright.operators.grouping import group_by_non_null_keys, group_totals
from tillwright.operators.periods import (
    filter_before_period,
    prior_period_value,
    build_period_calendar,
    get_recent_periods,
)
from tillwright.operators.rows import (
    cast_decimals_to_double,
    compute_once,
    drop_missing,
)
from tillwright.operators.skew import get_shuffle_partitions
from tillwright.plans.weekly.categories import category_measures, with_yoy
from tillwright.plans.weekly.cleaning import (
    CATEGORY_KEYS,
    CATEGORY_WEEK_KEYS,
    read_clean_weekly,
)
from tillwright.sources.store import Store

HISTORY_TABLE = "category_wow_history"


def category_wow_history(clean: DataFrame) -> DataFrame:
    """Compute the week-over-week category report for every reporting week."""
    weekly = group_by_non_null_keys(clean, CATEGORY_WEEK_KEYS).agg(
        *category_measures("demand_usd")
    )
    history = with_yoy(weekly).join(build_period_calendar(clean), "week_end")
    report = history.withColumn(
        "dtc_netsales_pw", prior_period_value("dtc_netsales", CATEGORY_KEYS)
    ).select(
        "week_end",
        F.col("prior_period").alias("prior_week"),
        *CATEGORY_KEYS,
        "dtc_netsales",
        "dtc_netsales_ly",
        "dtc_demand",
        "sku_count",
        "sales_yoy_pct",
        "dtc_netsales_pw",
        pct_change("dtc_netsales", "dtc_netsales_pw").alias("wow_pct"),
    )
    return cast_decimals_to_double(report)


def backfill_wow_history(
    clean: DataFrame, store: Store, since: date | None = None
) -> DataFrame:
    """Write ``category_wow_history`` partitioned by week, overwriting weeks from ``since`` onward, or all if unset.

    A partial backfill aggregates only those weeks and the preceding one. Returns the whole table.
    """
    history = category_wow_history(clean)
    partitions_to_replace = None
    if since:
        lookback_start = (
            get_recent_periods(filter_before_period(clean, since)).latest or since
        )
        history = category_wow_history(
            clean.filter(F.col("week_end") >= lookback_start)
        ).filter(F.col("week_end") >= since)
        partitions_to_replace = [
            week
            for week in store.partitions(HISTORY_TABLE)
            if week >= since.isoformat()
        ]
    # A week has at most one row per category, so a whole week fits in a single task.
    repartitioned = history.repartition(get_shuffle_partitions(history), "week_end")
    with store.load() as load:
        load.clear(HISTORY_TABLE, partitions_to_replace)
        load.append(
            HISTORY_TABLE,
            repartitioned,
            F.col("week_end").cast("string"),
            rebalance=False,
        )
    return store.read(HISTORY_TABLE)


def category_trailing_yoy(clean: DataFrame) -> DataFrame:
    """Compute trailing 4-week, 13-week and year-to-date net sales, each with its year-over-year change.

    Window frames are defined in calendar days, so missing weeks don't extend them.
    """
    weekly = group_totals(
        clean, CATEGORY_WEEK_KEYS, "netsales", "netsales_ly"
    ).withColumn("day", F.unix_date("week_end"))
    category_window = Window.partitionBy(*CATEGORY_KEYS).orderBy("day")
    windows = {
        "4w": category_window.rangeBetween(1 - 4 * DAYS_PER_WEEK, 0),
        "13w": category_window.rangeBetween(1 - 13 * DAYS_PER_WEEK, 0),
        "ytd": Window.partitionBy(*CATEGORY_KEYS, F.year("week_end")).orderBy("day"),
    }
    trailing_sums = {
        f"{measure}_{name}": F.sum(measure).over(window)
        for name, window in windows.items()
        for measure in ("netsales", "netsales_ly")
    }
    report = weekly.withColumns(trailing_sums).select(
        *CATEGORY_WEEK_KEYS,
        *[f"netsales_{name}" for name in windows],
        *[
            pct_change(f"netsales_{name}", f"netsales_ly_{name}").alias(
                f"yoy_{name}_pct"
            )
            for name in windows
        ],
    )
    return cast_decimals_to_double(report)


def category_quarter_pivot(clean: DataFrame) -> DataFrame:
    """Pivot net sales by quarter for each category and year. Quarters without rows are null."""
    quarter_totals = [
        total_if_or_null(F.quarter("week_end") == quarter, "netsales").alias(
            f"q{quarter}"
        )
        for quarter in range(1, 5)
    ]
    grouped = group_by_non_null_keys(
        clean.withColumn("year", F.year("week_end")), [*CATEGORY_KEYS, "year"]
    )
    return cast_decimals_to_double(
        grouped.agg(*quarter_totals, total("netsales").alias("year_total"))
    )


def price_volume_split(clean: DataFrame) -> DataFrame:
    """Decompose each week's change in a category's demand dollars into a volume and a price index.

    Only SKUs with positive dollars and units in both weeks are compared. The volume index values
    this week's units at the prior week's prices, and the product of the two indexes is the total change.
    """
    series_keys = (*CATEGORY_KEYS, "sku")
    sku_weeks = group_totals(
        clean, [*series_keys, "week_end"], "demand_usd", "demand_units"
    )
    positive_demand = sku_weeks.filter(
        (F.col("demand_usd") > 0) & (F.col("demand_units") > 0)
    )
    with_prior = positive_demand.join(
        build_period_calendar(clean), "week_end"
    ).withColumns(
        {
            "prior_usd": prior_period_value("demand_usd", series_keys),
            "prior_units": prior_period_value("demand_units", series_keys),
        }
    )
    totals = group_by_non_null_keys(
        drop_missing(with_prior, ["prior_usd"]), CATEGORY_WEEK_KEYS
    ).agg(
        F.count("*").alias("n_skus"),
        F.sum("prior_usd").alias("demand_prior"),
        F.sum("demand_usd").alias("demand_now"),
        F.sum(F.col("demand_units") * ratio("prior_usd", "prior_units")).alias(
            "demand_at_prior_prices"
        ),
    )
    indexes = {
        "volume_index": ratio("demand_at_prior_prices", "demand_prior"),
        "price_index": ratio("demand_now", "demand_at_prior_prices"),
    }
    return cast_decimals_to_double(totals.withColumns(indexes))


def demand_conversion(clean: DataFrame) -> DataFrame:
    """Compute unit price and the demand-to-net-sales conversion rate per category and month, plus the department's rate.

    Rows missing any of the three measures are excluded, so each numerator and denominator cover the same rows.
    """
    measures = ("netsales", "demand_usd", "demand_units")
    complete_rows = drop_missing(clean, measures).withColumn(
        "month", month_start("week_end")
    )
    dept_month_window = Window.partitionBy("dept", "month")
    ratios = {
        "unit_price": ratio("demand_usd", "demand_units"),
        "conversion_pct": percent_of("netsales", "demand_usd"),
        "dept_conversion_pct": percent_of(
            F.sum("netsales").over(dept_month_window),
            F.sum("demand_usd").over(dept_month_window),
        ),
    }
    return cast_decimals_to_double(
        group_totals(complete_rows, [*CATEGORY_KEYS, "month"], *measures).withColumns(
            ratios
        )
    )


def category_week_anomalies(
    clean: DataFrame, history_weeks: int = 13, tolerance: int = 5
) -> DataFrame:
    """Return category weeks more than ``tolerance`` median absolute deviations from the median of the preceding weeks.

    Medians prevent an earlier outlier from masking the next. Weeks with fewer than ``history_weeks`` prior weeks are skipped.
    """
    if history_weeks % 2 == 0:
        raise ValueError(
            "history_weeks must be odd, so that a median is one of the weeks."
        )

    def median(values: Column) -> Column:
        return F.get(F.sort_array(values), history_weeks // 2)

    lookback_window = (
        Window.partitionBy(*CATEGORY_KEYS)
        .orderBy("week_end")
        .rowsBetween(-history_weeks, -1)
    )
    history = F.collect_list("netsales").over(lookback_window)
    weekly = group_totals(clean, CATEGORY_WEEK_KEYS, "netsales").withColumn(
        "history", history
    )
    with_baseline = compute_once(
        weekly.filter(F.size("history") == history_weeks),
        baseline=median(F.col("history")),
    )
    netsales = F.col("netsales")
    baseline = F.col("baseline")
    anomalies = (
        with_baseline.withColumn(
            "spread",
            median(F.transform("history", lambda sales: F.abs(sales - baseline))),
        )
        .filter(F.abs(netsales - baseline) > tolerance * F.col("spread"))
        .withColumn("direction", F.when(netsales > baseline, "high").otherwise("low"))
    )
    return cast_decimals_to_double(anomalies.drop("history"))


def category_wow_history_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the week-over-week category report for all weeks, partitioned by week at ``output``."""
    return backfill_wow_history(
        read_clean_weekly(spark, data_dir), Store.open(spark, output)
    )


def category_trailing_yoy_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's 4-week, 13-week and year-to-date net sales with year-over-year changes."""
    return category_trailing_yoy(read_clean_weekly(spark, data_dir))


def category_quarter_pivot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net sales per category and year, pivoted by quarter."""
    return category_quarter_pivot(read_clean_weekly(spark, data_dir))


def price_volume_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's change in category demand dollars, decomposed into volume and price indexes."""
    return price_volume_split(read_clean_weekly(spark, data_dir))


def demand_conversion_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit price and the demand-to-net-sales conversion rate per category and month."""
    return demand_conversion(read_clean_weekly(spark, data_dir))


def category_week_anomalies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category weeks whose net sales are outliers relative to their trailing median."""
    return category_week_anomalies(read_clean_weekly(spark, data_dir))
