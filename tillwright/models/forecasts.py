"""Seasonal forecasts for SKUs and categories, with backtests on the most recent weeks.

Each series is forecast by scaling its recent level with seasonal indices from earlier years.
Series with little history are shrunk towards the seasonality of their class. The model is fitted
with two aggregations, one per series and one per class, so its cost is linear in the row count.

The three smoothing parameters are tuned for every forecast on a validation window just before the
first forecast week, so a backtest's holdout weeks never leak into tuning.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.dates import DAYS_PER_RETAIL_YEAR, DAYS_PER_WEEK
from tillwright.functions.measures import ratio, total, total_if
from tillwright.models.results import store_with_evaluation
from tillwright.operators.grouping import group_by_non_null_keys, group_totals
from tillwright.operators.periods import (
    filter_before_period,
    filter_to_periods,
    is_period,
    collect_latest_periods,
    get_recent_periods,
)
from tillwright.operators.rows import cast_decimals_to_double
from tillwright.operators.skew import repartition_by_key, salted_join
from tillwright.plans.weekly.cleaning import (
    CATEGORY_KEYS,
    CATEGORY_WEEK_KEYS,
    SKU_WEEK_KEYS,
    read_clean_weekly,
)
from tillwright.workspace import materialize

SKU_HORIZON = 4
CATEGORY_HORIZON = 8
# A SKU with no rows for this long is treated as discontinued.
DISCONTINUED_AFTER = timedelta(weeks=8)


class SmoothingParams(NamedTuple):
    """Model hyperparameters, given as scalars or column expressions."""

    #: Exponential decay for the level: the weight of a week relative to the following week.
    weekly_decay: float | Column
    #: Half-width of the seasonal kernel. Weights fall linearly to zero at this distance in days.
    season_reach_days: float | Column
    #: Weight of the class-level seasonal prior, in equivalent weeks of the series' own history.
    peer_weight: float | Column


# Latin square of three values per parameter, so each pair of values is tested once. The first candidate wins ties.
SMOOTHING_CANDIDATES = [
    SmoothingParams(decay, reach, (1.0, 4.0, 0.25)[(row + column) % 3])
    for row, decay in enumerate((0.5, 0.75, 0.25))
    for column, reach in enumerate((14.0, 28.0, 56.0))
]


def tune_smoothing(
    history: DataFrame, keys: Sequence[str], horizon: int
) -> SmoothingParams:
    """Return the candidate with the lowest validation error on the last ``horizon`` weeks of ``history``.

    All candidates are fitted on the earlier weeks in one pass, with the candidate as an extra grouping
    key. Partitioning by series limits each task's aggregation state to its own series. Validation
    actuals are carried as columns, which avoids sorting every candidate's forecasts for a join.
    """
    weeks = collect_latest_periods(history, horizon)
    if not weeks:
        return SMOOTHING_CANDIDATES[0]
    week_filters = {f"actual_{i}": is_period(week) for i, week in enumerate(weeks)}
    series_window = Window.partitionBy(*keys)
    actual_columns = {
        name: F.max(F.when(is_week, F.col("value"))).over(series_window)
        for name, is_week in week_filters.items()
    }
    train_df = filter_before_period(
        repartition_by_key(history, keys).withColumns(actual_columns), min(weeks)
    )
    train_df = train_df.withColumn(
        "candidate", F.explode(F.lit(list(range(len(SMOOTHING_CANDIDATES)))))
    )
    train_df = train_df.withColumn(
        "peers", F.when(F.isnotnull("peers"), F.xxhash64("peers", "candidate"))
    )
    params = SmoothingParams(
        *[
            F.lit(list(values))[F.col("candidate")]
            for values in zip(*SMOOTHING_CANDIDATES)
        ]
    )
    forecasts = seasonal_forecast(
        train_df,
        [*keys, "candidate"],
        weeks,
        params,
        **{name: F.max(name) for name in week_filters},
    )
    actual = F.coalesce(
        *[F.when(is_week, F.col(name)) for name, is_week in week_filters.items()]
    )
    validation_df = forecasts.withColumn("value", actual).filter(F.isnotnull("value"))
    # Sum as decimals so that the selected candidate does not depend on row order.
    error = F.sum(
        F.abs(F.col("forecast") - F.col("value")).cast("decimal(28,4)")
    ).alias("error")
    best = (
        validation_df.groupBy("candidate")
        .agg(error)
        .orderBy("error", "candidate")
        .first()
    )
    return SMOOTHING_CANDIDATES[best.candidate if best else 0]


def seasonal_forecast(
    history: DataFrame,
    keys: Sequence[str],
    weeks: Sequence[date],
    smoothing: SmoothingParams,
    **extra_aggs: Column,
) -> DataFrame:
    """Return a ``forecast`` for every series in each of the given ``weeks``.

    ``history`` has one row per series and earlier week, with the ``keys``, ``week_end``, ``value``
    and ``peers``, which identifies the peer group used as the seasonal prior. ``extra_aggs`` are
    aggregates over each series' history, returned alongside its forecasts.
    """
    extra_columns = [column.alias(name) for name, column in extra_aggs.items()]
    if not weeks:
        return (
            history.limit(0)
            .groupBy(*keys, "week_end")
            .agg(F.lit(0.0).alias("forecast"), *extra_columns)
        )
    value, (decay, reach, peer_weight) = F.col("value").cast("double"), map(
        F.lit, smoothing
    )
    age = F.datediff(F.lit(min(weeks)), "week_end") - 1
    # Index 0 is the season of the recent level; the rest correspond to the forecast weeks.
    season_weights = [
        _recency_weight(age % DAYS_PER_RETAIL_YEAR, decay),
        *[_seasonal_weight(week, reach) for week in weeks],
    ]
    clipped_value = F.greatest(value, F.lit(0.0))
    recency = _recency_weight(age, decay)
    series_stats = materialize(
        history.groupBy(*keys).agg(
            F.max_by("peers", F.when(F.isnotnull("peers"), F.col("week_end"))).alias(
                "peers"
            ),
            F.coalesce(ratio(F.sum(recency * value), F.sum(recency)), F.lit(0.0)).alias(
                "level"
            ),
            F.array(
                *[
                    ratio(F.sum(w * clipped_value), F.avg(clipped_value))
                    for w in season_weights
                ]
            ).alias("seen"),
            F.array(
                *[F.when(F.max(clipped_value) > 0, F.sum(w)) for w in season_weights]
            ).alias("weight"),
            *extra_columns,
        )
    )

    def estimate_index(weighted_sum: Column, weight: Column, prior: Column) -> Column:
        """Estimate a seasonal index, shrinking it towards ``prior`` when observations are sparse."""
        return F.coalesce(
            (weighted_sum + peer_weight * prior) / (weight + peer_weight), prior
        )

    weighted_sums = F.col("seen")
    weights = F.col("weight")
    season_ids = range(len(season_weights))
    peer_sums = [
        F.array(*[F.sum(F.col(name)[i]) for i in season_ids]).alias(f"peers_{name}")
        for name in ("seen", "weight")
    ]
    peer_stats = series_stats.groupBy("peers").agg(*peer_sums)
    peer_indices = [
        estimate_index(F.col("peers_seen")[i], F.col("peers_weight")[i], F.lit(1.0))
        for i in season_ids
    ]
    current_index, *future_indices = [
        estimate_index(weighted_sums[i], weights[i], peer_indices[i])
        for i in season_ids
    ]
    forecasts = [
        F.struct(
            F.lit(week).alias("week_end"),
            (F.col("level") * future_index / current_index).alias("forecast"),
        )
        for week, future_index in zip(weeks, future_indices, strict=True)
    ]
    with_peers = salted_join(
        series_stats, peer_stats, ["peers"], "left", spread_by=keys, hashed=True
    )
    return with_peers.select(*keys, F.inline(F.array(*forecasts)), *extra_aggs)


def sku_demand_outlook(clean: DataFrame, horizon: int = SKU_HORIZON) -> DataFrame:
    """Return ``forecast_units`` for every active SKU over the next ``horizon`` weeks."""
    latest = get_recent_periods(clean).latest
    is_active = F.col("last_seen") > F.lit(latest and latest - DISCONTINUED_AFTER)
    return (
        _forecast_skus(clean, _weeks_after(latest, horizon))
        .filter(is_active)
        .select(*SKU_WEEK_KEYS, "forecast_units")
    )


def sku_demand_backtest(clean: DataFrame, horizon: int = SKU_HORIZON) -> DataFrame:
    """Hold out the last ``horizon`` reporting weeks and forecast each SKU's units in them.

    Returns one row per holdout week for each SKU with earlier history: ``actual_units``,
    ``forecast_units`` and ``naive_units``, the SKU's last observed value before the holdout.
    """
    holdout_weeks = collect_latest_periods(clean, horizon)
    actuals = group_totals(
        filter_to_periods(clean, *holdout_weeks),
        SKU_WEEK_KEYS,
        actual_units="demand_units",
    )
    joined = actuals.join(_forecast_skus(clean, holdout_weeks), list(SKU_WEEK_KEYS))
    return joined.select(
        *SKU_WEEK_KEYS, "actual_units", "naive_units", "forecast_units"
    )


def category_sales_outlook(
    clean: DataFrame, horizon: int = CATEGORY_HORIZON
) -> DataFrame:
    """Return ``forecast_netsales`` for every category and department over the next ``horizon`` weeks.

    Department rows have null class and subclass. They are subtotals of the category rows, so the
    two levels always reconcile.
    """
    preceding_weeks = collect_latest_periods(clean, horizon)
    categories = _forecast_categories(
        clean,
        _weeks_after(max(preceding_weeks, default=None), horizon),
        preceding_weeks,
    )
    return _add_dept_subtotals(categories, "forecast_netsales")


def category_sales_backtest(
    clean: DataFrame, horizon: int = CATEGORY_HORIZON
) -> DataFrame:
    """Backtest ``category_sales_outlook`` with the last ``horizon`` reporting weeks held out.

    The result also includes ``actual_netsales`` and ``baseline_netsales``, the unweighted mean of
    the preceding ``horizon`` weeks.
    """
    recent_weeks = collect_latest_periods(clean, 2 * horizon)
    holdout_weeks = recent_weeks[:horizon]
    preceding_weeks = recent_weeks[horizon:]
    actuals = group_totals(
        filter_to_periods(clean, *holdout_weeks),
        CATEGORY_WEEK_KEYS,
        actual_netsales="netsales",
    )
    categories = _forecast_categories(clean, holdout_weeks, preceding_weeks).join(
        actuals, list(CATEGORY_WEEK_KEYS), "left"
    )
    return _add_dept_subtotals(
        categories, "actual_netsales", "forecast_netsales", "baseline_netsales"
    )


def sku_holdout_errors(backtest: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the model and naive forecasts in ``sku_demand_backtest``."""
    return _compute_holdout_errors(
        backtest, "actual_units", "forecast_units", "naive_units"
    )


def category_holdout_errors(backtest: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the category-level forecast and baseline."""
    categories = backtest.filter(F.isnotnull("class"))
    return _compute_holdout_errors(
        categories, "actual_netsales", "forecast_netsales", "baseline_netsales"
    )


def _weeks_after(latest: date | None, count: int) -> list[date]:
    return (
        [latest + timedelta(weeks=offset) for offset in range(1, count + 1)]
        if latest
        else []
    )


def _forecast_skus(clean: DataFrame, weeks: Sequence[date]) -> DataFrame:
    def aggregate_weekly(df: DataFrame) -> DataFrame:
        return group_by_non_null_keys(df, SKU_WEEK_KEYS).agg(
            total("value").alias("value"), F.max("peers").alias("peers")
        )

    peer_group = F.when(F.isnotnull("class"), F.xxhash64("dept", "class")).alias(
        "peers"
    )
    train_df = filter_before_period(clean, min(weeks, default=None))
    demand = train_df.select(
        *SKU_WEEK_KEYS, F.col("demand_units").alias("value"), peer_group
    )
    history = materialize(
        aggregate_weekly(repartition_by_key(demand, ["sku"], aggregate_weekly))
    )
    smoothing = tune_smoothing(history, ["sku"], len(weeks))
    extra_aggs = {
        "naive_units": F.max_by("value", "week_end"),
        "last_seen": F.max("week_end"),
    }
    forecasts = seasonal_forecast(
        repartition_by_key(history, ["sku"]), ["sku"], weeks, smoothing, **extra_aggs
    )
    return forecasts.withColumn("forecast_units", F.greatest("forecast", F.lit(0.0)))


def _forecast_categories(
    clean: DataFrame, weeks: Sequence[date], preceding_weeks: Sequence[date]
) -> DataFrame:
    history = group_totals(
        filter_before_period(clean, min(weeks, default=None)),
        CATEGORY_WEEK_KEYS,
        value="netsales",
    )
    history = materialize(history.withColumn("peers", F.xxhash64("dept", "class")))
    smoothing = tune_smoothing(history, CATEGORY_KEYS, len(weeks))
    # A missing week means zero sales, so scale down the forecast for intermittent categories.
    recency_weights = {
        week: smoothing.weekly_decay**age for age, week in enumerate(preceding_weeks)
    }
    row_weight = F.coalesce(
        *[F.when(is_period(week), weight) for week, weight in recency_weights.items()],
        F.lit(0.0),
    )
    forecasts = seasonal_forecast(
        history,
        CATEGORY_KEYS,
        weeks,
        smoothing,
        regularity=ratio(F.sum(row_weight), F.lit(sum(recency_weights.values()))),
        baseline_netsales=ratio(total_if(row_weight > 0, "value"), F.lit(len(weeks))),
    )
    return forecasts.withColumn(
        "forecast_netsales", F.col("forecast") * F.col("regularity")
    )


def _add_dept_subtotals(categories: DataFrame, *measures: str) -> DataFrame:
    grouped = categories.groupingSets(
        [CATEGORY_WEEK_KEYS, ("dept", "week_end")], *CATEGORY_WEEK_KEYS
    )
    return cast_decimals_to_double(
        grouped.agg(*[total(name).alias(name) for name in measures])
    )


def _compute_holdout_errors(
    backtest: DataFrame, actual: str, forecast: str, baseline: str
) -> DataFrame:
    errors = backtest.agg(
        F.count("*").alias("n_forecasts"),
        total(F.abs(F.col(forecast) - F.col(actual)))
        .cast("double")
        .alias("forecast_error"),
        total(F.abs(F.col(baseline) - F.col(actual)))
        .cast("double")
        .alias("baseline_error"),
    )
    return errors.withColumn("error_ratio", ratio("forecast_error", "baseline_error"))


def _recency_weight(age_in_days: Column, decay: Column) -> Column:
    return F.pow(decay, F.floor(age_in_days / DAYS_PER_WEEK))


def _seasonal_weight(week: date, reach_days: Column) -> Column:
    """Return a triangular kernel weight that peaks at 1 for rows a whole number of retail years from ``week``."""
    offset = F.pmod(F.datediff("week_end", F.lit(week)), F.lit(DAYS_PER_RETAIL_YEAR))
    return F.greatest(
        1 - F.least(offset, DAYS_PER_RETAIL_YEAR - offset) / reach_days, F.lit(0.0)
    )


def sku_demand_outlook_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast unit demand for each active SKU over the next four weeks."""
    return sku_demand_outlook(read_clean_weekly(spark, data_dir))


def category_sales_outlook_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast net sales per category and department over the next eight weeks."""
    return category_sales_outlook(read_clean_weekly(spark, data_dir))


def sku_demand_forecast_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest the SKU forecast on the last four weeks and write results and holdout errors to ``output``."""
    return store_with_evaluation(
        sku_demand_backtest(read_clean_weekly(spark, data_dir)),
        sku_holdout_errors,
        output,
    )


def category_sales_forecast_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest the category forecast on the last eight weeks and write results and holdout errors to ``output``."""
    backtest = category_sales_backtest(read_clean_weekly(spark, data_dir))
    return store_with_evaluation(backtest, category_holdout_errors, output).drop(
        "baseline_netsales"
    )
