"""Test exact fits against a Python reference, and learned models for holdout accuracy and data leakage."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.builders import make_edge_case_tables, table, week
from tests.support.compare import assert_same_rows, collect_rows
from tillwright.models import class_suggestions, forecasts, seasons, top_sellers
from tillwright.models.demand_index import like_for_like_index
from tillwright.models.results import ASSESSMENT
from tillwright.operators import skew
from tillwright.operators.periods import collect_latest_periods
from tillwright.plans.weekly.cleaning import (
    CATEGORY_KEYS,
    MEASURES,
    clean_weekly,
    read_clean_weekly,
)
from tillwright.sources.store import Store


def make_clean_weekly_df(spark, rows):
    return clean_weekly(table(spark, "weekly_revenue", rows))


def sum_by_keys(df, keys, measure) -> dict[tuple, float]:
    sums = defaultdict(int)
    for *key, value in df.select(*keys, measure).collect():
        if None not in key:
            sums[tuple(key)] += value or 0
    return dict(sums)


def overwrite_held_out_measures(df, weeks):
    is_held_out = F.col("week_end").isin(weeks)
    return df.withColumns(
        {name: F.when(is_held_out, 7).otherwise(F.col(name)) for name in MEASURES}
    )


@pytest.fixture(scope="module", params=["samples", "awkward"])
def clean(request, spark, data_dir):
    if request.param == "samples":
        return read_clean_weekly(spark, data_dir)
    return make_clean_weekly_df(spark, make_edge_case_tables(seed=11)["weekly_revenue"])


def test_demand_index_matches_numpy_reference(clean):
    sums = sum_by_keys(clean, ["dept", "sku", "week_end"], "demand_units")
    positive_units = {key: units for key, units in sums.items() if units > 0}
    expected = []
    for dept in {key[0] for key in positive_units}:
        skus, weeks = (
            sorted({key[pos] for key in positive_units if key[0] == dept})
            for pos in (1, 2)
        )
        units = np.array(
            [
                [positive_units.get((dept, sku, week_end), 0) for week_end in weeks]
                for sku in skus
            ]
        )
        index = np.ones(len(weeks))
        for _ in range(10):
            level = units.sum(axis=1) / ((units > 0) @ index)
            index = units.sum(axis=0) / (level @ (units > 0))
        columns = (units > 0).sum(axis=0), units.sum(axis=0), index / index.mean()
        expected += [
            (dept, *row) for row in zip(weeks, *(column.tolist() for column in columns))
        ]
    assert_same_rows(like_for_like_index(clean), expected)


def test_new_sku_does_not_change_demand_index(spark):
    rows = [
        {"sku": "old", "week_end": week(week_no), "demand_units": 10}
        for week_no in range(4)
    ]
    rows += [
        {"sku": "new", "week_end": week(week_no), "demand_units": 10}
        for week_no in (2, 3)
    ]
    assert [
        row.demand_index
        for row in like_for_like_index(make_clean_weekly_df(spark, rows)).collect()
    ] == pytest.approx([1] * 4)


def test_sku_backtest_returns_expected_rows_without_holdout_leakage(clean):
    held_out = collect_latest_periods(clean, 4)
    units = sum_by_keys(clean, ["sku", "week_end"], "demand_units")
    naive = {
        sku: value
        for (sku, week_end), value in sorted(units.items())
        if week_end not in held_out
    }
    expected = [
        (*key, value, naive[key[0]])
        for key, value in units.items()
        if key[1] in held_out and key[0] in naive
    ]
    backtest_rows = collect_rows(forecasts.sku_demand_backtest(clean))
    assert_same_rows([row[:4] for row in backtest_rows], expected)
    assert all(0 <= row[4] < math.inf for row in backtest_rows)
    masked_backtest_df = forecasts.sku_demand_backtest(
        overwrite_held_out_measures(clean, held_out)
    )
    assert_same_rows(
        masked_backtest_df.drop("actual_units"),
        [row[:2] + row[3:] for row in backtest_rows],
    )


def test_category_backtest_rolls_up_to_departments_without_holdout_leakage(clean):
    held_out = collect_latest_periods(clean, 8)
    sales = sum_by_keys(clean, [*CATEGORY_KEYS, "week_end"], "netsales")
    train_categories = {key[:3] for key in sales if key[3] not in held_out}
    backtest_rows = collect_rows(forecasts.category_sales_backtest(clean))
    category_rows = [row for row in backtest_rows if row[1] is not None]
    expected = [
        (*category, end, float(sales.get((*category, end), 0)))
        for category in train_categories
        for end in held_out
    ]
    assert_same_rows([row[:5] for row in category_rows], expected)
    assert all(math.isfinite(row[5]) for row in backtest_rows)

    dept_totals = defaultdict(lambda: np.zeros(3))
    for row in category_rows:
        dept_totals[row[0], None, None, row[3]] += row[4:]
    dept_rows = [row for row in backtest_rows if row[1] is None]
    assert_same_rows(
        dept_rows, [(*key, *sums.tolist()) for key, sums in dept_totals.items()]
    )
    masked_backtest_df = forecasts.category_sales_backtest(
        overwrite_held_out_measures(clean, held_out)
    )
    assert_same_rows(
        masked_backtest_df.drop("actual_netsales"),
        [row[:4] + row[5:] for row in backtest_rows],
    )


def test_outlooks_match_backtests_at_same_cutoff(spark, data_dir):
    contiguous_df = read_clean_weekly(spark, data_dir).where(
        "week_end BETWEEN '2025-02-01' AND '2026-04-01'"
    )
    weeks = collect_latest_periods(contiguous_df, 8)

    def drop_latest_weeks(n_weeks: int):
        return contiguous_df.where(F.col("week_end") < weeks[n_weeks - 1])

    backtest_df = forecasts.category_sales_backtest(contiguous_df).drop(
        "actual_netsales", "baseline_netsales"
    )
    assert_same_rows(
        forecasts.category_sales_outlook(drop_latest_weeks(8)), backtest_df
    )
    backtest_df = top_sellers.top_seller_backtest(contiguous_df).drop("is_top_seller")
    assert_same_rows(top_sellers.top_seller_outlook(drop_latest_weeks(1)), backtest_df)
    outlook = {
        row[:2]: row.forecast_units
        for row in forecasts.sku_demand_outlook(drop_latest_weeks(4)).collect()
    }
    matched_rows = [
        row
        for row in forecasts.sku_demand_backtest(contiguous_df).collect()
        if row[:2] in outlook
    ]
    assert len(matched_rows) > 500 and all(
        outlook[row[:2]] == pytest.approx(row.forecast_units) for row in matched_rows
    )


def test_smoothing_parameters_are_tuned_to_history(spark):
    def tune_decay(values: list[int]) -> float:
        rows = [("K1", week(week_no), value, 1) for week_no, value in enumerate(values)]
        history_df = spark.createDataFrame(
            rows, "sku string, week_end date, value long, peers long"
        )
        return forecasts.tune_smoothing(history_df, ["sku"], horizon=2).weekly_decay

    assert tune_decay([10] * 20 + [12, 12, 12]) < tune_decay([10] * 20 + [12, 10, 10])


def measure_max_groups_per_task(spark, monkeypatch, forecast_fn) -> int:
    """Return the maximum groups per task when ``forecast_fn`` fits 800 SKUs with a target of 300 rows per task."""
    partition_sizes = []
    original_materialize = forecasts.materialize

    def spy(groups_df):
        materialized_df = original_materialize(
            groups_df.withColumn("task", F.spark_partition_id())
        )
        partition_sizes.extend(
            Counter(collect_rows(materialized_df.select("task"))).values()
        )
        return materialized_df.drop("task")

    monkeypatch.setattr(skew, "ROWS_PER_TASK", 300, raising=False)
    monkeypatch.setattr(forecasts, "materialize", spy)
    rows = [
        {"sku": f"K{n}", "week_end": week(week_no), "demand_units": n}
        for n in range(800)
        for week_no in range(18)
    ]
    forecast_fn(make_clean_weekly_df(spark, rows))
    return max(partition_sizes)


def test_sku_backtest_task_size_is_bounded(spark, as_if_large, monkeypatch):
    assert (
        measure_max_groups_per_task(spark, monkeypatch, forecasts.sku_demand_backtest)
        < 600
    )


def test_sku_outlook_task_size_is_bounded(spark, as_if_large, monkeypatch):
    assert (
        measure_max_groups_per_task(spark, monkeypatch, forecasts.sku_demand_outlook)
        < 600
    )


def test_sku_outlook_avoids_sort_merge_join(spark, as_if_large, plan_of, monkeypatch):
    rows = [
        {"sku": f"K{n}", "week_end": week(week_no), "demand_units": n}
        for n in range(5)
        for week_no in range(9)
    ]
    clean_df = make_clean_weekly_df(spark, rows)
    plans = []
    original_first = type(clean_df).first

    def spy(df):
        plans.append(plan_of(df))
        return original_first(df)

    monkeypatch.setattr(type(clean_df), "first", spy)
    outlook_df = forecasts.sku_demand_outlook(clean_df)
    assert plans and "SortMergeJoin" not in "".join([*plans, plan_of(outlook_df)])
    assert_same_rows(
        outlook_df,
        [
            (f"K{n}", week(week_no), float(n))
            for n in range(5)
            for week_no in range(9, 13)
        ],
    )


def test_sku_outlook_task_size_is_bounded_with_one_shuffle_partition(
    spark, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "1"})
    assert (
        measure_max_groups_per_task(spark, monkeypatch, forecasts.sku_demand_outlook)
        < 600
    )


def test_sku_outlook_excludes_discontinued_skus(spark):
    rows = [
        {"sku": "gone", "week_end": week(0), "demand_units": 5},
        {"week_end": week(8), "demand_units": 5},
    ]
    outlook_df = forecasts.sku_demand_outlook(make_clean_weekly_df(spark, rows))
    assert_same_rows(
        outlook_df, [("K1", week(week_no), 5.0) for week_no in range(9, 13)]
    )


def test_forecast_captures_seasonality_and_applies_it_to_new_sku(spark):
    rows = [
        {"week_end": week(n), "demand_units": 100 if 20 <= n % 52 < 30 else 10}
        for n in range(128)
    ]
    rows += [
        {"sku": "new", "week_end": week(n), "demand_units": 10} for n in range(120, 128)
    ]
    last_week_df = forecasts.sku_demand_backtest(
        make_clean_weekly_df(spark, rows)
    ).where(F.col("week_end") == week(127))
    forecast = {row.sku: row.forecast_units for row in last_week_df.collect()}
    assert forecast["K1"] > 70 and forecast["new"] > 25


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.01", 1.05), ("sf0.1", 0.95)])
def test_sku_forecast_error_relative_to_naive_baseline(
    spark, samples, tmp_path, scale, allowed
):
    result = forecasts.sku_demand_forecast_query(
        spark, str(samples / scale), str(tmp_path)
    ).toPandas()
    error, naive_error = (
        (result[name] - result.actual_units).abs().sum()
        for name in ("forecast_units", "naive_units")
    )
    assert error <= allowed * naive_error
    assert_same_rows(
        Store(spark, tmp_path).read(ASSESSMENT),
        [(len(result), error, float(naive_error), error / naive_error)],
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_category_forecast_beats_recent_mean_baseline(spark, samples, tmp_path, scale):
    clean_df = read_clean_weekly(spark, str(samples / scale))
    recent_sales = sum_by_keys(
        clean_df.where(
            F.col("week_end").isin(collect_latest_periods(clean_df, 16)[8:])
        ),
        CATEGORY_KEYS,
        "netsales",
    )
    result_df = forecasts.category_sales_forecast_query(
        spark, str(samples / scale), str(tmp_path)
    )
    category_rows = collect_rows(result_df.where("class IS NOT NULL"))
    error = sum(abs(row[5] - row[4]) for row in category_rows)
    baseline_error = sum(
        abs(float(recent_sales.get(row[:3], 0)) / 8 - row[4]) for row in category_rows
    )
    assert error <= 0.9 * baseline_error
    assert_same_rows(
        Store(spark, tmp_path).read(ASSESSMENT),
        [(len(category_rows), error, baseline_error, error / baseline_error)],
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_season_clusters_have_low_within_cluster_variance(
    spark, samples, tmp_path, scale
):
    monthly_units = defaultdict(lambda: defaultdict(list))
    clean_df = read_clean_weekly(spark, str(samples / scale))
    for (sku, week_end), units in sum_by_keys(
        clean_df, ["sku", "week_end"], "demand_units"
    ).items():
        monthly_units[sku][week_end.month].append(units)
    monthly_means = {
        sku: [np.mean(by_month[month]) for month in sorted(by_month)]
        for sku, by_month in monthly_units.items()
    }
    profiles = {
        sku: np.array(means) / sum(means)
        for sku, means in monthly_means.items()
        if len(means) == 12 and sum(means) > 0
    }

    result = seasons.sku_season_clusters_query(
        spark, str(samples / scale), str(tmp_path)
    ).collect()
    assert {row.sku: row.peak_month for row in result} == {
        sku: profile.argmax() + 1 for sku, profile in profiles.items()
    }
    points = np.array([profiles[row.sku] for row in result])
    clusters = np.array([row.cluster for row in result])
    centroids = np.array(
        [points[clusters == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.98
    assert ((points - centroids[clusters]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2
    assessment_rows = (
        Store(spark, tmp_path).read(ASSESSMENT).orderBy("cluster").collect()
    )
    assert np.allclose([row.mean_profile for row in assessment_rows], centroids)


def test_clustering_handles_single_profile_and_breaks_peak_ties_by_earliest_month(
    spark,
):
    rows = [{"week_end": week(week_no), "demand_units": 2} for week_no in range(53)]
    rows += [{"sku": "unsold", "week_end": week(week_no)} for week_no in range(53)]
    rows += [{"sku": "short", "demand_units": 1}]
    clustered_df = seasons.cluster_profiles(
        seasons.build_season_profiles(make_clean_weekly_df(spark, rows))
    )
    assert collect_rows(clustered_df.drop("profile")) == [("K1", 1, 0)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_class_suggestions_meet_accuracy_threshold(spark, samples, tmp_path, scale):
    result = class_suggestions.missing_class_prediction_query(
        spark, str(samples / scale), str(tmp_path)
    ).collect()
    hits = [
        row.predicted_class == row.known_class
        for row in result
        if row.known_class is not None
    ]
    assert np.mean(hits) >= 0.8
    assert_same_rows(
        Store(spark, tmp_path).read(ASSESSMENT),
        [(len(hits), sum(hits), float(np.mean(hits)))],
    )


def test_class_suggestions_have_no_label_leakage(clean):
    sku_attrs = {}
    for row in clean.orderBy("row_id").collect():
        sku_attrs[row.sku] = (
            row.dept,
            row.item,
            (
                sku_attrs.get(row.sku, [None])[-1]
                if row["class"] is None
                else row["class"]
            ),
        )
    result = {
        row.sku: row for row in class_suggestions.suggest_classes(clean).collect()
    }
    assert {sku: row[1:4] for sku, row in result.items()} == sku_attrs
    class_counts = Counter(
        known_class for *_, known_class in sku_attrs.values() if known_class is not None
    )
    assert all(
        class_counts[row.predicted_class] > (row.predicted_class == row.known_class)
        for row in result.values()
    )

    sku = max(sku_attrs)
    relabelled_df = clean.withColumn(
        "class", F.when(F.col("sku") == sku, "Its own").otherwise(F.col("class"))
    )
    (relabelled_row,) = (
        class_suggestions.suggest_classes(relabelled_df)
        .where(F.col("sku") == sku)
        .collect()
    )
    assert relabelled_row.predicted_class == result[sku].predicted_class


def test_class_suggestions_require_only_one_other_labelled_sku(spark):
    rows = [{}, {"sku": "K2", "dept": "Other", "class": None, "item": "?"}]
    suggestions_df = class_suggestions.suggest_classes(
        make_clean_weekly_df(spark, rows)
    )
    assert_same_rows(
        suggestions_df.select("sku", "predicted_class"), [("K1", None), ("K2", "Sleep")]
    )


def test_top_seller_backtest_returns_expected_rows_without_holdout_leakage(clean):
    (latest_week, prior_week), sales = collect_latest_periods(clean, 2), sum_by_keys(
        clean, ["sku", "week_end"], "netsales"
    )
    prior_sales = {
        sku: float(net)
        for (sku, week_end), net in sales.items()
        if week_end == prior_week
    }
    expected = [
        (sku, net, sales.get((sku, latest_week), 0) > 900)
        for sku, net in prior_sales.items()
    ]
    backtest_rows = collect_rows(top_sellers.top_seller_backtest(clean))
    assert_same_rows([row[:3] for row in backtest_rows], expected)
    masked_backtest_df = top_sellers.top_seller_backtest(
        overwrite_held_out_measures(clean, [latest_week])
    )
    assert_same_rows(
        masked_backtest_df.select("sku", "probability"),
        [(row[0], row[3]) for row in backtest_rows],
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_top_seller_probabilities_meet_auc_and_brier_score_thresholds(
    spark, samples, tmp_path, scale
):
    result = top_sellers.top_seller_prediction_query(
        spark, str(samples / scale), str(tmp_path)
    ).toPandas()
    is_top = result.is_top_seller.to_numpy()
    probability = result.probability.to_numpy()
    auc = (np.sign(probability[is_top][:, None] - probability[~is_top]).mean() + 1) / 2
    brier_score = ((probability - is_top) ** 2).mean()
    assert auc >= 0.9 and brier_score <= 0.7 * is_top.var()
    assert tuple(Store(spark, tmp_path).read(ASSESSMENT).first()) == pytest.approx(
        (len(result), auc, brier_score, is_top.var()), rel=1e-9
    )


@pytest.mark.parametrize(("n_weeks", "expected"), [(1, []), (2, [0.5]), (4, [0.25])])
def test_top_seller_probability_with_little_or_no_training_data(
    spark, n_weeks, expected
):
    clean_df = make_clean_weekly_df(
        spark,
        [{"week_end": week(week_no), "netsales": 5} for week_no in range(n_weeks)],
    )
    assert [
        row.probability for row in top_sellers.top_seller_backtest(clean_df).collect()
    ] == expected
