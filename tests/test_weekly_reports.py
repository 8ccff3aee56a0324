"""Test the core weekly reports against hand-computed results on a small dataset."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support.builders import table
from tests.support.compare import assert_same_rows, collect_rows
from tillwright.plans.weekly import categories, items, weeks
from tillwright.plans.weekly.cleaning import (
    CATEGORY_KEYS,
    ITEM_KEYS,
    MEASURES,
    clean_weekly,
    get_recent_weeks,
)

EARLY = date(2026, 3, 7)
PRIOR = date(2026, 3, 14)
LATEST = date(2026, 3, 28)
PLANNED = date(2026, 4, 4)
CRIBS = ("Baby", "Sleep", "Cribs")
PRAMS = ("Baby", "Travel", "Prams")
LAMPS = ("Home", "Light", "Lamps")
CHAIRS = ("Home", "Seat", "Chairs")
DESKS = ("Home", "Table", "Desks")
SHEET_ROWS = [
    (*CRIBS, "K1", "Crib", LATEST, 120, 100, 150, 3),
    (*CRIBS, "K2", "Cot", LATEST, 30, None, 40, 1),
    (*CRIBS, "K1", "Crib", PRIOR, 100, 80, 110, 2),
    (*CRIBS, "K1", "Crib", EARLY, 50, 20, 60, 1),
    (*CRIBS, "K1", "Crib", None, 10, 0, 10, 1),
    (*PRAMS, "K3", "Pram", LATEST, 80, 0, 90, 2),
    (*PRAMS, "K3", "Pram", EARLY, 40, 0, 45, 1),
    (*LAMPS, "K4", "Lamp", LATEST, None, 10, None, None),
    (*LAMPS, "K4", "Lamp", PRIOR, 0, 10, 0, 0),
    (*CHAIRS, "K5", "Chair", LATEST, -20, -10, 0, 0),
    (*CHAIRS, "K5", "Chair v2", PRIOR, 40, 30, 50, 1),
    (*DESKS, "K6", "Desk", PRIOR, 70, 35, 70, 1),
    ("Home", None, "Rugs", "K7", "Rug", LATEST, 80, 40, 80, 1),
    (None, "Sleep", "Cribs", "K8", "Ghost", PLANNED, 999, 999, 999, 9),
    (*CRIBS, None, "Total", LATEST, 999, 999, 999, 9),
    (*CRIBS, "K9", None, LATEST, 999, 999, 999, 9),
]
WEEK_OVER_WEEK = [
    (*CRIBS, 150, 100, 190, 2, 50, 100, 50),
    (*PRAMS, 80, 0, 90, 1, None, None, None),
    (*LAMPS, 0, 10, 0, 1, -100, 0, None),
    (*CHAIRS, -20, -10, 0, 1, 100, 40, -150),
]


@pytest.fixture(scope="module")
def weekly(spark):
    return table(
        spark,
        "weekly_revenue",
        [
            dict(zip((*CATEGORY_KEYS, *ITEM_KEYS, "week_end", *MEASURES), row))
            for row in SHEET_ROWS
        ],
    )


@pytest.fixture(scope="module")
def clean(weekly):
    return clean_weekly(weekly)


def test_clean_weekly_is_idempotent(clean):
    assert clean.count() == 13 and "metrics" not in clean.columns
    assert_same_rows(clean_weekly(clean), clean)


def test_period_overview_ignores_rows_dropped_by_cleaning(clean):
    assert collect_rows(weeks.period_overview(clean)) == [
        ("latest", LATEST, 6, 13),
        ("prior", PRIOR, 4, 13),
    ]


@pytest.mark.parametrize("planned_weeks", [0, 4, 20])
def test_get_recent_weeks_ignores_future_planned_rows(spark, weekly, planned_weeks):
    planned_rows = [
        {"sku": None, "week_end": PLANNED + timedelta(weeks=offset + 1)}
        for offset in range(planned_weeks)
    ]
    assert get_recent_weeks(
        weekly.union(table(spark, "weekly_revenue", planned_rows))
    ) == (LATEST, PRIOR)


def test_week_calendar_flags_missing_week(clean):
    calendar_df = (
        weeks.week_calendar(clean)
        .orderBy("weeks_back")
        .select("week_end", "n_rows", "is_missing")
    )
    assert collect_rows(calendar_df) == [
        (LATEST, 6, False),
        (date(2026, 3, 21), 0, True),
        (PRIOR, 4, False),
        (EARLY, 2, False),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_week_over_week_report_is_sorted(clean, partitions):
    assert (
        collect_rows(categories.category_wow(clean.repartition(partitions)))
        == WEEK_OVER_WEEK
    )


def test_nan_measures_are_treated_as_null(weekly):
    nan = F.lit(float("nan"))
    nan_df = weekly.withColumns(
        {name: F.coalesce(F.col(name).cast("double"), nan) for name in MEASURES}
    )
    assert collect_rows(categories.category_wow(clean_weekly(nan_df))) == WEEK_OVER_WEEK


def test_latest_week_report_is_sorted(clean):
    assert collect_rows(categories.category_latest_yoy(clean)) == [
        row[:-2] for row in WEEK_OVER_WEEK
    ]


def test_prior_week_includes_categories_absent_from_latest_week(clean):
    expected = [(*CRIBS, 100.0), (*DESKS, 70.0), (*CHAIRS, 40.0), (*LAMPS, 0.0)]
    assert_same_rows(categories.category_prior_week(clean), expected)


def test_single_week_input_has_no_prior_week(clean):
    single_week_df = clean.filter(F.col("week_end") == LATEST)
    assert categories.category_prior_week(single_week_df).isEmpty()
    assert collect_rows(categories.category_wow(single_week_df)) == [
        (*row[:-2], None, None) for row in WEEK_OVER_WEEK
    ]
    assert collect_rows(weeks.period_overview(single_week_df))[1] == (
        "prior",
        None,
        0,
        13,
    )
    assert {
        row.n_lost + row.n_continuing
        for row in categories.category_wow_bridge(single_week_df).collect()
    } == {0}


def test_all_time_summary_is_sorted_includes_undated_rows_and_defaults_to_demand_units(
    clean,
):
    assert collect_rows(categories.category_summary_yoy(clean)) == [
        (*CRIBS, 310, 200, 8, 2, pytest.approx(55)),
        (*PRAMS, 120, 0, 3, 1, None),
        (*DESKS, 70, 35, 1, 1, 100),
        (*CHAIRS, 20, 20, 1, 1, 0),
        (*LAMPS, 0, 20, 0, 1, -100),
    ]
    assert (
        categories.category_summary(clean, demand="demand_usd").first().dtc_demand
        == 370
    )


def test_top_items_include_null_class_rows_and_split_renamed_skus(clean):
    assert collect_rows(items.top_items(clean)) == [
        *[
            ("K1", "Crib", 280),
            ("K3", "Pram", 120),
            ("K7", "Rug", 80),
            ("K6", "Desk", 70),
            ("K5", "Chair v2", 40),
        ],
        *[("K2", "Cot", 30), ("K4", "Lamp", 0), ("K5", "Chair", -20)],
    ]


def test_top_items_latest_breaks_ties_by_ascending_sku(clean):
    assert collect_rows(items.top_items_latest(clean, k=2)) == [
        ("K1", "Crib", 120),
        ("K3", "Pram", 80),
    ]
