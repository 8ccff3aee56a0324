"""Hand-calculated test cases for boundary conditions where a rule could be misinterpreted."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support.builders import NOON, week, write_tables
from tests.support.compare import assert_same_rows
from tillwright.catalog import all_queries

CRIBS = ("Baby", "Sleep", "Cribs")
COTS = ("Baby", "Sleep", "Cots")


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, weekly_revenue: list[dict] = (), **tables: list[dict]):
        return all_queries()[name](
            spark, write_tables(tmp_path, weekly_revenue=list(weekly_revenue), **tables)
        )

    return run_query


def sales(week_end: int | date | None, netsales, **overrides) -> dict:
    return {
        "week_end": week(week_end) if isinstance(week_end, int) else week_end,
        "netsales": netsales,
        **overrides,
    }


def make_demand_row(week_number: int, dollars, units, **overrides) -> dict:
    return {
        "week_end": week(week_number),
        "demand_usd": dollars,
        "demand_units": units,
        **overrides,
    }


def test_quarter_pivot_assigns_quarter_by_week_end(run):
    rows = [
        sales(date(2025, 3, 31), 1),
        sales(date(2025, 4, 1), 2),
        sales(date(2025, 7, 5), None),
        sales(None, 9),
    ]
    assert_same_rows(
        run("category_quarter_pivot", rows), [(*CRIBS, 2025, 1.0, 2.0, 0.0, None, 3.0)]
    )


def test_rollup_counts_distinct_skus_per_level(run):
    rows = [
        sales(1, 30, netsales_ly=20),
        sales(1, 10, subclass="Cots"),
        sales(1, 99, subclass=None),
        sales(0, 99),
    ]
    totals = (40.0, 20.0, 0.0, 1, 100.0)
    expected = [
        ("subclass", *CRIBS, 30.0, 20.0, 0.0, 1, 50.0, 75.0),
        ("subclass", *COTS, 10.0, 0.0, 0.0, 1, None, 25.0),
        ("class", "Baby", "Sleep", None, *totals, 100.0),
        ("dept", "Baby", None, None, *totals, 100.0),
        ("total", None, None, None, *totals, None),
    ]
    assert_same_rows(run("category_rollup_yoy", rows), expected)


def test_trailing_sums_cover_exactly_28_and_91_days(run):
    end = date(2025, 1, 29)
    sales_by_day = {1: 1, 28: 2, 29: 4, 30: 8, 91: 16, 92: 32}
    rows = [
        sales(end - timedelta(days=day - 1), amount, netsales_ly=1)
        for day, amount in sales_by_day.items()
    ]
    latest_df = run("category_trailing_yoy", rows).filter(f"week_end = '{end}'")
    assert_same_rows(latest_df, [(*CRIBS, end, 3.0, 31.0, 7.0, 50.0, 520.0, 400 / 3)])


def test_anomaly_requires_more_than_five_mads_from_median(run):
    # Weeks 1 to 13 have a median of 7 and a median absolute deviation (MAD) of 3.
    latest_sales = {"Cribs": "22", "Cots": "22.0001", "Low": "-8", "Lower": "-8.0001"}
    rows = [sales(n, n, subclass=name) for n in range(1, 14) for name in latest_sales]
    rows += [sales(20, amount, subclass=name) for name, amount in latest_sales.items()]
    rows += [sales(n, 999 * (n == 13), subclass="Young") for n in range(1, 14)]
    anomalies_df = run("category_week_anomalies", rows).drop(
        "dept", "class", "week_end"
    )
    assert_same_rows(
        anomalies_df,
        [("Cots", 22.0001, 7.0, 3.0, "high"), ("Lower", -8.0001, 7.0, 3.0, "low")],
    )


def test_wow_history_uses_table_wide_prior_week(run):
    rows = [sales(0, 10), sales(2, 15), sales(3, 1, subclass=None), sales(4, 30)]
    wow_df = run("category_wow_history", rows).select(
        "week_end", "prior_week", "dtc_netsales_pw", "wow_pct"
    )
    assert_same_rows(
        wow_df,
        [
            (week(0), *[None] * 3),
            (week(2), week(0), 10.0, 50.0),
            (week(4), week(3), None, None),
        ],
    )


def test_column_profile_counts_empty_string_as_non_null(run):
    profile_df = run(
        "column_profile", [{"sku": ""}, {"sku": None, "metrics": "x"}, {"item": None}]
    )
    expected = [("sku", 5, "string", 3, 2, 1, 1), ("metrics", 13, "string", 3, 1, 1, 0)]
    assert_same_rows(profile_df.filter("column_name IN ('sku', 'metrics')"), expected)


def test_conversion_compares_only_complete_rows(run):
    rows = [
        make_demand_row(0, 100, 4, netsales=80),
        make_demand_row(1, 900, None, netsales=1),
    ]
    rows += [make_demand_row(1, 0, 0, netsales=10, subclass="Cots")]
    month = date(2024, 12, 1)
    expected = [
        (*CRIBS, month, 80.0, 100.0, 4, 25.0, 80.0, 90.0),
        (*COTS, month, 10.0, 0.0, 0, None, None, 90.0),
    ]
    assert_same_rows(run("demand_conversion", rows), expected)


def test_last_year_is_exactly_364_days_earlier(run):
    rows = [
        sales(0, 5),
        sales(1, 7),
        sales(52, 0, netsales_ly="5.0001"),
        sales(53, 0, netsales_ly=7),
    ]
    rows += [sales(week(52) + timedelta(days=1), 0, netsales_ly=9)]
    assert_same_rows(
        run("last_year_reconciliation", rows), [("K1", week(52), 5.0001, 5.0, 0.0001)]
    )


TALLIES = [
    {
        "store_id": 1,
        "entries": [
            {"product": "A\nB", "sales": 500},
            {"product": "C", "sales": 901},
            {"product": "C"},
        ],
    },
    {
        "store_id": 1,
        "entries": [
            {"product": "A\nB", "sales": 900},
            None,
            {"product": "C", "sales": 499},
        ],
    },
    {"entries": [{"product": "A\nB", "sales": 901}, {"sales": 5}]},
]


def test_performer_export_uses_last_entry_and_labels_500_as_top(run):
    expected = [("A B is a top performer", 3), ("C is a low performer", 1)]
    assert_same_rows(run("performer_text_export", product_tallies=TALLIES), expected)


def test_tally_rollup_labels_500_as_low_and_900_as_mid(run):
    expected = [("A\nB", 3, 1, 2301, 767.0, 1, 1, 1), ("C", 2, 1, 499, 499.0, 0, 0, 1)]
    assert_same_rows(run("tally_product_rollup", product_tallies=TALLIES), expected)


def test_elasticity_is_minus_two_when_doubling_price_quarters_units(run):
    rows = [
        make_demand_row(0, 80, 8),
        make_demand_row(1, 40, 2),
        make_demand_row(2, 0, 5),
        make_demand_row(0, 7000, 70, sku="K2"),
    ]
    rows += [
        make_demand_row(0, 5, 1, subclass="Cots"),
        make_demand_row(1, 15, 3, subclass="Cots"),
    ]
    assert_same_rows(
        run("price_elasticity", rows), [(*CRIBS, 3, 2, -2.0), (*COTS, 2, 1, None)]
    )


def test_price_at_exactly_triple_or_one_third_of_median_is_not_an_outlier(run):
    lines = [
        {"price": price, "quantity": 2} for price in ("9.99", 10, 29, 31, 90, "90.01")
    ]
    lines += [
        {"line_id": 10 + n, "product": "Rare", "price": 1 + 99 * (n == 3)}
        for n in (0, 1, 2, 3, 0)
    ]
    expected = [
        (1, "Crib", Decimal("9.99"), 2, 30.0, -40.02),
        (6, "Crib", Decimal("90.01"), 2, 30.0, 120.02),
    ]
    assert_same_rows(run("price_outlier_lines", till_lines=lines), expected)


def test_price_and_volume_indices_multiply_to_demand_ratio(run):
    rows = [
        make_demand_row(0, 100, 10),
        make_demand_row(2, 180, 15),
        make_demand_row(0, 50, 0, sku="K2"),
        make_demand_row(2, 50, 5, sku="K2"),
    ]
    assert_same_rows(
        run("price_volume_split", rows),
        [(*CRIBS, week(2), 1, 100.0, 180.0, 150.0, 1.5, 1.2)],
    )


def test_duplicate_detection_ignores_metrics_and_loaded_at(run):
    rows = [sales(0, 5), sales(0, 5, metrics="x", loaded_at=NOON + timedelta(days=1))]
    rows += [sales(0, 5, item="Cot"), sales(1, 5)]
    assert_same_rows(
        run("repeated_sku_weeks", rows), [("K1", week(0), 3, 2, 15.0, 10.0)]
    )


def test_merge_keeps_latest_restatement_and_breaks_ties_by_highest_id(run):
    originals = [sales(0, 10), sales(0, 10), sales(0, 5, sku="K2")]
    restatements = [
        sales(0, 1),
        sales(0, 15),
        sales(0, 2, loaded_at=NOON - timedelta(seconds=1)),
    ]
    restatements += [sales(0, 3, item=None), sales(1, 30)]

    def run_with_restatements(name: str):
        return run(name, originals, weekly_restatements=restatements)

    merged_df = run_with_restatements("weekly_restatement_merge").select(
        "origin", "source_id"
    )
    assert_same_rows(merged_df, [("replaced", 2), ("original", 3), ("added", 5)])
    expected_impact = [
        (*CRIBS, week(0), 25.0, 20.0, -5.0, -20.0),
        (*CRIBS, week(1), 0.0, 30.0, 30.0, None),
    ]
    assert_same_rows(run_with_restatements("restatement_impact"), expected_impact)
    assert_same_rows(
        run_with_restatements("category_wow_restated"),
        [(*CRIBS, 30.0, 0.0, 0.0, 1, None, 20.0, 50.0)],
    )


def test_revenue_note_amounts_allow_at_most_twelve_digits_and_two_decimals(run):
    lines = ["\tRevenue:-1.5 \r", "Revenue:  999999999999", ""]
    lines += ["Revenue: 1000000000000", "Revenue: 1.234", "revenue: 4"]
    totals_df = run(
        "revenue_note_totals", revenue_notes=[{"content": "\n".join(lines)}, {}]
    )
    assert_same_rows(
        totals_df, [(1, 2, 3, 999999999997.5, 499999999998.75), (2, 0, 0, 0.0, None)]
    )


def test_late_lines_count_once_by_event_time_and_24_hours_is_not_late(run):
    sold_at = datetime(2025, 1, 31, 23, 59, 59)
    on_time = sold_at + timedelta(hours=24)
    late = sold_at + timedelta(hours=24, seconds=1)
    lines = [
        {"price": 2, "sold_at": sold_at, "received_at": on_time},
        {"price": None, "sold_at": None},
    ]
    lines += [
        {
            "line_id": 3,
            "price": 5,
            "quantity": 3,
            "sold_at": sold_at,
            "received_at": late,
        }
    ] * 2
    expected_monthly = [
        ("Crib", date(2025, 1, 1), 2, 17.0, 4, late),
        ("Crib", None, 1, 0.0, 1, NOON),
    ]
    assert_same_rows(
        run("sales_summary_incremental", till_lines=lines), expected_monthly
    )
    assert_same_rows(
        run("stream_daily_revenue", till_lines=lines),
        [(sold_at.date(), 2, 17.0, 4, 1, 15.0)],
    )


def test_class_b_starts_at_exactly_80_percent_and_c_at_95(run):
    rows = [
        sales(None, amount, sku=sku)
        for sku, amount in {"b": 40, "a": 40, "c": 15, "d": 5, "e": -7}.items()
    ]
    expected = [
        ("a", 1, 40.0, "A"),
        ("b", 2, 80.0, "A"),
        ("c", 3, 95.0, "B"),
        ("d", 4, 100.0, "C"),
    ]
    assert_same_rows(
        run("sku_abc_classes", rows).drop("netsales"), [*expected, ("e", 5, None, "C")]
    )


def test_reverting_to_previous_name_creates_new_version(run):
    rows = [
        sales(n, 0, item=item)
        for n, item in [(0, "Crib"), (3, "Typo"), (3, "Crib"), (4, "Cot"), (5, "Crib")]
    ]
    expected = [
        (1, "Crib", week(0), week(4), 2),
        (2, "Cot", week(4), week(5), 1),
        (3, "Crib", week(5), None, 1),
    ]
    assert_same_rows(
        run("sku_attribute_history", rows).drop("sku", "dept", "class", "subclass"),
        expected,
    )


def test_smoothing_does_not_decay_over_skipped_weeks(run):
    smoothed_df = run(
        "sku_smoothed_demand",
        [
            make_demand_row(0, 0, 10),
            make_demand_row(9, 0, 20),
            make_demand_row(10, 0, None),
        ],
    ).drop("sku")
    assert_same_rows(
        smoothed_df,
        [
            (week(0), 10, None, 10.0),
            (week(9), 20, 10.0, 13.0),
            (week(10), 0, 13.0, 9.1),
        ],
    )


def test_gap_fill_only_adds_weeks_present_in_table(run):
    rows = [
        sales(0, 1),
        sales(0, 2, item="Cot"),
        sales(3, 4),
        sales(1, 9, sku="K2"),
        sales(4, 9, sku="K2"),
    ]
    df = run("sku_week_gap_fill", rows).filter("sku = 'K1'").drop("sku", "demand_units")
    assert_same_rows(
        df,
        [
            (week(0), "Cot", 3.0, False),
            (week(1), "Cot", 0.0, True),
            (week(3), "Crib", 4.0, False),
        ],
    )


def test_movers_include_new_and_lost_skus_but_not_unchanged_ones(run):
    rows = [
        sales(0, 10),
        sales(2, 15, item="Renamed"),
        sales(2, 5, sku="A"),
        sales(0, 8, sku="Gone"),
    ]
    rows += [sales(0, 3, sku="Flat"), sales(2, 3, sku="Flat")]
    gains = [
        ("gain", 1, "A", 0.0, 5.0, 5.0, None),
        ("gain", 2, "K1", 10.0, 15.0, 5.0, 50.0),
    ]
    assert_same_rows(
        run("sku_wow_movers", rows),
        [*gains, ("loss", 1, "Gone", 8.0, 0.0, -8.0, -100.0)],
    )


def test_store_thresholds_are_strict(run):
    columns = ("report_id", "sales", "profit", "score", "temperature")
    rows = [
        (1, 100, 0, 70, 75),
        (2, 120, -1, 69, 76),
        (2, 120, -1, 69, 76),
        (3, None, None, None, 76),
    ]
    reports = [{"store_id": 7, **dict(zip(columns, row))} for row in rows]
    assert_same_rows(
        run("store_review_summary", store_weeks=reports),
        [(7, 3, 1, 1, 1, 1, -1, 120.0, 100.0)],
    )


def test_tier_transitions_use_weekly_totals_and_include_absent_skus(run):
    rows = [
        sales(0, 900),
        sales(2, 900),
        sales(2, "0.0001"),
        sales(0, 500, sku="K2"),
        sales(2, "500.0001", sku="K3"),
    ]
    transitions = [
        ("Mid Performer", "Top Seller"),
        ("Low Performer", "Absent"),
        ("Absent", "Mid Performer"),
    ]
    assert_same_rows(
        run("tier_transitions", rows),
        [(week(2), *transition, 1) for transition in transitions],
    )


def test_prior_rank_can_be_outside_top_ten(run):
    rows = [sales(0, 5, sku=sku) for sku in "abcdefghijkl"] + [
        sales(2, 1, sku=sku) for sku in "alz"
    ]
    latest_df = (
        run("top_items_by_week", rows)
        .filter(f"week_end = '{week(2)}'")
        .drop("week_end", "item", "netsales")
    )
    assert_same_rows(latest_df, [(1, "a", 1, 2), (2, "l", 12, 1), (3, "z", None, 1)])


def test_share_uses_category_total_not_top_ten_total(run):
    rows = [sales(None, 5, sku=f"K{n:02}") for n in range(20)] + [
        sales(0, 0, subclass="Cots")
    ]
    expected = [("Cribs", n + 1, f"K{n:02}", 5.0) for n in range(10)] + [
        ("Cots", 1, "K1", None)
    ]
    assert_same_rows(
        run("top_items_per_category", rows).select(
            "subclass", "rank", "sku", "share_pct"
        ),
        expected,
    )


def test_streak_spans_table_wide_gaps_but_breaks_on_sku_gaps(run):
    rows = [
        sales(0, 900),
        sales(1, 901),
        sales(3, 902),
        sales(4, 1, sku="K2"),
        sales(5, 903),
    ]
    expected = [
        ("K1", week(1), week(3), 2, 1803.0, False),
        ("K1", week(5), week(5), 1, 903.0, True),
    ]
    assert_same_rows(run("top_seller_streaks", rows), expected)


def test_row_is_late_when_loaded_more_than_seven_days_after_week_end(run):
    day = NOON.date()
    rows = [
        sales(day - timedelta(days=7), 1, week_start=day - timedelta(days=13)),
        sales(None, 2, subclass=None),
    ]
    rows += [
        sales(day - timedelta(days=8), 4, week_start=day - timedelta(days=13)),
        sales(None, 8, sku=None),
    ]
    assert_same_rows(
        run("weekly_load_quality", rows), [(day, 1, 1, 2, 8.0, 2.0, 5.0, 1, 1, 1)]
    )
