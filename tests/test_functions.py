"""Boundary and edge case tests for column expressions."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillwright.functions import labels
from tillwright.functions.dates import month_start, quarter_label, week_end_date
from tillwright.functions.formatting import (
    format_amount,
    format_label,
    format_pct_change,
)
from tillwright.functions.measures import (
    checked_add,
    checked_multiply,
    mean,
    pct_change,
    total,
    total_if_or_null,
)
from tillwright.functions.text import (
    MISSING_MARKERS,
    safe_folder_name,
    marker_to_null,
    normalize_name,
)


def evaluate(spark, column, schema: str, values: list) -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


@pytest.mark.parametrize(
    ("scale", "expected"),
    [
        (labels.PERFORMANCE_TIER, {500: "Low Performer", 501: "Mid Performer"}),
        (labels.PERFORMANCE_TIER, {900: "Mid Performer", 901: "Top Seller"}),
        (
            labels.REVENUE_BAND,
            {-1: "Low", 500: "Low", 501: "Medium", 1000: "Medium", 1001: "High"},
        ),
        (labels.PERFORMER, {499: "low performer", 500: "top performer"}),
        (labels.WEEK_STRENGTH, {100: "Average Week", 101: "Strong Week"}),
        (labels.SALES_REVIEW, {119: "Needs review", 120: "Strong"}),
        (labels.WEATHER, {75: "Cooler", 76: "Warm"}),
        (labels.GRADE, {69: "Fail", 70: "Pass"}),
        (
            labels.ThresholdScale({"small": 1, "large": 10}, "none"),
            {1: "none", 2: "small", 11: "large"},
        ),
    ],
)
def test_threshold_scale_boundaries(spark, scale, expected):
    values = [*map(float, expected), None, math.nan]
    assert evaluate(spark, scale.label("x"), "x double", values) == [
        *expected.values(),
        None,
        None,
    ]


def test_sign_label(spark):
    actual = evaluate(spark, labels.sign_label("x"), "x bigint", [200, -50, 0, None])
    assert actual == ["Positive", "Negative", "Zero", None]


def test_pct_change_is_null_for_zero_base_and_divides_by_signed_base(spark):
    pairs = [
        (150, 100),
        (5, 0),
        (5, None),
        (None, 5),
        (-20, -10),
        (-20, 40),
        (-10, -10),
    ]
    actual = evaluate(spark, pct_change("a", "b"), "a bigint, b bigint", pairs)
    assert actual == [50, None, None, None, 100, -150, 0]
    assert math.copysign(1, actual[-1]) == 1


def test_totals_distinguish_all_null_values_from_no_matching_rows(spark):
    df = spark.createDataFrame([(1, None)], "week int, x bigint")
    aggs = [
        total("x"),
        total_if_or_null(F.col("week") == 1, "x"),
        total_if_or_null(F.col("week") == 2, "x"),
        mean("x"),
    ]
    assert tuple(df.agg(*aggs).first()) == (0, 0, None, None)


def test_mean_of_decimals_is_not_rounded(spark):
    assert evaluate(
        spark, mean("x"), "x decimal(5,2)", [Decimal(1), Decimal(0), Decimal(0)]
    ) == [1 / 3]


@pytest.mark.parametrize("operation", [checked_add, checked_multiply])
def test_overflow_raises_even_without_ansi_mode(spark, configure, operation):
    configure({"spark.sql.ansi.enabled": "false"})
    assert evaluate(
        spark, operation("a", "b"), "a bigint, b bigint", [(2, 2), (None, 2)]
    ) == [4, None]
    with pytest.raises(Exception, match="Arithmetic overflow"):
        evaluate(spark, operation("a", "b"), "a bigint, b bigint", [(2**63 - 1, 2)])


def test_format_amount_rounds_half_to_even(spark):
    values = [
        Decimal(text)
        for text in ("2.5", "3.5", "1234567.5", "-0.4", "0", "99999999999999.4999")
    ]
    actual = evaluate(spark, format_amount("x"), "x decimal(18,4)", [*values, None])
    assert actual == ["2", "4", "1,234,568", "-0", "0", "99,999,999,999,999", None]


AMOUNTS = st.decimals(min_value=-(10**20), max_value=10**20, places=4)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=50, max_size=100))
def test_format_pct_change_is_exact(spark, pairs):
    rounding_cases = [
        ("102.5", "100"),
        ("103.5", "100"),
        ("1025000000000000.0001", "1e15"),
        ("-7", "-7"),
        ("99.9", "100"),
    ]
    pairs = pairs + [
        (Decimal(current), Decimal(base)) for current, base in rounding_cases
    ]

    def format_expected(current, base):
        change = (Fraction(current) - Fraction(base)) / Fraction(base) * 100
        return f"{'-' if change < 0 else ''}{round(abs(change)):,}"

    actual = evaluate(
        spark, format_pct_change("a", "b"), "a decimal(28,4), b decimal(28,4)", pairs
    )
    assert actual == [
        format_expected(current, base) if base else None for current, base in pairs
    ]


def test_format_label(spark):
    actual = evaluate(
        spark,
        format_label("a", "b"),
        "a string, b bigint",
        [("Total Sales", 3500), ("Crib", None)],
    )
    assert actual == ["Total Sales: 3500", None]


def test_calendar_buckets_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 8, 23, 59),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 12, 31, 23, 59),
    ]
    buckets = F.struct(week_end_date("x"), month_start("x"), quarter_label("x"))
    assert evaluate(spark, buckets, "x timestamp_ntz", timestamps) == [
        (date(2025, 3, 8), date(2025, 3, 1), "2025-Q1"),
        (date(2025, 3, 15), date(2025, 3, 1), "2025-Q1"),
        (date(2026, 1, 3), date(2025, 12, 1), "2025-Q4"),
    ]


def test_marker_to_null_requires_exact_match(spark):
    non_markers = [" ", "na", "NA ", "NAN"]
    actual = evaluate(
        spark, marker_to_null("x"), "x string", [*MISSING_MARKERS, *non_markers]
    )
    assert actual == [None] * len(MISSING_MARKERS) + non_markers


def test_normalize_name_ignores_case_whitespace_and_unicode_form_but_preserves_accents(
    spark,
):
    names = [
        "Cr\u00e8me Mug",
        " CRE\u0300ME\u00a0\t\r\nmug ",
        "cr\u00e8me \uff2dug",
        "Creme Mug",
    ]
    assert evaluate(spark, normalize_name("x"), "x string", names) == [
        "cr\u00e8me mug"
    ] * 3 + ["creme mug"]


def test_folder_names_are_safe_and_distinct(spark):
    names = [
        "Bath",
        "bath",
        "Bath ",
        "",
        "../..",
        "_hidden",
        "D\u00e9cor",
        "x" * 1000,
        "x" * 1001,
    ]
    folders = evaluate(spark, safe_folder_name("x"), "x string", names)
    assert len({folder.lower() for folder in folders}) == len(names)
    assert all(
        folder.replace("-", "").isalnum() and folder.isascii() and len(folder) < 100
        for folder in folders
    )
