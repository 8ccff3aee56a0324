"""Test the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from datetime import datetime, time

import pytest
from pyspark.sql import functions as F

from tests.support.builders import week, write_tables
from tests.support.compare import assert_matches_sql
from tillwright.operators import skew
from tillwright.plans.files import notes, scans
from tillwright.plans.sales import products, summary
from tillwright.plans.stores import sellers, store_weeks
from tillwright.plans.weekly import categories, cleaning, items, quality
from tillwright.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_weekly_report_uses_one_pruned_scan_with_filter_pushdown_and_no_join(
    spark, data_dir, plan_of
):
    plan = plan_of(categories.category_wow_query(spark, data_dir))
    (scan,) = [line for line in plan.splitlines() if "FileScan" in line]
    assert "Join" not in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(sku\).*In\(week_end", scan)
    assert not re.search(
        "ReadSchema: .*(row_id|week_start|demand_units|metrics|loaded_at)", scan
    )


def test_partition_pruning_reads_only_latest_week(spark, data_dir, tmp_path, plan_of):
    recent_df = read_table(spark, data_dir, "weekly_revenue").filter(
        "week_end > '2026-03-01'"
    )
    recent_df.write.partitionBy("week_end").parquet(
        str(tmp_path / "weekly_revenue.parquet")
    )
    report_df = items.top_items_latest_query(spark, str(tmp_path))
    assert re.search(r"PartitionFilters: \[[^\]]*week_end#\d+ = ", plan_of(report_df))
    assert (
        report_df.collect() == items.top_items_latest_query(spark, data_dir).collect()
    )
    assert (
        read_table(spark, str(tmp_path), "weekly_revenue").columns == recent_df.columns
    )


def test_top_k_limit_is_applied_before_shuffle(spark, data_dir, plan_of):
    assert "TakeOrderedAndProject(limit=10" in plan_of(
        items.top_items_query(spark, data_dir)
    )
    for query in (items.top_items_per_category_query, items.sku_wow_movers_query):
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial",
            plan_of(query(spark, data_dir)),
        )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (cleaning.clean_weekly_query, 0),
        (sellers.seller_performance_report_query, 0),
        (store_weeks.threshold_flags_query, 0),
        (notes.revenue_note_totals_query, 0),
        (summary.revenue_band_query, 1),
        (quality.last_year_reconciliation_query, 1),
        (quality.column_profile_query, 1),
    ],
)
def test_query_has_one_scan_and_expected_shuffle_count(
    spark, data_dir, plan_of, query, shuffles
):
    plan = plan_of(query(spark, data_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)


def test_last_year_reconciliation_bounds_partition_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200, raising=False)
    skus = [*range(2000), *[0] * 1000]
    rows = [
        {"sku": f"K{n}", "week_end": week(week_index), "netsales": n + 1}
        for n in skus
        for week_index in (0, 52)
    ]
    data_dir = write_tables(tmp_path, weekly_revenue=rows)
    assert_matches_sql(spark, quality.last_year_reconciliation_query, data_dir)
    partition_ids_df = quality.last_year_reconciliation_query(spark, data_dir).select(
        F.spark_partition_id().alias("task")
    )
    assert (
        max(row["count"] for row in partition_ids_df.groupBy("task").count().collect())
        <= 100
    )


def test_category_lookup_shuffles_weekly_revenue_once(spark, tmp_path, plan_of):
    weekly_rows = [
        {"item": f"P{n}", "week_end": week(week_index)}
        for n in range(50)
        for week_index in range(3)
    ]
    plan = plan_of(
        products.line_revenue_by_category_query(
            spark, write_tables(tmp_path, weekly_revenue=weekly_rows)
        )
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 3)
    assert "Exchange hashpartitioning(item" not in plan and "Sort [item" in plan


def test_category_lookup_handles_skew_tied_weeks_nulls_and_duplicates(
    spark, tmp_path, plan_of
):
    names = ["Cot", "", None] * 6 + ["Crib"] * 3000
    weekly_rows = [
        {"item": name, "week_end": week(n % 2), "dept": f"D{9999 - n}"}
        for n, name in enumerate(names)
    ]
    weekly_rows += [
        {"item": "Cot", column: None}
        for column in ("dept", "class", "subclass", "sku", "week_end")
    ]
    timestamps = [
        None,
        *(datetime.combine(week(week_index), time()) for week_index in range(-1, 3)),
    ]
    sales = [
        {"product": name, "sold_at": sold_at}
        for name in ("Crib", "Cot", "", "Unlisted", None)
        for sold_at in timestamps
    ]
    edge_cases = [
        {**sale, **amounts}
        for sale in sales
        for amounts in ({"price": 2}, {"price": 3, "quantity": None}, {})
    ]
    lines = [
        {**line, "line_id": line_id} for line_id, line in enumerate(edge_cases)
    ] * 2
    data_dir = write_tables(tmp_path, weekly_revenue=weekly_rows, till_lines=lines)
    query = products.line_revenue_by_category_query
    assert_matches_sql(spark, query, data_dir)
    assert re.search(
        r"Exchange hashpartitioning\(item.*\n.*partial_max",
        plan_of(query(spark, data_dir)),
    )


def test_small_workbook_table_is_decoded_at_default_parallelism(spark, data_dir):
    assert (
        scans.scan_excel_query(spark, data_dir).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
