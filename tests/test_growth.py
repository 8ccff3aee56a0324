"""A rerun on grown input equals a fresh run, and a load costs what it holds."""

from __future__ import annotations

import os
import re
from datetime import datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.builders import NOON, table, week, write_tables
from tests.support.compare import assert_same_rows, get_expected_sql_rows, collect_rows
from tillwright.equivalent_sql import get_equivalent_sql
from tillwright.plans.files import ingest
from tillwright.plans.sales import incremental
from tillwright.plans.weekly import restatements
from tillwright.sources import arrivals
from tillwright.sources.arrivals import FEEDS
from tillwright.sources.store import Load, Store
from tillwright.streaming import files, tills, weekly

MERGE_QUERIES = [
    restatements.weekly_restatement_merge_query,
    restatements.category_summary_incremental_query,
    incremental.sales_summary_incremental_query,
]
STREAMING_QUERIES = [
    files.stream_sales_summary_query,
    files.stream_workbook_upsert_query,
    weekly.stream_category_wow_query,
    weekly.stream_top_items_query,
    tills.stream_daily_revenue_query,
    tills.stream_tier_alerts_query,
]


def list_data_files(store: Path) -> set[Path]:
    return set(store.rglob("*.parquet"))


def count_parquet_rows(paths: set[Path]) -> int:
    return sum(pq.read_metadata(path).num_rows for path in paths)


def make_weekly_sales_rows(week_number: int, products: range) -> list[dict]:
    """Rows that serve as sheet rows and as till lines, all of which arrive on the last day of their week."""
    moment = datetime.combine(week(week_number), time(12))
    shared = {"week_end": week(week_number), "price": 600}
    shared |= dict.fromkeys(("loaded_at", "sold_at", "received_at"), moment)
    ids = [
        dict.fromkeys(("row_id", "restatement_id", "line_id"), 1000 * week_number + n)
        for n in products
    ]
    return [
        {**shared, **own, "sku": f"K{n}", "product": f"P{n}", "netsales": n}
        for n, own in enumerate(ids)
    ]


@pytest.fixture
def partitions_read(monkeypatch) -> set[str]:
    """The dates of the stored partitions that have been opened."""
    opened, paths = set(), Store.paths

    def spy(store, name, partitions=None):
        found = paths(store, name, partitions)
        opened.update(re.findall(r"partition=([\d-]+)", " ".join(found)))
        return found

    monkeypatch.setattr(Store, "paths", spy)
    return opened


@pytest.fixture
def new_rows_read(spark, monkeypatch):
    """Counts each newly admitted row as often as a job reads it."""
    count = spark.sparkContext.accumulator(0)
    counted = F.udf(lambda: count.add(1) or True, "boolean").asNondeterministic()
    for module in (tills, restatements):
        monkeypatch.setattr(
            module,
            "admit",
            lambda *arguments: arrivals.admit(*arguments).filter(counted()),
        )
    return count


@pytest.mark.parametrize(
    "query", MERGE_QUERIES + STREAMING_QUERIES, ids=lambda query: query.__name__
)
def test_a_rerun_on_a_grown_table_equals_a_fresh_run_and_a_third_writes_nothing(
    spark, samples, tmp_path, query
):
    def run(step: int) -> list[tuple]:
        for name in FEEDS:
            recent = pq.read_table(samples / f"sf0.001/{name}.parquet")[-600:]
            pq.write_table(recent[::step], tmp_path / f"{name}.parquet")
        return collect_rows(query(spark, str(tmp_path), str(tmp_path / "store")))

    half, whole = run(step=2), run(step=1)
    assert set(half) != set(whole)
    fresh = (
        get_expected_sql_rows(query, str(tmp_path))
        if get_equivalent_sql(query)
        else query(spark, str(tmp_path))
    )
    assert_same_rows(whole, fresh)
    written = list_data_files(tmp_path / "store")
    assert_same_rows(run(step=1), whole)
    assert list_data_files(tmp_path / "store") == written


def test_a_first_merge_passes_over_the_admitted_sheet_three_times(
    spark, tmp_path, new_rows_read
):
    sheet = restatements.CorrectedSheet(Store(spark, tmp_path))
    rows = [
        row for number in range(3) for row in make_weekly_sales_rows(number, range(100))
    ]
    sheet.merge(table(spark, "weekly_restatements", rows[:200:7]))
    before = new_rows_read.value
    sheet.add_rows(table(spark, "weekly_revenue", rows))
    assert sheet.rows().count() == len(rows)
    assert new_rows_read.value - before <= 3 * len(rows)


@pytest.mark.parametrize(
    "job", [weekly.TOP_ITEMS_JOB, tills.DAILY_REVENUE_JOB, tills.TIER_ALERTS_JOB]
)
def test_a_ten_row_batch_neither_rewrites_the_state_nor_reads_other_weeks(
    spark, tmp_path, partitions_read, job
):
    def update(rows: list[dict]) -> None:
        with store.load() as load:
            job.update(job.prepare(table(spark, job.table, rows)), store, load)

    store = Store(spark, tmp_path)
    update(
        [
            row
            for number in range(12)
            for row in make_weekly_sales_rows(number, range(500 if number < 11 else 10))
        ]
    )
    before = list_data_files(tmp_path)
    update(make_weekly_sales_rows(11, range(600, 610)))
    assert count_parquet_rows(
        list_data_files(tmp_path) - before
    ) <= 50 and partitions_read <= {str(week(11))}


def test_lines_in_order_are_not_read_again(spark, tmp_path):
    store = Store(spark, tmp_path)
    job = tills.TIER_ALERTS_JOB
    for line_id in (1, 2):
        with store.load() as load:
            job.update(
                job.prepare(
                    table(spark, job.table, [{"line_id": line_id, "price": 600}])
                ),
                store,
                load,
            )
        for path in list_data_files(Path(store.paths(tills.LINES)[-1])):
            # Damage made up for the test: reading these lines would fail.
            path.write_bytes(b"unreadable")
    assert_same_rows(
        store.read(tills.TIER_ALERTS).select("tier", "line_id"),
        [("Mid Performer", 1), ("Top Seller", 2)],
    )


def test_tier_alerts_pass_over_a_batch_four_times_at_most(
    spark, tmp_path, new_rows_read
):
    store = Store(spark, tmp_path)
    job = tills.TIER_ALERTS_JOB
    for number in range(2):
        with store.load() as load:
            job.update(
                job.prepare(
                    table(spark, job.table, make_weekly_sales_rows(number, range(100)))
                ),
                store,
                load,
            )
    assert store.read(tills.TIER_ALERTS).count() == 200
    assert new_rows_read.value <= 4 * 200


def test_tier_alerts_take_odd_repeated_and_late_lines_beside_a_large_product_week(
    spark, as_if_large, tmp_path
):
    large = [
        {"price": 1, "quantity": n % 4 - 1, "sold_at": NOON - timedelta(seconds=n)}
        for n in range(4000)
    ]
    odd = [
        {name: None, "price": 950} for name in ("product", "quantity", "sold_at")
    ] + [{"price": None}]
    small = [
        {"product": name, "price": price}
        for name in ("", " ", "crib")
        for price in (500, -1, 0, 2, 400)
    ]
    lines = [
        {**line, "line_id": number} for number, line in enumerate(large + odd + small)
    ]
    store = Store(spark, tmp_path / "store")
    job = tills.TIER_ALERTS_JOB
    for batch in (lines[::2] * 2, [], lines):
        with store.load() as load:
            job.update(job.prepare(table(spark, job.table, batch)), store, load)
    expected = get_expected_sql_rows(
        tills.stream_tier_alerts_query, write_tables(tmp_path, till_lines=lines)
    )
    assert len(expected) == 8
    assert_same_rows(store.read(tills.TIER_ALERTS), expected)


def test_an_ingest_fetches_only_new_content_and_shuffles_none(
    spark, as_if_large, tmp_path, plan_of, monkeypatch
):
    plans = []
    route = Load.route
    store = Store(spark, tmp_path / "store")

    def spy(load, rows, *destinations):
        plans.append(plan_of(rows))
        route(load, rows, *destinations)

    monkeypatch.setattr(Load, "route", spy)
    for count in (5, 7):
        write_tables(
            tmp_path,
            sales_csv_files=[{"content": "product,price,quantity\nCrib,1,2"}] * count,
        )
        delivered = spark.read.parquet(str(tmp_path / "sales_csv_files.parquet"))
        assert ingest.ingest_sales_files(delivered, store).count() == count
    (scan,) = [
        line
        for line in plans[-1].splitlines()
        if "FileScan" in line and "content" in line.split(" Batched")[0]
    ]
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(file_id,6\).*GreaterThanOrEqual\(received_at",
        scan,
    )
    assert "Exchange hashpartitioning" not in plans[-1]


def test_an_ingest_does_not_open_the_loose_files_that_it_has_loaded(
    spark, configure, tmp_path
):
    (tmp_path / "sales_csv_files").mkdir()
    for day, n_lines in enumerate((100, 1), start=1):
        delivery = tmp_path / "sales_csv_files" / f"{day}.csv"
        delivery.write_text("product,price,quantity\n" + "Crib,1,2\n" * n_lines)
        os.utime(delivery, (day * 86_400, day * 86_400))
        # Reading any longer file, such as the first one in the second run, would fail.
        configure(
            {"spark.sql.sources.binaryFile.maxLength": str(delivery.stat().st_size)}
        )
        outcomes = ingest.sales_csv_ingest_query(
            spark, str(tmp_path), str(tmp_path / "store")
        )
    assert outcomes.count() == 101


def test_a_stream_takes_a_file_that_is_years_older_than_those_before_it(
    spark, tmp_path
):
    (tmp_path / "sales_csv_files").mkdir()
    for seconds in (1_700_000_000, 1_000_000_000):
        delivery = tmp_path / "sales_csv_files" / f"{seconds}.csv"
        delivery.write_text("product,price,quantity\nCrib,1,2\n")
        os.utime(delivery, (seconds, seconds))
        summary = files.stream_sales_summary_query(
            spark, str(tmp_path), str(tmp_path / "store")
        )
    assert collect_rows(summary) == [("Crib", 4, 4, 2)]
