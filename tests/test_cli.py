"""Smoke tests that run each CLI command on a small dataset."""

from __future__ import annotations

import pytest

from tests.support.builders import write_tables
from tillwright.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments) -> str:
        main([str(argument) for argument in arguments], spark)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def sales_folder(tmp_path):
    folder = tmp_path / "sales_csv_files"
    folder.mkdir()
    (folder / "monday.csv").write_text(
        "product,price,quantity\nChair,50,4\nTable,150,2\nLamp,30,5"
    )
    return folder


def test_revenue_report(run, sales_folder):
    assert "|650" in run("revenue-report", sales_folder)


def test_seller_report(run, tmp_path):
    write_tables(
        tmp_path, product_tallies=[{"entries": [{"product": "Crib", "sales": 1200}]}]
    )
    assert "Crib: Top Seller" in run(
        "seller-report", tmp_path / "product_tallies.parquet"
    )


def test_sales_summary(run, sales_folder, tmp_path):
    assert "edition-000001" in run("sales-summary", sales_folder, tmp_path / "out")


def test_ingest(run, sales_folder, tmp_path):
    assert "sales_lines: 3 rows" in run(
        "ingest", "sales-files", sales_folder, tmp_path / "store"
    )


def test_stream_then_show(run, sales_folder, tmp_path):
    run("stream", "sales-summary", sales_folder.parent, tmp_path / "store")
    assert "|Table  |300" in run("show", tmp_path / "store")


def test_list_prints_query_descriptions(run):
    assert (
        "top_items: The ten items with the highest net sales over all weeks."
        in run("list").splitlines()
    )


def test_run_query_by_name(run, tmp_path):
    write_tables(tmp_path, weekly_revenue=[{"netsales": 5}])
    assert "|K1 |Crib|5.0" in run("run", "top_items", tmp_path)
    run("run", "category_wow_history", tmp_path, "--store", tmp_path / "store")
    assert "category_wow_history" in run("show", tmp_path / "store")


@pytest.mark.parametrize(
    "arguments", [("no_such_report", "data"), ("top_items", "data", "--store", "store")]
)
def test_run_exits_with_error_message_on_invalid_arguments(run, arguments):
    with pytest.raises(SystemExit, match=arguments[0]):
        run("run", *arguments)
