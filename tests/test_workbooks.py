"""Test workbook decoding, auditing and analysis. The corrupt files used here are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support.builders import table
from tests.support.plain_xlsx import RawCell
from tillwright.plans.weekly.analysis import (
    analyse_workbooks,
    weekly_revenue_analysis_query,
)
from tillwright.plans.weekly.categories import category_wow_query
from tillwright.plans.weekly.cleaning import REQUIRED_COLUMNS
from tillwright.plans.weekly.report_pack import weekly_report_pack_query
from tillwright.sources.tables import read_workbooks
from tillwright.streaming.files import stream_workbook_upsert_query

ROW = [
    "Baby",
    "Sleep",
    "Cribs",
    "K1",
    "Crib",
    date(2026, 3, 22),
    date(2026, 3, 28),
    120,
    100,
    150,
    3,
    None,
]
FIRST_SHEET_PATH = "xl/worksheets/sheet2.xml"


def make_workbooks_df(spark, *contents):
    return table(
        spark, "revenue_workbooks", [{"content": content} for content in contents]
    )


def has_required_fields(row: dict) -> bool:
    return all(row[column] is not None for column in REQUIRED_COLUMNS)


CELL_CASES = [
    ("sku", " 007 ", " 007 "),
    ("sku", 7, "7"),
    ("sku", RawCell("", "<v>1.00324116E8</v>"), "100324116"),
    ("sku", RawCell("", "<v>12.0</v>"), "12"),
    ("sku", 1.5, None),
    ("sku", "NA", None),
    ("sku", " NA", " NA"),
    ("item", "a\r\nb & <c>", "a\r\nb & <c>"),
    (
        "item",
        RawCell(
            't="inlineStr"',
            "<is><r><t>Oak </t></r><r><t>Crib</t></r><rPh><t>hint</t></rPh></is>",
        ),
        "Oak Crib",
    ),
    ("item", RawCell('t="str"', "<f>A1</f><v>Cot</v>"), "Cot"),
    ("item", RawCell('t="e"', "<v>#REF!</v>"), None),
    ("item", RawCell('t="b"', "<v>1</v>"), None),
    ("item", RawCell("", ""), None),
    ("week_end", 45292, date(2024, 1, 1)),
    ("week_end", 45292.75, date(2024, 1, 1)),
    ("week_end", 59, date(1900, 2, 28)),
    ("week_end", 60, None),
    ("week_end", 61, date(1900, 3, 1)),
    ("week_end", -1, None),
    ("week_end", 1e30, None),
    ("week_end", 2958466, None),
    ("week_end", "2024-02-29", date(2024, 2, 29)),
    ("week_end", "2023-02-29", None),
    ("week_end", "2024-2-9", None),
    ("week_end", "45292", None),
    ("week_end", RawCell('t="d"', "<v>2024-01-06T00:00:00</v>"), date(2024, 1, 6)),
    ("netsales", 0.00005, Decimal("0.0001")),
    ("netsales", -1.00005, Decimal("-1.0001")),
    ("netsales", "-12.5", Decimal("-12.5")),
    ("netsales", RawCell("", "<f>2*3</f><v>6</v>"), Decimal(6)),
    ("netsales", RawCell("", "<f>2*3</f>"), None),
    ("netsales", "tbc", None),
    ("netsales", "1e3", None),
    ("netsales", 1e14, None),
    ("demand_units", "3.0", 3),
    ("demand_units", RawCell("", "<v>1.2E3</v>"), 1200),
    ("demand_units", 2.5, None),
    ("demand_units", 2**63, None),
]


def test_report_pack_matches_analysis_reports_and_preserves_row_order(spark, data_dir):
    reports = analyse_workbooks(read_workbooks(spark, data_dir)).reports()
    pack_rows = (
        weekly_report_pack_query(spark, data_dir)
        .withColumnRenamed("dtc_netsales", "netsales")
        .collect()
    )
    assert len(report_names := {row.report for row in pack_rows}) == 6
    for name in report_names:
        report_df = reports[name].withColumnRenamed("dtc_netsales", "netsales")
        actual = [
            (row.position, *[row[column] for column in report_df.columns])
            for row in pack_rows
            if row.report == name
        ]
        assert sorted(actual) == [
            (position, *row)
            for position, row in enumerate(report_df.collect(), start=1)
        ]
