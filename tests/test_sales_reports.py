"""Test the product, seller and name variant reports against hand-computed or plain Python results."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from tests.support.builders import make_edge_case_tables, table
from tests.support.compare import assert_same_rows, collect_rows
from tillwright.plans.sales.products import product_name_variants, sales_summary_by_name
from tillwright.plans.sales.summary import sales_summary
from tillwright.plans.stores.sellers import seller_reports
from tillwright.sources.mappings import explode_entries, tally_from_mapping
from tillwright.sources.tables import read_table


def test_sales_summary_is_sorted_by_revenue(spark):
    lines = [
        ("Chair", 50, 4),
        ("Table", 150, 2),
        ("Lamp", 30, 5),
        ("Chair", 60, 3),
        (None, 9, 9),
        ("Gift", None, 1),
    ]
    summary_df = sales_summary(
        spark.createDataFrame(lines, "product string, price bigint, quantity bigint")
    )
    assert collect_rows(summary_df) == [
        ("Chair", 380, 7),
        ("Table", 300, 2),
        ("Lamp", 150, 5),
        ("Gift", 0, 1),
    ]


def test_seller_reports_from_mapping(spark):
    sales = {"Crib": 1200, "Stroller": 800, "Toy": 150, "Monitor": 950, "Chair": 400}
    reports = seller_reports(tally_from_mapping(spark, sales))
    assert (
        dict(collect_rows(reports["product_table"].select("product", "sales"))) == sales
    )
    assert collect_rows(reports["totals"]) == [(1, 3500, 700.0)]
    assert {row.message for row in reports["tier_messages"].collect()} == {
        *["Crib: Top Seller", "Monitor: Top Seller", "Stroller: Mid Performer"],
        *["Toy: Low Performer", "Chair: Low Performer"],
    }


def test_explode_entries_keeps_last_entry_per_product_even_with_null_sales(spark):
    entries = [
        {"product": "Crib", "sales": 9},
        None,
        {"product": None, "sales": 1},
        {"product": "Crib", "sales": None},
    ]
    tallies_df = table(
        spark, "product_tallies", [{"entries": entries}, {"entries": None}]
    )
    assert collect_rows(explode_entries(tallies_df).select("product", "sales")) == [
        ("Crib", None)
    ]


@pytest.mark.parametrize("source", ["samples", "awkward"])
def test_name_variants_match_python_reference(spark, data_dir, source):
    lines_df = read_table(spark, data_dir, "till_lines")
    if source == "awkward":
        lines_df = table(
            spark, "till_lines", make_edge_case_tables(seed=5)["till_lines"]
        )
    counts = Counter()
    revenue = Counter()
    units = Counter()
    groups = defaultdict(set)
    for line in lines_df.filter("product IS NOT NULL").collect():
        counts[line.product] += 1
        revenue[line.product] += (line.price or 0) * (line.quantity or 0)
        units[line.product] += line.quantity or 0
        normalized_name = unicodedata.normalize("NFKC", line.product).lower()
        groups[re.sub("[ \t\r\n]+", " ", normalized_name).strip(" ")].add(line.product)
    expected_variants, expected_summary = [], []
    for group in groups.values():
        canonical_name, group_revenue = max(sorted(group), key=counts.get), float(
            sum(map(revenue.get, group))
        )
        expected_summary.append(
            (canonical_name, group_revenue, sum(map(units.get, group)), len(group))
        )
        expected_variants += [
            (name, canonical_name, counts[name], float(revenue[name]), group_revenue)
            for name in group
            if len(group) > 1
        ]
    assert expected_variants
    assert_same_rows(product_name_variants(lines_df), expected_variants)
    assert collect_rows(sales_summary_by_name(lines_df)) == sorted(
        expected_summary, key=lambda row: (-row[1], row[0])
    )
