"""Tests for parsing, validating and loading sales CSV files. The malformed files here are synthetic."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from decimal import Decimal
from itertools import product

import pyarrow.parquet as pq
import pytest

from tests.support import plain_csv
from tests.support.builders import table, write_tables
from tests.support.compare import assert_same_rows, collect_rows
from tillwright.plans.files import bulk_load, ingest, scans
from tillwright.plans.sales.revenue_report import (
    report_folder_revenue,
    sales_revenue_report_query,
)
from tillwright.plans.sales.summary import sales_summary_export_query
from tillwright.sources import csv_tables, sales_files
from tillwright.sources.store import Store
from tillwright.streaming.files import stream_sales_summary_query

HEADER = "product,price,quantity\n"


def files(spark, *contents):
    return table(
        spark, "sales_csv_files", [{"content": content} for content in contents]
    )


def make_edge_case_files() -> list[str | None]:
    rng = random.Random(3)
    headers = [
        "product,price,quantity",
        '"quantity",price,note,product',
        "product,price,price,quantity,product",
    ]
    headers += [
        "\N{BYTE ORDER MARK}product,price,quantity",
        "product,price",
        "product;price;quantity",
        "",
    ]
    fields = [
        "1",
        "2",
        "-3",
        " 4 ",
        "5.25",
        '"6"',
        "7.125",
        "1234567890",
        "12345678901",
        "",
        '""',
        "NA",
        '"NA"',
        " NA",
    ]
    fields += [
        "Crib",
        '" a,""b""\r\nc "',
        'say "hi"',
        "cr\rhere",
        "$4.50",
        "+1",
        "1.",
        " ",
        '"1\n"',
        "\u0663",
    ]

    def make_record() -> str:
        return ",".join(
            rng.choices(
                fields,
                range(len(fields), 0, -1),
                k=rng.choice([0, 1, 2, 3, 3, 3, 3, 4, 5]),
            )
        )

    def make_file() -> str:
        lines = [rng.choice(headers), *(make_record() for _ in range(rng.randrange(8)))]
        return rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(
            ["", "", "\n", "\r\n\n", '\n"open', '\n"a"b']
        )

    return [
        None,
        "",
        "\N{BYTE ORDER MARK}",
        "\n\r\n",
        HEADER,
        *(make_file() for _ in range(400)),
    ]


@pytest.fixture(scope="module", params=["samples", "awkward"])
def folder(request, spark, data_dir, tmp_path_factory) -> str:
    if request.param == "samples":
        return data_dir
    return write_tables(
        tmp_path_factory.mktemp("csv"),
        sales_csv_files=[{"content": c} for c in make_edge_case_files()],
    )


@pytest.fixture(scope="module")
def contents(folder) -> dict[int, str | None]:
    return {
        row["file_id"]: row["content"]
        for row in pq.read_table(f"{folder}/sales_csv_files.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def outcomes(contents) -> list[tuple]:
    return [
        row for file in contents.items() for row in plain_csv.validate_records(*file)
    ]


@pytest.fixture(scope="module")
def product_totals(outcomes) -> dict[str, tuple]:
    lines_by_product = defaultdict(list)
    for file_id, _, _, name, price, quantity in outcomes:
        lines_by_product[name].append(
            (file_id, (price or 0) * (quantity or 0), quantity or 0)
        )
    return {
        name: (
            float(sum(row[1] for row in rows)),
            sum(row[2] for row in rows),
            len({row[0] for row in rows}),
        )
        for name, rows in lines_by_product.items()
        if name is not None
    }


def expected_fields(contents: dict) -> list[tuple]:
    return [
        (file_id, record_no, field_no, value)
        for file_id, content in contents.items()
        for record_no, record in enumerate(
            plain_csv.read_records(content) or [], start=1
        )
        for field_no, value in enumerate(record, start=1)
    ]


def test_parser_matches_reference_on_all_short_special_character_strings(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\r\n', repeat=length)
    ]
    assert_same_rows(
        csv_tables.extract_positional_fields(files(spark, *texts)),
        expected_fields(dict(enumerate(texts, 1))),
    )


def test_long_fields_records_and_files_are_not_truncated(spark):
    long_field = '"' + 'a""\n' * 200_000 + '"'
    wide_record = '"a",' * 50_000 + "z"
    many_records = "a,b\r\n" * 100_000
    fields_df = csv_tables.extract_positional_fields(
        files(spark, long_field, wide_record, many_records)
    )
    sizes_df = (
        fields_df.selectExpr("file_id", "length(value) AS size")
        .groupBy("file_id")
        .sum("size")
    )
    assert_same_rows(sizes_df, [(1, 600_000), (2, 50_001), (3, 200_000)])


def test_positional_fields(spark, folder, contents):
    assert_same_rows(scans.scan_csv_raw_query(spark, folder), expected_fields(contents))


def test_named_fields_use_last_duplicate_header(spark, folder, contents):
    expected = []
    for file_id, content in contents.items():
        header, *records = plain_csv.read_records(content) or [[]]
        if {"product", "price"} <= set(header):
            rows = [
                dict(zip(header, record + [None] * len(header))) for record in records
            ]
            expected += [
                (file_id, record_no, row["product"], row["price"])
                for record_no, row in enumerate(rows, start=1)
            ]
    assert_same_rows(scans.scan_csv_records_query(spark, folder), expected)


def test_column_type_inference(spark, folder, contents):
    expected = [
        row for file in contents.items() for row in plain_csv.infer_column_types(*file)
    ]
    assert_same_rows(scans.csv_type_inference_query(spark, folder), expected)


def test_ingest_assigns_validation_status_to_every_record(spark, folder, outcomes):
    assert {row[2] for row in outcomes} == {
        "ok",
        "bad_file",
        "bad_number",
        "surplus_fields",
    }
    assert_same_rows(ingest.sales_csv_ingest_query(spark, folder), outcomes)


def test_revenue_report(spark, folder, outcomes, product_totals):
    total_revenue = float(
        sum((price or 0) * (quantity or 0) for *_, price, quantity in outcomes)
    )
    expected = [
        (file_id, record_no, name, price, quantity)
        + (
            None if None in (price, quantity) else float(price * quantity),
            product_totals.get(name, [None])[0],
            total_revenue,
        )
        for file_id, record_no, status, name, price, quantity in outcomes
        if status == "ok"
    ]
    assert_same_rows(sales_revenue_report_query(spark, folder), expected)


def test_summary_export(spark, folder, product_totals):
    expected = [
        (name, revenue, units) for name, (revenue, units, _) in product_totals.items()
    ]
    assert_same_rows(sales_summary_export_query(spark, folder), expected)


def test_streaming_summary(spark, folder, product_totals):
    expected = [(name, *totals) for name, totals in product_totals.items()]
    assert_same_rows(stream_sales_summary_query(spark, folder), expected)


def test_rejected_records_include_reason_and_raw_content(spark):
    partially_valid_csv = HEADER + "a,1,2,3\nb,$1,2\nc,1,two\nd,1,2"
    records_df = sales_files.check_records(
        files(spark, None, '"open', "\n", "a;b", partially_valid_csv)
    )
    assert_same_rows(
        sales_files.rejects(records_df).drop("file_name"),
        [
            (1, 0, "bad_file", "no text", None),
            (2, 0, "bad_file", "broken quoting", '"open'),
            (3, 0, "bad_file", "empty file", "\n"),
            (4, 0, "bad_file", "header lacks product, price or quantity", "a;b"),
            (5, 1, "surplus_fields", "more fields than the header", "a,1,2,3"),
            (5, 2, "bad_number", "invalid price", "b,$1,2"),
            (5, 3, "bad_number", "invalid quantity", "c,1,two"),
        ],
    )
    assert collect_rows(sales_files.select_valid_lines(records_df)) == [
        (5, 4, "d", Decimal(1), 2)
    ]


def test_folder_revenue_report(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + "Chair,50,4\nTable,150,2\nLamp,30,5")
    (tmp_path / "b.csv").write_text(
        "quantity,price,product\n3,60,Chair\n1,5,NA\n1,free,Lamp\n"
    )
    reports = report_folder_revenue(spark, str(tmp_path)).reports()
    assert collect_rows(reports["total_revenue"]) == [(835.0,)]
    assert_same_rows(
        reports["revenue_by_product"],
        [("Chair", 380.0), ("Table", 300.0), ("Lamp", 150.0)],
    )
    assert sorted(row.total for row in reports["lines"].collect()) == [
        5,
        150,
        180,
        200,
        300,
    ]
    assert collect_rows(reports["skipped"].select("file_name", "record_no")) == [
        ("b.csv", 3)
    ]


def test_inferred_table_preserves_all_columns_records_and_values(spark):
    standard_csv = HEADER + "Crib,1.5,2\n" * 18 + "Cot,tbc,NA\nCrib,1,200,3\nNA,NA,NA\n"
    irregular_header_csv = "Product,price,price,,a.b,price.1\nPram,2,3,4,007,5\n"
    inferred_df = csv_tables.inferred_table(
        files(spark, standard_csv, irregular_header_csv, "unused\n", '"broken')
    )
    assert dict(inferred_df.dtypes) == {
        **{
            "file_id": "bigint",
            "record_no": "bigint",
            "product": "string",
            "Product_": "string",
            "unused": "string",
        },
        **{
            "price": "string",
            "price.1": "bigint",
            "price.2": "bigint",
            "quantity": "bigint",
        },
        **{"Unnamed: 3": "bigint", "a.b": "string"},
    }
    rows = {
        row[:2]: {k: v for k, v in list(row.asDict().items())[2:] if v is not None}
        for row in inferred_df.collect()
    }
    assert len(rows) == 22
    assert rows[1, 19] == {"product": "Cot", "price": "tbc"}
    assert rows[1, 20] == {
        "product": "Crib",
        "price": "1",
        "quantity": 200,
        "Unnamed: 3": 3,
    }
    assert rows[1, 21] == {}
    assert rows[2, 1] == {
        "Product_": "Pram",
        "price": "2",
        "price.2": 3,
        "Unnamed: 3": 4,
        "a.b": "007",
        "price.1": 5,
    }


def test_type_mismatches_are_rescued_only_with_lenient_inference(spark):
    files_df = files(spark, "sku\n" + "77\n" * 10 + "A77\n")
    assert csv_tables.inferred_table(files_df).filter("record_no = 11").first()[2:] == (
        "A77",
    )
    lenient_row = (
        csv_tables.inferred_table(files_df, min_fit=0.9)
        .filter("record_no = 11")
        .first()
    )
    assert (lenient_row.sku, json.loads(lenient_row.unfit_cells)) == (
        None,
        {"sku": "A77"},
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_most_frequent_header_variant_is_not_renamed(spark, samples, scale):
    records_df = scans.scan_csv_query(spark, str(samples / scale))
    assert (
        "product" in records_df.columns
        and records_df.filter("product IS NOT NULL").count() > 0.8 * records_df.count()
    )


def test_bulk_load_validates_split_files_and_overwrites_previous_load(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    header = "line_id,product,price,quantity"
    input_dir = tmp_path / "drop"
    store = Store(spark, tmp_path / "store")
    rejects = {
        "7,Cot,$4,1": "invalid price",
        '8,"Cot"x,1,1': "broken quoting",
        "9,a,1,1,1": "more fields than the header",
    }
    rejects |= {
        "10,Cot,1,1234567890": "invalid quantity",
        f"{2**63},Cot,1,1": "invalid line_id",
    }
    contents = {
        "large.csv": "\n".join(
            [header, *[f"{n},Crib,1.50,2" for n in range(100, 2100)]]
        ),
        "odd.csv": "\r\n".join(
            [
                f"\N{BYTE ORDER MARK}{header}",
                '1," a,""b""\\", -0.5 ,',
                "",
                header,
                "2,NA",
                *rejects,
            ]
        ),
        "other.csv": "\n".join(
            ["line_id,product,quantity,price", *["3,Cot,1,1"] * 1000, header]
        ),
        "empty.csv": "",
        "_hidden.csv": header,
    }
    input_dir.mkdir()
    for name, content in contents.items():
        (input_dir / name).write_bytes(content.encode())

    expected = [(n, "Crib", Decimal("1.5"), 2) for n in range(100, 2100)]
    expected += [(1, ' a,"b"\\', Decimal("-0.5"), None), (2, None, None, None)]
    for _ in range(2):
        assert_same_rows(
            bulk_load.load_large_files(spark, str(input_dir), store), expected
        )
    assert_same_rows(store.read(ingest.QUARANTINE).drop("path"), list(rejects.items()))
    skipped_files = {
        row.path.rpartition("/")[2]
        for row in store.read(bulk_load.SKIPPED_FILES).collect()
    }
    assert skipped_files == {"other.csv", "empty.csv", "_hidden.csv"}


def test_read_csv_infers_wide_types_and_reads_missing_markers_as_null(spark, tmp_path):
    (tmp_path / "lines.csv").write_text(
        'product,price,quantity\n"Chair, ""oak""",50,4\nNA,N/A,2\n'
    )
    lines_df = csv_tables.read_csv(spark, str(tmp_path))
    assert lines_df.dtypes == [
        ("product", "string"),
        ("price", "double"),
        ("quantity", "bigint"),
    ]
    assert collect_rows(lines_df) == [('Chair, "oak"', 50.0, 4), (None, None, 2)]


def test_read_csv_applies_schema_by_column_name(spark, tmp_path):
    (tmp_path / "lines.csv").write_text("quantity,note,price\n4,x,1.5\n")
    lines_df = csv_tables.read_csv(
        spark, str(tmp_path), "price decimal(5,2), quantity int"
    )
    assert collect_rows(lines_df) == [(Decimal("1.5"), 4)]


def test_read_csv_raises_on_header_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text("price,quantity\n1,2\n")
    (tmp_path / "b.csv").write_text("quantity,price\n3,4\n")
    with pytest.raises(Exception, match="header"):
        csv_tables.read_csv(spark, str(tmp_path)).collect()
