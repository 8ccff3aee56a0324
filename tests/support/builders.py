"""Builders for small input tables. All values are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwright.sources.tables import SCHEMAS

FIRST_WEEK = date(2024, 12, 7)
NOON = datetime(2025, 3, 3, 12)

_DEFAULTS = {
    "dept": "Baby",
    "class": "Sleep",
    "subclass": "Cribs",
    "sku": "K1",
    "item": "Crib",
    "week_end": FIRST_WEEK,
    "loaded_at": NOON,
    "product": "Crib",
    "quantity": 1,
    "sold_at": NOON,
    "received_at": NOON,
    "file_name": "delivery",
}
_EDGE_CASE_TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f33f",
]
_EDGE_CASE_TEXTS += ['x,"y"/z', "two\nlines", "cr\r\nlf", "NA"]


def week(offset: int) -> date:
    """Return the week-ending date ``offset`` weeks after ``FIRST_WEEK``."""
    return FIRST_WEEK + timedelta(weeks=offset)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from partial rows, filling in 1-based IDs and defaults for other missing columns."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    filled_rows = [
        {**_DEFAULTS, schema.names[0]: row_id, **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    for row in filled_rows:
        for field in schema:
            if pa.types.is_decimal(field.type) and row.get(field.name) is not None:
                row[field.name] = Decimal(str(row[field.name]))
    return pa.Table.from_pylist(filled_rows, schema)


def table(spark, table_name: str, rows: list[dict]):
    """Build a DataFrame from partial rows using ``make_arrow_table``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return its path. Unspecified tables are empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random tables with many nulls, ties, duplicates, unusual strings and boundary values."""
    rng = random.Random(seed)

    def sample_value(values, null_rate=0.08):
        values = list(values)
        if rng.random() < null_rate:
            return None
        return values[0] if rng.random() < 0.35 else rng.choice(values)

    amounts = [500, 0, 900, 400, -400, "0.0001", "2.5", "-0.4", "1234567.5", 1000, 901]
    weeks = [week(offset) for offset in (60, *range(18), 52, 53, 56, 58)] + [
        date(2024, 12, 31)
    ]
    product_names = ["Crib", *_EDGE_CASE_TEXTS]
    timestamps = [
        NOON + timedelta(hours=hours)
        for hours in (0, 1, 12, 24, 25, 131, 132, 134.5, 158.5, 700, 9000, -2000)
    ]

    def make_revenue_row():
        week_end = sample_value(weeks)
        return {
            "dept": sample_value(["Baby", "", "A/B ", "a/b "]),
            "class": sample_value(["Sleep", ""]),
            "subclass": sample_value(["Cribs", 'x,"y"/z', "cr\r\nlf"]),
            "sku": sample_value(["K1", "007", "7", *_EDGE_CASE_TEXTS]),
            "item": sample_value(product_names),
            "week_start": sample_value(
                [
                    (week_end or FIRST_WEEK) - timedelta(days=days)
                    for days in (6, 0, 1, 2, 3, 4, 7)
                ]
            ),
            "week_end": week_end,
            "netsales": sample_value(amounts),
            "netsales_ly": sample_value(amounts[1:]),
            "demand_usd": sample_value(amounts),
            "demand_units": sample_value([3, 0, 1, 8, -3]),
            "metrics": sample_value(["Actual"], null_rate=0.7),
            "loaded_at": sample_value(timestamps, null_rate=0),
        }

    def make_till_line(line_id):
        return {
            "line_id": line_id,
            "product": sample_value(product_names),
            "price": sample_value([100, 0, 300, "33.33", "33.34", "300.01", 500, -5]),
            "quantity": sample_value([1, 0, -1, -4, 4, 5]),
            "sold_at": sample_value(timestamps),
            "received_at": sample_value(timestamps, null_rate=0),
        }

    def make_product_tally():
        entries = [
            sample_value(
                [
                    {
                        "product": sample_value(product_names),
                        "sales": sample_value([500, 499, 501, 900, 901, -3, 0]),
                    }
                ]
            )
            for _ in range(12)
        ]
        return {
            "store_id": sample_value([1, 2, 3]),
            "week_end": sample_value(weeks),
            "entries": sample_value([entries, [], entries[:1]]),
        }

    def make_store_week(report_id):
        column_values = {
            "sales": [100, 101, 119, 120, -1],
            "web_sales": [0, 7],
            "profit": [0, -1, 1],
        }
        column_values |= {
            "temperature": [75, 76],
            "score": [70, 69],
            "store_id": [1, 2, 3],
            "week_end": weeks,
        }
        return {
            "report_id": report_id,
            **{
                column: sample_value(values) for column, values in column_values.items()
            },
        }

    def make_revenue_note():
        lines = [
            "Revenue: 12",
            "Revenue:-3.5",
            " \tRevenue:  0.25\r",
            "revenue: 4",
            "Revenue: 1.234",
            "",
            " \r",
        ]
        lines += [
            "\u00a0",
            "Revenue: 1234567890123",
            "Revenue: 5\rRevenue: 6",
            "Revenue:\t7",
            "Revenue: \u0663",
        ]
        lines += ["Revenue: 8\u2028"]
        return {
            "content": sample_value(["\n".join(rng.choices(lines, k=rng.randrange(8)))])
        }

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5)

    return {
        "weekly_revenue": add_duplicates([make_revenue_row() for _ in range(1500)]),
        "weekly_restatements": add_duplicates([make_revenue_row() for _ in range(200)]),
        "till_lines": add_duplicates(
            [make_till_line(line_id) for line_id in range(500)]
        ),
        "product_tallies": [make_product_tally() for _ in range(40)],
        "store_weeks": add_duplicates(
            [make_store_week(report_id) for report_id in range(80)]
        ),
        "revenue_notes": [make_revenue_note() for _ in range(80)],
        "revenue_workbooks": [
            {
                "content": sample_value([b"a", b"", b"b"]),
                "received_at": sample_value(timestamps, 0),
            }
            for _ in range(20)
        ],
        "sales_csv_files": [
            {
                "content": sample_value(["a", "", "\u00e9"]),
                "received_at": sample_value(timestamps, 0),
            }
            for _ in range(20)
        ],
    }
