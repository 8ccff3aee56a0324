"""The input tables and their declared schemas.

A data folder holds each table as ``<name>.parquet``, either a file or a folder. Each of the three
file feeds may instead be a drop folder ``<name>/`` of raw files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwright.operators.skew import spread
from tillwright.sources import folders
from tillwright.sources.filesystem import Folder

_SHEET_ROW_SCHEMA = (
    "dept string, class string, subclass string, sku string, item string, week_start date, week_end date, "
    "netsales decimal(18,4), netsales_ly decimal(18,4), demand_usd decimal(18,4), demand_units bigint, "
    "metrics string, loaded_at timestamp_ntz"
)

SCHEMAS = {
    "weekly_revenue": f"row_id bigint, {_SHEET_ROW_SCHEMA}",
    "weekly_restatements": f"restatement_id bigint, {_SHEET_ROW_SCHEMA}",
    "till_lines": (
        "line_id bigint, product string, price decimal(12,2), quantity bigint, "
        "sold_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "product_tallies": (
        "tally_id bigint, store_id bigint, week_end date, entries array<struct<product: string, sales: bigint>>"
    ),
    "store_weeks": (
        "report_id bigint, store_id bigint, week_end date, sales bigint, web_sales bigint, profit bigint, "
        "temperature bigint, score bigint"
    ),
    "revenue_workbooks": "workbook_id bigint, file_name string, received_at timestamp_ntz, content binary",
    "sales_csv_files": "file_id bigint, file_name string, received_at timestamp_ntz, content string",
    "revenue_notes": "note_id bigint, file_name string, content string",
}

FILE_FEEDS = {
    "revenue_workbooks": folders.WORKBOOKS,
    "sales_csv_files": folders.CSV_FILES,
    "revenue_notes": folders.NOTES,
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path to a table's Parquet data."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def find_drop_folder(spark: SparkSession, data_dir: str, table: str) -> str | None:
    """Return the drop folder of a feed delivered as raw files, or None if it is a Parquet table."""
    if table not in FILE_FEEDS:
        return None
    folder = Folder(spark, data_dir)
    return None if folder.has(f"{table}.parquet") else folder.child(table)


def read_table(
    spark: SparkSession, data_dir: str, table: str, for_decoding: bool = False
) -> DataFrame:
    """Read an input table. ``for_decoding`` repartitions a small table of file contents across all cores."""
    if path := find_drop_folder(spark, data_dir, table):
        return folders.read_folder(spark, path, FILE_FEEDS[table])
    schema = StructType.fromDDL(SCHEMAS[table])
    # Spark moves partition columns to the end, so restore the declared column order.
    df = spark.read.schema(schema).parquet(table_path(data_dir, table)).to(schema)
    return spread(df, df.rdd.getNumPartitions()) if for_decoding else df


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw workbooks, partitioned for decoding."""
    return read_table(spark, data_dir, "revenue_workbooks", for_decoding=True)


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales CSV exports, partitioned for parsing."""
    return read_table(spark, data_dir, "sales_csv_files", for_decoding=True)
