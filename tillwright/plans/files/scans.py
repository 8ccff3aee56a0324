"""Queries that read source files directly as tables, without loading them into a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwright.sources import csv_tables, workbooks
from tillwright.sources.tables import read_csv_files, read_workbooks


def scan_excel_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of all valid workbooks using the weekly sheet's declared schema."""
    return workbooks.sheet_rows(
        workbooks.decode(read_workbooks(spark, data_dir))
    ).select(*workbooks.ROW_COLUMNS)


def workbook_inferred_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all readable workbooks, taking column names from the headers and inferring types."""
    return workbooks.inferred_table(read_workbooks(spark, data_dir))


def scan_csv_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all sales files, taking column names from the headers and inferring types."""
    return csv_tables.inferred_table(read_csv_files(spark, data_dir))


def scan_csv_raw_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every field of the sales files by position as a string, treating the header as a data record."""
    return csv_tables.extract_positional_fields(read_csv_files(spark, data_dir))


def scan_csv_records_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product and price of every record as strings, resolving columns from each file's header."""
    return csv_tables.extract_named_fields(
        read_csv_files(spark, data_dir), ["product", "price"]
    )


def csv_type_inference_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each sales file to reveal schema drift between exports."""
    return csv_tables.infer_column_types(read_csv_files(spark, data_dir))
