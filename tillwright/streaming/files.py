"""Streaming jobs that update tables as files land in a drop folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators.grouping import (
    group_by_non_null_keys,
    group_totals,
    latest_per_key,
)
from tillwright.operators.rows import cast_decimals_to_double, drop_missing
from tillwright.plans.files.ingest import QUARANTINE
from tillwright.plans.sales.summary import revenue_and_units
from tillwright.plans.weekly.cleaning import SHEET_COLUMNS, SKU_WEEK_KEYS, clean_weekly
from tillwright.sources import sales_files, workbooks
from tillwright.sources.store import Load, Store, by_week, collect_partition_names
from tillwright.streaming.runner import StreamJob
from tillwright.workspace import cached

PRODUCT_SUMS = "product_sums"
CURRENT_ROWS = "current_rows"


def update_sales_summary(batch: DataFrame, store: Store, load: Load) -> None:
    """Aggregate valid records into ``PRODUCT_SUMS`` and append rejected files and records to ``QUARANTINE``.

    A file never spans batches, so the distinct file counts per product are additive.
    """
    with cached(batch) as records:
        batch_totals = group_by_non_null_keys(
            sales_files.select_valid_lines(records), ["product"]
        ).agg(*revenue_and_units(), F.count_distinct("file_id").alias("n_files"))
        load.accumulate(PRODUCT_SUMS, batch_totals, _sum_by_product)
        load.append(QUARANTINE, sales_files.rejects(records))


def read_sales_summary(store: Store) -> DataFrame:
    """Return revenue, units and file count per product, as of the last ``update_sales_summary`` batch."""
    return cast_decimals_to_double(_sum_by_product(store.read(PRODUCT_SUMS)))


def _sum_by_product(sums: DataFrame) -> DataFrame:
    return group_totals(sums, ["product"], "revenue", "units_sold", "n_files")


def upsert_workbooks(batch: DataFrame, store: Store, load: Load) -> None:
    """Upsert decoded rows into ``CURRENT_ROWS`` by SKU and week, and append rejected workbooks to ``QUARANTINE``.

    The most recently received row is kept, with ties broken by highest workbook id, then sheet row.
    These columns are stored with each row, so a late-arriving older workbook can't overwrite a newer
    one. Only the week partitions present in the batch are rewritten.
    """
    order_columns = ("received_at", "workbook_id", "sheet_row")
    with cached(batch) as decoded:
        updates = drop_missing(clean_weekly(decoded), ["week_end"]).select(
            *SHEET_COLUMNS, *order_columns
        )
        weeks = collect_partition_names(updates, by_week())
        combined = updates.unionByName(store.read(CURRENT_ROWS, weeks, like=updates))
        load.replace(
            CURRENT_ROWS,
            latest_per_key(combined, SKU_WEEK_KEYS, order_columns),
            by_week(),
            only=weeks,
        )
        load.append(QUARANTINE, workbooks.rejects(decoded))


SALES_SUMMARY_JOB = StreamJob(
    "sales_csv_files", sales_files.check_records, update_sales_summary
)
WORKBOOK_UPSERT_JOB = StreamJob("revenue_workbooks", workbooks.decode, upsert_workbooks)


def stream_sales_summary_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the sales files into the store at ``output`` and return its product summary."""
    return read_sales_summary(SALES_SUMMARY_JOB.run(spark, data_dir, output))


def stream_workbook_upsert_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the workbooks into the store at ``output`` and return its current rows."""
    return (
        WORKBOOK_UPSERT_JOB.run(spark, data_dir, output)
        .read(CURRENT_ROWS)
        .drop("received_at")
    )
