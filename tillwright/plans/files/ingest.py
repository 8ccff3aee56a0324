"""Incremental ingestion from drop folders into typed tables.

Each run loads only the files that the store has not yet processed. Their valid rows, quarantined records
and processed-file entries are committed atomically, so a run can be interrupted and retried at
any point. An invalid file never fails the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.sources import arrivals, sales_files, workbooks
from tillwright.sources.store import Load, Store
from tillwright.sources.tables import read_csv_files, read_workbooks

WEEKLY_ROWS = "weekly_rows"
SALES_LINES = "sales_lines"
QUARANTINE = "quarantine"
LOADED_FILES = "loaded_files"


def ingest_workbooks(files: DataFrame, store: Store) -> DataFrame:
    """Append rows from new workbooks to ``WEEKLY_ROWS``, and skipped workbooks to ``QUARANTINE``.

    Returns the full typed table.
    """
    with store.load() as load:
        decoded_df = workbooks.decode(
            _fetch_new_files(files, arrivals.WORKBOOKS, store, load)
        )
        is_skipped = F.isnotnull("reason")
        load.route(
            decoded_df.filter(is_skipped | F.col("has_values")),
            F.when(is_skipped, QUARANTINE).otherwise(WEEKLY_ROWS),
            {WEEKLY_ROWS: workbooks.ROW_COLUMNS, QUARANTINE: workbooks.REJECT_COLUMNS},
        )
    return store.read(WEEKLY_ROWS)


def ingest_sales_files(files: DataFrame, store: Store) -> DataFrame:
    """Append valid records from new files to ``SALES_LINES``, and invalid files and records to ``QUARANTINE``.

    Returns the ``status`` of every record loaded so far, along with its values if it is valid.
    """
    with store.load() as load:
        load.route(
            sales_files.check_records(
                _fetch_new_files(files, arrivals.SALES_FILES, store, load)
            ),
            F.when(F.isnull("reason"), SALES_LINES).otherwise(QUARANTINE),
            {
                SALES_LINES: sales_files.LINE_COLUMNS,
                QUARANTINE: sales_files.REJECT_COLUMNS,
            },
        )
    valid_df = store.read(SALES_LINES).withColumn("status", F.lit(sales_files.OK))
    all_records_df = valid_df.unionByName(
        store.read(QUARANTINE), allowMissingColumns=True
    )
    return all_records_df.select(
        "file_id", "record_no", "status", *sales_files.COLUMN_TYPES
    )


def _fetch_new_files(
    files: DataFrame, feed: arrivals.Feed, store: Store, load: Load
) -> DataFrame:
    """Identify new files from metadata alone, record them in ``LOADED_FILES``, then fetch their content."""
    metadata_df = files.select(feed.id_column, "file_name", feed.arrival)
    load.append(
        LOADED_FILES,
        metadata_df.join(
            store.read(LOADED_FILES, like=metadata_df), feed.id_column, "left_anti"
        ),
    )
    return arrivals.fetch_rows_by_id(files, load.written(LOADED_FILES), feed)


def workbook_ingest_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load new workbooks into the typed table at ``output``, quarantining invalid ones."""
    return ingest_workbooks(read_workbooks(spark, data_dir), Store.open(spark, output))


def sales_csv_ingest_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load new sales files into the typed table at ``output``, and return the status of every record."""
    return ingest_sales_files(
        read_csv_files(spark, data_dir), Store.open(spark, output)
    )
