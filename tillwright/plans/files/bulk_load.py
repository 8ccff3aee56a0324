"""Bulk loading of sales CSV files that share a header and may each be too large for a single worker.

Every record is a single line, so files are split on line boundaries and each task holds only one line at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators.skew import salted_join
from tillwright.plans.files.ingest import QUARANTINE, SALES_LINES
from tillwright.sources import sales_files
from tillwright.sources.csv_text import split_fields, unquote
from tillwright.sources.folders import CSV_FILES, list_ignored_paths
from tillwright.sources.store import Store

SKIPPED_FILES = "skipped_files"
HEADER = ("line_id", "product", "price", "quantity")


def load_large_files(
    spark: SparkSession, folder: str, store: Store, header: Sequence[str] = HEADER
) -> DataFrame:
    """Overwrite the store's ``SALES_LINES`` table with the records from a folder's CSV files, and return it.

    Files with a mismatched or missing header, or a path that Spark ignores, go to ``SKIPPED_FILES``. Records with
    malformed quoting, extra fields or an invalid number go to ``QUARANTINE``. Missing-value markers become null.
    """
    lines_df = spark.read.text(
        folder, lineSep="\n", pathGlobFilter=CSV_FILES.pattern, recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.regexp_replace("value", r"\r\z", "").alias("record"),
    )
    lines_df = lines_df.filter(F.col("record") != "")
    is_header = F.col("record").contains(header[0]) & (
        F.transform(split_fields(F.col("record")), unquote) == F.lit(list(header))
    )
    first_splits_df = lines_df.filter(F.col("split_start") == 0).withColumn(
        "place", F.monotonically_increasing_id()
    )
    invalid_headers_df = (
        first_splits_df.groupBy("path")
        .agg(F.min_by("record", "place").alias("record"))
        .filter(~is_header)
    )
    ignored_reason = F.when(F.col("length") == 0, "empty file").otherwise(
        "a name in its path starts with _ or ."
    )

    with store.load() as load:
        for table in (SKIPPED_FILES, SALES_LINES, QUARANTINE):
            load.clear(table)
        header_reason = F.concat(F.lit("another header: "), "record").alias("reason")
        ignored_df = list_ignored_paths(spark, folder, CSV_FILES).select(
            "path", ignored_reason
        )
        load.append(
            SKIPPED_FILES,
            invalid_headers_df.select("path", header_reason).union(ignored_df),
        )
        if not (skipped_df := load.written(SKIPPED_FILES).select("path")).isEmpty():
            lines_df = salted_join(
                lines_df,
                skipped_df,
                ["path"],
                "left_anti",
                spread_by=["split_start", "record"],
            )
        load.route(
            sales_files.validate_lines(lines_df.filter(~is_header), header),
            F.when(F.isnull("reason"), SALES_LINES).otherwise(QUARANTINE),
            {SALES_LINES: header, QUARANTINE: ("path", "record", "reason")},
        )
    return store.read(SALES_LINES)
