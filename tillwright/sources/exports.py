"""Versioned CSV and text exports for users and downstream systems.

Each run writes a new version, such as ``<path>/edition-000002``, and then records its name in the
one-line pointer file ``<path>/CURRENT``. A rerun therefore replaces the previous export atomically,
a failed run leaves it current, and a mistyped path can't destroy existing files. Cleanup of old
versions is left to a retention policy.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwright.functions.columns import ColumnOrName, named
from tillwright.functions.text import safe_folder_name, to_single_line
from tillwright.sources.filesystem import Folder

POINTER_FILE = "CURRENT"

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_current_version_path(spark: SparkSession, path: str) -> str:
    """Return the path of the latest completed export."""
    folder = Folder(spark, path)
    if not folder.has(POINTER_FILE):
        raise FileNotFoundError(f"{path} holds no complete export.")
    return folder.child(folder.read_text(POINTER_FILE).strip())


@contextmanager
def new_edition(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the path for the next version, and mark it as current if the block succeeds."""
    folder = Folder(spark, path)
    versions = [
        int(match[1])
        for name in folder.names()
        if (match := re.fullmatch(r"edition-(\d+)", name))
    ]
    name = f"edition-{max(versions, default=0) + 1:06d}"
    yield folder.child(name)
    folder.publish_text(POINTER_FILE, f"{name}\n")


def write_csv(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV with a header to a new folder, doubling embedded quotes and preserving whitespace."""
    df.write.partitionBy(*partition_by).options(**_CSV_DIALECT).csv(folder)


def read_written_csv(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read ``write_csv`` output, preserving whitespace, line breaks and empty strings but not row order."""
    # Spark reads nullValue as null even when quoted, so use a sentinel that appears in no export.
    reader = spark.read.options(
        **_CSV_DIALECT,
        multiLine=True,
        recursiveFileLookup=True,
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(folder, schema, mode="FAILFAST")


def export_csv(
    df: DataFrame,
    path: str,
    order: Sequence[ColumnOrName] = (),
    columns: Sequence[ColumnOrName] = (),
    split_by: str | None = None,
) -> str:
    """Export ``df``, or the given ``columns`` expressions, as CSV with a header and return the version path.

    Rows follow ``order`` when part files are read in name order; a small report produces one file.
    ``split_by`` partitions the output into one folder per value of that column. Sorting uses range
    partitioning, so a value with many rows is written by multiple tasks.
    """
    columns = columns or [named(name) for name in df.columns]
    partition_cols = (
        {f"{split_by}_folder": safe_folder_name(split_by)} if split_by else {}
    )
    df = df.withColumns(partition_cols)
    if order:
        df = df.orderBy(*partition_cols, *order)
    with new_edition(df.sparkSession, path) as version_path:
        write_csv(
            df.select(*partition_cols, *columns), version_path, list(partition_cols)
        )
    return version_path


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the current version of a CSV export."""
    return read_written_csv(spark, get_current_version_path(spark, path), schema)


def export_lines(df: DataFrame, column: str, path: str) -> str:
    """Export each non-null value of a column as one UTF-8 line and return the version path."""
    with new_edition(df.sparkSession, path) as version_path:
        df.select(to_single_line(column).alias("line")).dropna().write.text(
            version_path, lineSep="\n"
        )
    return version_path


def read_line_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a text export, one ``line`` per row."""
    return spark.read.text(get_current_version_path(spark, path), lineSep="\n").toDF(
        "line"
    )
