"""Read drop folders into DataFrames with one row per file.

The schema matches the packed file tables: an id, ``file_name``, ``received_at`` and ``content``.
The id is a hash of the path and modification time, so it is stable across runs, and an
overwritten file is treated as a new file.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwright.sources import listing
from tillwright.sources.filesystem import Folder

# Pickle the listing module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(listing)

# By default, a file stream ignores files modified more than a week before the newest file.
MAX_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class FileKind:
    """The id column, glob pattern and content type (text or binary) of a feed's files."""

    id_column: str
    pattern: str
    is_text: bool


WORKBOOKS = FileKind("workbook_id", "*.[xX][lL][sS][xX]", is_text=False)
CSV_FILES = FileKind("file_id", "*.[cC][sS][vV]", is_text=True)
NOTES = FileKind("note_id", "*.[tT][xX][tT]", is_text=True)


def read_folder(spark: SparkSession, path: str, kind: FileKind) -> DataFrame:
    """Read all matching files under ``path``. Text files with invalid UTF-8 have null content."""
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=kind.pattern, recursiveFileLookup=True
    )
    return _to_feed_schema(_select_file_metadata(files), kind).unionByName(
        read_ignored_files(spark, path, kind)
    )


def read_ignored_files(spark: SparkSession, path: str, kind: FileKind) -> DataFrame:
    """Read files that Spark ignores because they are empty or a path component starts with ``_`` or ``.``.

    Subfolders are distributed across tasks, which list and read them through Arrow's file systems.
    Only uncommitted files in a ``_temporary`` folder are excluded.
    """
    return _to_feed_schema(
        list_ignored_paths(spark, path, kind, with_content=True), kind
    )


def list_ignored_paths(
    spark: SparkSession, path: str, kind: FileKind, with_content: bool = False
) -> DataFrame:
    """List the files that ``read_ignored_files`` reads, as rows of ``listing.LISTING_SCHEMA``."""
    listing_args = (Folder(spark, path).qualified(), kind.pattern)
    schema = from_arrow_schema(listing.LISTING_SCHEMA)
    top_level_df = spark.range(1, numPartitions=1).mapInArrow(
        partial(listing.list_top_level, *listing_args), schema
    )
    repartitioned_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return repartitioned_df.mapInArrow(
        partial(listing.find_overlooked, *listing_args, with_content), schema
    )


def stream_folder(
    spark: SparkSession, path: str, kind: FileKind, files_per_batch: int
) -> DataFrame:
    """Stream matching files under ``path``, excluding those that Spark ignores (see ``read_ignored_files``)."""
    files = spark.readStream.load(
        path,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        pathGlobFilter=kind.pattern,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=MAX_FILE_AGE,
    )
    return _to_feed_schema(_select_file_metadata(files), kind)


def _select_file_metadata(files: DataFrame) -> DataFrame:
    """Select the path and modification time from ``_metadata``, so filters prune files without opening them."""
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return files.select(path, "_metadata.file_modification_time", "content").toDF(
        "path", "modificationTime", "content"
    )


def _to_feed_schema(files: DataFrame, kind: FileKind) -> DataFrame:
    content = (
        F.try_validate_utf8(F.col("content").cast("string"))
        if kind.is_text
        else F.col("content")
    )
    return files.select(
        F.xxhash64("path", "modificationTime").alias(kind.id_column),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        content.alias("content"),
    )
