"""Storage for intermediate results that tolerates executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillwright.session import temporary_setting
from tillwright.sources.filesystem import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Readers and writers buffer a whole row group in memory, so flush row groups after only a few large rows.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which holds intermediate results.

    If none is set, a local session falls back to a temporary folder that is deleted when Python exits.
    On a cluster, other nodes could not access that folder, so the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return _get_local_temp_folder()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, bulky: bool = False) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared folder and read it back, truncating the lineage.

    Unlike a checkpoint, a table supports column pruning and gives Spark accurate size statistics for
    choosing broadcast joins. The table is deleted when the application or an enclosing
    ``short_lived_tables`` block ends. Set ``bulky`` for rows that contain large binary values.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    _scoped_folders.get([]).append(folder)
    # The shuffle files are never reused after the write, so delete them without waiting for garbage collection.
    with temporary_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.mode("append").options(
            **(_LARGE_ROW_WRITE_OPTIONS if bulky else {})
        ).parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """On exit, delete the tables ``materialize`` wrote in the block, so long-running jobs don't leak storage."""
    token = _scoped_folders.set([])
    try:
        yield
    finally:
        for folder in _scoped_folders.get():
            folder.remove()
        _scoped_folders.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions inside the block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@cache
def _get_local_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tillwright-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"
