"""Parquet tables that incremental and streaming jobs update in atomic loads.

A load writes to new folders and then commits a small manifest, which lists each table's current
folders and records the job's progress. A job that fails mid-load has committed nothing and can
safely be rerun. Readers keep the snapshot they opened.

This module never deletes files. ``Store.unused_folders`` lists what the owner's retention policy
may remove. A store supports only one writer at a time.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwright.functions.columns import ColumnOrName, as_column
from tillwright.functions.dates import month_start
from tillwright.session import temporary_setting
from tillwright.sources.filesystem import Folder
from tillwright.workspace import new_scratch_path

UNDATED = "undated"
MAX_FOLDERS = 100
MAX_PARTIAL_SUMS = 50

_MANIFESTS_FOLDER = "manifests"
_RECENT_VERSION = "recent_version"
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_PARTITION = "partition"
_UNPARTITIONED = "all"


def by_month(date_col: ColumnOrName) -> Column:
    """Return a partition expression for the calendar month of a date or timestamp, or ``UNDATED`` if null."""
    return F.coalesce(month_start(date_col).cast("string"), F.lit(UNDATED))


def by_week(week_end: ColumnOrName = "week_end") -> Column:
    """Return a partition expression for the week-ending date, or ``UNDATED`` if null."""
    return F.coalesce(as_column(week_end).cast("string"), F.lit(UNDATED))


def collect_partition_names(df: DataFrame, partition_expr: Column) -> list[str]:
    """Return the sorted, distinct partition names in ``df``. Triggers a Spark job."""
    return sorted(row[0] for row in df.select(partition_expr).distinct().collect())


class Store:
    """A snapshot of the tables under one path, as of the latest committed load."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._manifest = {"version": 0, "notes": {}, "tables": {}}
        # The version pointer is written after the manifest, so it may be stale after a failure.
        version = (
            int(self.folder.read_text(_RECENT_VERSION))
            if self.folder.has(_RECENT_VERSION)
            else 0
        )
        while self.folder.has(_manifest_name(version + 1)):
            version += 1
        if version:
            self._manifest = json.loads(self.folder.read_text(_manifest_name(version)))
        if "notes" not in self._manifest:
            raise ValueError(
                f"{self.folder.path} has the layout of version 0.1; load its input into a new store."
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str | None) -> Store:
        """Open the store at ``path``, or a new store in the cluster's shared folder if no path is given."""
        return cls(spark, path or new_scratch_path(spark, "store"))

    def note(self, key: str) -> Any:
        """Return the latest metadata value that ``Load.note`` recorded for ``key``, or None."""
        return self._manifest["notes"].get(key)

    @property
    def tables(self) -> list[str]:
        """The names of the tables written so far."""
        return list(self._manifest["tables"])

    def partitions(self, table: str) -> list[str]:
        """Return a table's partition names, or an empty list if the table doesn't exist."""
        return sorted(self._manifest["tables"].get(table, {}).get("partitions", {}))

    def schema(self, table: str) -> StructType:
        """Return a table's schema."""
        if table not in self.tables:
            raise KeyError(f"{self.folder.path} has no table {table!r}.")
        return StructType.fromJson(self._manifest["tables"][table]["schema"])

    def paths(self, table: str, partitions: Iterable[str] | None = None) -> list[str]:
        """Return a table's Parquet folder paths, optionally limited to the given partitions."""
        partition_paths = self._manifest["tables"][table]["partitions"]
        selected = sorted(partition_paths if partitions is None else set(partitions))
        return [
            self.folder.child(path)
            for name in selected
            for path in partition_paths.get(name, [])
        ]

    def read(
        self,
        table: str,
        partitions: Iterable[str] | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table or selected partitions. With ``like``, a missing table reads as empty with that schema."""
        if like is not None and table not in self.tables:
            return _read_parquet(self.spark, like.schema, [])
        return _read_parquet(
            self.spark, self.schema(table), self.paths(table, partitions)
        )

    def unused_folders(self) -> list[str]:
        """List folders orphaned by overwrites and failed loads. Delete them only while no job is running."""
        referenced = {path for table in self.tables for path in self.paths(table)}
        referenced_parents = {path.rpartition("/")[0] for path in referenced}
        candidates = []
        for name in self.folder.names("data"):
            data_folder = Folder(self.spark, self.folder.child(f"data/{name}"))
            if data_folder.path in referenced_parents:
                candidates += [
                    data_folder.child(part)
                    for part in data_folder.names()
                    if part.startswith(_PARTITION)
                ]
            else:
                candidates.append(data_folder.path)
        return [path for path in candidates if path not in referenced]

    def compact(self, max_folders: int = MAX_FOLDERS) -> None:
        """Compact partitions that small loads have fragmented into more than ``max_folders`` folders."""
        for table in self.tables:
            for name in self.partitions(table):
                if len(self.paths(table, [name])) > max_folders:
                    with self.load() as load:
                        load.replace(
                            table, self.read(table, [name]), F.lit(name), only=[name]
                        )

    @contextmanager
    def load(self) -> Iterator[Load]:
        """Start a load whose writes are committed atomically when the block exits without error."""
        manifest = copy.deepcopy(self._manifest)
        yield Load(self.spark, self.folder, manifest)
        manifest["version"] += 1
        self.folder.create_text(
            _manifest_name(manifest["version"]), json.dumps(manifest)
        )
        self._manifest = manifest
        self.folder.publish_text(_RECENT_VERSION, str(manifest["version"]))


class Load:
    """The uncommitted writes of one load. Build ``partition_expr`` arguments with helpers such as ``by_month``."""

    def __init__(self, spark: SparkSession, folder: Folder, manifest: dict) -> None:
        self._spark = spark
        self._folder = folder
        self._tables = manifest["tables"]
        self._notes = manifest["notes"]
        self._written: dict[str, list[str]] = {}

    def note(self, key: str, value: Any) -> None:
        """Record a small JSON metadata value, such as an input offset, to be committed with the tables."""
        self._notes[key] = value

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column | None = None,
        rebalance: bool = True,
    ) -> None:
        """Append rows to a table.

        Partitioned writes are rebalanced first, which coalesces small partitions into few files and splits
        large ones across tasks. Pass ``rebalance=False`` to skip that shuffle for data already grouped by partition.
        """
        path = f"data/{table}-{uuid.uuid4().hex}"
        if partition_expr is None:
            df.write.parquet(self._folder.child(path))
            paths = {_UNPARTITIONED: path}
        else:
            output_df = df.withColumn(_PARTITION, partition_expr)
            paths = self._write_split(
                output_df.hint("rebalance", _PARTITION) if rebalance else output_df,
                path,
            )
        self._register(table, df.schema, paths)

    def clear(self, table: str, partitions: Iterable[str] | None = None) -> None:
        """Truncate a table, or drop the given partitions, in the manifest. Data files are not deleted."""
        partition_paths = self._tables.get(table, {}).get("partitions", {})
        for name in list(partition_paths) if partitions is None else partitions:
            partition_paths.pop(name, None)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column | None = None,
        only: Iterable[str] | None = None,
    ) -> None:
        """Overwrite a whole table, or just the partitions listed in ``only``."""
        self.clear(table, only)
        self.append(table, df, partition_expr)

    def accumulate(
        self, table: str, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Append ``aggregate(df)`` to a table of partial sums and return that table, which readers must re-aggregate.

        This lets a load write only its delta. Every ``MAX_PARTIAL_SUMS`` loads, the partial sums are merged into one.
        """
        existing_paths = (
            self._tables.get(table, {}).get("partitions", {}).get(_UNPARTITIONED, [])
        )
        partial_sums = aggregate(df)
        if len(existing_paths) >= MAX_PARTIAL_SUMS:
            self.replace(
                table,
                aggregate(partial_sums.unionByName(self._rows(table, existing_paths))),
            )
        else:
            self.append(table, partial_sums)
        return self._rows(table, self._tables[table]["partitions"][_UNPARTITIONED])

    def written(self, table: str) -> DataFrame:
        """Read back the rows this load wrote to a table, so that later steps avoid recomputing them."""
        return self._rows(table, self._written[table])

    def written_partitions(self, table: str) -> list[str]:
        """List the partitions this load wrote to. Unlike ``collect_partition_names``, this triggers no Spark job."""
        partition_paths = self._tables[table]["partitions"]
        written_paths = set(self._written[table])
        return sorted(
            name
            for name, paths in partition_paths.items()
            if written_paths.intersection(paths)
        )

    def written_to(self, table: str, partitions: Iterable[str]) -> DataFrame:
        """Read back the rows this load wrote to the given partitions."""
        selected_paths = {
            path
            for name in partitions
            for path in self._tables[table]["partitions"].get(name, [])
        }
        return self._rows(
            table, [path for path in self._written[table] if path in selected_paths]
        )

    def route(
        self,
        df: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Append each row to the table named by ``destination``, computing ``df`` only once.

        ``columns_by_table`` maps every possible destination table to its columns.
        """
        table_paths = self._write_split(
            df.withColumn(_PARTITION, destination), f"data/routed-{uuid.uuid4().hex}"
        )
        for table, columns in columns_by_table.items():
            paths = {_UNPARTITIONED: table_paths[table]} if table in table_paths else {}
            self._register(
                table, StructType([df.schema[name] for name in columns]), paths
            )

    def _rows(self, table: str, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[table]["schema"])
        return _read_parquet(
            self._spark, schema, [self._folder.child(path) for path in paths]
        )

    def _write_split(self, df: DataFrame, path: str) -> dict[str, str]:
        # Opening a file costs more than writing a few rows to it, so parallelize even small loads across all cores.
        with temporary_setting(df.sparkSession, _MIN_PARTITION_SIZE_KEY, "1b"):
            df.write.partitionBy(_PARTITION).parquet(self._folder.child(path))
        prefix = f"{_PARTITION}="
        partition_dirs = [
            name for name in self._folder.names(path) if name.startswith(prefix)
        ]
        return {name.removeprefix(prefix): f"{path}/{name}" for name in partition_dirs}

    def _register(
        self, table: str, schema: StructType, partition_paths: Mapping[str, str]
    ) -> None:
        entry = self._tables.setdefault(table, {"partitions": {}})
        if (
            entry["partitions"]
            and StructType.fromJson(entry["schema"]).simpleString()
            != schema.simpleString()
        ):
            raise ValueError(
                f"Rows of {schema.simpleString()} don't fit the stored table {table!r}."
            )
        entry["schema"] = schema.toNullable().jsonValue()
        for name, path in partition_paths.items():
            entry["partitions"].setdefault(name, []).append(path)
        self._written.setdefault(table, []).extend(partition_paths.values())


def _manifest_name(version: int) -> str:
    return f"{_MANIFESTS_FOLDER}/{version:010d}.json"


def _read_parquet(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    # limit(0) lets Catalyst detect the empty relation and prune the joins and unions around it.
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else spark.createDataFrame([], schema).limit(0)
    )
