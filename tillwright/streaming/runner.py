"""Run streaming jobs with exactly-once processing of each micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwright.operators.skew import spread
from tillwright.sources import folders, tables
from tillwright.sources.arrivals import FEEDS, fetch_rows_by_id
from tillwright.sources.filesystem import Folder
from tillwright.sources.store import Load, Store
from tillwright.workspace import materialize, short_lived_tables

BACKLOG_BATCHES = 3
FILES_PER_BATCH = 10_000
INBOX_REFRESH_SECONDS = 60
LAST_BATCH = "last batch"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that incrementally updates a store from one input ``table``.

    ``prepare`` applies row-level transformations. It is part of the streaming plan, so its filters and
    projections are pushed down to the scan. ``update`` merges one prepared micro-batch into the store.
    """

    table: str
    prepare: Callable[[DataFrame], DataFrame]
    update: Callable[[DataFrame, Store, Load], None]

    def start(
        self, source: DataFrame, store: Store, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query on any streaming ``source`` of the table's rows, committing each batch as one load.

        With a trigger ``interval``, such as ``"5 minutes"``, the query runs until stopped. Otherwise it ends
        after processing the available data. The checkpoint is kept in the store's folder. Spark may replay
        the last batch on restart, so the store's ``LAST_BATCH`` is used to skip it if already committed.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id != store.note(LAST_BATCH):
                with short_lived_tables(), store.load() as load:
                    self.update(batch, store, load)
                    load.note(LAST_BATCH, batch_id)
            store.compact()

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(source)
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=store.folder.child("progress"))

    def run(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str | None,
        interval: str | None = None,
    ) -> Store:
        """Ingest the table's unprocessed rows from ``data_dir`` into the store at ``output``."""
        store = Store.open(spark, output)
        source = TableSource(spark, data_dir, self.table, store)
        source.fill_inbox()
        query = self.start(source.stream(), store, interval)
        try:
            while not query.awaitTermination(INBOX_REFRESH_SECONDS):
                if interval:
                    source.fill_inbox()
        finally:
            query.stop()
        if not store.tables:
            # No data has arrived yet. Create empty tables so that readers don't fail on missing ones.
            with store.load() as load:
                self.update(
                    self.prepare(
                        tables.read_table(spark, data_dir, self.table).limit(0)
                    ),
                    store,
                    load,
                )
        return store


class TableSource:
    """A streaming source for an input table.

    Drop folders and Parquet folders are streamed in place. Spark's file source can't track a single growing
    Parquet file, or the drop folder files returned by ``read_ignored_files``. Those rows are staged exactly
    once in an inbox folder inside the store, which the stream also reads.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, table: str, store: Store
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._feed = FEEDS[table]
        self._drop_folder = tables.find_drop_folder(spark, data_dir, table)
        self._table = Folder(spark, tables.table_path(data_dir, table))
        self._inbox = Folder(spark, store.folder.child("inbox"))
        self._schema = tables.SCHEMAS[table]

    def fill_inbox(self) -> None:
        """Stage new rows in the inbox. A single-file table is reread only if its size or modification time changed."""
        if self._drop_folder:
            file_type = tables.FILE_FEEDS[self._feed.table]
            self._copy_unseen(
                folders.read_ignored_files(self._spark, self._drop_folder, file_type)
            )
        elif not self._table.exists() and not self._inbox.has(
            marker := f"_copied-{self._table.signature()}"
        ):
            df = tables.read_table(self._spark, self._data_dir, self._feed.table)
            self._copy_unseen(df, files=max(BACKLOG_BATCHES, df.rdd.getNumPartitions()))
            self._inbox.publish_text(marker, "")

    def stream(self) -> DataFrame:
        """Return the table as a streaming DataFrame, splitting any backlog into a few micro-batches."""
        table = self._feed.table
        if self._drop_folder:
            incoming = folders.stream_folder(
                self._spark,
                self._drop_folder,
                tables.FILE_FEEDS[table],
                FILES_PER_BATCH,
            )
            return incoming.unionByName(self._watch(self._inbox, FILES_PER_BATCH))
        folder = self._table if self._table.exists() else self._inbox
        stream = self._watch(
            folder,
            min(FILES_PER_BATCH, folder.count_files() // BACKLOG_BATCHES)
            or FILES_PER_BATCH,
        )
        if table not in tables.FILE_FEEDS:
            return stream
        num_partitions = tables.read_table(
            self._spark, self._data_dir, table
        ).rdd.getNumPartitions()
        return spread(stream, num_partitions // BACKLOG_BATCHES)

    def _watch(self, folder: Folder, files_per_batch: int) -> DataFrame:
        options = {
            "maxFilesPerTrigger": files_per_batch,
            "maxFileAge": folders.MAX_FILE_AGE,
        }
        return self._spark.readStream.load(
            folder.path, "parquet", self._schema, **options
        )

    def _copy_unseen(self, df: DataFrame, files: int | None = None) -> None:
        id_column = self._feed.id_column
        arrival_column = self._feed.arrival
        self._inbox.create()
        staged = self._spark.read.schema(self._schema).parquet(self._inbox.path)
        with short_lived_tables():
            new_ids = materialize(
                df.select(id_column, arrival_column)
                .distinct()
                .join(staged, id_column, "left_anti")
            )
            if not new_ids.isEmpty():
                new_rows = fetch_rows_by_id(df, new_ids, self._feed)
                new_rows = (
                    new_rows.repartitionByRange(files, arrival_column, id_column)
                    if files
                    else new_rows
                )
                new_rows.write.mode("append").parquet(self._inbox.path)
