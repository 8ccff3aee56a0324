"""Incremental ingestion and deduplication of append-only tables."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import timedelta
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.dates import calendar_date, week_end_date
from tillwright.sources.store import UNDATED, Load, Store, by_week
from tillwright.workspace import materialize

MAX_BROADCAST_IDS = 1_000_000


class Feed(NamedTuple):
    """An append-only source table. Rows with the same id are duplicates, and the arrival time is never null."""

    table: str
    id_column: str
    arrival: str
    #: Whether most loads contain duplicates, so checking for them before deduplicating isn't worthwhile.
    often_resends: bool = False

    @property
    def seen_ids(self) -> str:
        """Name of the stored table that tracks ingested ids."""
        return f"{self.table}_seen"

    @property
    def loaded_days(self) -> str:
        """Store metadata key for the row count and checksum of each loaded arrival date."""
        return f"{self.table} days"


WEEKLY_REVENUE = Feed("weekly_revenue", "row_id", "loaded_at")
RESTATEMENTS = Feed("weekly_restatements", "restatement_id", "loaded_at")
TILL_LINES = Feed("till_lines", "line_id", "received_at", often_resends=True)
WORKBOOKS = Feed("revenue_workbooks", "workbook_id", "received_at")
SALES_FILES = Feed("sales_csv_files", "file_id", "received_at")
FEEDS = {
    feed.table: feed
    for feed in (WEEKLY_REVENUE, RESTATEMENTS, TILL_LINES, WORKBOOKS, SALES_FILES)
}


def process_new_arrivals(
    df: DataFrame,
    feed: Feed,
    store: Store,
    process_batch: Callable[[DataFrame], None],
    loads: int = 1,
) -> None:
    """Process the rows of new or changed arrival dates, oldest first, in up to ``loads`` batches.

    Changes are detected with one scan of the id and arrival columns, which is the only cost for an
    unchanged table. ``process_batch`` must skip rows it has already ingested, as ``admit`` does.
    """
    arrival_date = calendar_date(feed.arrival)
    arrival = F.col(feed.arrival)
    daily_stats = (
        df.groupBy(arrival_date)
        .agg(F.count("*"), F.bit_xor(F.xxhash64(feed.id_column)))
        .collect()
    )
    signatures = {day: signature for day, *signature in daily_stats}
    if None in signatures:
        raise ValueError(f"Some rows of {feed.table} have no {feed.arrival}.")
    loaded_signatures = store.note(feed.loaded_days) or {}
    pending_days = sorted(
        day
        for day, signature in signatures.items()
        if loaded_signatures.get(str(day)) != signature
    )
    if not loaded_signatures and not pending_days:
        # No data has arrived yet. Process an empty batch so the tables exist for downstream readers.
        process_batch(df.limit(0))

    for days in batched(pending_days, max(1, math.ceil(len(pending_days) / loads))):
        start, end = (
            F.lit(bound).cast("timestamp_ntz")
            for bound in (days[0], days[-1] + timedelta(days=1))
        )
        date_literals = ", ".join(f"DATE '{day}'" for day in days)
        process_batch(
            df.filter((arrival >= start) & (arrival < end)).filter(
                f"CAST({feed.arrival} AS date) IN ({date_literals})"
            )
        )
        loaded_signatures = loaded_signatures | {
            str(day): signatures[day] for day in days
        }
        with store.load() as load:
            load.note(feed.loaded_days, loaded_signatures)


def admit(df: DataFrame, feed: Feed, store: Store, load: Load) -> DataFrame:
    """Deduplicate rows within the batch and against all previous loads, and record the new ids.

    Duplicates share an arrival time, so ids are partitioned by arrival week and only those in this
    load's arrival range are compared, regardless of the rows' business dates. If an id-only check finds
    no duplicate or previously ingested ids, the rows are neither shuffled nor materialized, so ``df``
    must be deterministic, as a file scan is.
    """
    week = by_week(week_end_date(feed.arrival))
    arrival = F.col(feed.arrival)
    bounds = F.min(arrival).cast("string"), F.max(arrival).cast("string")
    week_ranges = (
        df.groupBy(week).agg(*bounds).collect()
        if store.partitions(feed.seen_ids)
        else []
    )
    seen_df = store.read(
        feed.seen_ids,
        [week_range[0] for week_range in week_ranges],
        like=df.select(feed.id_column, arrival),
    )
    if week_ranges and max(week_ranges)[0] != UNDATED:
        seen_df = seen_df.filter(
            arrival.between(min(week_ranges)[1], max(week_ranges)[2])
        )
    id_counts_df = (
        df.select(feed.id_column)
        .union(seen_df.select(feed.id_column))
        .groupBy(feed.id_column)
        .count()
    )
    all_new = (
        not feed.often_resends and id_counts_df.filter(F.col("count") > 1).count() == 0
    )
    new_df = (
        df
        if all_new
        else materialize(
            df.dropDuplicates([feed.id_column]).join(seen_df, feed.id_column, "anti")
        )
    )
    load.append(feed.seen_ids, new_df.select(feed.id_column, arrival), week)
    return new_df.select(*df.columns)


def fetch_rows_by_id(df: DataFrame, keys_df: DataFrame, feed: Feed) -> DataFrame:
    """Look up rows by the stored ids and arrival times in ``keys_df``.

    The id and arrival ranges are pushed down to the scan. Up to ``MAX_BROADCAST_IDS`` ids are broadcast
    to avoid a shuffle; above that limit, only the rows within those ranges are shuffled.
    """
    id_col = F.col(feed.id_column)
    arrival = F.col(feed.arrival)
    bounds = (
        F.min(id_col),
        F.max(id_col),
        F.min(arrival).cast("string"),
        F.max(arrival).cast("string"),
    )
    n_keys, n_dated, min_id, max_id, min_arrival, max_arrival = keys_df.agg(
        F.count("*"), F.count(arrival), *bounds
    ).first()
    if not n_keys:
        return df.limit(0)
    keys_df = (
        F.broadcast(keys_df.select(id_col))
        if n_keys <= MAX_BROADCAST_IDS
        else keys_df.select(id_col)
    )
    in_range_df = df.filter(
        id_col.between(min_id, max_id)
        & (arrival.between(min_arrival, max_arrival) | (n_dated < n_keys))
    )
    return in_range_df.join(keys_df, feed.id_column, "left_semi")
