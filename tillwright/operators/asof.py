"""As-of joins for point-in-time lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.operators.rows import drop_missing


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    date_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Join each event to the latest state for its key on or before its ``date_col``.

    State columns are null if no state matches or the event has a null key or date. Both sides are
    unioned into one timeline per key, so an event never matches more than one state. If several
    states share a date, the greatest is used, comparing their remaining columns from left to right.

    For hot keys, first reduce both sides to one row per day, so that the number of days bounds the
    timeline size. Timelines are shuffled into ``num_partitions`` partitions; by default Spark chooses.
    """
    attributes = [name for name in states.columns if name not in (*keys, date_col)]
    changes = drop_missing(states, [*keys, date_col]).select(
        *keys, date_col, F.struct(*attributes).alias("_state")
    )
    timeline = events.unionByName(changes, allowMissingColumns=True)
    partitioned = (
        timeline.repartition(num_partitions, *keys) if num_partitions else timeline
    )
    key_window = Window.partitionBy(*keys).orderBy(date_col, F.asc_nulls_last("_state"))
    running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        partitioned.withColumn(
            "_current", F.last("_state", ignorenulls=True).over(running_window)
        )
        .filter(F.isnull("_state"))
        .select(*events.columns, "_current.*")
    )
