"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.columns import ColumnOrName
from tillwright.operators.skew import SaltingPlan, get_shuffle_partitions
from tillwright.workspace import materialize


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    measures: Mapping[str, Column],
    salting_plan: SaltingPlan | None = None,
) -> DataFrame:
    """Add the inclusive running total ``running_<name>`` and the group total ``whole_<name>`` for each measure.

    A plain window would sort each group in one task. Instead, rows are range-partitioned into blocks
    of similar size, so a skewed group, or the whole table when ``keys`` is empty, spans many blocks.
    Each block is summed independently and then offset by the totals of the preceding blocks.

    Only groups that cross a block boundary need an offset. There are at most two per block, so the
    broadcast is bounded by the number of shuffle partitions. The blocks are materialized because
    range boundaries are sampled, and the sums and offsets must use the same boundaries.

    If most groups are small, pass a ``salting_plan`` for the keys. Only the large groups are then
    split into blocks, and the rest are read and shuffled once.

    ``order`` must be unique within a group. Null measures count as 0.
    """
    measures = {name: F.coalesce(value, F.lit(0)) for name, value in measures.items()}
    if salting_plan is None:
        return _running_totals_by_block(df, keys, order, measures)
    small_groups, large_groups = salting_plan.split(df)
    totals = _running_totals_by_group(small_groups, keys, order, measures)
    return (
        totals.unionByName(
            _running_totals_by_block(materialize(large_groups), keys, order, measures)
        )
        if salting_plan.has_large_keys
        else totals
    )


def _running_totals_by_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    measures: Mapping[str, Column],
) -> DataFrame:
    group_window = Window.partitionBy(*keys).orderBy(*order)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = []
    for name, value in measures.items():
        totals += [
            F.sum(value).over(running_window).alias(f"running_{name}"),
            F.sum(value).over(full_window).alias(f"whole_{name}"),
        ]
    return df.select(*df.columns, *totals)


def _running_totals_by_block(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    measures: Mapping[str, Column],
) -> DataFrame:
    range_partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "_block", F.spark_partition_id()
    )
    blocks = materialize(range_partitioned)
    # Structs compare null fields as equal, which makes this join key null-safe.
    join_key = F.struct("_block", *keys).alias("_piece")

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        blocks.groupBy("_block", *keys)
        .agg(*[F.sum(value).alias(f"_sum_{name}") for name, value in measures.items()])
        .select(
            join_key,
            F.count("*").over(group_window).alias("_n_blocks"),
            *[
                F.sum(f"_sum_{name}").over(preceding_window).alias(f"_before_{name}")
                for name in measures
            ],
            *[
                F.sum(f"_sum_{name}").over(group_window).alias(f"_whole_{name}")
                for name in measures
            ],
        )
        .filter(F.col("_n_blocks") > 1)
    )

    block_window = Window.partitionBy("_block", *keys).orderBy(*order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = []
    for name, value in measures.items():
        running_total = F.sum(value).over(running_window) + F.coalesce(
            f"_before_{name}", F.lit(0)
        )
        group_total = F.coalesce(f"_whole_{name}", F.sum(value).over(full_window))
        totals += [
            running_total.alias(f"running_{name}"),
            group_total.alias(f"whole_{name}"),
        ]
    # Hash partitioning on block ID would put several blocks in some partitions and leave others empty.
    partitioned_blocks = blocks.repartitionById(
        get_shuffle_partitions(df), "_block"
    ).select("*", join_key)
    return partitioned_blocks.join(F.broadcast(offsets), "_piece", "left").select(
        *df.columns, *totals
    )
