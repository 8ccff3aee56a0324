"""Descending sorts and top-k with deterministic tie-breaking, so results don't depend on partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.columns import named

TOP_TEN = 10


def descending_sort_keys(measure: str, tie_breakers: Sequence[str]) -> list[Column]:
    """Return sort keys for ``measure`` descending, then ``tie_breakers`` ascending, with nulls last."""
    return [
        named(measure).desc_nulls_last(),
        *[named(name).asc_nulls_last() for name in tie_breakers],
    ]


def sort_descending(
    df: DataFrame, measure: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Sort all rows by ``measure`` in descending order."""
    return df.orderBy(*descending_sort_keys(measure, tie_breakers))


def top_k(
    df: DataFrame, measure: str, tie_breakers: Sequence[str], k: int = TOP_TEN
) -> DataFrame:
    """Return the top ``k`` rows by ``measure``. Each task keeps only its local top ``k``, avoiding a full sort."""
    return sort_descending(df, measure, tie_breakers).limit(k)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    tie_breakers: Sequence[str],
    k: int = TOP_TEN,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered in a ``rank`` column.

    Filtering directly on the rank lets Spark limit each task to ``k`` rows per group before
    the shuffle (``WindowGroupLimit``), so no single task receives all rows of a large group.
    """
    rank_window = Window.partitionBy(*keys).orderBy(
        *descending_sort_keys(measure, tie_breakers)
    )
    return df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
