"""Grouped aggregations. All use partial aggregation before the shuffle, so hot keys are cheap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillwright.functions.columns import ColumnOrName, named
from tillwright.functions.measures import total
from tillwright.operators.rows import drop_missing


def group_by_non_null_keys(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys``, excluding rows where any key is null."""
    return drop_missing(rows, keys).groupBy(*map(named, keys))


def group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    *measures: str,
    **aliased_measures: ColumnOrName,
) -> DataFrame:
    """Sum each measure per group. Keyword argument names become the output column names."""
    all_measures = {**{name: name for name in measures}, **aliased_measures}
    return group_by_non_null_keys(rows, keys).agg(
        *[total(value).alias(name) for name, value in all_measures.items()]
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire row that is greatest by ``order``, including its nulls."""
    other_columns = [
        name for name in rows.columns if name not in keys and name not in order
    ]
    latest = group_by_non_null_keys(rows, keys).agg(
        F.max(F.struct(*order, *other_columns)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*rows.columns)
