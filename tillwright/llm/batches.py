"""Helpers for applying Python functions to Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tillwright.llm.arrays import find_runs
from tillwright.operators.skew import get_shuffle_partitions
from tillwright.session import temporary_setting

#: The columns of an output batch as arrays or lists, in schema order.
Columns = tuple

_BYTES_PER_BATCH = 4 << 20


def limit_batch_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batch size in bytes for jobs run inside this context.

    A batch of long texts can otherwise reach tens of megabytes, with copies in both the executor and its Python worker.
    """
    return temporary_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BYTES_PER_BATCH)
    )


def apply_batch_udf(
    func: Callable[..., Iterable], result_type: str, *inputs: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF that receives one array per input column."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(func(*arrays), arrow_type)

    return F.arrow_udf(apply, data_type)(*inputs)


def apply_scalar_udf(func: Callable, result_type: str, *inputs: Column) -> Column:
    """Apply a scalar function via ``apply_batch_udf``, converting only one row to Python values at a time."""

    def apply_per_row(*arrays: pa.Array) -> list:
        return [func(*(value.as_py() for value in row)) for row in zip(*arrays)]

    return apply_batch_udf(apply_per_row, result_type, *inputs)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's non-empty batches. It must yield columns that match ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to Arrow tables of complete groups, sorted by a non-null integer ``key``.

    Each call receives roughly one batch of rows, however small the groups. The caller must limit group size.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (buffer and buffer[0][key][0].as_py() != keys[0]):
                yield from func(
                    pa.Table.from_batches([*buffer, batch.slice(0, last_group_start)])
                )
                buffer = []
            buffer.append(batch.slice(last_group_start))
        if buffer:
            yield from func(pa.Table.from_batches(buffer))

    # An explicit partition count stops AQE from coalescing partitions that are small but expensive to process.
    return map_batches(
        df.repartition(get_shuffle_partitions(df), key).sortWithinPartitions(key),
        apply,
        schema,
    )


def map_each_group(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Like ``map_groups``, but call ``func`` once per group."""

    def apply_per_group(groups: pa.Table) -> Iterator[Columns]:
        for start, length in zip(*find_runs(groups[key].to_numpy())):
            yield from func(groups.slice(start, length))

    return map_groups(df, key, apply_per_group, schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of ``batches`` as tuples of Python values, converting one row at a time."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)
