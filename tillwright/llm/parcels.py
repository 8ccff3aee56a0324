"""Shuffle large numbers of small records as compressed payloads, one per sender and bucket.

A hash and its position take only a few bytes, while a Spark row holding them takes several times more.
Operators that emit a record every few words therefore pass Spark binary payloads of NumPy records instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tillwright.llm.arrays import find_runs
from tillwright.llm.batches import Columns, map_batches
from tillwright.operators.skew import get_shuffle_partitions

PAYLOAD_SCHEMA = "bucket long, parcel binary"


def bucket_count(df: DataFrame, total: int, per_bucket: int) -> int:
    """Return the bucket count for ``total`` items at about ``per_bucket`` each, at least one per shuffle partition."""
    return max(get_shuffle_partitions(df), math.ceil(total / per_bucket))


def make_records(dtype: np.dtype, size: int, **fields) -> np.ndarray:
    """Create ``size`` records with the given field values and all other fields set to zero."""
    records = np.zeros(size, dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def serialize_records(records: np.ndarray) -> bytes:
    """Compress records in a columnar layout, splitting integers into byte planes so similar bytes are adjacent."""
    planes = []
    for name in records.dtype.names:
        field = records.dtype[name]
        raw = (
            np.ascontiguousarray(records[name])
            .view(np.uint8)
            .reshape(len(records), field.itemsize)
        )
        planes.append((raw.T if field.kind in "iu" else raw).tobytes())
    return zstandard.compress(b"".join(planes), 1)


def deserialize_records(parcels: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    """Decompress the payloads and concatenate their records in order."""
    parcels = list(parcels)
    sizes = [
        zstandard.frame_content_size(payload) // dtype.itemsize for payload in parcels
    ]
    raw = np.empty((sum(sizes), dtype.itemsize), np.uint8)
    row = 0
    for payload, size in zip(parcels, sizes):
        planes = np.frombuffer(zstandard.decompress(payload), np.uint8)
        for field, offset in dtype.fields.values():
            plane = planes[offset * size : (offset + field.itemsize) * size]
            layout = "F" if field.kind in "iu" else "C"
            raw[row : row + size, offset : offset + field.itemsize] = plane.reshape(
                size, field.itemsize, order=layout
            )
        row += size
    return raw.reshape(-1).view(dtype)


def partition_records(records: np.ndarray, buckets: np.ndarray) -> Columns:
    """Serialize records into one ``PAYLOAD_SCHEMA`` row per bucket, preserving their order within each bucket."""
    order = np.argsort(buckets, kind="stable")
    starts, sizes = find_runs(buckets[order])
    payloads = [
        serialize_records(records.take(order[start : start + size]))
        for start, size in zip(starts, sizes)
    ]
    return buckets[order[starts]].astype(np.int64), payloads


def map_buckets(
    parcels: DataFrame,
    buckets: int,
    function: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to the rows of each non-empty bucket, using one task per bucket."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if bucket_batches := list(batches):
            yield from function(pa.Table.from_batches(bucket_batches))

    return map_batches(
        parcels.repartitionById(buckets, parcels["bucket"].cast("int")),
        process_partition,
        schema,
    )


def read_bucket(bucket: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize the records from a bucket's non-null payloads."""
    return deserialize_records(bucket["parcel"].drop_null().to_pylist(), dtype)
