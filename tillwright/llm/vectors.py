"""Validation and conversion helpers shared by the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def vec_id() -> Column:
    """Return ``vec_id`` cast to long."""
    return F.col("vec_id").cast("long").alias("vec_id")


def vector_as_double() -> Column:
    """Return ``embedding`` cast to an array of doubles."""
    return F.col("embedding").cast("array<double>")


def is_finite() -> Column:
    """Check that the vector is non-null and has no null, NaN or infinite components."""
    return F.forall(vector_as_double(), lambda x: F.abs(x) < float("inf")).eqNullSafe(
        True
    )


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    flat = pc.list_flatten(vectors).to_numpy()
    return flat.reshape(len(vectors), len(flat) // len(vectors))


def rowwise_inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the inner product of each row of ``a`` with the corresponding row of ``b``."""
    return np.einsum("ij,ij->i", a, b)
