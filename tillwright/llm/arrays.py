"""Small NumPy building blocks for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the shifts and multipliers of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of every ``range(start, start + length)``, one range after another."""
    shifts = (starts + lengths - lengths.cumsum(dtype=np.int64)).repeat(lengths)
    return shifts + np.arange(len(shifts))


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run of neighbouring rows that agree in all columns."""
    size = len(columns[0])
    is_edge = np.zeros(size + 1, bool)
    is_edge[0] = is_edge[size] = True
    for column in columns:
        is_edge[1:size] |= column[1:] != column[:-1]
    (edges,) = is_edge.nonzero()
    return edges[:-1], edges[1:] - edges[:-1]


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open intervals as sorted intervals that neither overlap nor touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices that weigh at most ``limit``, or hold one heavier row."""
    totals, start = np.cumsum(weights), 0
    while start < len(totals):
        stop = max(
            start + 1,
            int(
                np.searchsorted(totals, totals[start] - weights[start] + limit, "right")
            ),
        )
        yield slice(start, stop)
        start = stop


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join ``a[i]`` with ``b[i]`` in a forest where each node points straight at its set's smallest."""
    while (apart := roots[a] != roots[b]).any():
        a, b = roots[a[apart]], roots[b[apart]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, jumped := roots[roots]):
            roots = jumped
    return roots
