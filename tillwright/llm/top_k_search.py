"""Exact top-k inner product search, pruned with segment means and standard deviations at several resolutions.

Over a segment of ``n`` components, the squared distance between two vectors is at least ``n`` times the sum
of the squared differences of their means and of their standard deviations (Hwang, Han and Ahn, 2012). A
candidate can beat a query's k-th score ``s`` only within the squared distance ``|q|^2 + |x|^2 - 2 s``. Bounds
are checked from coarse to fine, and exact scores are computed only for pairs that pass at every resolution.

Queries and candidates are hash-partitioned into blocks, one task searches each pair of blocks, and the partial
results are merged. Nothing is broadcast or collected, so the query set can be as large as the candidate set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.llm.arrays import concat_ranges, find_runs
from tillwright.llm.batches import Columns, map_each_group
from tillwright.llm.vectors import (
    as_matrix,
    vector_as_double,
    is_finite,
    rowwise_inner_products,
    vec_id,
)
from tillwright.operators.skew import salted_join
from tillwright.workspace import materialize

_MAX_SQUARED_LENGTH = 2.0**62
_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 1024
_TOP_K_SCHEMA = "query_id long, content long, vec_id long, score long"


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. Components are quantised to ``floor(scale * x)``; segment and block sizes only affect performance."""

    k: int = 20
    scale: float = 64.0
    segment_lengths: tuple[int, ...] = (32, 8, 2)
    queries_per_block: int = 2048
    candidates_per_block: int = 16384


def top_k_by_inner_product(
    queries: DataFrame, candidates: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return up to ``k`` top candidates per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Ties go to the smaller id. A query is compared with candidates of the same dimension, excluding its own id.
    Rows are dropped if the id or vector is null, a component is null or non-finite, or the norm is so large
    that a score could overflow a long. Duplicate candidates are ranked separately, duplicate queries are
    deduplicated, and different vectors sharing a query id are searched independently.
    """
    query_rows = (
        _quantise_vectors(queries, search.scale)
        .distinct()
        .withColumn("asks", F.lit(True))
    )
    rows = materialize(
        query_rows.union(
            _quantise_vectors(candidates, search.scale).withColumn("asks", F.lit(False))
        )
    )
    block_counts = rows.groupBy("length").agg(
        F.ceil(F.count_if("asks") / search.queries_per_block).alias("query_blocks"),
        F.ceil(F.count_if(~F.col("asks")) / search.candidates_per_block).alias(
            "candidate_blocks"
        ),
    )
    block_counts = block_counts.filter(F.least("query_blocks", "candidate_blocks") > 0)

    def assign_blocks(count_col: str, is_partitioned: Column) -> Column:
        all_blocks = F.sequence(F.lit(0), F.col(count_col) - 1)
        hash_block = F.array(F.pmod("content", count_col))
        return F.explode(F.when(is_partitioned, hash_block).otherwise(all_blocks))

    tiled = salted_join(rows, block_counts, ["length"], spread_by=["content"])
    tiled = tiled.withColumn("row", assign_blocks("query_blocks", F.col("asks")))
    tiled = tiled.withColumn(
        "column", assign_blocks("candidate_blocks", ~F.col("asks"))
    )
    tiled = tiled.select(
        F.xxhash64("length", "row", "column").alias("tile"),
        "asks",
        "vec_id",
        "content",
        "vector",
    )
    tile_top_k = map_each_group(
        tiled, "tile", partial(_search_tile, search), _TOP_K_SCHEMA
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id", "content").orderBy(F.desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= search.k
    )


def compute_segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return each segment's mean and standard deviation, scaled by the square root of its size.

    The distance between two output rows is a lower bound on the distance between their vectors, and each row
    has the same norm as its vector. The rows' inner product is therefore an upper bound on the vectors' score.
    """
    starts = np.arange(0, vectors.shape[1], segment_length)
    sizes = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    sum_squares = np.add.reduceat(
        (vectors - means.repeat(sizes, axis=1)) ** 2, starts, axis=1
    )
    return np.hstack([means * np.sqrt(sizes), np.sqrt(sum_squares)])


def prune_candidate_pairs(
    queries: list[np.ndarray], candidates: list[np.ndarray], thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose upper bound meets the query's score threshold at every resolution.

    Resolutions are ordered coarse to fine. Each is evaluated only for queries and candidates with a remaining pair.
    """
    rows = np.arange(len(thresholds))
    columns = np.arange(len(candidates[0]))
    is_active = np.ones((len(rows), len(columns)), bool)
    for query_statistics, candidate_statistics in zip(queries, candidates):
        row_mask = is_active.any(axis=1)
        column_mask = is_active.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        is_active = is_active.compress(row_mask, axis=0).compress(column_mask, axis=1)
        is_active &= (
            query_statistics[rows] @ candidate_statistics[columns].T
            >= thresholds[rows, None]
        )
    row_idx, column_idx = is_active.nonzero()
    return rows[row_idx], columns[column_idx]


def _quantise_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    squared_norm = (
        F.aggregate(vector_as_double(), F.lit(0.0), lambda acc, x: acc + x * x)
        * scale**2
    )
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & is_finite() & (squared_norm < _MAX_SQUARED_LENGTH)
    )
    rows = valid_vectors.select(
        vec_id(),
        F.transform(vector_as_double(), lambda x: F.floor(x * scale)).alias("vector"),
    )
    return rows.withColumns(
        {"length": F.size("vector"), "content": F.xxhash64("vec_id", "vector")}
    )


class _VectorBlock:
    """One task's query or candidate vectors, sorted by id."""

    def __init__(self, rows: pa.Table, search: SearchConfig) -> None:
        rows = rows.sort_by("vec_id")
        self.ids = rows["vec_id"].to_numpy()
        self.contents = rows["content"].to_numpy()
        self.vectors = as_matrix(rows["vector"])
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self._statistics = [
            compute_segment_statistics(self.vectors, length)
            for length in search.segment_lengths
        ]

    def statistics(self, indices: np.ndarray | slice) -> list[np.ndarray]:
        return [level[indices] for level in self._statistics]


def _search_tile(search: SearchConfig, tile: pa.Table) -> Iterator[Columns]:
    sides = tile.filter(tile["asks"]), tile.filter(pc.invert(tile["asks"]))
    if all(map(len, sides)):
        queries, candidates = (_VectorBlock(side, search) for side in sides)
        for query_batch in np.array_split(
            np.arange(len(queries.ids)), -(-len(queries.ids) // _QUERY_BATCH_SIZE)
        ):
            query_idx, candidate_idx, scores = _scan_candidates(
                queries, query_batch, candidates, search.k
            )
            yield queries.ids[query_idx], queries.contents[query_idx], candidates.ids[
                candidate_idx
            ], scores


def _scan_candidates(
    queries: _VectorBlock, query_batch: np.ndarray, candidates: _VectorBlock, k: int
) -> np.ndarray:
    """Return the top-k matches as three rows: query indices, candidate indices and scores.

    Candidate batches grow as the pruning thresholds rise.
    """
    top_k = np.zeros((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    tolerance = 1e-9 * (1 + queries.lengths * candidates.lengths.max())
    start = 0
    while start < len(candidates.ids):
        candidate_batch = slice(
            start, start + min(max(start, 2 * k), _CANDIDATE_BATCH_SIZE)
        )
        query_idx, candidate_idx = prune_candidate_pairs(
            queries.statistics(query_batch),
            candidates.statistics(candidate_batch),
            thresholds[query_batch],
        )
        query_idx = query_batch[query_idx]
        candidate_idx = candidate_idx + start
        start = candidate_batch.stop

        scores = np.empty(len(query_idx), np.int64)
        for offset in range(0, len(query_idx), _PAIR_BATCH_SIZE):
            pairs = slice(offset, offset + _PAIR_BATCH_SIZE)
            scores[pairs] = rowwise_inner_products(
                queries.vectors[query_idx[pairs]],
                candidates.vectors[candidate_idx[pairs]],
            )
        is_eligible = (scores >= thresholds[query_idx]) & (
            queries.ids[query_idx] != candidates.ids[candidate_idx]
        )
        top_k = np.hstack(
            [
                top_k,
                [
                    query_idx[is_eligible],
                    candidate_idx[is_eligible],
                    scores[is_eligible],
                ],
            ]
        )

        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        starts, sizes = find_runs(top_k[0])
        filled_queries, _, kth_scores = top_k[:, starts[sizes >= k] + k - 1]
        thresholds[filled_queries] = kth_scores - tolerance[filled_queries]
        top_k = top_k[:, concat_ranges(starts, np.minimum(sizes, k))]
    return top_k
