"""Near-duplicate detection for embeddings, using one HNSW index per shard.

The distinct vectors of each label are hash-partitioned into shards of bounded size, and each shard is indexed.
Every vector then queries every shard of its label. The beam width is tuned first: it is doubled until recall
on a sample, measured against brute force, meets the target. Candidates are verified in double precision.
Each task emits only link counts and a spanning forest, never the matching pairs.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.arrays import union_sets
from tillwright.llm.batches import Columns, map_each_group
from tillwright.llm.components import with_component_ids
from tillwright.llm.hnsw import INSERT_BATCH_SIZE, HnswGraph, build_graph
from tillwright.llm.vectors import (
    as_matrix,
    vector_as_double,
    is_finite,
    rowwise_inner_products,
    vec_id,
)
from tillwright.operators.skew import salted_join
from tillwright.workspace import materialize


@dataclass(frozen=True)
class IndexConfig:
    """Sharding and HNSW settings. The beam width is tuned to reach ``recall`` on ``audited`` sample queries."""

    shard_size: int = 8192
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 16
    widest_beam: int = 512
    audited: int = 256
    recall: float = 0.99


def group_similar_embeddings(
    embeddings: DataFrame, cosine: float = 0.98, indexing: IndexConfig = IndexConfig()
) -> DataFrame:
    """Group vectors of the same ``label`` and dimension by approximate search for similarity of at least ``cosine``.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of other rows matched directly),
    ``component_id`` (smallest id in the connected component) and ``kept`` (whether the row has that id).

    Rows with a null label, or whose vector is null, empty, zero or contains a null or non-finite element, match
    nothing. Duplicate rows match each other. A row with a null id can match, but is never kept.
    """
    is_valid = (
        F.col("label").isNotNull()
        & is_finite()
        & F.exists(vector_as_double(), lambda x: x != 0).eqNullSafe(True)
    )
    content_hash = F.struct(
        *[
            F.xxhash64(F.lit(seed), "label", vector_as_double()).alias(f"hash{seed}")
            for seed in (1, 2)
        ]
    )
    space_key = F.xxhash64("label", F.size("embedding")).alias("space")
    valid_df = embeddings.filter(is_valid).select(
        vec_id(),
        content_hash.alias("content"),
        space_key,
        vector_as_double().alias("vector"),
    )

    distinct_df = valid_df.groupBy("space", "content").agg(
        F.count("*").alias("copies"), F.first("vector").alias("vector")
    )
    nodes_df = materialize(
        distinct_df.withColumn("node", F.monotonically_increasing_id())
    )
    forest_df = materialize(
        _query_all_shards(_build_shards(nodes_df, indexing), cosine, indexing)
    )

    linked_df = nodes_df.join(
        forest_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    link_counts_df = linked_df.select("content", "node", n_links)
    members_df = materialize(
        salted_join(
            valid_df.select("vec_id", "content"),
            link_counts_df,
            ["content"],
            spread_by=["vec_id"],
        )
    )
    grouped_df = with_component_ids(
        members_df.drop("content"), forest_df, "vec_id"
    ).select("vec_id", "n_links", "component_id")
    invalid_df = embeddings.filter(~is_valid).select(
        vec_id(), F.lit(0).alias("n_links"), vec_id().alias("component_id")
    )
    return grouped_df.union(invalid_df).withColumn(
        "kept", (F.col("vec_id") == F.col("component_id")).eqNullSafe(True)
    )


@dataclass(frozen=True)
class Shard:
    """Distinct unit vectors with their node ids, row counts and HNSW index."""

    nodes: np.ndarray
    copies: np.ndarray
    units: np.ndarray
    graph: HnswGraph

    def to_bytes(self) -> bytes:
        """Serialize the shard for the shuffle."""
        buffer = io.BytesIO()
        np.savez(buffer, self.nodes, self.copies, self.units, *self.graph.layers)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, payload: bytes) -> Shard:
        """Deserialize a shard written by ``to_bytes``."""
        nodes, copies, unit_vectors, *layers = np.load(io.BytesIO(payload)).values()
        return cls(
            nodes,
            copies,
            unit_vectors,
            HnswGraph(unit_vectors.astype(np.float32), layers),
        )

    def links(self, queries: np.ndarray, cosine: float, beam: int) -> np.ndarray:
        """Return a query-by-node mask of verified matches, using brute force if ``beam`` covers the shard."""
        matches = np.zeros((len(queries), len(self.units)), bool)
        # The path between two matches of a query may pass through nodes at twice the threshold angle.
        search_threshold = math.cos(min(2 * math.acos(cosine), math.pi)) - 1e-4
        for start in range(0, len(queries), INSERT_BATCH_SIZE):
            batch = queries[start : start + INSERT_BATCH_SIZE]
            if beam >= len(self.units):
                matches[start : start + INSERT_BATCH_SIZE] = (
                    batch @ self.units.T >= cosine
                )
                continue
            for query_ids, node_ids in self.graph.within(
                batch.astype(np.float32), search_threshold, beam
            ):
                matches[start + query_ids, node_ids] = (
                    rowwise_inner_products(batch[query_ids], self.units[node_ids])
                    >= cosine
                )
        return matches

    def audited_beam(
        self, queries: np.ndarray, cosine: float, indexing: IndexConfig
    ) -> int:
        """Return the first beam width whose mean recall on sampled queries meets the target.

        True matches may be rare, so sampled shard vectors must also retrieve themselves. Each sample must
        reach ``recall`` independently, so that self-matches can't hide missed matches.
        If even ``widest_beam`` fails, return the shard size to force a full scan, which by then is also cheaper.
        """
        indices = np.arange(len(self.units))
        sample_indices = indices[:: max(1, len(indices) // indexing.audited)]
        validation_sets = self._linked_sample(queries, cosine, indexing.audited), (
            self.units[sample_indices],
            sample_indices[:, None] == indices,
        )

        def meets_recall_target(
            sample: np.ndarray, ground_truth: np.ndarray, beam: int
        ) -> bool:
            recalls = (self.links(sample, cosine, beam) & ground_truth).sum(
                axis=1
            ) / ground_truth.sum(axis=1)
            return recalls.sum() >= indexing.recall * len(sample)

        beam = indexing.first_beam
        while beam <= indexing.widest_beam:
            if all(
                meets_recall_target(sample, ground_truth, beam)
                for sample, ground_truth in validation_sets
            ):
                return beam
            beam *= 2
        return len(self.units)

    def _linked_sample(
        self, queries: np.ndarray, cosine: float, sample_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample queries that have a match and return them with their exact match matrix.

        Sampling stops once at least ``sample_size`` are found or the queries are exhausted. Self-matches are
        excluded when the queries are the shard's own ``units``.
        """
        stride = max(1, len(queries) // sample_size)
        samples = []
        ground_truths = []
        for offset in range(stride):
            sample_indices = np.arange(offset, len(queries), stride)
            ground_truth = queries[sample_indices] @ self.units.T >= cosine
            if queries is self.units:
                ground_truth[np.arange(len(sample_indices)), sample_indices] = False
            has_match = ground_truth.any(axis=1)
            samples.append(queries[sample_indices[has_match]])
            ground_truths.append(ground_truth[has_match])
            if sum(map(len, samples)) >= sample_size:
                break
        return np.vstack(samples), np.vstack(ground_truths)


def _build_shards(nodes_df: DataFrame, indexing: IndexConfig) -> DataFrame:
    shard_counts_df = nodes_df.groupBy("space").agg(
        F.ceil(F.count("*") / indexing.shard_size).alias("shards")
    )
    sharded_df = salted_join(
        nodes_df, shard_counts_df, ["space"], spread_by=["node"]
    ).withColumns(
        {"shard": F.pmod("content.hash1", "shards"), "turn": F.col("content.hash2")}
    )
    keyed_df = sharded_df.withColumn("key", F.xxhash64("space", "shard"))
    return map_each_group(
        keyed_df,
        "key",
        partial(_build_shard, indexing),
        "space long, shard long, shards long, stored binary",
    )


def _build_shard(indexing: IndexConfig, rows: pa.Table) -> Iterator[Columns]:
    rows = rows.sort_by("turn")
    vectors = as_matrix(rows["vector"])
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = build_graph(unit_vectors, indexing.degree, indexing.build_beam)
    shard = Shard(
        rows["node"].to_numpy(), rows["copies"].to_numpy(), unit_vectors, graph
    )
    yield *([rows[name][0].as_py()] for name in ("space", "shard", "shards")), [
        shard.to_bytes()
    ]


def _query_all_shards(
    shards_df: DataFrame, cosine: float, indexing: IndexConfig
) -> DataFrame:
    pairs_df = shards_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    tile = F.xxhash64(
        "space", F.least("shard", "other"), F.greatest("shard", "other")
    ).alias("tile")
    query_pair = partial(_query_shard_pair, cosine, indexing)
    return map_each_group(
        pairs_df.select(tile, "stored"),
        "tile",
        query_pair,
        "node long, parent long, links long",
    )


def _query_shard_pair(
    cosine: float, indexing: IndexConfig, tile: pa.Table
) -> Iterator[Columns]:
    """Match vectors between two shards, or within one. A pair matches if it is found in either direction."""

    def find_matches(query_shard: Shard, index_shard: Shard) -> np.ndarray:
        return index_shard.links(
            query_shard.units,
            cosine,
            index_shard.audited_beam(query_shard.units, cosine, indexing),
        )

    shards = [Shard.from_bytes(payload.as_py()) for payload in tile["stored"]]
    a, b = shards[0], shards[-1]
    matches = find_matches(a, b)
    if a is b:
        matches = np.triu(matches | matches.T, 1)
    else:
        matches |= find_matches(b, a).T

    nodes, copies = (
        np.concatenate([getattr(shard, name) for shard in shards])
        for name in ("nodes", "copies")
    )
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for start in range(0, len(matches), INSERT_BATCH_SIZE):
        left, right = matches[start : start + INSERT_BATCH_SIZE].nonzero()
        left = left + start
        right = right + len(nodes) - len(b.nodes)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = union_sets(roots, left, right)
    min_node_ids = nodes.copy()
    np.minimum.at(min_node_ids, roots, nodes)
    yield nodes[link_counts > 0], min_node_ids[roots[link_counts > 0]], link_counts[
        link_counts > 0
    ]
