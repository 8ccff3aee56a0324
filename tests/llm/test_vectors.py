"""Test embedding deduplication and top-k search against brute-force results."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpora import embeddings, reference_component_ids
from tests.support.compare import assert_same_rows
from tillwright.llm.embedding_dedup import IndexConfig, Shard, group_similar_embeddings
from tillwright.llm.hnsw import build_graph
from tillwright.llm.top_k_search import (
    SearchConfig,
    compute_segment_statistics,
    prune_candidate_pairs,
    top_k_by_inner_product,
)

UNUSABLE = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0], [1.0, -math.inf]]


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_shard(vectors: np.ndarray, degree: int, beam: int) -> Shard:
    return Shard(
        np.arange(len(vectors)),
        np.ones(len(vectors), int),
        vectors,
        build_graph(vectors, degree, beam),
    )


@pytest.mark.parametrize("shard_size", [8192, 150])
def test_links_and_components_match_brute_force(spark, shard_size):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(400, 24))
    cluster = base_vectors[0] + rng.normal(size=(250, 24)) * 0.12
    chain = [
        np.cos(step * 0.15) * np.eye(24)[0] + np.sin(step * 0.15) * np.eye(24)[1]
        for step in range(20)
    ]
    vectors = np.vstack(
        [base_vectors, base_vectors[:60] * 3, base_vectors[50:70], cluster, chain]
    )
    ids = rng.permutation(len(vectors)).tolist()
    labels = [int(n % 9 == 8) for n in range(len(vectors))]
    adjacency = (units(vectors) @ units(vectors).T >= 0.98) & np.equal.outer(
        labels, labels
    )
    component_ids = reference_component_ids(ids, lambda i, j: adjacency[i, j])
    expected = [
        (vec_id, int(row.sum()) - 1, component_id, vec_id == component_id)
        for vec_id, row, component_id in zip(ids, adjacency, component_ids)
    ]
    embeddings_df = embeddings(spark, list(zip(ids, vectors, labels)))
    assert_same_rows(
        group_similar_embeddings(
            embeddings_df, indexing=IndexConfig(shard_size=shard_size, recall=1.0)
        ),
        expected,
    )


def test_grouping_handles_edge_case_vectors(spark):
    isolated_rows = [
        (n, vector, 0) for n, vector in enumerate([*UNUSABLE, [], [0.0, 0.0]] * 2)
    ]
    isolated_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 0),
        (23, [1.0, 2.0], 1),
    ]
    linked_rows = [
        (30, [1.0, 2.0], 0),
        (30, [1.0, 2.0], 0),
        (None, [1e-300, 2e-300], 0),
        (31, [1e300, 2e300], 0),
    ]
    expected = [(n, 0, n, True) for n, *_ in isolated_rows] + [
        (n, 3, 30, n == 30) for n, *_ in linked_rows
    ]
    assert_same_rows(
        group_similar_embeddings(embeddings(spark, isolated_rows + linked_rows)),
        expected,
    )


def test_recall_of_isolated_pairs_across_shards():
    rng = np.random.default_rng(1)
    vectors = units(rng.normal(size=(3000, 64)))
    queries = units(vectors + rng.normal(size=vectors.shape) * 0.02)
    config = IndexConfig()
    shard = Shard.from_bytes(
        make_shard(vectors, config.degree, config.build_beam).to_bytes()
    )
    beam = shard.audited_beam(queries, 0.98, config)
    expected = queries @ vectors.T >= 0.98
    actual = shard.links(queries, 0.98, beam)
    assert beam <= 128 and not (actual & ~expected).any()
    assert actual.sum() >= 0.98 * expected.sum()


def test_narrow_beam_finds_all_near_duplicates_in_dense_cluster():
    rng = np.random.default_rng(5)
    base_vectors = rng.normal(size=(500, 64))
    vectors = units(
        np.vstack([base_vectors, base_vectors[0] + rng.normal(size=(600, 64)) * 0.08])
    )
    assert (
        make_shard(vectors, 16, 48).links(vectors[500:], 0.98, beam=32)[:, 500:].all()
    )


def test_recall_audit_widens_beam_for_low_quality_graph():
    vectors = units(np.random.default_rng(2).normal(size=(600, 64)))
    shard = make_shard(vectors, degree=3, beam=6)
    beam = shard.audited_beam(vectors, 0.98, IndexConfig(first_beam=1))
    assert (
        shard.links(vectors, 0.98, 1).trace() < 300
        and shard.links(vectors, 0.98, beam).trace() >= 580
    )


@pytest.mark.parametrize("place", [0, 1, 1500, -1])
def test_finds_single_cross_shard_link_even_when_self_matches_pass_audit(place):
    rng = np.random.default_rng(6)
    config = IndexConfig()
    vectors = units(rng.normal(size=(2000, 64)))
    queries = units(rng.normal(size=(2000, 64)))
    shard = make_shard(vectors, 8, 24)
    near_duplicates = units(vectors + rng.normal(size=vectors.shape) * 0.015)
    is_found = shard.links(
        near_duplicates, 0.98, shard.audited_beam(queries, 0.98, config)
    ).any(axis=1)
    queries[place] = near_duplicates[~is_found][0]
    expected = queries @ vectors.T >= 0.98
    assert expected.sum() == 1
    assert (
        shard.links(queries, 0.98, shard.audited_beam(queries, 0.98, config))
        == expected
    ).all()


def test_recall_audit_excludes_self_matches_within_shard():
    vectors = units(np.random.default_rng(7).normal(size=(1000, 64)))
    vectors[1] = units(vectors[[2]] + 0.1 * vectors[[3]])[0]

    class LowRecallGraph:
        """Stub graph that returns only self-matches unless the beam width is at least 64."""

        def within(self, queries, min_similarity, beam):
            yield (
                queries @ vectors.T >= (min_similarity if beam >= 64 else 0.9999)
            ).nonzero()

    shard = Shard(np.arange(1000), np.ones(1000, int), vectors, LowRecallGraph())
    assert shard.audited_beam(shard.units, 0.98, IndexConfig()) == 64


@pytest.mark.parametrize(
    "search",
    [SearchConfig(), SearchConfig(k=3, queries_per_block=10, candidates_per_block=200)],
)
def test_top_k_matches_brute_force_with_ties_and_edge_cases(spark, search):
    rng = np.random.default_rng(3)
    valid_rows = list(enumerate(rng.integers(-2, 3, size=(700, 11)) / 100))
    valid_rows += [
        (701, valid_rows[5][1]),
        (701, valid_rows[5][1]),
        (720, [0.5, -0.5]),
        (721, [9e6, 0.1]),
        (740, []),
        (741, []),
    ]
    invalid_rows = [
        (800 + 20 * n, vector) for n, vector in enumerate([*UNUSABLE, [1e30, 1.0]])
    ] + [(None, [1.0, 1.0])]
    embeddings_df = embeddings(spark, [(*row, 0) for row in valid_rows + invalid_rows])

    quantized_rows = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    expected = []
    for query_id, query in (row for row in quantized_rows if row[0] % 20 == 0):
        scores = [
            (-math.sumprod(query, x), vec_id)
            for vec_id, x in quantized_rows
            if vec_id != query_id and len(x) == len(query)
        ]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[: search.k], 1)
        ]
    assert_same_rows(
        top_k_by_inner_product(
            embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, search
        ),
        expected,
    )


def test_bounds_tighten_and_prune_most_pairs_of_smooth_vectors():
    vectors = np.random.default_rng(4).integers(-9, 10, size=(500, 61)).cumsum(axis=1)
    levels = [compute_segment_statistics(vectors, length) for length in (32, 8, 2)]
    scores = vectors @ vectors.T
    bounds = [*(level @ level.T for level in levels), scores]
    assert all(
        (coarse >= fine - 1e-6).all() for coarse, fine in zip(bounds, bounds[1:])
    )
    query_indices, _ = prune_candidate_pairs(
        levels, levels, np.sort(scores)[:, -20] - 1e-6
    )
    assert 20 * 500 <= len(query_indices) < 0.1 * scores.size


def test_empty_input(spark):
    empty_df = embeddings(spark, [])
    assert (
        group_similar_embeddings(empty_df).collect()
        == top_k_by_inner_product(empty_df, empty_df).collect()
        == []
    )
