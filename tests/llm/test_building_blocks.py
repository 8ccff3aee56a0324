"""Tests for utilities shared by multiple operators."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import reference_component_ids
from tests.support.compare import assert_same_rows
from tillwright.llm.arrays import merge_intervals, slice_by_weight
from tillwright.llm.batches import map_each_group
from tillwright.llm.components import with_component_ids
from tillwright.llm.parcels import partition_records, make_records, deserialize_records


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 8))))
def test_merged_intervals_preserve_coverage_and_are_not_adjacent(intervals):
    starts, lengths = np.array(intervals, int).reshape(-1, 2).T
    merged_starts, merged_ends = merge_intervals(starts, starts + lengths)
    covered = {
        point for start, length in intervals for point in range(start, start + length)
    }
    assert [
        point
        for start, end in zip(merged_starts, merged_ends)
        for point in range(start, end)
    ] == sorted(covered)
    assert (merged_starts[1:] > merged_ends[:-1]).all()


def test_slice_by_weight_isolates_oversized_row():
    assert list(slice_by_weight(np.array([2, 3, 9, 0, 5]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_record_serialization_preserves_fields_and_order():
    dtype = np.dtype(
        [("key", "u8"), ("digest", "V16"), ("place", "i4"), ("bytes", "u1", (5,))]
    )
    records = np.frombuffer(random.Random(0).randbytes(dtype.itemsize * 100), dtype)
    buckets, payloads = partition_records(records, np.arange(100) % 3)
    assert buckets.tolist() == [0, 1, 2]
    assert deserialize_records(payloads, dtype).tobytes() == b"".join(
        records[n::3].tobytes() for n in range(3)
    )
    assert partition_records(make_records(dtype, 0), np.zeros(0, int))[1] == []


def test_map_each_group_reassembles_groups_spanning_batches(spark):
    df = spark.range(2000).selectExpr("CAST(sqrt(id) / 3 AS long) AS key")
    sizes_df = map_each_group(
        df,
        "key",
        lambda group: [([group["key"][0].as_py()], [len(group)])],
        "key long, n long",
    )
    assert_same_rows(sizes_df, df.groupBy("key").count())


def test_connected_components_on_long_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = {*zip(chain, chain[1:]), *((leaf, 700) for leaf in range(500, 900))}
    nodes = [*chain, *range(500, 900), 1000]
    ids = random.Random(2).sample(range(10_000), len(nodes))
    nodes_df = spark.createDataFrame(list(zip(nodes, ids)), "node long, id long")
    components_df = with_component_ids(
        nodes_df, spark.createDataFrame(list(edges), "node long, parent long"), "id"
    )
    expected = reference_component_ids(
        ids, lambda i, j: (nodes[i], nodes[j]) in edges or (nodes[j], nodes[i]) in edges
    )
    assert_same_rows(
        components_df.select("id", "component_id"), list(zip(ids, expected))
    )
