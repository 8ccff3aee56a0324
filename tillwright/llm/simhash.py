"""SimHash near-duplicate detection using a byte-position inverted index and count filtering.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The index
maps each (position, byte) to a posting list of fingerprints. Pairs that co-occur in enough posting
lists become candidates, which are then verified by their exact Hamming distance.

With a single global index, each posting list would hold 1/256 of the corpus. The index is therefore
partitioned into cells keyed on a few bytes, chosen so that every similar pair shares at least one cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.arrays import concat_ranges, find_runs, slice_by_weight, union_sets
from tillwright.llm.batches import Columns, map_groups, apply_scalar_udf
from tillwright.llm.components import EDGE_SCHEMA, with_component_ids, with_roots
from tillwright.llm.documents import (
    doc_id,
    identity,
    deduplicate_by_identity,
    utf8_text,
    split_words,
)
from tillwright.operators.skew import salted_join
from tillwright.workspace import materialize

SHINGLE_SEED = 42

_FINGERPRINT_BYTES = 8
_VOTES_PER_BATCH = 2**16 - 1
_COUNTERS_PER_BATCH = 1_000_000


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is
    labeled with its smallest document id. ``block_size`` only limits the work per task.

    Null and empty texts have fingerprint zero and are linked normally. Long texts are hashed in full.
    Duplicate rows get identical results. Rows with a null id are linked but never supply a component id.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    grouped = with_component_ids(
        fingerprints.drop("identity"),
        link_similar_fingerprints(fingerprints, max_distance, block_size),
        "doc_id",
    )
    return grouped.select("doc_id", F.col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 2048,
) -> DataFrame:
    """Keep exactly one row per ``group_by_simhash`` group, choosing the smallest id with nulls last."""
    fingerprints = _fingerprint_documents(docs, shingle_words)
    grouped = with_roots(
        fingerprints,
        link_similar_fingerprints(fingerprints, max_distance, block_size),
        "identity",
    )
    canonical = F.min_by("identity", F.struct(F.isnull("doc_id"), "identity")).alias(
        "identity"
    )
    return (
        deduplicate_by_identity(docs)
        .join(grouped.groupBy("root").agg(canonical), "identity", "left_semi")
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return a text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes."""
    words = split_words(text)
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SHINGLE_SEED)
        ),
        "<u8",
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_BATCH].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "little", signed=True
    )


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return edges between the ``node`` fingerprints that give the same components as linking all similar pairs.

    Duplicate fingerprints are indexed once. Cells larger than ``block_size`` are hash-partitioned into
    blocks, and each pair of blocks forms a separately indexed tile, so no fingerprint pair is missed.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError("Beyond 7 differing bits, no byte is certain to match.")
    masks = F.explode(
        F.array(*[F.lit(mask).cast("long") for mask in _cell_masks(max_distance)])
    ).alias("mask")
    cell_nodes = materialize(fingerprints.select("node").distinct()).select(
        "node", masks
    )
    cell_nodes = cell_nodes.withColumn("cell", F.col("node").bitwiseAND(F.col("mask")))
    shared_cells = cell_nodes.groupBy("mask", "cell").count().filter(F.col("count") > 1)

    n_blocks = F.ceil(F.col("count") / block_size)
    tiled = salted_join(
        cell_nodes, shared_cells, ["mask", "cell"], spread_by=["node"]
    ).select(
        "*",
        F.pmod(F.xxhash64("node"), n_blocks).alias("own"),
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("other"),
    )
    tile = F.xxhash64(
        "mask", "cell", F.least("own", "other"), F.greatest("own", "other")
    ).alias("tile")
    return map_groups(
        tiled.select(tile, "mask", "node"),
        "tile",
        partial(_link_tiles, max_distance),
        EDGE_SCHEMA,
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    node = apply_scalar_udf(
        partial(fingerprint, shingle_words=shingle_words), "long", utf8_text()
    )
    return materialize(docs.select(doc_id(), identity(), node.alias("node")))


def _cell_masks(max_distance: int) -> list[int]:
    """Return byte masks such that any two fingerprints within ``max_distance`` are equal under at least one.

    One half of the bytes has at most half of the differences. One guaranteed match is reserved for the index.
    """
    n_key_bytes = min(
        _FINGERPRINT_BYTES // 2 - max_distance // 2,
        _FINGERPRINT_BYTES - max_distance - 1,
    )
    position_sets = {
        subset
        for half in (range(4), range(4, 8))
        for subset in combinations(half, n_key_bytes)
    }
    masks = (
        bytes(0xFF * (position in subset) for position in range(_FINGERPRINT_BYTES))
        for subset in position_sets
    )
    return sorted(int.from_bytes(mask, "little", signed=True) for mask in masks)


def _link_tiles(max_distance: int, tiles: pa.Table) -> Iterator[Columns]:
    nodes, masks = (
        np.ascontiguousarray(tiles[name].to_numpy()) for name in ("node", "mask")
    )
    _, tile_sizes = find_runs(tiles["tile"].to_numpy())
    tile_indices = np.repeat(np.arange(len(tile_sizes)), tile_sizes)
    is_indexed = masks.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES) == 0
    min_matches = is_indexed.sum(axis=1) - max_distance

    row, position = is_indexed.nonzero()
    terms = (tile_indices[row] * _FINGERPRINT_BYTES + position) * 256 + nodes.view(
        np.uint8
    ).reshape(-1, _FINGERPRINT_BYTES)[row, position]
    order = np.argsort(terms, kind="stable")
    postings, offsets = row[order], np.argsort(order)
    list_starts, list_sizes = find_runs(terms[order])
    tail_sizes = np.repeat(list_starts + list_sizes, list_sizes)[offsets] - offsets - 1

    roots = np.arange(len(nodes))
    for row_slice in slice_by_weight(np.bincount(row, tail_sizes), _COUNTERS_PER_BATCH):
        entries = slice(*np.searchsorted(row, [row_slice.start, row_slice.stop]))
        candidates = postings[concat_ranges(offsets[entries] + 1, tail_sizes[entries])]
        pairs, match_counts = np.unique(
            np.repeat(row[entries], tail_sizes[entries]) * len(nodes) + candidates,
            return_counts=True,
        )
        a, b = np.divmod(
            pairs[match_counts >= min_matches[pairs // len(nodes)]], len(nodes)
        )
        is_similar = (
            np.bitwise_count((nodes[a] ^ nodes[b]).view(np.uint64)) <= max_distance
        )
        roots = union_sets(roots, a[is_similar], b[is_similar])
    is_non_root = nodes != nodes[roots]
    yield nodes[is_non_root], nodes[roots[is_non_root]]
