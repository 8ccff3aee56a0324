from __future__ import annotations

import random
import re

import pytest
import xxhash

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    reference_component_ids,
)
from tests.support.compare import assert_same_rows, collect_rows
from tillwright.llm.components import with_component_ids
from tillwright.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    group_by_simhash,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def test_grouping_and_deduplication_match_brute_force(spark):
    variants = [
        (n, f"{generate_text(300, n % 5)} {generate_text(n % 4, n)}")
        for n in range(150)
    ]
    rows = [
        *make_edge_case_rows(),
        *variants,
        (200, generate_text(300, 0).replace("ka", "KA")),
        (None, generate_text(300, 1)),
    ]
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    component_ids = reference_component_ids(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
    )
    docs_df = documents(spark, rows)
    assert_same_rows(
        group_by_simhash(docs_df),
        list(zip(ids, map(signed, fingerprints), component_ids)),
    )

    groups = reference_component_ids(
        list(range(len(rows))),
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3,
    )
    deduplicated_rows = collect_rows(drop_near_duplicates(docs_df))
    assert_same_rows(
        [row[:1] for row in deduplicated_rows],
        [(component_ids[group],) for group in set(groups)],
    )
    assert set(deduplicated_rows) <= set(collect_rows(docs_df))


@pytest.mark.parametrize(
    "max_distance, block_size", [(1, 2048), (3, 2048), (3, 4), (7, 100)]
)
def test_index_finds_all_pairs_within_hamming_distance(spark, max_distance, block_size):
    rng, fingerprints = random.Random(max_distance), set()

    def flip_random_bits(value: int, count: int, bit_width: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), count))

    for _ in range(250):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            flip_random_bits(base, max_distance + rng.choice([0, 0, 1]), 64),
        }
    fingerprints = sorted(
        fingerprints | {flip_random_bits(0, 6, 24) for _ in range(100)}
    )
    nodes_df = spark.createDataFrame(
        list(enumerate(map(signed, fingerprints))), "id long, node long"
    )
    result_df = with_component_ids(
        nodes_df, link_similar_fingerprints(nodes_df, max_distance, block_size), "id"
    )
    ids = list(range(len(fingerprints)))
    expected = reference_component_ids(
        ids,
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance,
    )
    assert_same_rows(result_df.select("id", "component_id"), list(enumerate(expected)))


def test_empty_input(spark):
    assert (
        group_by_simhash(documents(spark, [])).collect()
        == drop_near_duplicates(documents(spark, [])).collect()
        == []
    )
