from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support.compare import assert_same_rows
from tillwright.llm.suffix_array import build_suffix_arrays
from tillwright.llm.suffix_dedup import remove_repeated_bytes


def reference_dedup(rows: list[tuple], min_bytes: int) -> list[tuple]:
    """Return each document's ID, size, removed spans and remaining bytes by tracking every sliding window seen."""
    distinct_docs = {(row[0], (row[1] or "").encode()) for row in rows}
    seen, results = set(), []
    for doc_id, text in sorted(
        distinct_docs,
        key=lambda row: (row[0] is None, row[0], hashlib.sha256(row[1]).digest()),
    ):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if text[start : start + min_bytes] in seen:
                removal_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(text[start : start + min_bytes])
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def run_dedup(spark, rows: list[tuple], **options) -> list[tuple]:
    results = remove_repeated_bytes(documents(spark, rows), **options).collect()
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(1, 2), max_size=60) | st.lists(st.integers(1, 257)),
        min_size=1,
        max_size=5,
    )
)
def test_suffix_arrays_match_sorted_suffixes(texts):
    symbols, end_offsets, expected = [], [], []
    for text in texts:
        expected += [
            len(symbols) + start
            for start in sorted(range(len(text) + 1), key=lambda start: text[start:])
        ]
        symbols += [*text, 0]
        end_offsets.append(len(symbols))
    assert (
        build_suffix_arrays(np.array(symbols), np.array(end_offsets)).tolist()
        == expected
    )


def test_removes_only_duplicate_spans_of_at_least_100_bytes(spark):
    line = "é" * 3 + random.Random(0).randbytes(47).hex()
    rows = [
        (1, f"<{line}>"),
        (2, f"[{line[:-1]}]"),
        (3, f"({line})"),
        (4, line[:40]),
        (5, line[40:]),
        (6, "a" * 150),
    ]
    result_df = remove_repeated_bytes(documents(spark, rows)).filter("size(spans) > 0")
    assert_same_rows(
        result_df.select("doc_id", "kept", "source_ids"),
        [(3, b"()", [1]), (6, b"a", [6])],
    )


@pytest.mark.parametrize("stretches_per_group", [10_000, 7])
def test_matches_brute_force_on_duplicates_edits_and_shared_passage(
    spark, stretches_per_group
):
    rng = random.Random(1)
    passage = generate_text(40, 99)
    rows = [
        *make_edge_case_rows(),
        (None, generate_text(70, 2)),
        (9051, generate_text(60, 3) + "!"),
        (600, "ab " * 9000),
        (601, "ab " * 50),
    ]
    for doc_id in rng.sample(range(500), 300):
        text = generate_text(120, 100 + doc_id % 70)
        offset = rng.randrange(len(text))
        rows.append(
            (
                doc_id,
                rng.choice(
                    [
                        text,
                        text[:offset] + "#" + text[offset:],
                        text[:offset] + passage + str(doc_id),
                    ]
                ),
            )
        )
    assert_same_rows(
        run_dedup(spark, rows, stretches_per_group=stretches_per_group),
        reference_dedup(rows, 100),
    )


@pytest.mark.parametrize("min_bytes", [1, 13])
def test_custom_min_bytes_on_small_alphabet(spark, min_bytes):
    rows = [
        (n, "".join(random.Random(n).choices("ab\x00", [5, 5, 1], k=3 * n)))
        for n in range(60)
    ]
    assert_same_rows(
        run_dedup(spark, rows, min_bytes=min_bytes), reference_dedup(rows, min_bytes)
    )


def test_empty_input(spark):
    assert run_dedup(spark, []) == []
