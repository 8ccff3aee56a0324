from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support.compare import assert_same_rows
from tillwright.llm import recipe
from tillwright.llm.mixing import MixConfig, mix_documents, plan_mix


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    # Split 1,500 words 5:2:1:5. "B" is capped at 20, and its excess pushes the null source over its cap of 600.
    sizes = {"B": 10, "a": 400, "é": 290, None: 300}
    rows = [
        (n, generate_text(10, n), source)
        for source, size in sizes.items()
        for n in range(size // 10)
    ]
    plan = (
        plan_mix(documents(spark, rows), recipe.MIX_CONFIG)
        .groupBy("source", "source_size", "target")
        .sum("taken")
    )
    expected = [
        ("B", 10, 20.0, 20),
        ("a", 400, 1760 / 3, 590),
        ("é", 290, 880 / 3, 290),
        (None, 300, 600.0, 600),
    ]
    assert_same_rows(plan, expected)


def test_each_source_is_within_half_a_document_of_target(spark):
    rows = [
        *make_edge_case_rows(),
        *[
            (n, generate_text(n % 90, n), "hot" if n % 3 == 0 else f"s{n % 7}")
            for n in range(1500)
        ],
    ]
    docs = documents(spark, rows)
    plan = plan_mix(docs, recipe.MIX_CONFIG).collect()
    sizes = [(row[0], len((row[1] or "").encode().split())) for row in rows]
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(sizes)
    assert all(
        row.taken == row.size * row.copies and 0 <= row.copies <= 2 for row in plan
    )

    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(size for _, size in sizes))
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )

    mixed_df = mix_documents(docs.repartition(7), recipe.MIX_CONFIG)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        r.doc_id for r in plan for _ in range(r.copies)
    )


def test_samples_fixed_document_count_with_probability_proportional_to_size(spark):
    # The long document is always sampled; the rest have inclusion probabilities of 0.2 and 0.6, summing to 800.
    rows = [(n, "w " * (10 if n % 2 else 30)) for n in range(2000)] + [
        (-1, "w " * 1000)
    ]
    config = MixConfig({"a": 1}, budget=21_000 / 41_000, fixed_in="documents")
    counts_by_size = Counter(
        row.size
        for row in plan_mix(documents(spark, rows), config)
        .filter("copies = 1")
        .collect()
    )
    assert counts_by_size[1000] == 1 and counts_by_size[10] + counts_by_size[30] == 800
    assert counts_by_size[10] == pytest.approx(200, abs=35)


def test_applies_source_weights_and_preference_column(spark):
    rows = [(n, "w", "a" if n < 100 else "unnamed") for n in range(200)]
    docs = documents(spark, rows).selectExpr("*", "IF(doc_id < 20, 1, NULL) AS quality")
    mixed_df = mix_documents(
        docs, MixConfig({"a": 3, "absent": 1}, budget=0.1, preference="quality")
    )
    assert sorted(row.doc_id for row in mixed_df.collect()) == list(range(20))


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_handles_corpus_without_words(spark, rows):
    assert_same_rows(
        plan_mix(documents(spark, rows), recipe.MIX_CONFIG),
        [(row[0], 0, 0, 0.0, 0, row[2], 0) for row in rows],
    )
