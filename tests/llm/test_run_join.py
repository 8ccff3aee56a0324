from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tillwright.llm import run_join
from tillwright.llm.run_join import (
    RUN_FEATURES_SCHEMA,
    compute_run_features,
    find_earlier_matches,
)


def make_runs_df(spark, runs: list[set[int]]):
    """Build a DataFrame of run features, treating each shingle set as a document with a single run."""
    counts = Counter(shingle for run in runs for shingle in run)
    rows = []
    for index, run in enumerate(map(sorted, runs)):
        _, columns = compute_run_features(
            np.array(run, np.uint64),
            np.array([counts[shingle] for shingle in run]),
            len(run),
            0.8,
        )
        rows += [
            ((index, 0, index), True, *row)
            for row in zip(*(column.tolist() for column in columns))
        ]
    position_schema = "place struct<number: long, word: long, stretch: long>"
    return spark.createDataFrame(
        rows, f"{position_schema}, asks boolean, {RUN_FEATURES_SCHEMA}"
    )


def collect_earlier_matches(runs_df) -> dict[int, int]:
    return {
        row.place.number: row.twin.number
        for row in find_earlier_matches(runs_df, 0.8, 50).collect()
    }


def reference_earlier_matches(runs: list[set[int]]) -> dict[int, int]:
    matches = {}
    for index, run in enumerate(runs):
        similar_indices = [
            n
            for n, other in enumerate(runs[:index])
            if len(run & other) / len(run | other) >= 0.8
        ]
        if similar_indices:
            matches[index] = (
                runs.index(run) if run in runs[:index] else similar_indices[0]
            )
    return matches


def test_candidate_pair_count_is_linear_in_near_duplicate_cluster_size(
    spark, monkeypatch
):
    row_counts, materialize = [], run_join.materialize

    def spy(df, **options):
        materialized_df = materialize(df, **options)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(run_join, "materialize", spy)
    runs = [{*range(44), 100 + n % 35, 200 + n // 35} for n in range(1200)]
    assert collect_earlier_matches(make_runs_df(spark, runs)) == dict.fromkeys(
        range(1, 1200), 0
    )
    assert max(row_counts) <= 5 * len(runs)


def test_earliest_matches_agree_with_brute_force(spark):
    rng = random.Random(2)
    runs = [set(rng.sample(range(58), rng.randint(43, 46))) for _ in range(400)]
    runs += [
        rng.choice(runs) | set(range(100 + 9 * n, 100 + 9 * n + n % 9))
        for n in range(200)
    ]
    assert collect_earlier_matches(
        make_runs_df(spark, runs)
    ) == reference_earlier_matches(runs)


def test_finds_match_after_many_false_positive_candidates(spark):
    rng = random.Random(4)
    runs = [{0, *rng.sample(range(1, 90), 45)} for _ in range(600)]
    runs.append(runs[-1] - {0})
    expected = reference_earlier_matches(runs)
    assert expected[600] == 599
    # Zero the sketches so that false positives can only be rejected by comparing shingles.
    assert (
        collect_earlier_matches(
            make_runs_df(spark, runs).withColumn("sketch", F.lit(0).cast("long"))
        )
        == expected
    )
