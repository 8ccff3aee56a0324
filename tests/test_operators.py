"""Test the distributed operators against plain Python on skewed data, where one key holds a third of the rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows
from tillwright.operators.asof import as_of_join
from tillwright.operators.components import connected_components
from tillwright.operators.grouping import group_totals, latest_per_key
from tillwright.operators.heavy_hitters import find_heavy_hitters
from tillwright.operators.periods import get_recent_periods
from tillwright.operators.ranking import top_k, top_k_per_group
from tillwright.operators.running import add_running_totals
from tillwright.operators.skew import SaltingPlan, salted_join
from tillwright.operators.statistics import describe, group_statistics

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_keys(count: int, seed: int = 1) -> list[int | None]:
    rng = random.Random(seed)
    return [
        0 if rng.random() < 1 / 3 else rng.choice([None, *range(1, 300)])
        for _ in range(count)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts_df = spark.createDataFrame(
        list(enumerate(make_skewed_keys(10_000))), "id int, key int"
    )
    assert (
        SaltingPlan(facts_df, ["key"])
        .attach(facts_df.filter("key = 0"), "pieces")
        .first()
        .pieces
        > 8
    )
    lookup_df = spark.createDataFrame(
        [(key, str(key)) for key in (None, 0, *range(0, 300, 2))],
        "key int, name string",
    )
    assert_same_rows(
        salted_join(facts_df, lookup_df, ["key"], how, spread_by=["id"]),
        facts_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_splits_hot_key_across_partitions(spark, hot_key):
    keys = [hot_key if key == 0 else key for key in make_skewed_keys(30_000)]
    facts_df = spark.createDataFrame(list(enumerate(keys)), "id int, key int")
    lookup_df = facts_df.groupBy("key").agg(F.sum("id").alias("whole"))
    joined_df = salted_join(
        facts_df, lookup_df, ["key"], "left", spread_by=["id"]
    ).select(F.spark_partition_id(), "whole")
    assert max(Counter(row[0] for row in joined_df.collect()).values()) < len(keys) / 5


def test_salting_plan_salts_every_key_above_average_partition_size(spark, configure):
    facts_df = spark.range(2_000_000).selectExpr("id", "id % 400 AS key")
    configure(
        {
            "spark.sql.shuffle.partitions": "2000",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        }
    )
    salt_counts_df = SaltingPlan(facts_df, ["key"]).attach(
        spark.range(401).toDF("key"), "pieces"
    )
    assert {
        row.key for row in salt_counts_df.collect() if row.pieces > 2000 / 400
    } == set(range(400))


def test_salted_join_matches_int_and_bigint_keys(spark):
    facts_df = spark.range(10_000).selectExpr("id", "1 AS key")
    lookup_df = spark.range(2).toDF("key")
    assert salted_join(facts_df, lookup_df, ["key"], spread_by=["id"]).count() == 10_000


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full", spread_by=["id"])


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_accumulate_across_partitions(spark, keys):
    rows = [
        (key, index, None if index % 7 == 0 else index % 11 - 4)
        for index, key in enumerate(make_skewed_keys(3000))
    ]
    sums, running_totals = Counter(), []
    for key, _, value in reversed(rows):
        sums[key if keys else 0] += value or 0
        running_totals.insert(0, sums[key if keys else 0])
    df = spark.createDataFrame(rows, "key int, place int, value int")
    actual_df = add_running_totals(
        df, keys, [F.desc("place")], {"value": F.col("value")}
    )
    assert_same_rows(
        actual_df,
        [
            (*row, running_total, sums[row[0] if keys else 0])
            for row, running_total in zip(rows, running_totals)
        ],
    )


def test_running_totals_split_single_group_across_partitions(spark):
    totals_df = add_running_totals(spark.range(50_000), [], ["id"], {"id": F.col("id")})
    partition_sizes = Counter(
        row[0]
        for row in totals_df.select(F.spark_partition_id(), "running_id").collect()
    )
    assert max(partition_sizes.values()) < 50_000 / 4


@pytest.mark.parametrize("large_key", [-1, None])
def test_salted_running_totals_match_unsalted_and_split_hot_key(spark, large_key):
    key = F.when(F.col("id") % 2 == 0, F.lit(large_key)).otherwise(F.col("id") % 1000)
    df = spark.range(30_000).withColumn("key", key)
    measures = {"value": F.nullif(F.col("id") % 11 - 4, F.lit(2))}
    actual = add_running_totals(df, ["key"], ["id"], measures, SaltingPlan(df, ["key"]))
    actual = collect_rows(actual.select("*", F.spark_partition_id()))
    assert_same_rows(
        [row[:-1] for row in actual], add_running_totals(df, ["key"], ["id"], measures)
    )
    assert max(Counter(row[-1] for row in actual).values()) < 30_000 / 4


def test_running_totals_use_one_shuffle_for_small_groups(spark, plan_of):
    df = spark.range(30_000).withColumn("key", F.col("id") % 1000)
    plan = plan_of(
        add_running_totals(
            df, ["key"], ["id"], {"id": F.col("id")}, SaltingPlan(df, ["key"])
        )
    )
    assert (plan.count("Exchange"), plan.count("FileScan")) == (1, 0)


def test_group_statistics_match_numpy(spark):
    rng, groups = random.Random(2), defaultdict(list)
    rows = [
        (key, rng.choice([None, 5, rng.randrange(-500, 500)]))
        for key in make_skewed_keys(2000)
    ]
    for key, value in rows:
        if None not in (key, value):
            groups[key].append(value)
    expected = [
        (
            key,
            len(values),
            np.mean(values),
            np.std(values, ddof=1) if len(values) > 1 else None,
        )
        + (
            *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
            float(max(sorted(values), key=values.count)),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        group_statistics(spark.createDataFrame(rows, "key int, x int"), ["key"], "x"),
        expected,
    )


def test_stddev_of_constant_values_is_exactly_zero(spark):
    df = spark.range(1001).select(F.lit(1).alias("key"), F.lit(0.1).alias("x"))
    assert group_statistics(df, ["key"], "x").first()["std"] == 0


def test_describe_interpolates_quartiles_and_keeps_columns_without_values(spark):
    rows = [("Chair", 50, 4, math.nan), ("Table", 150, 2, None), ("Lamp", 30, 5, None)]
    assert_same_rows(
        describe(
            spark.createDataFrame(
                rows, "product string, price bigint, quantity bigint, `net.kg` double"
            )
        ),
        [
            ("price", 3, 230 / 3, 64.29100507328637, 30.0, 40.0, 50.0, 100.0, 150.0),
            ("quantity", 3, 11 / 3, 1.5275252316519468, 2.0, 3.0, 4.0, 4.5, 5.0),
            ("net.kg", 0, *[None] * 7),
        ],
    )


def test_as_of_join_returns_latest_state_on_or_before_event_date(spark):
    rng = random.Random(3)
    days = [None, *(date(2025, 1, day_of_month) for day_of_month in range(1, 12))]
    events = [(key, day) for key in (None, 1, 2, 3) for day in days]
    states = [
        (*event, rng.choice([None, "a", "b", "c"])) for event in rng.sample(events, 16)
    ]

    def get_state_as_of(key, day):
        key_states = [
            state
            for state in states
            if None not in (key, day, state[1]) and state[0] == key
        ]
        candidates = [state for state in key_states if state[1] <= day]
        return max(candidates)[2] if candidates else None

    joined_df = as_of_join(
        spark.createDataFrame(events, "key int, day date"),
        spark.createDataFrame(states, "key int, day date, state string"),
        ["key"],
        "day",
    )
    assert_same_rows(joined_df, [(*event, get_state_as_of(*event)) for event in events])


def test_heavy_hitters_are_exact_despite_hash_collisions(spark):
    rows = [(key, 1) for key in range(1, 6002)] + [
        (0, 2000),
        (-1, 1000),
        (-2, 999),
        (-1, -50),
        (None, 5000),
    ]
    actual_df = find_heavy_hitters(
        spark.createDataFrame(rows, "key int, units int"),
        "key",
        "units",
        Fraction(1, 10),
    )
    assert_same_rows(actual_df, [(0, 2000, 10_000), (-1, 1000, 10_000)])


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(1000, node) for node in range(1001, 1300)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2200, 2400)) for _ in range(200)
    ]
    expected = {node: {node} for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        if a != b:
            expected.update(dict.fromkeys(merged := expected[a] | expected[b], merged))

    actual = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect():
        actual[component].add(node)
    assert {frozenset(nodes) for nodes in actual.values()} == {
        frozenset(nodes) for nodes in expected.values()
    }


def test_group_totals_drop_null_keys_and_return_zero_for_all_null_values(spark):
    df = spark.createDataFrame(
        [("a", None), (None, 1), ("", 2)], "`Week End` string, `Sales $s` int"
    )
    assert_same_rows(group_totals(df, ["Week End"], "Sales $s"), [("a", 0), ("", 2)])


def test_latest_per_key_preserves_nulls_in_latest_record(spark):
    df = spark.createDataFrame(
        [("old", 1, 1), (None, 1, 2), ("x", None, 3)],
        "note string, key int, version int",
    )
    assert collect_rows(latest_per_key(df, ["key"], ["version"])) == [(None, 1, 2)]


def test_top_k_breaks_ties_deterministically_and_sorts_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, "c", 5), (1, "b", 5), (1, "a", None), (1, "d", 9)],
        "key int, name string, x int",
    )
    assert [row.name for row in top_k(df, "x", ["name"], 2).collect()] == ["d", "b"]
    assert_same_rows(
        top_k_per_group(df, ["key"], "x", ["name"], 2).select("name", "rank"),
        [("d", 1), ("b", 2)],
    )


def test_get_recent_periods_handles_gaps_and_missing_periods(spark):
    dates_df = spark.createDataFrame(
        [(date(2025, 1, day),) for day in (4, 25, 25, 1)] + [(None,)], "week_end date"
    )
    assert get_recent_periods(dates_df) == (date(2025, 1, 25), date(2025, 1, 4))
    assert get_recent_periods(dates_df.filter("week_end > '2025-01-04'")) == (
        date(2025, 1, 25),
        None,
    )
    assert get_recent_periods(dates_df.filter("week_end IS NULL")) == (None, None)
