"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.skew import SaltingPlan, salted_join
from tillwright.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a representative node of its ``component``.

    Each iteration relabels every node with the lowest-hash node among itself and its neighbours,
    then drops the resulting self-loops. This removes a constant fraction of the nodes on average,
    so even a long chain needs only O(log n) iterations, each on a smaller graph. The loop runs
    until no edges remain; there is no iteration limit.

    Every join is salted to spread high-degree nodes across tasks. Nodes that have only
    self-loops are excluded.
    """
    iterations = []
    edges = _normalise_edges(edges)
    while not edges.isEmpty():
        salting_plan = SaltingPlan(
            edges.select(F.explode(F.array("a", "b")).alias("node")), ["node"]
        )
        mapping = _find_min_neighbours(edges, seed=len(iterations))
        iterations.append((mapping, salting_plan))
        edges = _normalise_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", mapping, salting_plan),
                "b",
                mapping,
                salting_plan,
            )
        )

    labels = edges.toDF("node", "name")
    for mapping, salting_plan in reversed(iterations):
        labels = _relabel_nodes(
            mapping.toDF("member", "component"), "component", labels, salting_plan
        ).toDF("node", "name")
    return labels.toDF("node", "component")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b"), F.greatest("a", "b")
    )
    return materialize(ordered.toDF("a", "b").distinct())


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("place"), F.col(column).alias("name")
        )
        for column in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("first")
    )
    return candidates.groupBy("node").agg(F.min("first")["name"].alias("name"))


def _relabel_nodes(
    pairs: DataFrame, column: str, mapping: DataFrame, salting_plan: SaltingPlan
) -> DataFrame:
    """Relabel the nodes in ``column`` using ``mapping``, leaving unmapped nodes unchanged."""
    other_columns = pairs.drop(column).columns
    nodes = pairs.withColumnRenamed(column, "node")
    joined = salted_join(
        nodes, mapping, ["node"], "left", spread_by=other_columns, salts=salting_plan
    )
    return joined.withColumn(column, F.coalesce("name", "node")).select(*pairs.columns)
