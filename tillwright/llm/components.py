"""Connected components, each labelled with its minimum id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.arrays import union_sets
from tillwright.llm.batches import Columns, map_batches
from tillwright.operators.skew import salted_join
from tillwright.workspace import materialize

EDGE_SCHEMA = "node long, parent long"


def with_roots(df: DataFrame, edges_df: DataFrame, id_column: str) -> DataFrame:
    """Add ``root``, the minimum node reachable from each row's ``node`` via the undirected edges in ``edges_df``."""
    joined_df = salted_join(
        df, _contract_to_stars(edges_df), ["node"], "left", spread_by=[id_column]
    )
    return joined_df.select(*df.columns, F.coalesce("parent", "node").alias("root"))


def with_component_ids(df: DataFrame, edges_df: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the minimum row id in each connected component, or null if all its ids are null."""
    rooted_df = materialize(with_roots(df, edges_df, id_column))
    min_ids_df = rooted_df.groupBy("root").agg(F.min(id_column).alias("component_id"))
    return salted_join(rooted_df, min_ids_df, ["root"], spread_by=[id_column]).drop(
        "root"
    )


def _contract_to_stars(edges_df: DataFrame) -> DataFrame:
    """Contract each component to a star in which all other nodes point directly to the minimum node.

    Two steps alternate until convergence: pointer jumping redirects each edge to its parent's
    minimum parent, and each task runs union-find on its partition. Path lengths halve in every
    iteration, and dense clusters of near-duplicates converge in one or two.
    """
    edges_df = _contract_locally(edges_df)
    while not _is_star_forest(edges_df):
        grandparents_df = (
            edges_df.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
        )
        joined_df = salted_join(
            edges_df, grandparents_df, ["parent"], "left", spread_by=["node"]
        )
        edges_df = _contract_locally(
            joined_df.select("node", F.coalesce("above", "parent").alias("parent"))
        )
    return edges_df


def _contract_locally(edges_df: DataFrame) -> DataFrame:
    # Partition edges by child node so that the centre of a large star doesn't become a hot key.
    partitioned_df = edges_df.groupBy("node").agg(
        F.explode(F.collect_set("parent")).alias("parent")
    )
    return materialize(map_batches(partitioned_df, _union_find_partition, EDGE_SCHEMA))


def _union_find_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if endpoints := [
        np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    ]:
        nodes, node_indices = np.unique(
            np.hstack(endpoints).ravel(), return_inverse=True
        )
        parents = nodes[union_sets(np.arange(len(nodes)), *node_indices.reshape(2, -1))]
        yield nodes[nodes != parents], parents[nodes != parents]


def _is_star_forest(edges_df: DataFrame) -> bool:
    roles_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) as (node, parents, is_parent)"
    )
    role_counts_df = roles_df.groupBy("node").agg(
        (F.sum("parents") + F.max("is_parent")).alias("ties")
    )
    return role_counts_df.filter(F.col("ties") > 1).count() == 0
