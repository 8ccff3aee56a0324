"""Product families: groups of SKUs connected by renames and by item names reused for successor SKUs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.measures import total
from tillwright.operators.components import connected_components
from tillwright.operators.grouping import group_totals
from tillwright.operators.rows import cast_decimals_to_double
from tillwright.operators.skew import salted_join
from tillwright.plans.weekly.cleaning import ITEM_KEYS, read_clean_weekly
from tillwright.workspace import materialize


def item_families(clean_df: DataFrame) -> DataFrame:
    """Return each SKU with its family's ID (the minimum SKU), SKU count, name count and net sales.

    A family is a connected component of SKUs linked by shared item names. Item rankings split a
    family into separate items, which can understate its importance.

    Each SKU has an edge only to the minimum SKU for each of its names, so the edge count grows
    linearly rather than quadratically with the number of SKUs sharing a name.
    """
    items_df = materialize(group_totals(clean_df, ITEM_KEYS, "netsales"))
    min_sku_by_name_df = items_df.groupBy("item").agg(F.min("sku").alias("first_sku"))
    edges_df = (
        salted_join(items_df, min_sku_by_name_df, ["item"], spread_by=["sku"])
        .select("sku", "first_sku")
        .toDF("a", "b")
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", "sku")

    # Each name belongs to exactly one family, so assigning it to its minimum SKU avoids double counting.
    name_counts_df = min_sku_by_name_df.select(
        F.col("first_sku").alias("sku"), F.lit(1).alias("n_names")
    )
    sku_totals_df = group_totals(
        items_df.unionByName(name_counts_df, allowMissingColumns=True),
        ["sku"],
        "netsales",
        "n_names",
    )
    joined_df = sku_totals_df.join(components_df, "sku", "left")
    sku_components_df = materialize(
        joined_df.withColumn("component", F.coalesce("component", "sku"))
    )
    families_df = sku_components_df.groupBy("component").agg(
        F.min("sku").alias("family"),
        F.count("*").alias("family_skus"),
        total("n_names").alias("family_names"),
        total("netsales").alias("family_netsales"),
    )
    members_df = salted_join(
        sku_components_df.select("sku", "component"),
        families_df,
        ["component"],
        spread_by=["sku"],
    )
    return cast_decimals_to_double(members_df.drop("component"))


def item_families_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each SKU to its family of renamed and reissued SKUs, with the family's net sales."""
    return item_families(read_clean_weekly(spark, data_dir))
