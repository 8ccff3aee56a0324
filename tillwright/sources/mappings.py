"""Build, deduplicate and flatten product-to-sales mappings stored in an ``entries`` array column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators.rows import compute_once
from tillwright.sources.tables import SCHEMAS


def tally_from_mapping(
    spark: SparkSession, sales: Mapping[str, int | None], tally_id: int = 1
) -> DataFrame:
    """Convert a Python mapping to a single tally row, usable in the same reports as store tallies."""
    return spark.createDataFrame(
        [(tally_id, None, None, list(sales.items()))], SCHEMAS["product_tallies"]
    )


def deduplicate_entries(tallies: DataFrame) -> DataFrame:
    """Drop null products from ``entries`` and keep the last entry for each product.

    Each array is sorted within its row and adjacent entries are compared, which avoids a shuffle.
    """

    def add_index(entry: Column, index: Column) -> Column:
        return F.struct(
            entry["product"].alias("product"),
            index.alias("index"),
            entry["sales"].alias("sales"),
        )

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return entry["product"].isNotNull() & ~entry["product"].eqNullSafe(
            F.get("_sorted", index + 1)["product"]
        )

    sorted_df = compute_once(
        tallies, _sorted=F.sort_array(F.transform("entries", add_index))
    ).drop("entries")
    unique_entries = F.transform(
        F.filter("_sorted", is_last_occurrence), lambda entry: entry.dropFields("index")
    )
    return compute_once(sorted_df, entries=unique_entries).drop("_sorted")


def explode_entries(tallies: DataFrame) -> DataFrame:
    """Return one row per tally and product, with ``product``, ``sales`` and the tally's other columns."""
    return deduplicate_entries(tallies).select("*", F.inline("entries")).drop("entries")
