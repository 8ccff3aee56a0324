"""Seller performance reports built from tallies. A tally is a store's weekly product-to-sales mapping.

Duplicate products within a tally are deduplicated by keeping the last entry; see ``sources.mappings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.formatting import format_label
from tillwright.functions.labels import (
    LOW_PERFORMER,
    MID_PERFORMER,
    PERFORMANCE_TIER,
    PERFORMER,
    TOP_SELLER,
)
from tillwright.functions.measures import mean, ratio, total
from tillwright.operators.rows import compute_once
from tillwright.sources.exports import export_lines, read_line_export
from tillwright.sources.mappings import deduplicate_entries, explode_entries
from tillwright.sources.tables import read_table
from tillwright.workspace import new_scratch_path


def with_tiers(products_df: DataFrame) -> DataFrame:
    """Add each product's ``tier`` and a ``message`` such as ``Crib: Top Seller``; null without sales."""
    tiered_df = products_df.withColumn("tier", PERFORMANCE_TIER.label("sales"))
    return tiered_df.withColumn("message", format_label("product", "tier"))


def seller_tiers(tallies_df: DataFrame) -> DataFrame:
    """Return one row per tally and product with its tier and message."""
    return with_tiers(
        explode_entries(tallies_df).select("tally_id", "product", "sales")
    )


def sales_totals(tallies_df: DataFrame) -> DataFrame:
    """Return total and average sales per tally. A tally with no values has a total of 0 and a null average."""
    return _with_totals(tallies_df).select("tally_id", "total_sales", "average_sales")


def seller_performance(tallies_df: DataFrame) -> DataFrame:
    """Return each product's tier and message along with its tally's total and average sales.

    Totals are computed before the entries are exploded, which avoids a shuffle.
    """
    products_df = with_tiers(
        _with_totals(tallies_df).select(
            "tally_id", F.inline("entries"), "total_sales", "average_sales"
        )
    )
    return products_df.select(
        "tally_id",
        "product",
        "sales",
        "tier",
        "message",
        "total_sales",
        "average_sales",
    )


def seller_reports(tallies_df: DataFrame) -> dict[str, DataFrame]:
    """Return the individual seller reports and the combined performance report, keyed by name."""
    return {
        "product_table": explode_entries(tallies_df),
        "tier_messages": seller_tiers(tallies_df),
        "totals": sales_totals(tallies_df),
        "performance": seller_performance(tallies_df),
    }


def tally_product_rollup(tallies_df: DataFrame) -> DataFrame:
    """Aggregate all tallies by product: tally and store counts, total and average sales, and tier counts."""
    tier = PERFORMANCE_TIER.label("sales")
    return (
        explode_entries(tallies_df)
        .groupBy("product")
        .agg(
            F.count("*").alias("n_tallies"),
            F.count_distinct("store_id").alias("n_stores"),
            total("sales").alias("total_sales"),
            mean("sales").alias("average_sales"),
            F.count_if(tier == TOP_SELLER).alias("n_top"),
            F.count_if(tier == MID_PERFORMER).alias("n_mid"),
            F.count_if(tier == LOW_PERFORMER).alias("n_low"),
        )
    )


def export_performer_lines(tallies_df: DataFrame, path: str) -> DataFrame:
    """Export a sentence such as ``Crib is a top performer`` for every tallied product with sales.

    Returns the export as read back: each distinct ``line`` and its number of ``copies``.
    """
    sentence = F.concat("product", F.lit(" is a "), PERFORMER.label("sales"))
    export_lines(
        explode_entries(tallies_df).withColumn("sentence", sentence), "sentence", path
    )
    return (
        read_line_export(tallies_df.sparkSession, path)
        .groupBy("line")
        .agg(F.count("*").alias("copies"))
    )


def _with_totals(tallies_df: DataFrame) -> DataFrame:
    sales = F.array_compact("entries.sales")
    sales_sum = F.aggregate(
        sales, F.lit(0).cast("bigint"), lambda acc, value: acc + value
    )
    totals_df = compute_once(
        deduplicate_entries(tallies_df),
        total_sales=F.coalesce(sales_sum, F.lit(0)),
        n_values=F.size(sales),
    )
    return totals_df.withColumn(
        "average_sales", F.when(F.col("n_values") > 0, ratio("total_sales", "n_values"))
    )


def table_from_mapping_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the store tallies into one row per tally and product."""
    return explode_entries(read_table(spark, data_dir, "product_tallies"))


def seller_tiers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tally and product with its performance tier and message."""
    return seller_tiers(read_table(spark, data_dir, "product_tallies"))


def sales_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and average sales per tally."""
    return sales_totals(read_table(spark, data_dir, "product_tallies"))


def seller_performance_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's tier and message along with its tally's total and average sales."""
    return seller_performance(read_table(spark, data_dir, "product_tallies"))


def tally_product_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals, averages and tier counts per product across all store tallies."""
    return tally_product_rollup(read_table(spark, data_dir, "product_tallies"))


def performer_text_export_query(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Export a top or low performer sentence per tallied product to ``output``, and count the lines."""
    tallies_df = read_table(spark, data_dir, "product_tallies")
    return export_performer_lines(
        tallies_df, output_path or new_scratch_path(spark, "performers")
    )


def tier_message_export_query(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Export the tier messages as text lines to ``output_path`` and read them back."""
    output_path = output_path or new_scratch_path(spark, "tier-messages")
    export_lines(seller_tiers_query(spark, data_dir), "message", output_path)
    return read_line_export(spark, output_path)
