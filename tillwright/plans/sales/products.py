"""Reports on product name variants and revenue by product category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.dates import calendar_date
from tillwright.functions.measures import total
from tillwright.functions.text import normalize_name
from tillwright.operators.asof import as_of_join
from tillwright.operators.grouping import group_by_non_null_keys, latest_per_key
from tillwright.operators.ranking import sort_descending
from tillwright.operators.rows import cast_decimals_to_double, drop_missing
from tillwright.operators.skew import SaltingPlan, salted_join, get_shuffle_partitions
from tillwright.plans.sales.summary import revenue_and_units
from tillwright.plans.weekly.cleaning import CATEGORY_KEYS, read_clean_weekly
from tillwright.sources.tables import read_table
from tillwright.workspace import materialize


def product_name_variants(lines_df: DataFrame) -> DataFrame:
    """Return the spelling variants that split a product's revenue, each with the most frequent spelling.

    Spellings are variants of the same name if they differ only in case, whitespace or Unicode form.
    """
    spellings_df = materialize(_aggregate_by_spelling(lines_df))
    groups_df = (
        _aggregate_by_normalised_name(spellings_df)
        .withColumnRenamed("revenue", "group_revenue")
        .drop("units_sold")
    )
    variants_df = salted_join(
        spellings_df,
        groups_df.filter(F.col("n_spellings") > 1),
        ["name"],
        spread_by=["product"],
    )
    return cast_decimals_to_double(
        variants_df.select(
            "product", "preferred_name", "n_lines", "revenue", "group_revenue"
        )
    )


def sales_summary_by_name(lines_df: DataFrame) -> DataFrame:
    """Summarise sales with name variants merged under the most frequent spelling, highest revenue first."""
    merged_df = (
        _aggregate_by_normalised_name(_aggregate_by_spelling(lines_df))
        .drop("name")
        .withColumnRenamed("preferred_name", "product")
    )
    return cast_decimals_to_double(sort_descending(merged_df, "revenue", ["product"]))


def line_revenue_by_category(
    lines_df: DataFrame, clean_weekly_df: DataFrame
) -> DataFrame:
    """Aggregate line count, revenue and units by each product's weekly sheet category as of the sale date.

    The category comes from the latest week ending on or before the sale date. Unmatched lines are
    grouped under a null category, so the totals still reconcile. Lines are pre-aggregated to one row per
    product and day before the join. The sheet already has about one row per item and week,
    so only heavily skewed items justify an extra shuffle to deduplicate them.
    """
    daily_sales_df = lines_df.groupBy(
        "product", calendar_date("sold_at").alias("day")
    ).agg(F.count("*").alias("n_lines"), *revenue_and_units())
    listings_df = drop_missing(clean_weekly_df, CATEGORY_KEYS).select(
        "item", "week_end", "row_id", *CATEGORY_KEYS
    )
    non_skewed_df, skewed_df = SaltingPlan(listings_df, ["item"]).split(listings_df)
    deduplicated_df = latest_per_key(skewed_df, ["item", "week_end"], ["row_id"])
    # Sorting makes repeated item names and categories adjacent, which improves shuffle compression.
    categories_df = non_skewed_df.sortWithinPartitions("item", "week_end").unionByName(
        deduplicated_df
    )
    # Spark would size partitions by compressed bytes. One partition per input split scales with row count instead.
    num_partitions = max(
        get_shuffle_partitions(lines_df),
        lines_df.rdd.getNumPartitions() + listings_df.rdd.getNumPartitions(),
    )
    joined_df = as_of_join(
        daily_sales_df,
        categories_df.toDF("product", "day", "row_id", *CATEGORY_KEYS),
        ["product"],
        "day",
        num_partitions,
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_lines", "revenue", "units_sold")
    ]
    return cast_decimals_to_double(joined_df.groupBy(*CATEGORY_KEYS).agg(*sum_exprs))


def _aggregate_by_spelling(lines_df: DataFrame) -> DataFrame:
    totals_df = group_by_non_null_keys(lines_df, ["product"]).agg(
        F.count("*").alias("n_lines"), *revenue_and_units()
    )
    return totals_df.withColumn("name", normalize_name("product"))


def _aggregate_by_normalised_name(spellings_df: DataFrame) -> DataFrame:
    return spellings_df.groupBy("name").agg(
        F.min_by("product", F.struct(-F.col("n_lines"), "product")).alias(
            "preferred_name"
        ),
        total("revenue").alias("revenue"),
        total("units_sold").alias("units_sold"),
        F.count("*").alias("n_spellings"),
    )


def sales_summary_by_name_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sales with product name variants merged under the most frequent spelling."""
    return sales_summary_by_name(read_table(spark, data_dir, "till_lines"))


def product_name_variants_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spelling variants that split a product's revenue, each with its preferred name."""
    return product_name_variants(read_table(spark, data_dir, "till_lines"))


def line_revenue_by_category_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate till revenue by each product's weekly sheet category as of the sale date."""
    return line_revenue_by_category(
        read_table(spark, data_dir, "till_lines"), read_clean_weekly(spark, data_dir)
    )
