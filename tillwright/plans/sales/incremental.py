"""A stored monthly product summary, updated incrementally with each batch of sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.dates import month_start
from tillwright.functions.measures import line_revenue, total
from tillwright.operators.rows import cast_decimals_to_double, drop_missing
from tillwright.sources.arrivals import TILL_LINES, admit, process_new_arrivals
from tillwright.sources.store import Store, by_month, collect_partition_names
from tillwright.sources.tables import read_table

MONTHLY_SUMMARY = "monthly_summary"


def merge_monthly_summary(lines_df: DataFrame, store: Store) -> None:
    """Merge a batch into the stored summary, deduplicating lines within and across batches.

    Late-arriving lines update their month of sale, and only month partitions with new lines are rewritten.
    Lines without a sale timestamp are grouped under a null month.
    """
    with store.load() as load:
        new_lines_df = admit(
            drop_missing(lines_df, ["product"]), TILL_LINES, store, load
        ).select(
            "product",
            month_start("sold_at").alias("month"),
            F.lit(1).alias("n_lines"),
            line_revenue().alias("revenue"),
            F.col("quantity").alias("units_sold"),
            F.col("received_at").alias("last_received_at"),
        )
        affected_partitions = collect_partition_names(new_lines_df, by_month("month"))
        merged_df = (
            new_lines_df.unionByName(
                store.read(MONTHLY_SUMMARY, affected_partitions, like=new_lines_df)
            )
            .groupBy("product", "month")
            .agg(
                *[
                    total(name).alias(name)
                    for name in ("n_lines", "revenue", "units_sold")
                ],
                F.max("last_received_at").alias("last_received_at"),
            )
        )
        load.replace(
            MONTHLY_SUMMARY, merged_df, by_month("month"), only=affected_partitions
        )


def sales_summary_incremental_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge till lines from unprocessed days, in arrival order, into the monthly summary at ``output``."""
    store = Store.open(spark, output)
    lines_df = read_table(spark, data_dir, "till_lines")
    process_new_arrivals(
        lines_df,
        TILL_LINES,
        store,
        lambda batch_df: merge_monthly_summary(batch_df, store),
        loads=2,
    )
    return cast_decimals_to_double(store.read(MONTHLY_SUMMARY))
