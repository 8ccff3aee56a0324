"""Approximate aggregations over the weekly data, with memory use independent of row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.dates import quarter_label
from tillwright.functions.measures import mean
from tillwright.operators.grouping import group_by_non_null_keys
from tillwright.operators.rows import drop_missing
from tillwright.operators.statistics import QUARTILES
from tillwright.plans.weekly.cleaning import CATEGORY_KEYS, MEASURES, read_clean_weekly
from tillwright.sources.store import Store

SKETCH_TABLE = "sku_sketches"
# 2^14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of each quartile is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 4_000


def sku_sketches(clean_df: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog ``sketch`` of SKUs per category and week.

    Exact distinct counts are not additive across weeks, but sketches can be merged for any period.
    Rows with a null week get a separate sketch.
    """
    # Hash SKUs first: HLL sketches ignore empty strings, but an empty SKU must still be counted.
    sketch = F.hll_sketch_agg(F.xxhash64("sku"), SKETCH_PRECISION)
    grouped = drop_missing(clean_df, CATEGORY_KEYS).groupBy(*CATEGORY_KEYS, "week_end")
    return grouped.agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))


def estimate_sku_counts(sketches_df: DataFrame, *period_exprs: Column) -> DataFrame:
    """Estimate distinct SKUs per category and period using only the ``sku_sketches`` output.

    Each of ``period_exprs`` maps ``week_end`` to a period label, or to null to exclude the week.
    Defaults to calendar quarters and ``all``.
    """
    period_exprs = period_exprs or (quarter_label("week_end"), F.lit("all"))
    return group_by_non_null_keys(
        sketches_df.withColumn("period", F.explode(F.array(*period_exprs))),
        [*CATEGORY_KEYS, "period"],
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sku_estimate"),
    )


def approx_describe_numeric(clean_df: DataFrame) -> DataFrame:
    """Return the exact count, mean, min and max, plus approximate quartiles, per dept and measure."""

    def build_stats_struct(measure: str) -> Column:
        quartiles = F.percentile_approx(
            F.col(measure).cast("double"), list(QUARTILES.values()), QUARTILE_ACCURACY
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("n_values"),
            mean(measure).alias("mean"),
            F.min(measure).cast("double").alias("min_value"),
            *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
            F.max(measure).cast("double").alias("max_value"),
        )

    dept_stats_df = clean_df.groupBy("dept").agg(
        F.array(*map(build_stats_struct, MEASURES)).alias("measures")
    )
    return dept_stats_df.select("dept", F.inline("measures"))


def approx_sku_counts_query(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write ``sku_sketches`` to ``output_path`` and estimate quarterly and all-time SKU counts from them."""
    with Store.open(spark, output_path).load() as load:
        load.replace(SKETCH_TABLE, sku_sketches(read_clean_weekly(spark, data_dir)))
    return estimate_sku_counts(load.written(SKETCH_TABLE))


def approx_describe_numeric_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the weekly measures per department, with approximate quartiles."""
    return approx_describe_numeric(read_clean_weekly(spark, data_dir))
