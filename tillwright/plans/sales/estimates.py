"""Fast approximate queries on sales lines that avoid a full aggregation."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.dates import month_start
from tillwright.functions.measures import line_revenue
from tillwright.operators.heavy_hitters import find_heavy_hitters
from tillwright.operators.rows import cast_decimals_to_double, drop_missing
from tillwright.sources.store import Store
from tillwright.sources.tables import read_table

BEST_SELLER_SHARE = Fraction(1, 1000)
SAMPLE_ONE_IN = 10
SAMPLE_TABLE = "sampled_lines"


def find_best_sellers(
    lines_df: DataFrame, min_share: Fraction = BEST_SELLER_SHARE
) -> DataFrame:
    """Find products with at least ``min_share`` of units sold, excluding returns, without a full aggregation."""
    return find_heavy_hitters(lines_df, "product", "quantity", min_share).toDF(
        "product", "units_estimate", "total_units"
    )


def sample_lines(
    lines_df: DataFrame, sampling_factor: int = SAMPLE_ONE_IN
) -> DataFrame:
    """Sample complete lines with probability ``1 / sampling_factor``, and deduplicate them.

    Selection uses a hash of ``line_id``, so it is deterministic across runs, retries and row orderings.
    """
    is_sampled = F.pmod(F.xxhash64("line_id"), F.lit(sampling_factor)) == 0
    return (
        drop_missing(lines_df, ["sold_at", "price", "quantity"])
        .filter(is_sampled)
        .distinct()
    )


def estimate_monthly_revenue(
    sample_df: DataFrame, sampling_factor: int = SAMPLE_ONE_IN
) -> DataFrame:
    """Compute the Horvitz-Thompson estimate of monthly revenue and its standard error from ``sample_lines`` output."""
    sum_of_squares = F.sum(F.pow(line_revenue().cast("double"), 2))
    monthly_df = sample_df.groupBy(month_start("sold_at").alias("month")).agg(
        F.count("*").alias("sample_lines"),
        F.sum(line_revenue() * sampling_factor).alias("revenue_estimate"),
        F.sqrt(sampling_factor * (sampling_factor - 1) * sum_of_squares).alias(
            "std_error"
        ),
    )
    return cast_decimals_to_double(monthly_df)


def approx_best_sellers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with at least 0.1% of all units sold, without a full aggregation."""
    return find_best_sellers(read_table(spark, data_dir, "till_lines"))


def sampled_revenue_estimate_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a 10% sample of the till lines to ``output``, and estimate monthly revenue from it."""
    with Store.open(spark, output).load() as load:
        load.replace(
            SAMPLE_TABLE, sample_lines(read_table(spark, data_dir, "till_lines"))
        )
    return estimate_monthly_revenue(load.written(SAMPLE_TABLE))
