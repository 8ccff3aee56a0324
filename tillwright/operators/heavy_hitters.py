"""Find heavy hitters: keys that account for at least a given share of a total."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_HEAVY_KEY = 64


def find_heavy_hitters(
    df: DataFrame, key_col: str, weight_col: str, min_share: Fraction
) -> DataFrame:
    """Return keys with at least ``min_share`` of all positive weight, with their total and the grand total ``whole``.

    The first pass sums weights into ``64 / min_share`` hash buckets, few enough for a global window.
    A heavy key always falls in a heavy bucket, and at most ``1 / min_share`` buckets are heavy, which
    bounds the broadcast. The second pass aggregates only the keys in those buckets, at most about one
    key in 64. The result is exact regardless of row order.
    """
    if not Fraction(1, 100_000) <= min_share <= 1:
        raise ValueError(
            "The share must lie between 1/100000 and 1; below that, total every key."
        )

    def is_heavy(amount_col: str) -> Column:
        decimal_type = "decimal(20,0)"
        return (
            F.col(amount_col).cast(decimal_type) * min_share.denominator
            >= F.col("whole").cast(decimal_type) * min_share.numerator
        )

    bucket = F.pmod(F.xxhash64(key_col), F.lit(int(_BUCKETS_PER_HEAVY_KEY / min_share)))
    bucketed = df.filter(F.col(key_col).isNotNull() & (F.col(weight_col) > 0)).select(
        key_col, weight_col, bucket.alias("_bucket")
    )
    heavy_buckets = (
        bucketed.groupBy("_bucket")
        .agg(F.sum(weight_col).alias("_bucket_weight"))
        .withColumn("whole", F.sum("_bucket_weight").over(Window.partitionBy()))
        .filter(is_heavy("_bucket_weight"))
    )
    return (
        bucketed.join(F.broadcast(heavy_buckets), "_bucket")
        .groupBy(key_col)
        .agg(F.sum(weight_col).alias(weight_col), F.max("whole").alias("whole"))
        .filter(is_heavy(weight_col))
    )
