"""Utilities for balancing work across tasks when keys or input file sizes are skewed."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Target number of rows for one task to sort or hold in a hash table.
ROWS_PER_TASK = 250_000

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 5
# Many small salt buckets per task keep the load balanced when several hash to the same partition.
_SALTS_PER_TASK = 16
_SALTING_THRESHOLD = _SALTS_PER_TASK // 4


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class SaltingPlan:
    """The number of salt buckets for each key of ``rows``: at least 1, and proportional to its frequency.

    The constructor runs a Spark job that estimates key frequencies from a 1% sample, or reads them from
    the ``counted_in`` column if the input is already aggregated by key. Every key larger than one bucket
    is detected. Such keys cannot outnumber the buckets, which bounds the data collected and
    broadcast. The estimate only affects how work is distributed, never the result.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], counted_in: str | None = None
    ) -> None:
        # Hashes are type-dependent, so cast the keys to get matching hashes in tables with wider key types.
        self._key_hash = F.xxhash64(
            *[F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
        )
        total_buckets = _SALTS_PER_TASK * get_shuffle_partitions(rows)
        sample_df, weight = (
            (rows, F.col(counted_in))
            if counted_in
            else (rows.sample(_SAMPLE_FRACTION, seed=0), F.lit(1))
        )
        counts_df = sample_df.groupBy(self._key_hash.alias("hashed")).agg(
            F.sum(weight).alias("count")
        )
        num_buckets = F.ceil(
            F.try_divide(
                F.col("count") * total_buckets, counts_df.agg(F.sum("count")).scalar()
            )
        ).alias("needed")
        candidates_df = counts_df.filter(F.col("count") > _MIN_SAMPLE_COUNT).select(
            "hashed", num_buckets
        )
        self._hot = dict(candidates_df.filter(F.col("needed") > 1).collect())

    @property
    def has_hot_keys(self) -> bool:
        """Whether any key needs salting."""
        return bool(self._hot)

    def attach(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a column with the number of salt buckets for each row's key."""
        if not self._hot:
            return rows.withColumn(output_col, F.lit(1))
        hot_keys_df = rows.sparkSession.createDataFrame(
            pa.table({"_hashed": list(self._hot), output_col: list(self._hot.values())})
        )
        joined_df = rows.withColumn("_hashed", self._key_hash).join(
            F.broadcast(hot_keys_df), "_hashed", "left"
        )
        return joined_df.withColumn(output_col, F.coalesce(output_col, F.lit(1))).drop(
            "_hashed"
        )

    @property
    def has_large_keys(self) -> bool:
        """Whether any key exceeds a quarter of one task's share of the rows."""
        return any(
            num_buckets > _SALTING_THRESHOLD for num_buckets in self._hot.values()
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the small-key rows and the large-key rows. A large key exceeds a quarter of one task's share."""
        if not self.has_large_keys:
            return rows, rows.limit(0)
        annotated_df = self.attach(rows, "_pieces")
        is_large = F.col("_pieces") > _SALTING_THRESHOLD
        return annotated_df.filter(~is_large).drop("_pieces"), annotated_df.filter(
            is_large
        ).drop("_pieces")


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    salts: SaltingPlan | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join ``fact_df`` (many rows per key) to ``lookup_df`` (few rows per key), salting the hot keys.

    Fact rows with a hot key, including the null key, are salted with a hash of ``spread_by``, and that
    key's lookup rows are replicated to each salt bucket. Replication adds only a few copies per shuffle
    partition in total, and salts are deterministic across task retries. There is no broadcast hint:
    Spark broadcasts ``lookup_df`` only if it considers it small enough.

    Pass ``salts`` to reuse a plan across joins of the same fact table. ``hashed`` requests a shuffle hash
    join, in which each task holds only its partition of ``lookup_df`` and streams the fact rows without
    sorting. This suits very large fact tables with few distinct keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted {how} join would repeat the copied lookup rows.")
    salts = salts or SaltingPlan(fact_df, keys)
    salted_df = salts.attach(fact_df, "_salt").withColumn(
        "_salt", F.pmod(F.hash(*spread_by), F.col("_salt"))
    )
    replicated_df = salts.attach(lookup_df, "_salt").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salt") - 1))
    )
    return salted_df.join(
        replicated_df.hint("shuffle_hash") if hashed else replicated_df,
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def repartition_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    combiner: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Repartition by key into enough partitions to limit each to about ``ROWS_PER_TASK`` rows. Triggers Spark jobs.

    Grouping the result by the keys, alone or with other columns, needs no further shuffle. This suits
    high-cardinality keys, where a plain aggregation makes each task hold every group in its input file.

    ``combiner`` pre-aggregates to a few rows per key and must preserve the columns. It is applied only to
    hot keys, before the shuffle, and can be omitted if no key has many rows.
    """
    num_partitions = max(
        get_shuffle_partitions(rows), math.ceil(rows.count() / ROWS_PER_TASK)
    )
    if combiner and (salting_plan := SaltingPlan(rows, keys)).has_hot_keys:
        annotated_df = salting_plan.attach(rows, "_pieces")
        is_hot = F.col("_pieces") > 1
        rows = (
            annotated_df.filter(~is_hot)
            .drop("_pieces")
            .unionByName(combiner(annotated_df.filter(is_hot).drop("_pieces")))
        )
    return rows.repartition(num_partitions, *keys)


def spread(rows: DataFrame, num_splits: int) -> DataFrame:
    """Repartition rows that are expensive to decode so that every core is used.

    The input is shuffled only if it was read in no more splits than there are cores, which bounds the
    shuffle to the split size times the core count. Larger inputs are already parallel and are returned unchanged.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_cores) if num_splits <= num_cores else rows
