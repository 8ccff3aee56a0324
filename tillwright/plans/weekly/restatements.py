"""Apply restatements (corrections) to the weekly sheet.

The latest restatement per SKU and week is selected by load time, with ties broken by highest id. It
is upserted: it replaces every original row for that key, including nulls and category, or is inserted
if there is none. Precedence depends only on the restatements themselves, so applying them is
idempotent and independent of order and batching.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.measures import pct_change, total
from tillwright.operators.grouping import group_totals, latest_per_key
from tillwright.operators.periods import filter_to_periods
from tillwright.operators.rows import (
    all_not_null,
    cast_decimals_to_double,
    drop_missing,
)
from tillwright.operators.skew import (
    ROWS_PER_TASK,
    SaltingPlan,
    salted_join,
    get_shuffle_partitions,
)
from tillwright.plans.weekly.categories import category_wow
from tillwright.plans.weekly.cleaning import (
    CATEGORY_KEYS,
    CATEGORY_WEEK_KEYS,
    REQUIRED_COLUMNS,
    SHEET_COLUMNS,
    SKU_WEEK_KEYS,
    clean_weekly,
    read_clean_weekly,
    get_recent_weeks,
)
from tillwright.sources.arrivals import (
    RESTATEMENTS,
    WEEKLY_REVENUE,
    admit,
    process_new_arrivals,
)
from tillwright.sources.store import Load, Store, by_week, collect_partition_names
from tillwright.sources.tables import read_table
from tillwright.workspace import materialize

ORIGINAL = "original"
REPLACED = "replaced"
ADDED = "added"
PRECEDENCE_COLUMNS = ("loaded_at", "restatement_id")


def get_latest_restatements(restatements: DataFrame) -> DataFrame:
    """Return the latest valid restatement for each SKU and week."""
    return latest_per_key(clean_weekly(restatements), SKU_WEEK_KEYS, PRECEDENCE_COLUMNS)


def unusable_restatements(restatements: DataFrame) -> DataFrame:
    """Return restatements with nulls in required columns, listing those columns in ``lacking``."""
    required_columns = [*REQUIRED_COLUMNS, "week_end"]
    null_columns = F.concat_ws(
        ", ", *[F.when(F.isnull(name), name) for name in required_columns]
    )
    return restatements.filter(~all_not_null(required_columns)).withColumn(
        "lacking", null_columns
    )


def apply_restatements(clean: DataFrame, restatements: DataFrame) -> DataFrame:
    """Apply restatements to the clean rows for the category and item reports. To persist them, see ``CorrectedSheet``."""
    latest = materialize(get_latest_restatements(restatements).select(*SHEET_COLUMNS))
    unchanged = salted_join(
        clean,
        latest.select(*SKU_WEEK_KEYS),
        SKU_WEEK_KEYS,
        "left_anti",
        spread_by=["row_id"],
    )
    return latest.unionByName(unchanged.select(*SHEET_COLUMNS))


def restatement_impact(clean: DataFrame, restatements: DataFrame) -> DataFrame:
    """Return the category weeks whose reported net sales change when restatements are applied."""
    latest = materialize(
        get_latest_restatements(restatements).select(
            *CATEGORY_KEYS, *SKU_WEEK_KEYS, "netsales"
        )
    )
    restated_keys = latest.select(*SKU_WEEK_KEYS, F.lit(True).alias("is_replaced"))
    reported = clean.filter(all_not_null(CATEGORY_WEEK_KEYS))
    originals = salted_join(
        reported, restated_keys, SKU_WEEK_KEYS, "left", spread_by=["row_id"]
    ).withColumns(
        {
            "netsales_before": F.col("netsales"),
            "netsales_after": F.when(F.isnull("is_replaced"), F.col("netsales")),
        }
    )
    combined = originals.unionByName(
        latest.withColumnRenamed("netsales", "netsales_after"), allowMissingColumns=True
    )
    weekly_totals = group_totals(
        combined, CATEGORY_WEEK_KEYS, "netsales_before", "netsales_after"
    )
    difference = F.col("netsales_after") - F.col("netsales_before")
    change_columns = {
        "difference": difference,
        "change_pct": pct_change("netsales_after", "netsales_before"),
    }
    return cast_decimals_to_double(
        weekly_totals.filter(difference != 0).withColumns(change_columns)
    )


class CorrectedSheet:
    """A persisted table of clean weekly rows, updated incrementally with new rows and restatements in any order.

    Rows are deduplicated by id, so loads are idempotent. A load reads only the affected weekly partitions,
    and rewrites original rows only in those where a restatement arrives or matches a new row.
    """

    ROWS, UNUSABLE = "weekly_rows", "unusable_restatements"

    def __init__(self, store: Store) -> None:
        self.store = store

    def add_rows(self, weekly: DataFrame) -> None:
        """Clean and insert original rows, skipping those superseded by a restatement."""
        with self.store.load() as load:
            new_rows = _with_origin(
                admit(clean_weekly(weekly), WEEKLY_REVENUE, self.store, load),
                ORIGINAL,
                "row_id",
            )
            row_counts = _count_rows_per_week(new_rows)
            if weeks_to_merge := self._contested_weeks(new_rows, row_counts.keys()):
                self._fold_in(new_rows, row_counts, weeks_to_merge, load)
            else:
                load.append(self.ROWS, new_rows, by_week())

    def merge(self, restatements: DataFrame) -> None:
        """Upsert a batch of restatements, and quarantine invalid ones in the ``UNUSABLE`` table."""
        with self.store.load() as load:
            new_restatements = admit(restatements, RESTATEMENTS, self.store, load)
            valid = _with_origin(
                drop_missing(clean_weekly(new_restatements), ["week_end"]),
                ADDED,
                "restatement_id",
            )
            row_counts = _count_rows_per_week(valid)
            self._fold_in(valid, row_counts, row_counts.keys(), load)
            load.append(self.UNUSABLE, unusable_restatements(new_restatements))

    def rows(self) -> DataFrame:
        """Return the current rows, each with its ``origin`` and its id in the source table."""
        return self.store.read(self.ROWS).drop("loaded_at")

    def _contested_weeks(self, new_rows: DataFrame, weeks: Collection[str]) -> set[str]:
        """Return the subset of ``weeks`` whose stored rows must be merged with the new original rows.

        A partition that contains only restatements is cheaper to rewrite than to check for matching keys.
        """
        stored_weeks = set(weeks) & set(self.store.partitions(self.ROWS))
        is_original = F.col("origin") == ORIGINAL
        weeks_with_originals = collect_partition_names(
            self.store.read(self.ROWS, stored_weeks, like=new_rows).filter(is_original),
            by_week(),
        )
        restated_keys = (
            self.store.read(self.ROWS, weeks_with_originals, like=new_rows)
            .filter(~is_original)
            .select(*SKU_WEEK_KEYS)
        )
        matched = salted_join(
            new_rows.filter(by_week().isin(weeks_with_originals)),
            restated_keys,
            SKU_WEEK_KEYS,
            "left_semi",
            spread_by=["source_id"],
        )
        return stored_weeks.difference(weeks_with_originals).union(
            collect_partition_names(matched, by_week())
        )

    def _fold_in(
        self,
        incoming: DataFrame,
        row_counts: Counter[str],
        weeks: Collection[str],
        load: Load,
    ) -> None:
        """Merge ``incoming`` with the stored rows of ``weeks`` and write the result. ``row_counts`` is its row count per week."""
        stored = self.store.read(self.ROWS, weeks, like=incoming)
        origin = F.col("origin")
        rows = incoming.unionByName(stored)
        originals = rows.filter(origin == ORIGINAL)
        restatements = rows.filter(origin != ORIGINAL).drop("origin")

        latest = materialize(
            latest_per_key(restatements, SKU_WEEK_KEYS, ["loaded_at", "source_id"])
        )
        restated_keys = latest.select(*SKU_WEEK_KEYS)
        salts = SaltingPlan(rows, SKU_WEEK_KEYS)
        # The upsert detects matching originals itself, unless they were already replaced or are salted across slices.
        needs_lookup = (origin == REPLACED) | (
            (origin == ORIGINAL) & (F.col("pieces") > 1)
        )
        candidates = salts.attach(rows, "pieces").filter(needs_lookup)
        matched = salted_join(
            candidates,
            restated_keys,
            SKU_WEEK_KEYS,
            "left_semi",
            spread_by=["source_id"],
            salts=salts,
        )
        replaced_keys = matched.select(
            *SKU_WEEK_KEYS, F.lit(REPLACED).alias("origin")
        ).distinct()
        updates = latest.join(replaced_keys, list(SKU_WEEK_KEYS), "left").fillna(
            {"origin": ADDED}
        )
        merged = _upsert_by_week(
            originals, updates, salts, row_counts + _count_rows_per_week(stored)
        )
        load.clear(self.ROWS, weeks)
        load.append(self.ROWS, merged, by_week(), rebalance=False)


class CorrectedSummary:
    """The all-time category summary, updated incrementally with new rows and restatements in any order.

    Rows are deduplicated by id, so loads are idempotent. A load only appends to the two large tables.
    ``LEDGER`` records each SKU week's contribution from its original rows and from each applied
    restatement, so a load can retract exactly what it replaces. ``SKU_ENTRIES`` counts active ledger entries
    per category and SKU, because a distinct count can only be decremented when the last entry is retracted.
    """

    LEDGER, SKU_ENTRIES, SUMMARY = "ledger", "sku_entries", "category_summary"
    _AMOUNTS = {
        "netsales": "dtc_netsales",
        "netsales_ly": "dtc_netsales_ly",
        "demand_units": "dtc_demand",
    }

    def __init__(self, store: Store) -> None:
        self.store = store

    def add_rows(self, weekly: DataFrame) -> None:
        """Clean original rows and add them to the summary, skipping those superseded by a restatement."""
        with self.store.load() as load:
            new_rows = admit(clean_weekly(weekly), WEEKLY_REVENUE, self.store, load)
            entries = self._entries(
                new_rows,
                F.lit(None).cast(
                    "struct<loaded_at: timestamp_ntz, restatement_id: bigint>"
                ),
            )
            ledger = self.store.read(
                self.LEDGER, collect_partition_names(new_rows, by_week()), like=entries
            )
            load.append(self.LEDGER, entries, by_week())
            active_entries = entries.join(
                ledger.filter(F.isnotnull("version")), list(SKU_WEEK_KEYS), "left_anti"
            )
            self._update_totals(active_entries.withColumn("sign", F.lit(1)), load)

    def merge(self, restatements: DataFrame) -> None:
        """Update the summary from a batch of restatements, ignoring any that are not newer than the stored version."""
        incoming = materialize(
            self._entries(
                get_latest_restatements(restatements), F.struct(*PRECEDENCE_COLUMNS)
            )
        )
        ledger = self.store.read(
            self.LEDGER, collect_partition_names(incoming, by_week()), like=incoming
        )
        deltas = materialize(_compute_ledger_deltas(ledger, incoming))
        with self.store.load() as load:
            load.append(
                self.LEDGER,
                deltas.filter(F.col("sign") > 0).select(*ledger.columns),
                by_week(),
            )
            self._update_totals(deltas, load)

    def summary(self) -> DataFrame:
        """Return one row per category that still has rows after the restatements applied so far."""
        return cast_decimals_to_double(self.store.read(self.SUMMARY))

    def _entries(self, rows: DataFrame, version: Column) -> DataFrame:
        aggregations = [total(name).alias(name) for name in self._AMOUNTS]
        return rows.groupBy(
            *CATEGORY_KEYS, *SKU_WEEK_KEYS, version.alias("version")
        ).agg(*aggregations)

    def _update_totals(self, deltas: DataFrame, load: Load) -> None:
        keys = [*CATEGORY_KEYS, "sku"]
        is_addition = F.col("sign") > 0
        signed_amounts = {
            target: F.when(is_addition, F.col(source)).otherwise(-F.col(source))
            for source, target in self._AMOUNTS.items()
        }
        sku_deltas = materialize(
            group_totals(deltas, keys, **signed_amounts, n_entries="sign")
        )
        entry_counts = load.accumulate(
            self.SKU_ENTRIES,
            sku_deltas,
            lambda rows: group_totals(rows, keys, "n_entries"),
        )
        active_counts = group_totals(
            entry_counts.join(sku_deltas, keys, "left_semi"), keys, n_live="n_entries"
        )

        is_active = F.col("n_live") > 0
        was_active = F.col("n_live") > F.col("n_entries")
        summary_deltas = sku_deltas.join(active_counts, keys).withColumn(
            "sku_count", is_active.cast("bigint") - was_active.cast("bigint")
        )
        summary_deltas = summary_deltas.select(
            *CATEGORY_KEYS, *signed_amounts, "sku_count"
        )
        combined = summary_deltas.unionByName(
            self.store.read(self.SUMMARY, like=summary_deltas)
        )
        load.replace(
            self.SUMMARY,
            group_totals(combined, CATEGORY_KEYS, *signed_amounts, "sku_count").filter(
                "sku_count > 0"
            ),
        )


def run_incremental_load(
    target: CorrectedSheet | CorrectedSummary, data_dir: str, restatement_loads: int = 1
) -> None:
    """Load original rows and restatements into ``target`` for all days that are new or have gained rows since its last run.

    A ``CorrectedSheet`` loads restatements first, so that its new rows are written once, already corrected.
    """
    store = target.store
    steps = [
        (WEEKLY_REVENUE, target.add_rows, 1),
        (RESTATEMENTS, target.merge, restatement_loads),
    ]
    for feed, apply_batch, n_loads in (
        reversed(steps) if isinstance(target, CorrectedSheet) else steps
    ):
        process_new_arrivals(
            read_table(store.spark, data_dir, feed.table),
            feed,
            store,
            apply_batch,
            n_loads,
        )


def _count_rows_per_week(rows: DataFrame) -> Counter[str]:
    """Count the rows in each weekly partition. Triggers a Spark job."""
    counts = rows.groupBy("week_end").count()
    return Counter(dict(counts.select(by_week(), "count").collect()))


def _upsert_by_week(
    originals: DataFrame,
    updates: DataFrame,
    salts: SaltingPlan,
    row_counts: dict[str, int],
) -> DataFrame:
    """Upsert ``updates`` into ``originals`` and cluster the result by week for writing.

    One shuffle does both. Each week is hashed by SKU into slices of about ``ROWS_PER_TASK`` rows. The rows of a
    skewed SKU week are salted across several slices, and its update is replicated to each. An update with
    matching originals in its slice is marked ``REPLACED``.
    """
    salt = F.col("salt")
    is_update = F.col("origin") != ORIGINAL
    salted_originals = salts.attach(originals, "salt").withColumn(
        "salt", F.pmod(F.hash("source_id"), salt)
    )
    replicated_updates = salts.attach(updates, "salt").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salt - 1))
    )
    slice_counts = {
        week: math.ceil(n_rows / ROWS_PER_TASK)
        for week, n_rows in row_counts.items()
        if n_rows > ROWS_PER_TASK
    }
    slice_count_map = F.map_from_arrays(
        F.lit(list(slice_counts)), F.lit(list(slice_counts.values()))
    ).cast("map<string, int>")
    n_slices = F.coalesce(F.try_element_at(slice_count_map, by_week()), F.lit(1))
    sliced = salted_originals.unionByName(replicated_updates).withColumn(
        "slice", F.pmod(F.xxhash64("sku", "salt"), n_slices)
    )

    n_partitions = max(
        get_shuffle_partitions(originals),
        math.ceil(sum(row_counts.values()) / ROWS_PER_TASK),
    )
    sku_week_window = Window.partitionBy("week_end", "slice", "sku")
    match_flags = {
        "has_winner": F.max("is_winner").over(sku_week_window),
        "has_originals": ~F.min("is_winner").over(sku_week_window),
    }
    flagged = (
        sliced.repartition(n_partitions, "week_end", "slice")
        .withColumn("is_winner", is_update)
        .withColumns(match_flags)
    )
    merged = flagged.filter(~F.col("has_winner") | (is_update & (salt == 0)))
    origin = F.when(is_update & F.col("has_originals"), REPLACED).otherwise(
        F.col("origin")
    )
    return merged.withColumn("origin", origin).select(*originals.columns)


def _compute_ledger_deltas(ledger: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``incoming`` entries newer than the ledger's version with ``sign`` 1, and those they supersede with -1."""
    existing = ledger.join(incoming, list(SKU_WEEK_KEYS), "left_semi")
    candidates = existing.withColumn("sign", F.lit(-1)).unionByName(
        incoming.withColumn("sign", F.lit(1))
    )
    version = F.col("version")
    is_incoming = F.col("sign") > 0
    sku_week_window = Window.partitionBy(*SKU_WEEK_KEYS)
    with_versions = candidates.withColumns(
        {
            "live": F.max(F.when(~is_incoming, version)).over(sku_week_window),
            "best": F.max(version).over(sku_week_window),
        }
    )
    has_newer_version = ~F.col("best").eqNullSafe(F.col("live"))
    return with_versions.filter(
        has_newer_version & (is_incoming | version.eqNullSafe(F.col("live")))
    ).drop("live", "best")


def _with_origin(rows: DataFrame, origin: str, id_column: str) -> DataFrame:
    return rows.select(
        F.lit(origin).alias("origin"),
        F.col(id_column).alias("source_id"),
        *SHEET_COLUMNS,
        "loaded_at",
    )


def category_wow_restated_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-over-week category report with all restatements applied."""
    weekly, restatements = (
        read_table(spark, data_dir, name)
        for name in ("weekly_revenue", "weekly_restatements")
    )
    # A restatement may add a week but never removes one, so the weeks can be determined before the merge.
    weeks = get_recent_weeks(weekly.unionByName(restatements, allowMissingColumns=True))
    corrected = apply_restatements(
        clean_weekly(filter_to_periods(weekly, *weeks)),
        filter_to_periods(restatements, *weeks),
    )
    return category_wow(corrected, weeks)


def restatement_impact_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in net sales for each category week affected by restatements."""
    return restatement_impact(
        read_clean_weekly(spark, data_dir),
        read_table(spark, data_dir, "weekly_restatements"),
    )


def weekly_restatement_merge_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally merge new rows and restatements into the clean weekly sheet stored at ``output``."""
    sheet = CorrectedSheet(Store.open(spark, output))
    run_incremental_load(sheet, data_dir)
    return sheet.rows()


def category_summary_incremental_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the all-time category summary at ``output``, one batch of rows or restatements at a time."""
    summary = CorrectedSummary(Store.open(spark, output))
    run_incremental_load(summary, data_dir, restatement_loads=2)
    return summary.summary()
