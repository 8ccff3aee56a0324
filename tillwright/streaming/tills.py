"""Streaming aggregations over the till feed, which contains duplicates and lines that arrive weeks late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.dates import calendar_date, week_end_date
from tillwright.functions.labels import PERFORMANCE_TIER
from tillwright.functions.measures import line_revenue
from tillwright.operators.grouping import group_by_non_null_keys, group_totals
from tillwright.operators.rows import cast_decimals_to_double, drop_missing
from tillwright.operators.running import add_running_totals
from tillwright.operators.skew import SaltingPlan, salted_join
from tillwright.sources.arrivals import TILL_LINES, admit
from tillwright.sources.store import Load, Store, by_week, collect_partition_names
from tillwright.streaming.runner import StreamJob
from tillwright.workspace import materialize

DAILY_REVENUE = "daily_revenue"
UNDATED_LINES = "undated_lines"
TIER_ALERTS = "tier_alerts"
LINES = "lines"
SUBTOTALS = "subtotals"
LATE_AFTER_HOURS = 24

_PRODUCT_WEEK_KEYS = ["product", "week_end"]
_SALE_ORDER_COLUMNS = ["sold_at", "line_id"]


def mark_late_lines(lines: DataFrame) -> DataFrame:
    """Add an ``is_late`` flag for lines received more than ``LATE_AFTER_HOURS`` after the sale."""
    deadline = F.col("sold_at") + F.make_dt_interval(hours=F.lit(LATE_AFTER_HOURS))
    return lines.withColumn("is_late", F.col("received_at") > deadline)


def update_daily_revenue(batch: DataFrame, store: Store, load: Load) -> None:
    """Deduplicate lines and aggregate them into ``DAILY_REVENUE`` by sale date.

    Late lines count toward their sale date and are also totalled separately. Lines with a null
    ``sold_at`` are appended to ``UNDATED_LINES``.
    """
    new_lines = admit(batch, TILL_LINES, store, load)
    is_late = F.col("is_late")
    load.append(UNDATED_LINES, new_lines.filter(F.isnull("sold_at")).drop("is_late"))
    increments = new_lines.select(
        calendar_date("sold_at").alias("sale_date"),
        F.lit(1).alias("n_lines"),
        line_revenue().alias("revenue"),
        F.col("quantity").alias("units_sold"),
        is_late.cast("int").alias("n_late"),
        F.when(is_late, line_revenue()).alias("late_revenue"),
    )
    combined = increments.unionByName(store.read(DAILY_REVENUE, like=increments))
    load.replace(
        DAILY_REVENUE,
        group_totals(combined, ["sale_date"], *combined.drop("sale_date").columns),
    )


def complete_lines(lines: DataFrame) -> DataFrame:
    """The lines that have a product, price, quantity and time of sale, with their ``week_end`` and ``revenue``."""
    valid_lines = drop_missing(lines, ["product", "price", "quantity", "sold_at"])
    derived = {"week_end": week_end_date("sold_at"), "revenue": line_revenue()}
    return valid_lines.withColumns(derived).select(
        *_PRODUCT_WEEK_KEYS, *_SALE_ORDER_COLUMNS, "revenue", "received_at"
    )


def tier_alerts(lines: DataFrame, salts: SaltingPlan | None = None) -> DataFrame:
    """Return the first line at which running revenue crossed each tier threshold, per product and week.

    ``lines`` must be deduplicated ``complete_lines`` output, and ``salts`` identifies its skewed product weeks.
    Later product returns don't cancel an alert.
    """
    running = add_running_totals(
        lines,
        _PRODUCT_WEEK_KEYS,
        _SALE_ORDER_COLUMNS,
        {"revenue": F.col("revenue")},
        salts,
    )
    prev_total = F.col("running_revenue") - F.col("revenue")
    crossings = [
        F.when(
            PERFORMANCE_TIER.reaches("running_revenue", tier)
            & ~PERFORMANCE_TIER.reaches(prev_total, tier),
            tier,
        )
        for tier in PERFORMANCE_TIER.cut_offs
    ]
    return cast_decimals_to_double(
        _first_crossing_per_tier(
            running.withColumn("tier", F.explode(F.array(*crossings)))
        )
    )


def update_tier_alerts(batch: DataFrame, store: Store, load: Load) -> None:
    """Incrementally update ``TIER_ALERTS`` from a batch of ``complete_lines``.

    If a product week's new lines were sold after all its stored lines, the running total resumes from
    ``SUBTOTALS``. Only an out-of-order line can change or remove an alert, and only the affected product
    week is recomputed from the stored ``LINES``.
    """
    new_lines = admit(batch, TILL_LINES, store, load).drop("received_at")
    load.append(LINES, new_lines, by_week())
    weeks = load.written_partitions(LINES)
    subtotals = _aggregate_product_weeks(new_lines)
    # A line can extend or invalidate a subtotal only in a week that an earlier batch wrote to.
    overlapping = load.written_to(LINES, store.partitions(SUBTOTALS))
    first_sales = overlapping.groupBy(*_PRODUCT_WEEK_KEYS).agg(
        F.min(F.struct(*_SALE_ORDER_COLUMNS)).alias("first_new")
    )
    prior_totals = materialize(
        _aggregate_product_weeks(store.read(SUBTOTALS, weeks, like=subtotals)).join(
            first_sales, _PRODUCT_WEEK_KEYS
        )
    )
    is_in_order = F.struct(*_SALE_ORDER_COLUMNS) < F.col("first_new")

    replay_keys = prior_totals.filter(~is_in_order).select(*_PRODUCT_WEEK_KEYS)
    history = store.read(
        LINES, collect_partition_names(replay_keys, by_week()), like=new_lines
    )
    salts = SaltingPlan(new_lines.unionByName(history), _PRODUCT_WEEK_KEYS)
    replayed = salted_join(
        history,
        replay_keys,
        _PRODUCT_WEEK_KEYS,
        "left_semi",
        spread_by=["line_id"],
        salts=salts,
    )
    alerts = tier_alerts(
        new_lines.unionByName(replayed).unionByName(
            prior_totals.filter(is_in_order).drop("first_new")
        ),
        salts,
    )
    retained_alerts = store.read(TIER_ALERTS, weeks, like=alerts).join(
        replay_keys, _PRODUCT_WEEK_KEYS, "left_anti"
    )
    # Each side is unique per product week and tier, so skip partial aggregation and its sort before the shuffle.
    candidate_alerts = alerts.unionByName(retained_alerts).repartition(
        *_PRODUCT_WEEK_KEYS
    )

    load.replace(
        TIER_ALERTS, _first_crossing_per_tier(candidate_alerts), by_week(), only=weeks
    )
    load.append(SUBTOTALS, subtotals, by_week())


def _aggregate_product_weeks(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per product and week, with total revenue and the last line's sort keys."""
    last_sale = F.max(F.struct(*_SALE_ORDER_COLUMNS)).alias("last")
    totals = lines.groupBy(*_PRODUCT_WEEK_KEYS).agg(
        last_sale, F.sum("revenue").alias("revenue")
    )
    return totals.select(*_PRODUCT_WEEK_KEYS, "last.*", "revenue")


def _first_crossing_per_tier(crossings: DataFrame) -> DataFrame:
    first_crossing = F.min(F.struct(*_SALE_ORDER_COLUMNS, "running_revenue")).alias(
        "first"
    )
    alerts = group_by_non_null_keys(crossings, [*_PRODUCT_WEEK_KEYS, "tier"]).agg(
        first_crossing
    )
    return alerts.select(
        *_PRODUCT_WEEK_KEYS,
        "tier",
        "first.line_id",
        "first.sold_at",
        "first.running_revenue",
    )


DAILY_REVENUE_JOB = StreamJob("till_lines", mark_late_lines, update_daily_revenue)
TIER_ALERTS_JOB = StreamJob("till_lines", complete_lines, update_tier_alerts)


def stream_daily_revenue_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the till lines into the store at ``output`` and return its daily totals."""
    return cast_decimals_to_double(
        DAILY_REVENUE_JOB.run(spark, data_dir, output).read(DAILY_REVENUE)
    )


def stream_tier_alerts_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the till lines into the store at ``output`` and return its alerts."""
    return TIER_ALERTS_JOB.run(spark, data_dir, output).read(TIER_ALERTS)
