"""Mix data sources to target weights using Pareto order sampling (Rosén, 1997).

Each source's target is met in two steps. First, every document gets the same whole number of guaranteed copies.
The remainder is sampled: each document's inclusion probability for one extra copy is proportional to its
preference, which defaults to its size. Documents are ranked by random odds divided by their inclusion odds,
and selected in that order up to a fixed sample size. Unlike Bernoulli sampling, this keeps the total fixed.

Sources and documents are ranked using range partitioning, so there is no limit on their number or size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.columns import ColumnOrName, as_column
from tillwright.llm.batches import apply_scalar_udf
from tillwright.llm.documents import identity, deduplicate_by_identity, utf8_text
from tillwright.operators.running import add_running_totals
from tillwright.operators.skew import salted_join
from tillwright.workspace import materialize

_MIN_PREFERENCE = 1e-6


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    ``weights`` maps sources to weights, with 0 for unlisted sources. A sequence is instead cycled over the
    sources in code-point order, nulls last. ``budget`` times the corpus word count is allocated to sources by
    weight. Each source is capped at ``max_copies`` times its own word count, and the excess is redistributed.

    ``fixed_in`` is the unit of the sample size. With "words", each source is within half a document of its
    target. With "documents", the sample size is the sum of the inclusion probabilities, and the target is
    met in expectation.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 2
    preference: ColumnOrName | None = None
    fixed_in: Literal["words", "documents"] = "words"
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies``.

    Sizes are word counts of the full text, split on ASCII whitespace. Null and empty texts have size 0 and
    get only the guaranteed copies. A null source is treated as its own source. Rows with null or duplicate
    ids are each counted. A null, NaN or non-positive preference is clamped to a small positive minimum.
    Sampling depends only on the seed, id, source and text, so it is deterministic across runs.
    """
    plan_df = _compute_copy_counts(docs, config).withColumn(
        "taken", F.col("size") * F.col("copies")
    )
    return plan_df.select(
        "identity.doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "group.source",
        "copies",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row by its copy count from ``plan_mix``. Copies keep the original id."""
    copies_df = (
        _compute_copy_counts(docs, config)
        .filter(F.col("copies") > 0)
        .groupBy("identity")
        .agg(F.sum("copies").alias("copies"))
    )
    sampled_df = deduplicate_by_identity(docs, "source").join(copies_df, "identity")
    return sampled_df.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _compute_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    sized_df = _compute_document_sizes(docs, config)
    sources_df = _compute_source_targets(sized_df, config)
    # The inclusion probability is the preference times a per-source rate, capped at 1.
    preference_totals_df = (
        sized_df.filter(F.col("size") > 0)
        .groupBy("group", "preference")
        .agg(F.sum("size").alias("cap"))
    )
    preference_totals_df = salted_join(
        materialize(preference_totals_df),
        sources_df.select("group", "budget"),
        ["group"],
        spread_by=["preference"],
    )
    rates_df = _water_filling_level(
        preference_totals_df.withColumn("weight", F.col("preference") * F.col("cap")),
        ["group"],
        "preference",
    )

    sized_df = salted_join(
        sized_df,
        sources_df.join(rates_df, "group", "left"),
        ["group"],
        spread_by=["row"],
    )
    probability = F.when(
        F.col("size") > 0, F.least(F.col("level") * F.col("preference"), F.lit(1.0))
    ).otherwise(0.0)
    sized_df = materialize(
        sized_df.withColumn("chance", probability).withColumn(
            "odds_ratio", _odds_ratio(config.seed)
        )
    )

    cost = F.col("size") if config.fixed_in == "words" else F.lit(1)
    measures = {"cost": cost, "chance": F.col("chance").cast("decimal(20,12)")}
    ranked_df = add_running_totals(
        sized_df, ["group"], ["odds_ratio", "identity", "row"], measures
    )
    sample_size = F.col("budget" if config.fixed_in == "words" else "whole_chance")
    is_sampled = (F.col("chance") > 0) & (
        F.col("running_cost") - cost / 2 <= sample_size
    )
    return ranked_df.withColumn("copies", F.col("certain") + is_sampled.cast("long"))


def _compute_document_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = apply_scalar_udf(lambda text: len(text.split()), "long", utf8_text())
    preference = (
        word_count if config.preference is None else as_column(config.preference)
    ).cast("double")
    sized_df = docs.select(
        identity("source"),
        # Structs compare null fields as equal, so wrapping the source makes the join key null-safe.
        F.struct(F.col("source").cast("string").alias("source")).alias("group"),
        word_count.alias("size"),
        F.greatest(F.nanvl(preference, F.lit(0.0)), F.lit(_MIN_PREFERENCE)).alias(
            "preference"
        ),
    )
    return materialize(sized_df.withColumn("row", F.monotonically_increasing_id()))


def _compute_source_targets(sized_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` word count, split into ``certain`` full copies and a remaining ``budget``."""
    sources_df = _with_source_weights(
        sized_df.groupBy("group").agg(F.sum("size").alias("source_size")), config
    )
    sources_df = materialize(
        sources_df.withColumn("cap", F.col("source_size") * config.max_copies)
    )
    (total_words,) = sources_df.agg(F.sum("source_size")).first()
    included_df = sources_df.filter(F.col("weight") > 0).withColumn(
        "budget", F.lit(config.budget * (total_words or 0))
    )
    (level,) = _water_filling_level(included_df, [], "group").first()

    target = F.least(F.col("cap").cast("double"), F.col("weight") * (level or 0.0))
    guaranteed_copies = F.coalesce(
        F.floor(F.try_divide(target, F.col("source_size"))), F.lit(0)
    )
    budget = (target - guaranteed_copies * F.col("source_size")).alias("budget")
    return sources_df.select(
        "group",
        "source_size",
        target.alias("target"),
        guaranteed_copies.alias("certain"),
        budget,
    )


def _with_source_weights(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    source_col = F.col("group.source")
    if isinstance(config.weights, Mapping):
        cases = [
            F.when(source_col.eqNullSafe(source), float(weight))
            for source, weight in config.weights.items()
        ]
        return sources_df.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    numbered_df = add_running_totals(
        sources_df, [], [source_col.asc_nulls_last()], {"sources": F.lit(1)}
    )
    weight_index = ((F.col("running_sources") - 1) % len(config.weights)).cast("int")
    return numbered_df.select(
        *sources_df.columns,
        F.lit([float(weight) for weight in config.weights])[weight_index].alias(
            "weight"
        ),
    )


def _water_filling_level(
    df: DataFrame, group_keys: list[str], tiebreaker: str
) -> DataFrame:
    """Solve for the ``level`` at which ``least(cap, level * weight)`` sums to each group's ``budget``.

    Each row gives a candidate level by assuming that it and all rows that saturate later are below their caps,
    and the rest are saturated. Every candidate is a lower bound, and the one for the true set of unsaturated
    rows is exact, so the solution is the maximum.
    """
    reverse_saturation_order = [(F.col("cap") / F.col("weight")).desc(), tiebreaker]
    totals_df = add_running_totals(
        df,
        group_keys,
        reverse_saturation_order,
        {"cap": F.col("cap"), "weight": F.col("weight")},
    )
    remaining_budget = F.col("budget") - (F.col("whole_cap") - F.col("running_cap"))
    return totals_df.groupBy(*group_keys).agg(
        F.max(remaining_budget / F.col("running_weight")).alias("level")
    )


def _odds_ratio(seed: int) -> Column:
    """Return random odds divided by the odds of ``chance``: 0 at probability 1 and infinity at probability 0."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "identity"), 12) + 0.5
    ) / 2.0**52
    probability = F.col("chance")
    return F.coalesce(
        F.try_divide(uniform * (1 - probability), (1 - uniform) * probability),
        F.lit(float("inf")),
    )
