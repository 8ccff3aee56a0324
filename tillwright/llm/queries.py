"""Queries that run each operator on a full table in a data directory and return a compact report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm import recipe
from tillwright.llm.embedding_dedup import group_similar_embeddings
from tillwright.llm.language_model import score_documents
from tillwright.llm.mixing import plan_mix
from tillwright.llm.packing import pack_documents
from tillwright.llm.passage_dedup import remove_repeated_passages
from tillwright.llm.secret_scan import RULES, scan_secrets
from tillwright.llm.simhash import group_by_simhash
from tillwright.llm.suffix_dedup import remove_repeated_bytes
from tillwright.llm.tables import read_documents, read_embeddings
from tillwright.llm.top_k_search import SearchConfig, top_k_by_inner_product
from tillwright.llm.toxicity import score_toxicity


def secret_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans and its counts of live credentials and copied examples.

    For base kinds the span covers the full match, so an assignment spans from its keyword to the end of its value.
    """
    kinds = [rule.kind for rule in RULES]
    base_kinds = [rule.kind for rule in RULES if rule.certain]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def to_span(finding: Column) -> Column:
        start = (
            F.when(finding.kind.isin(base_kinds), finding.match_start)
            .otherwise(finding.start)
            .alias("start")
        )
        rule = F.array_position(F.lit(kinds), finding.kind).alias("rule")
        return F.struct(
            start, rule, finding.kind.alias("kind"), finding.end.alias("end")
        )

    def format_spans(findings: Column) -> Column:
        spans = F.sort_array(F.transform(findings, to_span))
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        *[
            F.size(filter_findings("status", status)).cast("long").alias(f"n_{status}")
            for status in ("live", "example")
        ],
    )


def hilbert_packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's position in the training sequences, with a checksum of its token ids."""
    chunks = pack_documents(read_documents(spark, data_dir), recipe.packing())
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def source_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return plan_mix(read_documents(spark, data_dir), recipe.MIX_CONFIG)


def embedding_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label and flag the one to keep in each group."""
    return group_similar_embeddings(read_embeddings(spark, data_dir), cosine=0.98)


def nearest_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for each vector whose id is divisible by 20."""
    vectors = read_embeddings(spark, data_dir)
    return top_k_by_inner_product(
        vectors.filter(F.col("vec_id") % 20 == 0),
        vectors,
        SearchConfig(k=20, scale=64.0),
    )


def repeated_bytes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier and report removal metrics per document."""
    deduped = remove_repeated_bytes(read_documents(spark, data_dir), min_bytes=100)
    return deduped.select(
        "doc_id",
        "n_bytes",
        *_removal_metrics(),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing near-duplicates of earlier passages of 50 or more words."""
    deduped = remove_repeated_passages(read_documents(spark, data_dir))
    return deduped.select(
        "doc_id", "n_bytes", *_removal_metrics(), "spans", "source_ids", "text"
    )


def language_model_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under an n-gram model trained on six sevenths of the corpus."""
    return score_documents(
        read_documents(spark, data_dir), recipe.held_out_from_language_model()
    )


def simhash_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    groups = group_by_simhash(read_documents(spark, data_dir), **recipe.SIMHASH_PARAMS)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the probability that each document is toxic."""
    docs = read_documents(spark, data_dir)
    scored = score_toxicity(docs, recipe.fit_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id",
        recipe.held_out_from_toxicity().alias("held_out"),
        "score",
        "predicted",
    )


def _removal_metrics() -> tuple[Column, Column]:
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return n_removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans")
