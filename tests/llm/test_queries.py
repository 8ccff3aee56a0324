"""Integration tests for the report queries and corpus pipeline on the sample tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import documents, make_edge_case_rows, reference_component_ids
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_suffix_dedup import reference_dedup
from tests.support.compare import assert_same_rows, collect_rows
from tillwright.equivalent_sql import get_equivalent_sql
from tillwright.llm import passage_dedup, queries, recipe
from tillwright.llm.simhash import fingerprint
from tillwright.llm.tables import read_documents, read_labels
from tillwright.workspace import materialize

HEX_RUN = re.compile("[0-9a-f]{24,}")


@pytest.fixture(scope="module")
def small_dir(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    return read_texts_by_id(small_dir)


def read_texts_by_id(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


def collect_stage_outputs(spark, docs, data_dir: str) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, data_dir))
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [result.collect() for result in results]


def test_secret_scan_reports_spans_and_their_sha256(spark, data_dir):
    report = queries.secret_scan_query(spark, data_dir).collect()
    texts = read_texts_by_id(data_dir)
    assert len(report) == len(texts) and any(row.n_assign for row in report)
    for row in report:
        base_spans = [
            span
            for span in row.spans.split(",")
            if span.startswith(("assign", "access", "hex"))
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        hex_spans = [
            f"hex:{match.start()}:{match.end()}"
            for match in HEX_RUN.finditer(texts[row.doc_id])
        ]
        assert [
            span for span in base_spans if span.startswith("hex")
        ] == hex_spans and row.n_hex == len(hex_spans)


def test_packing_report_checksums_match_tokenizer_output(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(recipe.packing().tokenizer_file)
    ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    segments = queries.hilbert_packing_query(spark, small_dir).collect()
    assert sum(segment.length for segment in segments) == sum(map(len, ids.values()))
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            np.array(ids[segment.doc_id][segment.start :][: segment.length], "<u4")
        )


def test_nearest_vectors_match_equivalent_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(
            get_equivalent_sql(queries.nearest_vectors_query)
        ).fetchall()
    assert_same_rows(queries.nearest_vectors_query(spark, data_dir), expected)


def test_repeated_bytes_match_brute_force(spark, small_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in reference_dedup(
            list(texts.items()), 100
        )
    ]
    assert_same_rows(queries.repeated_bytes_query(spark, small_dir), expected)


@pytest.mark.parametrize(
    "query, steps",
    [(queries.repeated_bytes_query, 5), (queries.repeated_passages_query, 4)],
)
def test_substring_dedup_shuffles_and_indexes_texts_once(
    spark, small_dir, texts, plan_of, monkeypatch, query, steps
):
    """Only the last of the three candidate generation steps runs for both sides of the passage pairs."""
    plans = []

    def record_plan_and_materialize(df, **options):
        df.collect()
        plans.append(plan_of(df))
        return materialize(df, **options)

    monkeypatch.setattr(passage_dedup, "materialize", record_plan_and_materialize)
    report_df = query(spark, small_dir)
    assert len(report_df.collect()) == len(texts)
    plans = [plan for plan in plans if "documents.parquet" in plan] + [
        plan_of(report_df)
    ]
    executed_plans = "".join(plan.partition("== Initial Plan ==")[0] for plan in plans)
    assert (
        executed_plans.count("documents.parquet"),
        executed_plans.count("MapInArrow"),
    ) == (1, steps)


def test_fingerprints_are_formatted_as_16_hex_digits(spark, small_dir, texts):
    expected = [
        (doc_id, f"{reference_fingerprint(text):016x}")
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.simhash_groups_query(spark, small_dir).drop("component_id"), expected
    )


def test_language_model_holds_out_one_seventh_of_documents(spark, small_dir):
    scored = queries.language_model_scores_query(spark, small_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        for row in scored
    )
    assert {row.train_tokens for row in scored} == {
        sum(row.n_tokens for row in scored if not row.held_out)
    }


def test_toxicity_precision_and_recall_on_held_out_set(spark, samples):
    sf_dir = str(samples / "sf0.1")
    predictions_df = (
        queries.toxicity_scores_query(spark, sf_dir)
        .filter("held_out")
        .join(read_labels(spark, sf_dir), "doc_id")
    )
    confusion = Counter(collect_rows(predictions_df.select("toxic", "predicted")))
    assert confusion[1, 1] >= 0.85 * (
        confusion[1, 1] + max(confusion[1, 0], confusion[0, 1])
    )


def test_each_pipeline_stage_applies_its_transformation(spark, data_dir):
    docs = read_documents(spark, data_dir)
    non_toxic, deduped, redacted, mixed, segments = collect_stage_outputs(
        spark, docs, data_dir
    )
    labels = dict(collect_rows(read_labels(spark, data_dir).select("doc_id", "toxic")))
    counts_before = Counter(labels.values())
    counts_after = Counter(labels.get(row.doc_id) for row in non_toxic)
    assert (
        counts_after[1] <= 0.4 * counts_before[1]
        and counts_after[0] >= 0.98 * counts_before[0]
    )
    ids = [row.doc_id for row in non_toxic]
    fingerprints = [fingerprint(row.text.encode()) % 2**64 for row in non_toxic]
    component_ids = set(
        reference_component_ids(
            ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
        )
    )
    assert {row.doc_id for row in deduped} == component_ids and len(
        component_ids
    ) == len(redacted) < len(non_toxic)
    assert any(HEX_RUN.search(row.text) for row in deduped) and not any(
        HEX_RUN.search(row.text) for row in redacted
    )
    assert all(row.n_chars == len(row.text) for row in redacted)
    word_counts = [
        sum(len(row.text.split()) for row in rows) for rows in (redacted, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.01)
    assert Counter(
        segment.doc_id for segment in segments if segment.start == 0
    ) == Counter(row.doc_id for row in mixed)


def test_pipeline_handles_edge_case_rows_and_conflicting_columns(spark, small_dir):
    non_toxic, deduped, redacted, mixed, segments = collect_stage_outputs(
        spark, documents(spark, make_edge_case_rows()), small_dir
    )
    # Deduplication drops three of the four texts without words, plus one duplicate row.
    assert len(non_toxic) == len(make_edge_case_rows()) == len(deduped) + 4 and Counter(
        redacted
    ) == Counter(deduped)
    assert sum(segment.start == 0 for segment in segments) == len(mixed) > 0


def test_pipeline_handles_empty_input(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
