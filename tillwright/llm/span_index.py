"""Shared utilities for both substring deduplicators: index distinct texts, find duplicate spans and remove spans."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.arrays import mix64, find_runs, slice_by_weight
from tillwright.llm.batches import Columns, map_batches
from tillwright.llm.documents import doc_id, utf8_text
from tillwright.llm.parcels import (
    PAYLOAD_SCHEMA,
    bucket_count,
    partition_records,
    map_buckets,
    read_bucket,
    make_records,
)
from tillwright.operators.rows import compute_once
from tillwright.operators.skew import salted_join
from tillwright.workspace import materialize

#: A text's ``rank`` is its smallest document id, or this sentinel if it has no id.
MAX_RANK = 2**63 - 1

_LOCATION_FIELDS = [("number", "i8"), ("rank", "i8"), ("start", "i4"), ("length", "i4")]
#: A span of ``length`` positions from ``start`` in one text, sharing a ``key`` that occurs in ``count`` spans.
SPAN_DTYPE = np.dtype(
    [("key", "u8"), *_LOCATION_FIELDS, ("count", "i8"), ("home", "i4")]
)
#: A span plus the location of the earliest span with the same key.
SHARED_SPAN_DTYPE = np.dtype(
    [
        *SPAN_DTYPE.descr,
        *[(f"source_{name}", dtype) for name, dtype in _LOCATION_FIELDS],
    ]
)

#: The keys, starts and lengths of one text's spans.
Spans = tuple[np.ndarray, np.ndarray, np.ndarray]
#: A function that extracts the spans of each text in a batch.
SpanExtractor = Callable[[list[bytes]], Iterable[Spans]]

_BYTES_PER_BLOCK = 4 << 20
_BYTES_PER_BUCKET = 12 << 20
_SPANS_TYPE = "array<struct<start: long, end: long>>"


class SpanIndex:
    """An index over the distinct texts of the documents that satisfy ``meets_min_length``.

    Each text gets a ``number`` that increases in reading order: by rank, with ties broken by SHA-256.
    """

    def __init__(self, docs: DataFrame, meets_min_length: Column) -> None:
        self.spark = docs.sparkSession
        digest = F.coalesce(
            F.unhex(F.substring(F.sha2(utf8_text(), 256), 1, 32)), F.lit(b"")
        ).alias("digest")
        rank = F.coalesce(doc_id(), F.lit(MAX_RANK)).alias("rank")
        n_bytes = F.length(utf8_text()).cast("long").alias("n_bytes")
        short_text = F.when(~meets_min_length, utf8_text()).alias("short_text")
        self._documents = materialize(
            docs.select(digest, rank, n_bytes, short_text).distinct()
        )
        (total_bytes,) = self._documents.agg(F.sum("n_bytes")).first()
        self.buckets = bucket_count(docs, total_bytes or 0, _BYTES_PER_BUCKET)

        self._indexed = self._documents.filter(F.col("short_text").isNull())
        digest_stats = self._indexed.groupBy("digest").agg(
            F.min("rank").alias("rank"), F.count("*").alias("copies")
        )
        numbered = digest_stats.orderBy("rank", "digest").withColumn(
            "number", F.monotonically_increasing_id()
        )
        self._directory = materialize(numbered)
        texts = docs.filter(meets_min_length).select(digest, utf8_text().alias("text"))
        # Avoid ``dropDuplicates``: Spark doesn't treat two uses as the same plan and would run downstream work twice.
        self._texts = texts.groupBy("digest").agg(F.first("text").alias("text"))

    def texts(self, other: DataFrame | None = None, how: str = "inner") -> DataFrame:
        """Return each text's ``number``, ``rank`` and ``text``, optionally joined to ``other``.

        ``other`` must have at most one row per text. Texts are deduplicated map-side, and all calls within
        a query reuse the same shuffle. Sorting keeps the batches deterministic across task retries.
        """
        metadata = self._directory.drop("copies")
        metadata = metadata if other is None else metadata.join(other, "number", how)
        return (
            self._texts.join(metadata, "digest")
            .sortWithinPartitions("digest")
            .drop("digest")
        )

    def shared_spans(
        self,
        spans_of: SpanExtractor,
        build_rows: Callable[[np.ndarray], Iterable[Columns]],
        schema: str,
        texts: DataFrame | None = None,
    ) -> DataFrame:
        """Find spans with duplicate keys and convert them to rows with ``build_rows``.

        ``build_rows`` receives ``SHARED_SPAN_DTYPE`` records for complete texts, sorted by text and start.
        Within a block of texts, only the first span per key is sent to the key's bucket; the rest go to the
        block's home bucket, where the result is propagated to them. A hot key therefore adds only one record
        per block to its bucket. If given, ``texts`` (``number``, ``rank``, ``text``) replaces the indexed texts.
        """
        texts = self.texts() if texts is None else texts
        emitted = map_batches(
            texts, partial(_emit_spans, spans_of, self.buckets), PAYLOAD_SCHEMA
        )
        resolved = map_buckets(
            emitted, self.buckets, _find_first_occurrences, PAYLOAD_SCHEMA
        )
        return map_buckets(
            resolved,
            self.buckets,
            lambda home: build_rows(_propagate_sources(home)),
            schema,
        )

    def without(self, removals: DataFrame) -> DataFrame:
        """Remove byte ranges (``number``, ``start``, ``end``, ``source_rank``) and empty later exact duplicates.

        Return each document's ``doc_id``, ``n_bytes``, merged removed ``spans``, remaining bytes (``kept``) and
        ``source_ids``, the documents that contain earlier occurrences of the removed content.
        """
        ranges = F.collect_list(F.array("start", "end")).alias("cuts")
        source_ids = F.sort_array(F.collect_set(rank_to_id("source_rank"))).alias(
            "source_ids"
        )
        return self._edited(
            self.texts(removals.groupBy("number").agg(ranges, source_ids), "left")
        )

    def without_listed(self, texts: DataFrame, removals_col: str) -> DataFrame:
        """Like ``without``, but take all rows of ``texts()`` with their byte ranges in the array ``removals_col``."""
        ranges = F.transform(
            removals_col, lambda span: F.array(span["start"], span["end"])
        )
        source_ids = F.sort_array(
            F.array_remove(F.array_distinct(f"{removals_col}.source_rank"), MAX_RANK)
        )
        return self._edited(
            texts.withColumns({"cuts": ranges, "source_ids": source_ids})
        )

    def _edited(self, texts: DataFrame) -> DataFrame:
        starts = F.transform("cuts", lambda span: span[0])
        ends = F.transform("cuts", lambda span: span[1])
        with_bounds = compute_once(
            texts, starts=F.sort_array(starts), ends=F.sort_array(ends)
        )
        edited = with_bounds.withColumn(
            "spans", _merge_spans(F.col("starts"), F.col("ends"))
        ).select(
            rank_to_id("rank").alias("doc_id"),
            F.length("text").cast("long").alias("n_bytes"),
            "spans",
            _remove_spans(F.col("text"), F.col("spans")).alias("kept"),
            F.coalesce("source_ids", F.array()).alias("source_ids"),
        )
        full_span = F.array(
            F.struct(
                F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")
            )
        )
        source_ids = F.array_compact(F.array(rank_to_id("source_rank")))
        duplicates = self.later_copies().select(
            rank_to_id("rank"), "n_bytes", full_span, F.lit(b""), source_ids
        )
        short_docs = self._documents.filter(F.col("short_text").isNotNull())
        return edited.union(duplicates).union(
            short_docs.select(
                rank_to_id("rank"), "n_bytes", F.array(), "short_text", F.array()
            )
        )

    def later_copies(self) -> DataFrame:
        """Return the ``rank`` and ``n_bytes`` of each exact duplicate of an earlier document (``source_rank``)."""
        originals = self._directory.filter(F.col("copies") > 1).select(
            "digest", F.col("rank").alias("source_rank")
        )
        joined = salted_join(self._indexed, originals, ["digest"], spread_by=["rank"])
        return joined.filter(F.col("rank") > F.col("source_rank"))


def rank_to_id(rank: str) -> Column:
    """Convert a rank column to a document id, mapping ``MAX_RANK`` to null."""
    return F.nullif(F.col(rank), F.lit(MAX_RANK))


def reading_order_keys(records: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return ``np.lexsort`` keys that sort spans by text number, then start offset."""
    return records["start"], records["number"]


def _emit_spans(
    spans_of: SpanExtractor, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), _BYTES_PER_BLOCK
        ):
            block = batch[row_slice].sort_by("number")
            spans_per_text = list(spans_of(block["text"].to_pylist()))
            keys, starts, lengths = map(np.concatenate, zip(*spans_per_text))
            text_indices = np.repeat(
                np.arange(len(block)), [len(spans[0]) for spans in spans_per_text]
            )
            home = block["number"].to_numpy().sum() % buckets

            spans = make_records(
                SPAN_DTYPE, len(keys), key=keys, start=starts, length=lengths, home=home
            )
            spans["number"], spans["rank"] = (
                block[name].to_numpy()[text_indices] for name in ("number", "rank")
            )
            _, first_indices, counts = np.unique(
                keys, return_index=True, return_counts=True
            )
            spans["count"][first_indices] = counts
            yield partition_records(
                spans,
                np.where(
                    spans["count"] > 0, (mix64(keys) % buckets).view(np.int64), home
                ),
            )


def _find_first_occurrences(bucket: pa.Table) -> Iterator[Columns]:
    spans = read_bucket(bucket, SPAN_DTYPE)
    order = np.argsort(spans["key"])
    _, sizes = find_runs(spans["key"][order])
    spans = spans.take(
        order[np.repeat(sizes > 1, sizes) | (spans["count"][order] != 1)]
    )

    is_deferred = spans["count"] == 0
    spans = spans.take(
        np.lexsort((*reading_order_keys(spans), spans["key"], is_deferred))
    )
    shared = make_records(
        SHARED_SPAN_DTYPE,
        len(spans),
        **{name: spans[name] for name in SPAN_DTYPE.names},
    )
    representatives = shared[: len(spans) - is_deferred.sum()]
    starts, sizes = find_runs(representatives["key"])
    representatives["count"] = np.add.reduceat(representatives["count"], starts).repeat(
        sizes
    )
    for name, _ in _LOCATION_FIELDS:
        representatives[f"source_{name}"] = representatives[name][starts].repeat(sizes)
    shared = shared.take(np.lexsort(reading_order_keys(shared)))
    yield partition_records(shared, shared["home"])


def _propagate_sources(home: pa.Table) -> np.ndarray:
    spans = read_bucket(home, SHARED_SPAN_DTYPE)
    spans = spans.take(np.lexsort((spans["count"] == 0, spans["key"])))
    starts, sizes = find_runs(spans["key"])
    for name in (
        "count",
        "source_number",
        "source_rank",
        "source_start",
        "source_length",
    ):
        spans[name] = spans[name][starts].repeat(sizes)
    return spans.take(np.lexsort(reading_order_keys(spans)))


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping and adjacent ranges, given their independently sorted starts and ends."""
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    return F.coalesce(
        F.arrays_zip(merged_starts, merged_ends).cast(_SPANS_TYPE), F.array()
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted byte spans from a text, using native Spark functions to avoid serializing it to Python."""

    def extract_gap(prev_span: Column, next_span: Column) -> Column:
        start = F.coalesce(prev_span["end"], F.lit(0))
        end = F.coalesce(next_span["start"], F.length(text))
        return F.substring(
            text, (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string")

    # ``concat_ws`` only joins strings. Both casts preserve every byte, even if a span boundary splits a character.
    return F.concat_ws(
        "", F.zip_with(F.array_prepend(spans, F.lit(None)), spans, extract_gap)
    ).cast("binary")
