"""Pack documents into training sequences in Hilbert curve order.

Each document is represented as a hashed bag of tokens and randomly projected to a few dimensions.
Sorting by the Hilbert key of that point places similar documents next to each other. The sorted
documents are concatenated into one token stream and split every ``sequence_length`` tokens, so only
the last sequence needs padding.

Only keys and lengths are range-sorted. Token ids are computed once and shuffled once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.arrays import concat_ranges
from tillwright.llm.batches import Columns, map_batches, apply_scalar_udf
from tillwright.llm.documents import doc_id, text_or_empty
from tillwright.llm.hilbert import hilbert_keys
from tillwright.llm.logistic import sigmoid
from tillwright.llm.tokenizing import Encoder
from tillwright.operators.running import add_running_totals
from tillwright.workspace import materialize

_NUM_HASHED_FEATURES = 1021
_KEY_BITS = 60
_TOKENIZED_SCHEMA = (
    "doc_id long, doc_tokens long, curve_key long, checksum long, ids binary"
)
_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, curve_key long, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. The ``tokenizers`` file is read on the driver; ``end_id`` is appended to each document."""

    tokenizer_file: str
    end_id: int
    sequence_length: int = 2048
    dimensions: int = 6
    seed: int = 0


def pack_documents(docs: DataFrame, packing: PackingConfig) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per chunk.

    A chunk holds ``length`` of its document's ``doc_tokens`` token ids, beginning at ``start`` and stored
    in ``ids`` as little-endian uint32. It is located at ``offset`` in sequence ``sequence_id``; both are
    zero-based with no gaps. ``doc_id`` and ``curve_key`` come from the document.

    A null or empty text yields only the end id, and a long text spans as many sequences as needed. Ties
    on the curve key are broken by ascending id, nulls first. Every row is packed, including duplicates.
    """
    tokenizer_json = Path(packing.tokenizer_file).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast({"definition": tokenizer_json})
    tokenized = map_batches(
        docs.select(doc_id(), text_or_empty()),
        partial(_tokenize, shared, packing),
        _TOKENIZED_SCHEMA,
    )
    tokenized = materialize(
        tokenized.withColumn("row", F.monotonically_increasing_id()), bulky=True
    )

    sort_keys = ["curve_key", "doc_id", "checksum", "row"]
    running_totals = add_running_totals(
        tokenized.drop("ids"), [], sort_keys, {"tokens": F.col("doc_tokens")}
    )
    doc_offsets = running_totals.select(
        "row", (F.col("running_tokens") - F.col("doc_tokens")).alias("place")
    )
    # Use a shuffle hash join so the rows carrying token ids are streamed without being sorted.
    with_offsets = tokenized.join(doc_offsets.hint("shuffle_hash"), "row")
    return map_batches(
        with_offsets,
        partial(_split_into_chunks, packing.sequence_length),
        _CHUNK_SCHEMA,
    )


def assemble_sequences(
    chunks: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence with its ``input_ids`` and the ordered ``doc_ids`` and ``lengths`` of its chunks.

    A short sequence is padded to ``sequence_length``, unless its own length is a power of two.
    """

    def concat_and_pad(parts: list[bytes]) -> np.ndarray:
        ids = np.frombuffer(b"".join(parts), "<u4").astype(np.int32)
        pad_length = 0 if len(ids).bit_count() == 1 else sequence_length - len(ids)
        return np.pad(ids, (0, pad_length), constant_values=pad_id)

    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    grouped = chunks.groupBy("sequence_id").agg(sorted_chunks)
    return grouped.select(
        "sequence_id",
        apply_scalar_udf(concat_and_pad, "array<int>", F.col("pieces.ids")).alias(
            "input_ids"
        ),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _get_cached_encoder(shared: Broadcast) -> Encoder:
    """Return the worker's encoder, stored in its copy of the broadcast so the word cache persists across tasks."""
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(shared.value["definition"])
    return shared.value["encoder"]


def _tokenize(
    shared: Broadcast, packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    projection = np.random.RandomState(packing.seed).standard_normal(
        (packing.dimensions, _NUM_HASHED_FEATURES)
    )
    bits = _KEY_BITS // max(packing.dimensions, 2)
    for batch in batches:
        lengths, points, serialized_ids = [], [], []
        for ids in _get_cached_encoder(shared).encode(batch[1]):
            ids = np.append(ids, packing.end_id)
            # The square roots of the relative feature frequencies form a unit vector.
            frequencies = np.bincount(
                ids % _NUM_HASHED_FEATURES, minlength=_NUM_HASHED_FEATURES
            ) / len(ids)
            points.append(projection @ np.sqrt(frequencies))
            lengths.append(len(ids))
            serialized_ids.append(
                ids.astype("<u2" if ids.max() < 2**16 else "<u4").tobytes()
            )
        keys = hilbert_keys(
            (sigmoid(np.array(points)) * (2**bits - 1)).astype(np.int64), bits
        )
        yield batch[0], lengths, keys, list(
            map(zlib.crc32, serialized_ids)
        ), serialized_ids


def _split_into_chunks(
    sequence_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        offsets, sizes = batch["place"].to_numpy(), batch["doc_tokens"].to_numpy()
        first = offsets // sequence_length
        last = (offsets + sizes - 1) // sequence_length
        rows, seq_ids = np.repeat(
            np.arange(len(offsets)), last - first + 1
        ), concat_ranges(first, last - first + 1)
        relative_offsets = offsets[rows] - seq_ids * sequence_length
        starts, stops = np.maximum(-relative_offsets, 0), np.minimum(
            sequence_length - relative_offsets, sizes[rows]
        )

        buffers = [value.as_buffer() for value in batch["ids"]]
        ids = [
            np.frombuffer(buffer, f"<u{buffer.size // size}")
            for buffer, size in zip(buffers, sizes)
        ]
        chunks = [
            ids[i][start:stop].astype("<u4").tobytes()
            for i, start, stop in zip(rows, starts, stops)
        ]
        doc_ids = batch["doc_id"].take(rows)
        keys = batch["curve_key"].take(rows)
        yield doc_ids, starts, stops - starts, sizes[rows], seq_ids, np.maximum(
            relative_offsets, 0
        ), keys, chunks
