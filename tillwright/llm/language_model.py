"""Document scoring with an n-gram language model stored in a log-frequency Bloom filter.

All n-grams in the training documents are counted without pruning, and each bucket of counts becomes one
shard of the filter. The filter is broadcast, and executors recover counts through repeated membership tests.
A filter larger than ``max_broadcast_bytes`` stays sharded and lookups are shuffled to the shards instead,
with identical results. Words and n-grams are identified by 64-bit hashes.

Each order is smoothed towards the next lower order with a Dirichlet prior (MacKay and Peto, 1995):
``P(w | h) = (c(h w) + prior * P(w | shorter h)) / (c(h) + prior)``, down to add-one unigrams. An n-gram's
level is capped at the levels of its prefix and suffix, which also eliminates most false positives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.arrays import mix64, concat_ranges, find_runs, slice_by_weight
from tillwright.llm.batches import Columns, map_batches
from tillwright.llm.documents import doc_id, utf8_text, hash_words
from tillwright.llm.log_frequency_filter import (
    LogFrequencyFilter,
    LogScale,
    build_shard,
    concat_shards,
)
from tillwright.llm.parcels import (
    PAYLOAD_SCHEMA,
    bucket_count,
    partition_records,
    map_buckets,
    serialize_records,
    read_bucket,
    make_records,
    deserialize_records,
)
from tillwright.workspace import materialize

# Words are never empty, so the hash of the empty string is free to use as the end token.
_END_TOKEN_HASH = np.array([xxhash.xxh3_64_intdigest(b"")], np.uint64)
_BYTES_PER_BLOCK = 6 << 20
_NGRAMS_PER_BUCKET = 3_000_000

_BLOCK_SCHEMA = "doc_ids array<long>, held_out array<boolean>, lengths array<long>, train_tokens long, words binary, tokens binary"
_SHARD_SCHEMA = "bucket long, words long, size long, bits binary"
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
_TOKEN_DTYPE = np.dtype([("word", "u4")])
_NGRAM_DTYPE = np.dtype([("key", "u8"), ("count", "u4"), ("is_word", "u1")])
_REQUEST_DTYPE = np.dtype(
    [("key", "u8"), ("count", "u4"), ("block", "i8"), ("place", "u4")]
)
_RESPONSE_DTYPE = np.dtype([("place", "u4"), ("value", "i8")])


@dataclass(frozen=True)
class LanguageModelConfig:
    """The n-gram ``order``, the weight of the Dirichlet ``prior`` in tokens, and the Bloom filter settings."""

    order: int = 2
    prior: float = 1000.0
    scale: LogScale = LogScale(2.0)
    bits_per_entry: float = 10.0
    max_broadcast_bytes: int = 128 << 20


@dataclass(frozen=True)
class _FittedModel:
    modelling: LanguageModelConfig
    n_tokens: int
    n_words: int

    def add_one(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.n_tokens + self.n_words + 1)

    def top_levels(self, keys: np.ndarray) -> np.ndarray:
        return np.full(len(keys), self.modelling.scale.levels(self.n_tokens), np.int16)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    modelling: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Train on the rows that aren't ``held_out``, then score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Each output row has
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two
    log10 probabilities: ``score`` from the model, and ``base_score`` from add-one unigrams with exact counts.

    Null or empty text yields only the end token, and long texts are not truncated. Rows with null or duplicate
    ids are each counted and scored. A null ``held_out`` is treated as false. Without training rows, all scores are 0.
    """
    input_df = docs.select(doc_id(), F.coalesce(held_out, F.lit(False)), utf8_text())
    blocks_df = map_batches(input_df, _encode_blocks, _BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )
    blocks_df = materialize(blocks_df, bulky=True)
    total_tokens = F.sum(
        F.aggregate("lengths", F.lit(0).cast("long"), lambda acc, length: acc + length)
    )
    n_tokens, n_train_tokens = (
        total or 0
        for total in blocks_df.agg(total_tokens, F.sum("train_tokens")).first()
    )
    buckets = bucket_count(docs, n_tokens * modelling.order, _NGRAMS_PER_BUCKET)

    ngrams_df = map_batches(
        blocks_df, partial(_count_ngrams, modelling.order, buckets), PAYLOAD_SCHEMA
    )
    shards_df = materialize(
        map_buckets(
            ngrams_df, buckets, partial(_build_filter_shard, modelling), _SHARD_SCHEMA
        ),
        bulky=True,
    )
    vocab_size, n_bytes = (
        total or 0 for total in shards_df.agg(F.sum("words"), F.sum("size")).first()
    )
    fitted = _FittedModel(modelling, n_train_tokens, vocab_size)

    count_requests_df = map_batches(
        blocks_df,
        partial(_emit_lookup_requests, _Block.word_counts, buckets),
        PAYLOAD_SCHEMA,
    )
    enriched_df = _join_responses(
        blocks_df,
        map_buckets(count_requests_df, buckets, _lookup_counts, PAYLOAD_SCHEMA),
        "counts",
    )
    broadcast_filter = None
    if n_bytes <= modelling.max_broadcast_bytes:
        broadcast_filter = docs.sparkSession.sparkContext.broadcast(
            _collect_filter(shards_df, buckets)
        )
    else:
        level_requests_df = map_batches(
            blocks_df,
            partial(
                _emit_lookup_requests,
                lambda block: (block.keys(modelling.order), 0),
                buckets,
            ),
            PAYLOAD_SCHEMA,
        )
        level_requests_df = level_requests_df.unionByName(
            shards_df.select("bucket", "bits"), allowMissingColumns=True
        )
        enriched_df = _join_responses(
            enriched_df,
            map_buckets(
                level_requests_df,
                buckets,
                partial(_lookup_levels, fitted),
                PAYLOAD_SCHEMA,
            ),
            "levels",
        )
    return map_batches(
        enriched_df, partial(_score_blocks, fitted, broadcast_filter), _SCORE_SCHEMA
    )


class _Block:
    """A few megabytes of dictionary-encoded documents: distinct word hashes, and tokens as indices into them."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self.row = row
        self.words = np.frombuffer(row["words"][0].as_py(), np.uint64)
        self.tokens = deserialize_records([row["tokens"][0].as_py()], _TOKEN_DTYPE)[
            "word"
        ].astype(np.intp)
        self.lengths = row["lengths"].flatten().to_numpy()
        self.trains = (
            ~row["held_out"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .repeat(self.lengths)
        )

    def grams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n from 2 to ``order``, yield the key of the n-gram ending at each token and a validity mask.

        An n-gram is valid if it does not cross a document boundary.
        """
        keys = token_hashes = self.words[self.tokens]
        positions = concat_ranges(np.zeros_like(self.lengths), self.lengths)
        for length in range(2, order + 1):
            keys = mix64(np.roll(keys, 1)) + token_hashes
            yield keys, positions >= length - 1

    def keys(self, order: int) -> np.ndarray:
        """Return the sorted distinct keys of all words and n-grams."""
        keys = np.sort(
            np.concatenate(
                [self.words, *(keys[is_valid] for keys, is_valid in self.grams(order))]
            )
        )
        return keys[find_runs(keys)[0]]

    def word_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return every word hash and its count in the block's training documents."""
        return self.words, np.bincount(
            self.tokens[self.trains], minlength=len(self.words)
        )

    def answers(self, column_name: str) -> np.ndarray:
        """Return the lookup responses stored in ``column_name``, in request order."""
        responses = deserialize_records(
            self.row[column_name][0].as_py(), _RESPONSE_DTYPE
        )
        values = np.empty(len(responses), np.int64)
        values[responses["place"]] = responses["value"]
        return values


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[_Block]:
    return (
        _Block(batch.slice(row, 1)) for batch in batches for row in range(len(batch))
    )


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for chunk in slice_by_weight(
            pc.binary_length(batch[2]).to_numpy(), _BYTES_PER_BLOCK
        ):
            ids, held_out, texts = batch[chunk].columns
            token_hashes = [
                np.concatenate([hash_words(text.as_py()), _END_TOKEN_HASH])
                for text in texts
            ]
            lengths = np.array(list(map(len, token_hashes)))
            encoded = pa.array(np.concatenate(token_hashes)).dictionary_encode()
            tokens = serialize_records(encoded.indices.to_numpy().view(_TOKEN_DTYPE))
            n_train_tokens = lengths[~held_out.to_numpy(zero_copy_only=False)].sum()
            words = encoded.dictionary.to_numpy().tobytes()
            yield [ids.to_pylist()], [held_out.to_pylist()], [lengths], [
                n_train_tokens
            ], [words], [tokens]


def _count_ngrams(
    order: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in _iter_blocks(batches):
        higher_order_counts = [
            np.unique(keys[is_valid & block.trains], return_counts=True)
            for keys, is_valid in block.grams(order)
        ]
        keys, counts = map(
            np.concatenate, zip(block.word_counts(), *higher_order_counts)
        )
        ngrams = make_records(
            _NGRAM_DTYPE,
            len(keys),
            key=keys,
            count=counts,
            is_word=np.arange(len(keys)) < len(block.words),
        )
        ngrams = ngrams.compress(counts)
        yield partition_records(ngrams, ngrams["key"] % buckets)


def _sum_counts_by_key(
    records: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the records sorted by key, the number of records per key, and the total count per key."""
    records = records.take(np.argsort(np.ascontiguousarray(records["key"])))
    starts, sizes = find_runs(records["key"])
    return records, sizes, np.add.reduceat(records["count"].astype(np.int64), starts)


def _build_filter_shard(
    modelling: LanguageModelConfig, bucket: pa.Table
) -> Iterator[Columns]:
    ngrams, sizes, counts = _sum_counts_by_key(read_bucket(bucket, _NGRAM_DTYPE))
    ngrams = ngrams.take(sizes.cumsum() - 1)
    bits = build_shard(
        ngrams["key"], modelling.scale.levels(counts), modelling.bits_per_entry
    )
    yield [bucket["bucket"][0].as_py()], [np.count_nonzero(ngrams["is_word"])], [
        len(bits)
    ], [bits]


def _collect_filter(
    shards_df: DataFrame, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    sizes = dict(shards_df.select("bucket", "size").collect())
    bits = shards_df.select("bucket", "bits").toLocalIterator()
    return concat_shards([sizes.get(bucket, 0) for bucket in range(buckets)], bits)


def _emit_lookup_requests(
    about: Callable[[_Block], tuple], buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Partition each block's distinct keys by bucket, so even a hot key is requested only once per block."""
    for block in _iter_blocks(batches):
        keys, counts = about(block)
        block_id = block.row["block"][0].as_py()
        positions = np.arange(len(keys))
        yield partition_records(
            make_records(
                _REQUEST_DTYPE,
                len(keys),
                key=keys,
                count=counts,
                block=block_id,
                place=positions,
            ),
            keys % buckets,
        )


def _build_responses(requests: np.ndarray, values: np.ndarray) -> Columns:
    order = np.argsort(np.ascontiguousarray(requests["place"]))
    responses = make_records(
        _RESPONSE_DTYPE, len(order), place=requests["place"][order], value=values[order]
    )
    return partition_records(responses, requests["block"][order])


def _lookup_counts(bucket: pa.Table) -> Iterator[Columns]:
    requests, sizes, counts = _sum_counts_by_key(read_bucket(bucket, _REQUEST_DTYPE))
    yield _build_responses(requests, counts.repeat(sizes))


def _lookup_levels(fitted: _FittedModel, bucket: pa.Table) -> Iterator[Columns]:
    bits = b"".join(bucket["bits"].drop_null().to_pylist())
    requests = read_bucket(bucket, _REQUEST_DTYPE)
    shard = LogFrequencyFilter(*concat_shards([len(bits)], [(0, bits)]))
    yield _build_responses(
        requests, shard.levels(requests["key"], fitted.top_levels(requests))
    )


def _join_responses(
    blocks_df: DataFrame, responses_df: DataFrame, column_name: str
) -> DataFrame:
    block_responses_df = responses_df.groupBy(F.col("bucket").alias("block")).agg(
        F.collect_list("parcel").alias(column_name)
    )
    return blocks_df.join(block_responses_df.hint("shuffle_hash"), "block")


def _score_blocks(
    fitted: _FittedModel, shared: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in _iter_blocks(batches):
        order = fitted.modelling.order
        get_levels = (
            LogFrequencyFilter(*shared.value).levels
            if shared
            else _make_level_lookup(block, order)
        )
        counts = block.answers("counts")
        starts = block.lengths.cumsum() - block.lengths
        yield (
            block.row["doc_ids"].flatten(),
            block.row["held_out"].flatten(),
            block.lengths,
            np.add.reduceat((counts > 0)[block.tokens], starts, dtype=np.int64),
            np.full(len(starts), fitted.n_tokens),
            np.add.reduceat(np.log10(fitted.add_one(counts))[block.tokens], starts),
            np.add.reduceat(
                np.log10(_token_probabilities(fitted, block, get_levels)), starts
            ),
        )


def _make_level_lookup(
    block: _Block, order: int
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    requested_keys = block.keys(order)
    levels = block.answers("levels")
    return lambda keys, max_levels: np.minimum(
        levels.take(np.searchsorted(requested_keys, keys), mode="clip"), max_levels
    )


def _token_probabilities(
    fitted: _FittedModel,
    block: _Block,
    get_levels: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return each token's probability given up to ``order - 1`` preceding tokens in its document."""
    scale = fitted.modelling.scale
    prior = fitted.modelling.prior
    levels = get_levels(block.words, fitted.top_levels(block.words))[block.tokens]
    probabilities = fitted.add_one(scale.counts(levels))
    for keys, is_valid in block.grams(fitted.modelling.order):
        context_levels = np.roll(levels, 1) * is_valid
        levels = get_levels(keys, np.minimum(context_levels, levels))
        probabilities = (scale.counts(levels) + prior * probabilities) / (
            scale.counts(context_levels) + prior
        )
    return probabilities
