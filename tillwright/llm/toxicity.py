"""A toxicity classifier on character n-grams whose features are scaled by naive Bayes log-count ratios.

The model follows Wang and Manning, "Baselines and bigrams" (2012), with a logistic loss so that scores
are probabilities. Features are binary n-gram indicators over the whole text. Only n-grams positively
associated with toxicity get a weight, so padding abuse with harmless text can't dilute its score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.arrays import find_runs
from tillwright.llm.batches import Columns, iter_rows, map_batches, apply_batch_udf
from tillwright.llm.documents import doc_id, text_or_empty
from tillwright.llm.logistic import fit_logistic, sigmoid
from tillwright.llm.parcels import (
    PAYLOAD_SCHEMA,
    bucket_count,
    partition_records,
    map_buckets,
    read_bucket,
    make_records,
)
from tillwright.workspace import materialize

THRESHOLD = 0.3

_FEATURE_BITS = 22
_NUM_FEATURES = 1 << _FEATURE_BITS
# Sentinel feature counted once per document, so class counts are computed in the same pass.
_DOC_COUNT_FEATURE = _NUM_FEATURES
_HASH_MULTIPLIER = 0x9E3779B1
_PRIOR_SHARE = 0.1
_EXAMPLES_PER_BUCKET = 1000
_COUNTS_DTYPE = np.dtype([("feature", "i4"), ("clean", "i4"), ("toxic", "i4")])
_COUNTS_SCHEMA = "feature int, clean long, toxic long"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The three ``max_*`` limits apply regardless of corpus size.

    Log-count ratios are computed from up to ``max_examples`` labels, sampled by id hash. Of the n-grams
    whose G statistic against the label is at least ``min_evidence``, the top ``max_features`` get a weight.
    The weights are fitted on a subsample whose feature matrix has about ``max_entries`` non-zero entries.
    """

    gram_lengths: tuple[int, ...] = (4, 5, 6, 7)
    max_examples: int = 200_000
    max_features: int = 50_000
    max_entries: int = 4_000_000
    min_evidence: float = 16.0
    penalty: float = 5.0


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed n-gram features and their log-odds contributions (fitted weight times log-count ratio)."""

    gram_lengths: tuple[int, ...]
    features: np.ndarray
    effects: np.ndarray
    bias: float

    def score(self) -> Column:
        """Return the probability that a row's full ``text`` is toxic. Null and empty texts get the base rate."""
        return apply_batch_udf(self._score_batch, "double", text_or_empty())

    def _score_batch(self, texts: pa.Array) -> np.ndarray:
        feature_indices = _lookup_feature_indices(
            self.gram_lengths, self.features, texts
        )
        return sigmoid(
            np.array([self.effects[indices].sum() for indices in feature_indices])
            + self.bias
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents in ``labels`` (``doc_id``, ``toxic``) without shuffling any text.

    Labels with a null id or value are ignored, and conflicting labels resolve to toxic. Duplicate rows
    are each counted. If either class has no examples, the model predicts the smoothed toxic rate for
    every text, which is below ``THRESHOLD`` when there are no toxic examples.
    """
    valid_labels = labels.select(
        doc_id(), (F.col("toxic").cast("int") == 1).cast("int").alias("toxic")
    ).dropna()
    sampled_labels = _sample_labels(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        config.max_examples,
    )
    examples = docs.select(doc_id(), text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )

    buckets = bucket_count(docs, sampled_labels.count(), _EXAMPLES_PER_BUCKET)
    partial_counts = map_batches(
        examples.drop("doc_id"),
        partial(_count_document_frequencies, config.gram_lengths, buckets),
        PAYLOAD_SCHEMA,
    )
    counts = materialize(
        map_buckets(partial_counts, buckets, _sum_feature_counts, _COUNTS_SCHEMA)
    )
    _, n_clean, n_toxic = counts.filter(
        F.col("feature") == _DOC_COUNT_FEATURE
    ).first() or (None, 0, 0)
    if not n_clean or not n_toxic:
        prior_odds = (n_toxic + _PRIOR_SHARE) / (n_clean + 1 - _PRIOR_SHARE)
        return ToxicityModel(
            config.gram_lengths, np.zeros(0, int), np.zeros(0), math.log(prior_odds)
        )

    selected = (
        _select_features(counts, n_clean, n_toxic, config).toArrow().sort_by("feature")
    )
    features = selected["feature"].to_numpy()
    ratios = selected["ratio"].to_numpy()
    downsample_factor = max(
        1, math.ceil(selected["entries"].to_numpy().sum() / config.max_entries)
    )
    feature_indices = apply_batch_udf(
        partial(_lookup_feature_indices, config.gram_lengths, features),
        "array<int>",
        F.col("text"),
    )
    sample = examples.filter(F.pmod(F.hash("doc_id"), F.lit(downsample_factor)) == 0)
    matrix = sample.select(
        "doc_id",
        F.xxhash64("text").alias("content"),
        "toxic",
        feature_indices.alias("present"),
    )
    matrix = (
        matrix.distinct()
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("content", "ascending")])
    )

    rows = np.repeat(
        np.arange(len(matrix)), pc.list_value_length(matrix["present"]).to_numpy()
    )
    columns = pc.list_flatten(matrix["present"]).to_numpy().astype(np.intp)
    weights, bias = fit_logistic(
        rows, columns, ratios, matrix["toxic"].to_numpy(), config.penalty
    )
    return ToxicityModel(config.gram_lengths, features, weights * ratios, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (0 or 1) for every row, including null ids and duplicates."""
    scored = docs.select(doc_id(), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(model.score() < threshold)


def hash_ngrams(text: str, gram_lengths: tuple[int, ...]) -> np.ndarray:
    """Hash each character n-gram to a feature id, after lowercasing the text and padding both ends with a space."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    ngram_hashes = []
    for length in range(1, max(gram_lengths) + 1):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[length - 1 :]
        ) * _HASH_MULTIPLIER
        if length in gram_lengths:
            ngram_hashes.append(hashes)
    return np.concatenate(ngram_hashes) >> (32 - _FEATURE_BITS)


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` labels with the lowest id hashes, pre-filtering to about twice that many."""
    uniform_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    return materialize(
        labels.filter(uniform_hash * labels.count() <= 2 * sample_size)
        .orderBy(uniform_hash, "doc_id")
        .limit(sample_size)
    )


def _count_document_frequencies(
    gram_lengths: tuple[int, ...], buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Count the clean and toxic documents containing each feature within one partition."""
    counts = np.zeros((2, _NUM_FEATURES + 1), np.int32)
    for text, toxic in iter_rows(batches):
        # NumPy fancy indexing increments a repeated index only once, so each document counts once.
        counts[toxic][
            np.append(hash_ngrams(text, gram_lengths), _DOC_COUNT_FEATURE)
        ] += 1
    (seen,) = counts.any(axis=0).nonzero()
    partial_counts = make_records(
        _COUNTS_DTYPE,
        len(seen),
        feature=seen,
        clean=counts[0, seen],
        toxic=counts[1, seen],
    )
    yield partition_records(partial_counts, seen * buckets // (_NUM_FEATURES + 1))


def _sum_feature_counts(bucket: pa.Table) -> Iterator[Columns]:
    partial_counts = read_bucket(bucket, _COUNTS_DTYPE)
    min_feature = partial_counts["feature"].min()
    sums = np.array(
        [
            np.bincount(partial_counts["feature"] - min_feature, partial_counts[name])
            for name in ("clean", "toxic")
        ],
        np.int64,
    )
    (seen,) = sums.any(axis=0).nonzero()
    yield min_feature + seen, *sums[:, seen]


def _select_features(
    counts: DataFrame, n_clean: int, n_toxic: int, config: TrainingConfig
) -> DataFrame:
    """Select the top toxic features by G statistic, with their smoothed toxic-to-clean log-count ratios."""
    toxic_share = n_toxic / (n_clean + n_toxic)
    toxic, clean = F.col("toxic"), F.col("clean")

    def log_likelihood_ratio(toxic: Column, clean: Column) -> Column:
        cells = (toxic, toxic_share), (clean, 1 - toxic_share)
        return sum(
            F.when(n > 0, n * F.log(n / (toxic + clean) / share)).otherwise(0.0)
            for n, share in cells
        )

    g_statistic = 2 * (
        log_likelihood_ratio(toxic, clean)
        + log_likelihood_ratio(n_toxic - toxic, n_clean - clean)
    )
    ratio = F.log((toxic + 2 * toxic_share) / n_toxic) - F.log(
        (clean + 2 * (1 - toxic_share)) / n_clean
    )
    candidates = counts.filter(
        (F.col("feature") != _DOC_COUNT_FEATURE)
        & (ratio > 0)
        & (g_statistic >= config.min_evidence)
    )
    top_features = candidates.orderBy(g_statistic.desc(), "feature").limit(
        config.max_features
    )
    return top_features.select(
        "feature", ratio.alias("ratio"), (toxic + clean).alias("entries")
    )


def _lookup_feature_indices(
    gram_lengths: tuple[int, ...], features: np.ndarray, texts: pa.Array
) -> list[np.ndarray]:
    """For each text, return the indices into the sorted ``features`` array of the features it contains."""
    is_known = np.zeros(_NUM_FEATURES, bool)
    is_known[features] = True
    feature_indices = []
    for text in texts:
        ngram_hashes = hash_ngrams(text.as_py(), gram_lengths)
        matched = np.sort(ngram_hashes[is_known.take(ngram_hashes)])
        feature_indices.append(
            np.searchsorted(features, matched[find_runs(matched)[0]]).astype(np.int32)
        )
    return feature_indices
