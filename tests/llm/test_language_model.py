from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, make_edge_case_rows, generate_text, words
from tests.support.compare import assert_same_rows
from tillwright.llm.language_model import LanguageModelConfig, score_documents
from tillwright.llm.log_frequency_filter import (
    LogFrequencyFilter,
    LogScale,
    build_shard,
    concat_shards,
)


def reference_scores(
    rows: list[tuple], held_out: list[bool], config: LanguageModelConfig
) -> list[tuple]:
    """Score rows with a dictionary-backed reference n-gram model, quantizing counts in powers of two."""
    texts = [[*(row[1] or "").encode().lower().split(), None] for row in rows]

    def get_ngrams(text: list, end: int) -> list[tuple]:
        return [
            tuple(text[end + 1 - n : end + 1])
            for n in range(1, min(config.order, end + 1) + 1)
        ]

    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    counts = Counter(
        ngram
        for text in train_texts
        for end in range(len(text))
        for ngram in get_ngrams(text, end)
    )
    n_tokens = sum(map(len, train_texts))
    denominator = n_tokens + sum(len(ngram) == 1 for ngram in counts) + 1

    def get_quantized_count(ngram: tuple) -> float:
        lower_bound = 2 ** counts[ngram].bit_length() // 2
        return math.sqrt(lower_bound * (2 * lower_bound - 1))

    def estimate_probability(unigram: tuple, *higher_order_ngrams: tuple) -> float:
        prob = (get_quantized_count(unigram) + 1) / denominator
        for ngram in higher_order_ngrams:
            prob = (get_quantized_count(ngram) + config.prior * prob) / (
                get_quantized_count(ngram[:-1]) + config.prior
            )
        return prob

    results = []
    for row, text, is_held_out in zip(rows, texts, held_out):
        base_score = sum(
            math.log10((counts[token,] + 1) / denominator) for token in text
        )
        score = sum(
            math.log10(estimate_probability(*get_ngrams(text, end)))
            for end in range(len(text))
        )
        results.append(
            (
                row[0],
                is_held_out,
                len(text),
                sum(counts[token,] > 0 for token in text),
                n_tokens,
                base_score,
                score,
            )
        )
    return results


def test_filter_never_underestimates_and_rarely_overestimates_levels():
    rng, scale = np.random.default_rng(0), LogScale()
    keys = rng.integers(0, 2**64, 100_000, np.uint64)
    counts = rng.zipf(2, 100_000) * (np.arange(100_000) % 2)
    shards = [
        build_shard(keys[keys % 3 == n], scale.levels(counts[keys % 3 == n]), 10)
        for n in range(3)
    ]
    frequency_filter = LogFrequencyFilter(
        *concat_shards(list(map(len, shards)), enumerate(shards))
    )
    level_errors = frequency_filter.levels(keys, np.full(len(keys), 60)) - scale.levels(
        counts
    )
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.025
    assert scale.levels(np.array([0, 1, 2, 3, 4, 1023, 1024])).tolist() == [
        0,
        1,
        2,
        2,
        3,
        10,
        11,
    ]


@pytest.mark.parametrize(
    "order, max_broadcast_bytes", [(1, 2**30), (2, 2**30), (3, 2**30), (3, 0)]
)
def test_oversized_filter_matches_reference_scores(spark, order, max_broadcast_bytes):
    rows = [
        *make_edge_case_rows(),
        *[(n, generate_text(n % 50, n % 80)) for n in range(300)],
    ]
    config = LanguageModelConfig(
        order, prior=5.0, bits_per_entry=1000, max_broadcast_bytes=max_broadcast_bytes
    )
    scored_df = score_documents(
        documents(spark, rows), F.col("doc_id") % 7 == 2, config
    )
    assert_same_rows(
        scored_df,
        reference_scores(rows, [(row[0] or 0) % 7 == 2 for row in rows], config),
    )


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    phrases = [words(6, seed) for seed in range(40)]
    texts = [
        [word for phrase in random.Random(n).choices(phrases, k=60) for word in phrase]
        for n in range(300)
    ]
    texts.append(random.Random(0).sample(texts[-1], len(texts[-1])))
    docs = documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    held_out = F.col("doc_id") >= 299
    scored_df = score_documents(docs, held_out)
    ordered, shuffled = scored_df.filter("held_out").orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 2 * ordered.score
    assert_same_rows(
        scored_df,
        score_documents(docs, held_out, LanguageModelConfig(max_broadcast_bytes=0)),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, -1])
def test_handles_empty_training_set(spark, max_broadcast_bytes):
    config = LanguageModelConfig(max_broadcast_bytes=max_broadcast_bytes)
    scored_df = score_documents(
        documents(spark, [(1, "two words")]), F.lit(True), config
    )
    assert_same_rows(scored_df, [(1, True, 3, 0, 0, 0.0, 0.0)])
    assert score_documents(documents(spark, []), F.lit(False), config).collect() == []
