"""Toxicity classifier tests. All toxic documents here are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpora import documents, make_edge_case_rows, generate_text, words
from tests.support.compare import assert_same_rows
from tillwright.llm.logistic import fit_logistic, sigmoid
from tillwright.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

INSULTS = ["blockhead", "nitwit", "buffoon", "oafish"]


def make_text(doc_id: int) -> str:
    """Generate a document's text, inserting two insults if ``doc_id`` is a multiple of 8."""
    rng = random.Random(doc_id)
    tokens = words(20 + doc_id % 200, doc_id)
    for insult in rng.sample(INSULTS, 2 * (doc_id % 8 == 0)):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


def make_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def examples(spark):
    # Flip 2% of the labels to simulate label noise.
    labels = [(n, int((n % 8 == 0) != (n % 50 == 1))) for n in range(3000)] + [
        (None, 1),
        (1, None),
        (8, 1),
    ]
    return documents(
        spark, [(n, make_text(n)) for n in range(3000)] + make_edge_case_rows()
    ), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples)


def held_out_accuracy(spark, model) -> float:
    predictions = score_toxicity(
        documents(spark, [(n, make_text(n)) for n in range(4000, 4800)]), model
    ).collect()
    return np.mean([row.predicted == (row.doc_id % 8 == 0) for row in predictions])


def test_held_out_accuracy(spark, model):
    assert held_out_accuracy(spark, model) >= 0.99


def test_capped_training_sample_preserves_accuracy(spark, examples):
    assert (
        held_out_accuracy(
            spark,
            fit_toxicity(
                *examples, TrainingConfig(max_examples=1500, max_entries=4000)
            ),
        )
        >= 0.99
    )


def test_model_is_independent_of_partitioning(spark, examples, model):
    docs_df = documents(spark, [(n, make_text(n)) for n in range(50)])
    retrained_model = fit_toxicity(*(df.repartition(5) for df in examples))
    assert_same_rows(
        score_toxicity(docs_df, model), score_toxicity(docs_df, retrained_model)
    )


def test_drops_long_text_ending_in_insults_and_keeps_edge_case_rows(spark, model):
    docs_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            (1, f"{generate_text(30_000, 7)} You NITWIT, you Buffoon!"),
        ],
    )
    assert_same_rows(
        drop_toxic(docs_df, model), documents(spark, make_edge_case_rows())
    )
    assert [0 < row.score < 1 for row in score_toxicity(docs_df, model).collect()] == [
        True
    ] * (len(make_edge_case_rows()) + 1)


@pytest.mark.parametrize(
    "marks", [[], [(9000, 0), (9003, 0)], [(9000 + n, int(n == 3)) for n in range(7)]]
)
def test_uninformative_labels_drop_no_documents(spark, marks):
    docs_df = documents(spark, make_edge_case_rows())
    assert drop_toxic(
        docs_df, fit_toxicity(docs_df, make_labels_df(spark, marks))
    ).count() == len(make_edge_case_rows())


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        score_toxicity(
            empty_df, fit_toxicity(empty_df, make_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )


def test_logistic_regression_recovers_class_probabilities():
    labels = np.array([1] * 8 + [0] * 2 + [1] + [0] * 9)
    (weight,), bias = fit_logistic(
        np.arange(10), np.zeros(10, int), np.array([2.0]), labels, penalty=0.0
    )
    assert [sigmoid(bias), sigmoid(bias + 2 * weight)] == pytest.approx(
        [0.1, 0.8], abs=1e-3
    )
