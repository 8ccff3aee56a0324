"""Production settings shared by the reports in ``queries`` and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame

from tillwright.llm.documents import in_fold
from tillwright.llm.mixing import MixConfig
from tillwright.llm.packing import PackingConfig
from tillwright.llm.tables import read_labels
from tillwright.llm.toxicity import ToxicityModel, fit_toxicity

SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 3}
MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.5, max_copies=2)


def packing(tokenizer_dir: str | None = None) -> PackingConfig:
    """Return the config for 2,048-token byte-level BPE sequences. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return PackingConfig(
        os.path.join(vocab_dir, "byte_bpe_50k.json"), end_id=1, sequence_length=2048
    )


def held_out_from_toxicity() -> Column:
    """Return a predicate for the quarter of documents whose labels are held out to evaluate the classifier."""
    return in_fold(4, 2)


def held_out_from_language_model() -> Column:
    """Return a predicate for the one seventh of documents held out from language model training."""
    return in_fold(7, 2)


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the labels in ``data_dir``, excluding the holdout set."""
    return fit_toxicity(
        docs, read_labels(docs.sparkSession, data_dir).filter(~held_out_from_toxicity())
    )
