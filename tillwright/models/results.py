"""Store model results together with their evaluation metrics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwright.sources.store import Store

RESULTS, ASSESSMENT = "results", "assessment"


def store_with_evaluation(
    results: DataFrame, evaluate: Callable[[DataFrame], DataFrame], output: str | None
) -> DataFrame:
    """Write the ``RESULTS`` and ``ASSESSMENT`` tables to ``output`` in one load and return the stored results."""
    with Store.open(results.sparkSession, output).load() as load:
        load.replace(RESULTS, results)
        stored = load.written(RESULTS)
        load.replace(ASSESSMENT, evaluate(stored))
    return stored
