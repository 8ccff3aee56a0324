from __future__ import annotations

import pytest


@pytest.fixture(autouse=True)
def small_batches_and_no_broadcasts(configure):
    """Split a few hundred rows across several Arrow batches and disable auto-broadcast to simulate large tables."""
    configure(
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
