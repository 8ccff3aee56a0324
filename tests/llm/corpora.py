"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "né",
    "ru",
    "sha",
    "ti",
    "vö",
    "wen",
    "zu",
    "pra",
    "dol",
    "語",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """row identity others node root parent score size group copies digest rank start end count findings
    length offset ids block bucket content tile shard space kept predicted held_out toxic a.b""".split()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows covering null, empty, blank and very long texts, null and duplicate ids, and a duplicate row."""
    texts = [None, "", " \t\r\n\x0b\x0c", "One", "Two WORDS"]
    texts += [
        "nul\x00byte and\N{NO-BREAK SPACE}wide\N{EM SPACE}space 😀",
        generate_text(40_000, 1),
    ]
    duplicate_row = (first_id + 50, generate_text(70, 2), "b")
    same_id_rows = [(first_id + 51, generate_text(60, seed), "a") for seed in (3, 4)]
    null_id_rows = [(None, generate_text(80, 5), None), (None, None, None)]
    return [(first_id + n, text, "a") for n, text in enumerate(texts)] + [
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        *null_id_rows,
    ]


def with_conflicting_columns(df):
    return df.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def documents(spark, rows: list[tuple]):
    """Build a multi-partition DataFrame from ``(id, text[, source])`` rows, adding conflicting columns."""
    ids, texts, sources = ([(*row, "a")[field] for row in rows] for field in range(3))
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return with_conflicting_columns(
        spark.createDataFrame(
            pa.table([ids, texts, sources], schema=schema)
        ).repartition(3)
    )


def embeddings(spark, rows: list[tuple]):
    """Build a DataFrame from ``(id, vector, label)`` rows, adding conflicting columns."""
    rows = [
        (vec_id, vector.tolist() if hasattr(vector, "tolist") else vector, label)
        for vec_id, vector, label in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )


def reference_component_ids(ids: list[int | None], has_edge) -> list[int | None]:
    """Return the smallest id in each row's connected component, with edges defined by ``has_edge(i, j)``."""
    component_ids, unvisited = [None] * len(ids), set(range(len(ids)))
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbors = {other for other in unvisited if has_edge(member, other)}
            unvisited -= neighbors
            members += neighbors
        for member in members:
            component_ids[member] = min(
                (ids[other] for other in members if ids[other] is not None),
                default=None,
            )
    return component_ids
