"""Document columns, identity keys and word tokenisation shared by the text operators."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.columns import named


def doc_id() -> Column:
    """Return the document id as a long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def utf8_text() -> Column:
    """Return ``text_or_empty`` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def identity(*extra_columns: str) -> Column:
    """Build a join key from the id and a content hash, to distinguish documents with null or duplicate ids."""
    # Match the exact type read back from Parquet, so joins on this key need no cast and thus no extra shuffle.
    key = F.struct(doc_id(), F.xxhash64(text_or_empty(), *map(named, extra_columns)))
    return key.cast("struct<doc_id: long, content: long>").alias("identity")


def deduplicate_by_identity(docs_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each ``identity`` with one deterministically chosen row in the struct column ``row``."""
    tiebreaker = F.to_json(
        F.struct(
            F.isnull("text"),
            *[named(name) for name in docs_df.columns if name != "text"],
        )
    )
    keyed_df = docs_df.select(
        identity(*extra_columns), F.struct("*").alias("row"), tiebreaker.alias("others")
    )
    return keyed_df.groupBy("identity").agg(F.min_by("row", "others").alias("row"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. False for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def split_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def hash_words(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    words = split_words(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
