"""Read CSV files into DataFrames by field position, by header name or with schema inference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwright.functions.columns import named
from tillwright.functions.text import marker_to_null, matches_fully
from tillwright.operators.rows import drop_missing
from tillwright.sources import inference
from tillwright.sources.csv_text import (
    explode_records,
    field_at,
    header_index,
    split_files,
    unquote,
)

_INTEGER_PATTERN = " *+-?[0-9]{1,18} *+"
_NUMBER_PATTERN = r" *+-?[0-9]{1,18}(\.[0-9]++)? *+"
_LEADING_ZERO_PATTERN = r"\A *+0[0-9]"


def inferred_type(value: Column, is_record: Column | None = None) -> Column:
    """Build an aggregate that infers the data type of a string column, treating nulls as missing.

    The result is ``string`` if there are no records or any value is non-numeric, ``bigint`` if all
    values are non-null integers, and ``double`` otherwise.
    """
    is_record = F.lit(True) if is_record is None else is_record
    type_rank = (
        F.when(matches_fully(value, _INTEGER_PATTERN), 0)
        .when(value.isNull() | matches_fully(value, _NUMBER_PATTERN), 1)
        .otherwise(2)
    )
    max_rank = F.max(F.when(is_record, type_rank))
    return (
        F.when(max_rank == 0, "bigint")
        .when(max_rank == 1, "double")
        .otherwise("string")
    )


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, multiline: bool = False
) -> DataFrame:
    """Read files with a common header using Spark's CSV source. Missing-value markers become null.

    ``schema`` selects and casts columns by name, and an invalid value fails the job. Without it,
    types are inferred in an extra pass. Large files are split across tasks unless ``multiline``
    is set to allow line breaks in quoted fields.
    """
    raw_df = spark.read.csv(
        path, header=True, escape='"', multiLine=multiline, enforceSchema=False
    )
    cleaned_df = raw_df.select(
        *[marker_to_null(name).alias(name) for name in raw_df.columns]
    )
    if schema:
        types = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    else:
        types = (
            cleaned_df.agg(
                *[inferred_type(named(name)).alias(name) for name in cleaned_df.columns]
            )
            .first()
            .asDict()
        )
    return cleaned_df.select(
        *[named(name).cast(data_type).alias(name) for name, data_type in types.items()]
    )


def extract_positional_fields(files: DataFrame) -> DataFrame:
    """Return one row per field as a string, including header fields. Malformed files are skipped."""
    records = explode_records(split_files(files), "file_id")
    fields = records.select(
        "file_id", "record_no", F.posexplode("fields").alias("index", "field")
    )
    return fields.select(
        "file_id",
        (F.col("record_no") + 1).alias("record_no"),
        (F.col("index") + 1).alias("field_no"),
        unquote(F.col("field")).alias("value"),
    )


def extract_named_fields(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Extract the named fields verbatim from each record, using the last of any duplicate headers.

    Files that are malformed or lack a requested header are skipped. Short records are padded with nulls.
    """
    index_cols = {name: f"_index_{i}" for i, name in enumerate(names)}
    indexed_df = split_files(files).withColumns(
        {
            index_col: header_index(name, last=True)
            for name, index_col in index_cols.items()
        }
    )
    records = explode_records(
        drop_missing(indexed_df, list(index_cols.values())),
        "file_id",
        *index_cols.values(),
    )
    fields = [field_at(index_col).alias(name) for name, index_col in index_cols.items()]
    return records.filter(F.col("record_no") > 0).select(
        "file_id", "record_no", *fields
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Return the ``inferred_type`` and the non-null and null counts for each column of each file."""
    records = explode_records(split_files(files), "file_id", "header")
    cells = records.select(
        "file_id",
        "record_no",
        "fields",
        F.posexplode("header").alias("index", "column_name"),
    )
    is_record = F.col("record_no") > 0
    value = F.col("value")
    return (
        cells.withColumns(
            {"value": marker_to_null(field_at("index")), "position": F.col("index") + 1}
        )
        .groupBy("file_id", "position", "column_name")
        .agg(
            inferred_type(value, is_record).alias("inferred_type"),
            F.count_if(is_record & value.isNotNull()).alias("n_values"),
            F.count_if(is_record & value.isNull()).alias("n_missing"),
        )
    )


def inferred_table(files: DataFrame, min_fit: float = 1.0) -> DataFrame:
    """Merge files with different headers into one typed table; see ``inference.build_typed_table``.

    Every record produces a row, even if all its values are missing. Fields beyond the header get names
    such as ``Unnamed: 3``, and numbers with a leading zero are treated as codes and kept as strings.
    """

    def parse_cell(field: Column) -> Column:
        text = marker_to_null(unquote(field))
        numeric_type = F.when(matches_fully(text, _INTEGER_PATTERN), "bigint").when(
            matches_fully(text, _NUMBER_PATTERN), "double"
        )
        return inference.cell(
            F.coalesce(
                F.when(~text.rlike(_LEADING_ZERO_PATTERN), numeric_type),
                F.lit("string"),
            ),
            text,
        )

    normalised_df = split_files(files).withColumn(
        "header", inference.normalise_column_names(F.col("header"))
    )
    records = explode_records(normalised_df, "file_id", "header")
    header_size = F.size("header")
    extra_names = F.transform(
        F.slice("fields", header_size + 1, F.size("fields")),
        lambda _, i: inference.unnamed(header_size + i),
    )
    cells = F.when(F.col("record_no") > 0, F.transform("fields", parse_cell))
    parsed_df = records.withColumns(
        {"header": F.concat("header", extra_names), "cells": cells}
    )
    return inference.build_typed_table(parsed_df, ["file_id", "record_no"], min_fit)
