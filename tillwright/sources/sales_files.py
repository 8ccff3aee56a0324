"""Sales exports: CSV files of product, price and quantity, checked and typed record by record."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.text import marker_to_null, matches_fully
from tillwright.operators.rows import all_not_null, compute_once
from tillwright.sources.csv_text import (
    explode_records,
    field_at,
    header_index,
    has_valid_quoting,
    split_fields,
    split_files,
    unquote,
)

OK = "ok"
BAD_FILE = "bad_file"
SURPLUS_FIELDS = "surplus_fields"
BAD_NUMBER = "bad_number"

COLUMN_TYPES = {"product": "string", "price": "decimal(12,2)", "quantity": "bigint"}
LINE_COLUMNS = ("file_id", "record_no", *COLUMN_TYPES)
REJECT_COLUMNS = ("file_id", "file_name", "record_no", "status", "reason", "content")

_NUMBER_PATTERNS = {
    "line_id": " *+-?[0-9]++ *+",
    "price": r" *+-?[0-9]{1,10}(\.[0-9]{1,2})? *+",
    "quantity": " *+-?[0-9]{1,9} *+",
}
_FIELD_TYPES = {"line_id": "bigint", **COLUMN_TYPES}
_SURPLUS_FIELDS_REASON = "more fields than the header"


def check_records(files: DataFrame) -> DataFrame:
    """Return each data record with its validation ``status``. An invalid file produces one row numbered 0.

    Columns are matched by header name, using the first of any duplicates. Records with status ``ok``
    have typed values; rejected records have a ``reason`` and their raw ``content`` instead.
    """
    index_cols = {name: f"_{name}_index" for name in COLUMN_TYPES}
    indexed_df = split_files(files).withColumns(
        {index_col: header_index(name) for name, index_col in index_cols.items()}
    )
    file_error = (
        F.when(F.isnull("content"), "no text")
        .when(F.isnull("records"), "broken quoting")
        .when(F.isnull("header"), "empty file")
        .when(
            ~all_not_null(list(index_cols.values())),
            "header lacks product, price or quantity",
        )
    )
    flagged_df = indexed_df.withColumns(
        {
            "_file_fault": file_error,
            "_width": F.size("header"),
            "records": F.when(file_error.isNull(), F.col("records")),
            "content": F.when(file_error.isNotNull(), F.col("content")),
        }
    )
    records = explode_records(
        flagged_df,
        "file_id",
        "file_name",
        "content",
        "_file_fault",
        "_width",
        *index_cols.values(),
    )
    is_bad_file = F.isnotnull("_file_fault")
    has_extra_fields = F.size("fields") > F.col("_width")
    parsed_df = compute_once(
        records.filter(is_bad_file | (F.col("record_no") > 0)),
        **{
            name: marker_to_null(field_at(index_col))
            for name, index_col in index_cols.items()
        },
    )
    validated_df = compute_once(
        parsed_df,
        reason=F.when(is_bad_file, F.col("_file_fault"))
        .when(has_extra_fields, _SURPLUS_FIELDS_REASON)
        .otherwise(_invalid_number_reason(COLUMN_TYPES)),
    )
    is_valid = F.isnull("reason")
    status = (
        F.when(is_valid, OK)
        .when(is_bad_file, BAD_FILE)
        .when(has_extra_fields, SURPLUS_FIELDS)
        .otherwise(BAD_NUMBER)
    )
    return validated_df.select(
        "file_id",
        "file_name",
        "record_no",
        status.alias("status"),
        *[
            F.when(is_valid, F.col(name).try_cast(data_type)).alias(name)
            for name, data_type in COLUMN_TYPES.items()
        ],
        "reason",
        F.when(~is_valid, F.coalesce("record", "content")).alias("content"),
    )


def validate_lines(lines: DataFrame, header: Sequence[str]) -> DataFrame:
    """Parse and cast each single-line ``record`` using ``header``. Invalid records keep their text and get a ``reason``."""
    record = F.col("record")
    parsed_df = compute_once(
        compute_once(lines, fields=split_fields(record)),
        **{
            name: marker_to_null(unquote(F.get("fields", index)))
            for index, name in enumerate(header)
        },
    )
    parse_error = F.when(~has_valid_quoting(record), "broken quoting").when(
        F.size("fields") > len(header), _SURPLUS_FIELDS_REASON
    )
    typed_cols = {
        name: F.col(name).try_cast(_FIELD_TYPES.get(name, "string")) for name in header
    }
    overflow_errors = [
        F.when(F.isnotnull(name) & value.isNull(), f"invalid {name}")
        for name, value in typed_cols.items()
    ]
    validated_df = compute_once(
        parsed_df,
        reason=F.coalesce(
            parse_error, _invalid_number_reason(header), *overflow_errors
        ),
    )
    reject_cols = [
        F.when(F.isnotnull("reason"), F.col(name)).alias(name) for name in lines.columns
    ]
    return validated_df.select(*typed_cols.values(), "reason", *reject_cols)


def select_valid_lines(records: DataFrame) -> DataFrame:
    """Return the typed sales lines that passed validation."""
    return records.filter(F.isnull("reason")).select(*LINE_COLUMNS)


def rejects(records: DataFrame) -> DataFrame:
    """Return the rejected files and records with their reason and raw content."""
    return records.filter(F.isnotnull("reason")).select(*REJECT_COLUMNS)


def _invalid_number_reason(names: Iterable[str]) -> Column:
    numeric_cols = [name for name in names if name in _NUMBER_PATTERNS]
    return F.coalesce(
        *[
            F.when(~matches_fully(name, _NUMBER_PATTERNS[name]), f"invalid {name}")
            for name in numeric_cols
        ]
    )
