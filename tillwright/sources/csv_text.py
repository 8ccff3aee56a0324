"""Parse CSV text in a ``content`` column using built-in Spark string functions.

Spark's CSV source applies one header to a whole folder, provides no record numbers and silently
repairs invalid quoting. That doesn't suit a drop folder of till exports, where each file has its own
header, records must be traceable, and files with invalid quoting must be rejected. For large
files with a common header, see ``csv_tables.read_csv`` and ``plans.files.bulk_load``.

Fields are comma-delimited, and records end with LF or CRLF. A field that starts with a double quote
may contain commas, line breaks and doubled quotes. A leading byte-order mark and empty lines are
ignored. A file is malformed if its content is null, or if a quoted field is unterminated or has text
after its closing quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.operators.rows import compute_once

_BYTE_ORDER_MARK = r"\x{FEFF}"
# Possessive quantifiers prevent backtracking, so matching takes linear time and constant stack on any input.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_UNQUOTED_FIELD_PATTERN = r'(?!")(?:[^,\r\n]++|\r(?!\n))*+'
_FIELD_PATTERN = f"(?>{_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?=\r?\n|\z)"
# If a record can't be parsed, the rest of the file matches with an empty group, flagging it as malformed.
_NEXT_RECORD_PATTERN = (
    rf"\G(?:\A{_BYTE_ORDER_MARK})?+(?:\r?\n)*+(?!\z)(?:{_RECORD_PATTERN}|(?s:.++))"
)


def split_files(files: DataFrame) -> DataFrame:
    """Add a ``records`` array of raw text and a ``header`` array of column names to each file.

    Both are null for a malformed file. An empty file has no records and a null header.
    """
    matches_df = compute_once(
        files, _found=F.regexp_extract_all("content", F.lit(_NEXT_RECORD_PATTERN), 1)
    )
    records = F.when(~F.array_contains("_found", ""), F.col("_found"))
    header = F.transform(split_fields(F.get(records, 0)), unquote)
    return compute_once(matches_df, records=records, header=header).drop("_found")


def explode_records(files: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode ``split_files`` output into rows of ``record_no``, raw ``record`` and raw ``fields``.

    The header is record 0. A file with no records produces one row, also numbered 0, with nulls.
    """
    records = files.select(*keep_cols, "records").select(
        "*", F.posexplode_outer("records").alias("_index", "record")
    )
    numbered_df = records.withColumn(
        "record_no", F.coalesce("_index", F.lit(0)).cast("bigint")
    )
    return compute_once(
        numbered_df.drop("records", "_index"), fields=split_fields(F.col("record"))
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ","))


def has_valid_quoting(record: Column) -> Column:
    """Check that every quoted field in a single record is closed and has no text after its closing quote."""
    return ~record.contains('"') | record.rlike(rf"\A{_RECORD_PATTERN}")


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner_text = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def header_index(name: str, last: bool = False) -> Column:
    """Return the index of the first (or ``last``) header field equal to ``name``, or null if absent."""
    position = F.nullif(
        F.array_position(F.reverse("header") if last else "header", name), F.lit(0)
    )
    return (F.size("header") - position if last else position - 1).cast("int")


def field_at(index_col: str) -> Column:
    """Return the unquoted field at the index in ``index_col``, or null if the record is too short."""
    return unquote(F.get("fields", F.col(index_col)))
