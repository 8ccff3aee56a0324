"""Character-by-character reference parser for sales CSV files, used to verify the Spark implementation."""

from __future__ import annotations

import re
from decimal import Decimal

from tillwright.functions.text import MISSING_MARKERS


def read_records(content: str | None) -> list[list[str]] | None:
    """Parse CSV content into records, or return None if it is null or malformed."""
    if content is None:
        return None
    text = content.removeprefix("\N{BYTE ORDER MARK}")
    pos = 0
    records = []
    while pos < len(text):
        if text.startswith(("\n", "\r\n"), pos):
            pos = text.index("\n", pos) + 1
            continue
        records.append([])
        while True:
            field, pos = _read_field(text, pos)
            if field is None:
                return None
            records[-1].append(field)
            if not text.startswith(",", pos):
                break
            pos += 1
    return records


def validate_records(file_id: int, content: str | None) -> list[tuple]:
    """``(file_id, record_no, status, product, price, quantity)`` for a file."""
    records = read_records(content)
    if not records or not {"product", "price", "quantity"} <= set(records[0]):
        return [(file_id, 0, "bad_file", None, None, None)]
    header, results = records[0], []
    for record_no, record in enumerate(records[1:], start=1):
        product, price, quantity = (
            _get_value(record, header.index(name))
            for name in ("product", "price", "quantity")
        )
        if len(record) > len(header):
            result = ("surplus_fields", None, None, None)
        elif price and not re.fullmatch(
            r"-?[0-9]{1,10}(\.[0-9][0-9]?)?", price.strip(" ")
        ):
            result = ("bad_number", None, None, None)
        elif quantity and not re.fullmatch("-?[0-9]{1,9}", quantity.strip(" ")):
            result = ("bad_number", None, None, None)
        else:
            result = (
                "ok",
                product,
                price and Decimal(price),
                quantity and int(quantity),
            )
        results.append((file_id, record_no, *result))
    return results


def infer_column_types(file_id: int, content: str | None) -> list[tuple]:
    """Return ``(file_id, position, column_name, inferred_type, n_values, n_missing)`` for each column in a file."""
    header, *records = read_records(content) or [[]]
    columns = []
    for index, name in enumerate(header):
        values = [
            value.strip(" ")
            for record in records
            if (value := _get_value(record, index)) is not None
        ]
        if not records or not all(
            re.fullmatch(r"-?[0-9]{1,18}(\.[0-9]+)?", value) for value in values
        ):
            data_type = "string"
        else:
            data_type = (
                "double"
                if len(values) < len(records) or any("." in value for value in values)
                else "bigint"
            )
        columns.append(
            (
                file_id,
                index + 1,
                name,
                data_type,
                len(values),
                len(records) - len(values),
            )
        )
    return columns


def _get_value(record: list[str], index: int) -> str | None:
    return (
        record[index]
        if index < len(record) and record[index] not in MISSING_MARKERS
        else None
    )


def _is_field_end(text: str, pos: int) -> bool:
    return pos == len(text) or text.startswith((",", "\n", "\r\n"), pos)


def _read_field(text: str, pos: int) -> tuple[str | None, int]:
    start = pos
    if not text.startswith('"', pos):
        while not _is_field_end(text, pos):
            pos += 1
        return text[start:pos], pos
    pos += 1
    while pos < len(text):
        if text.startswith('""', pos):
            pos += 2
        elif text[pos] != '"':
            pos += 1
        else:
            return (
                text[start + 1 : pos].replace('""', '"')
                if _is_field_end(text, pos + 1)
                else None
            ), pos + 1
    return None, pos
