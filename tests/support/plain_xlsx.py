"""Builders for small XLSX workbooks, plus reference cell parsing used to verify the Spark implementation."""

from __future__ import annotations

import io
import re
import zipfile
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple
from xml.sax.saxutils import escape

from tillwright.functions.text import MISSING_MARKERS

# Office Open XML namespaces.
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawCell(NamedTuple):
    """A cell whose XML attributes and body are written verbatim."""

    attributes: str
    body: str


def build_workbook(
    rows: list[list] | dict[int, list],
    date1904: bool = False,
    part_overrides: dict | None = None,
) -> bytes:
    """Build an XLSX file with ``rows`` in its first sheet, which is stored as ``sheet2.xml``, not ``sheet1.xml``.

    ``part_overrides`` adds or replaces archive parts; a value of None omits the part.
    """
    shared_strings = {}
    epoch = date(1904, 1, 1) if date1904 else date(1899, 12, 30)

    def build_cell_xml(value, address: str) -> str:
        if isinstance(value, str):
            value = RawCell(
                't="s"',
                f"<v>{shared_strings.setdefault(value, len(shared_strings))}</v>",
            )
        elif isinstance(value, date):
            value = RawCell('s="1"', f"<v>{(value - epoch).days}</v>")
        elif not isinstance(value, RawCell):
            value = RawCell("", f"<v>{value}</v>")
        return f'<c r="{address}" {value.attributes}>{value.body}</c>'

    def build_row_xml(row_number: int, values: list) -> str:
        cells = [
            build_cell_xml(value, f"{_column_letters(index)}{row_number}")
            for index, value in enumerate(values)
            if value is not None
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        relationships = [
            f'<Relationship Id="r{index}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        ]
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'

    rows_xml = "".join(
        build_row_xml(*item)
        for item in (
            rows.items() if isinstance(rows, dict) else enumerate(rows, start=1)
        )
    )
    shared_strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text, {"\r": "&#13;"})}</t></si>'
        for text in shared_strings
    )
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><workbookPr date1904="{int(date1904)}"/><sheets>'
            '<sheet name="Weekly" sheetId="2" r:id="r1"/><sheet name="Draft" sheetId="1" r:id="r0"/>'
            "</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/worksheets/sheet1.xml": build_sheet_xml(""),
        "xl/worksheets/sheet2.xml": build_sheet_xml(rows_xml),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        "xl/styles.xml": (
            f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>'
            '<numFmt numFmtId="165" formatCode="[Red]0&quot; days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
            '<xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
        ),
        **(part_overrides or {}),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            if text is not None:
                archive.writestr(name, text)
    return buffer.getvalue()


def build_sheet_xml(rows_xml: str) -> str:
    """Wrap row XML in a worksheet element."""
    return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'


def _convert(value, data_type: str, is_1904: bool):
    if value is None or value in MISSING_MARKERS:
        return None
    if isinstance(value, str):
        if data_type == "string":
            return value
        if data_type == "date":
            return (
                date.fromisoformat(value)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", value)
                else None
            )
        if not re.fullmatch(r"-?\d+(\.\d+)?", value):
            return None
        value = Decimal(value)
    if data_type == "date":
        return (date(1904, 1, 1) if is_1904 else date(1899, 12, 30)) + timedelta(
            days=int(value)
        )
    if data_type.startswith("decimal"):
        return value.quantize(Decimal("0.0001"), ROUND_HALF_UP)
    if value != int(value):
        return None
    return str(int(value)) if data_type == "string" else int(value)


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )
