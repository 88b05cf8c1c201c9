"""Helpers for building CSV exports and XLSX workbooks in tests."""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_csv(
    rows: Sequence[Sequence],
    line_ending: str = "\n",
    with_bom: bool = False,
    quote_all: bool = False,
) -> bytes:
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(rows)
    return buffer.getvalue().encode("utf-8-sig" if with_bom else "utf-8")


def build_workbook_from_xml(
    sheets: Mapping[str, str], shared_strings_xml: str = ""
) -> bytes:
    """Build a workbook from each sheet's <row> elements and the shared string <si> elements."""
    sheets_xml = relationships_xml = ""
    parts = {
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>'
    }
    for sheet_id, (name, rows_xml) in enumerate(sheets.items(), start=1):
        # Number parts in reverse so a reader must resolve relationships to find the right sheet.
        part_name = f"worksheets/sheet{len(sheets) + 1 - sheet_id}.xml"
        sheets_xml += f'<sheet name="{name}" sheetId="{sheet_id}" r:id="r{sheet_id}"/>'
        relationships_xml += f'<Relationship Id="r{sheet_id}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{part_name}"/>'
        parts[f"xl/{part_name}"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    relationships_xml += f'<Relationship Id="s" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, part_xml in parts.items():
            # An explicit ZipInfo has a fixed timestamp, which keeps the output deterministic.
            archive.writestr(zipfile.ZipInfo(name), part_xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def build_rows_xml(
    rows: Sequence[Sequence], shared_strings: list[str] | None = None
) -> str:
    """Build <row> elements, omitting null cells and empty rows.

    Strings are appended to `shared_strings` if it is provided, and written inline otherwise.
    """

    def build_cell_xml(cell_ref: str, value: object) -> str:
        if not isinstance(value, str):
            return f'<c r="{cell_ref}"><v>{value}</v></c>'
        text_xml = "<t>" + escape(value, {"\r": "&#13;"}) + "</t>"
        if shared_strings is None:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text_xml}</is></c>'
        shared_strings.append(f"<si>{text_xml}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    elements = []
    for row_number, row in enumerate(rows, start=1):
        cells = (
            (f"{chr(ord('A') + i)}{row_number}", value) for i, value in enumerate(row)
        )
        if cells_xml := "".join(
            build_cell_xml(cell_ref, value)
            for cell_ref, value in cells
            if value is not None
        ):
            elements.append(f'<row r="{row_number}">{cells_xml}</row>')
    return "".join(elements)


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence]], inline: bool = False
) -> bytes:
    shared_strings = None if inline else []
    xml_by_sheet = {
        name: build_rows_xml(rows, shared_strings) for name, rows in sheets.items()
    }
    return build_workbook_from_xml(xml_by_sheet, "".join(shared_strings or []))
