"""Parse landing files sequentially with the standard library, as a reference for Spark's output."""

from __future__ import annotations

import csv
import io
import zipfile
from dataclasses import dataclass, field
from datetime import datetime
from xml.dom import minidom

from tests.tables import read_rows
from waybill.functions.delimited import NULL_TOKENS
from waybill.sources.specs import SOURCES, Source


def standard_name(header: str) -> str:
    return (
        header.strip()
        .upper()
        .translate({ord(" "): "_", ord("("): None, ord(")"): None})
    )


def _inner_text(element: minidom.Element, tag: str) -> str:
    return "".join(
        text.data
        for node in element.getElementsByTagName(tag)
        for text in node.childNodes
    )


def _read_sheets(content: bytes) -> dict[str, list[list[str]]]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list[minidom.Element]:
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parse(archive.open(f"xl/{part}")).getElementsByTagName(tag)

    shared_strings = [
        _inner_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    parts = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheets = {}
    for sheet in find_elements("workbook.xml", "sheet"):
        grid = {}
        for cell in find_elements(parts[sheet.getAttribute("r:id")], "c"):
            cell_ref, value = cell.getAttribute("r"), _inner_text(
                cell, "v"
            ) or _inner_text(cell, "t")
            if cell.getAttribute("t") == "s":
                value = shared_strings[int(value)]
            grid[int(cell_ref[1:]), ord(cell_ref[0]) - ord("A")] = value
        last_row = max((row for (row, _), value in grid.items() if value), default=1)
        rows = [
            [grid.get((row, col), "") for col in range(26)]
            for row in range(1, last_row + 1)
        ]
        sheets[sheet.getAttribute("name")] = rows
    return sheets


@dataclass
class ReferenceFile:
    file_id: int
    drop_id: int
    received_at: datetime
    content: bytes
    source: Source
    outcome: str = "ok"
    missing: list[str] = field(default_factory=list)
    header: list[str] = field(default_factory=list)
    written: list[list[str]] = field(default_factory=list)
    named: list[dict[str, str]] = field(default_factory=list)

    def __post_init__(self) -> None:
        try:
            self.outcome = self._read()
        except (UnicodeDecodeError, zipfile.BadZipFile):
            self.outcome = "unreadable"

    def _read(self) -> str:
        if not self.content:
            return "unreadable"
        if self.source.sheets:
            sheets = _read_sheets(self.content)
            self.header, *rows = sheets.get("Shipments", [[]])
            self.missing = sorted(set(self.source.sheets) - set(sheets))
            if self.missing:
                return "missing_sheets"
        else:
            text = self.content.decode("utf-8-sig")
            self.header, *rows = list(
                filter(None, csv.reader(io.StringIO(text, "")))
            ) or [[]]
        self.missing = sorted(set(self.source.required_headers) - set(self.header))
        if self.missing:
            return "missing_columns"
        if (
            self.source.has_description_row
            and not "".join(text.split("\n")[1:2]).strip()
        ):
            return "missing_description"
        for row in rows[self.source.has_description_row :]:
            cells = zip(map(standard_name, self.header), row + [""] * len(self.header))
            first_value_by_column = dict(reversed(list(cells)))
            self.named.append(first_value_by_column)
            self.written.append(
                [
                    first_value_by_column.get(name.upper(), "")
                    for name in self.source.columns
                ]
            )
        return "ok"

    @property
    def records(self) -> list[tuple]:
        null_values = {"", *NULL_TOKENS}
        return [
            tuple(None if value in null_values else value for value in row)
            for row in self.written
        ]


def read_reference_files(data_dir: str) -> list[ReferenceFile]:
    sources = {source.file_name: source for source in SOURCES}
    return [
        ReferenceFile(file_id, drop_id, received_at, content, sources[name])
        for file_id, drop_id, name, received_at, content in read_rows(
            data_dir, "landing_files"
        )
        if name in sources
    ]


def filter_accepted_files(files: list[ReferenceFile]) -> list[ReferenceFile]:
    valid_file_drop_ids = [file.drop_id for file in files if file.outcome == "ok"]
    return [
        file
        for file in files
        if valid_file_drop_ids.count(file.drop_id) == len(SOURCES)
    ]


def raw_tables(data_dir: str) -> dict[str, list[tuple]]:
    """Return the records from all accepted drops, keyed by source name."""
    files = filter_accepted_files(read_reference_files(data_dir))
    return {
        source.name: [
            row for file in files if file.source is source for row in file.records
        ]
        for source in SOURCES
    }
