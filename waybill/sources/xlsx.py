"""Read XLSX workbooks inside Spark tasks. Only unzipping and cell parsing run in Python.

Sheet validation, column mapping and null handling happen downstream, in the same DataFrame code
that handles CSV files. Each workbook is read by a single task, which buffers only one page of rows
at a time. The format limits a sheet to about a million rows.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import islice
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORKBOOK_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    expat.ExpatError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_CHUNK_BYTES = 8 << 10
_BATCH_ROWS = 10_000
_ESCAPED_CHARACTER = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
_STRING_LIST_TYPE = pa.list_(pa.string())


def _iter_child_elements(
    archive: zipfile.ZipFile, part: str, parent_xpath: str
) -> Iterator[ElementTree.Element]:
    """Yield the children of an element in an XML part, parsing in chunks to bound memory use."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for parent in document.findall(parent_xpath):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"{parent_xpath}/*")


def _extract_text(element: ElementTree.Element) -> str:
    """Return the text of a shared or inline string, plain or rich, excluding phonetic guides."""
    text = ""
    for child in element:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += child.findtext("{*}t", "")
    if "_x" in text:
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return text


def _column_index(letters: str) -> int:
    column_number = 0
    for letter in letters[:3].upper():
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1


class _Workbook:
    def __init__(self, content: bytes):
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        self.column_index = cache(_column_index)
        parts_by_id, self.strings = {}, {}
        for rel in _iter_child_elements(
            self.archive, "xl/_rels/workbook.xml.rels", "*"
        ):
            part = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            parts_by_id[rel.attrib["Id"]] = part
            if rel.attrib["Type"].endswith("/sharedStrings"):
                shared_strings = enumerate(
                    _iter_child_elements(self.archive, part, "*")
                )
                self.strings = {
                    str(index): _extract_text(item) for index, item in shared_strings
                }
        self.sheets = {
            sheet.attrib["name"]: parts_by_id[rel_id]
            for sheet in _iter_child_elements(
                self.archive, "xl/workbook.xml", "*/{*}sheets"
            )
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }

    def _rows(self, sheet: str) -> Iterator[tuple[int, ElementTree.Element]]:
        row_number = 0
        for row in _iter_child_elements(
            self.archive, self.sheets[sheet], "*/{*}sheetData"
        ):
            row_ref = row.get("r", "")
            row_number = int(row_ref) if row_ref.isdecimal() else row_number + 1
            yield row_number, row

    def _cells(self, row: ElementTree.Element) -> list[str | None]:
        cells = []
        for cell in row:
            if num_omitted := self.column_index(
                cell.get("r", "").rstrip("0123456789")
            ) - len(cells):
                cells += [None] * num_omitted
            value = None
            for child in cell:
                if child.tag.endswith("}v"):
                    value = (
                        self.strings.get(child.text)
                        if cell.get("t") == "s"
                        else child.text
                    )
                elif child.tag.endswith("}is"):
                    value = _extract_text(child)
            cells.append(value)
        return cells

    def header(self, sheet: str, validated: bool = False) -> list[str | None]:
        """Return row 1. Unless `validated`, parse the whole sheet and raise if it is corrupt."""
        if not validated:
            with self.archive.open(self.sheets[sheet]) as stream:
                expat.ParserCreate(namespace_separator="}").ParseFile(stream)
        row_number, row = next(self._rows(sheet), (0, None))
        return self._cells(row) if row_number == 1 else []

    def records(self, sheet: str) -> Iterator[list[str | None]]:
        """Yield row 2 through the last non-empty row, including blank rows in between."""
        last_row_number = 1
        for row_number, row in self._rows(sheet):
            if row_number > 1 and any(cells := self._cells(row)):
                yield from ([] for _ in range(last_row_number + 1, row_number))
                yield cells
                last_row_number = row_number


def _iter_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, bytes]]:
    for batch in batches:
        for file_id, drop_id, content in zip(*batch.columns):
            yield file_id.as_py(), drop_id.as_py(), content.as_py()


def _to_record_batch(rows: list[tuple], *types: pa.DataType) -> pa.RecordBatch:
    columns = [
        pa.array(column, data_type) for column, data_type in zip(zip(*rows), types)
    ]
    return pa.record_batch(columns, names=[str(index) for index in range(len(columns))])


def inspect_workbooks(files: DataFrame, sheet: str) -> DataFrame:
    """Return each workbook's size, readability, sheet names and `sheet` header, if present."""

    def read_metadata(content: bytes) -> tuple[bool, list, list]:
        try:
            workbook = _Workbook(content)
            return (
                True,
                list(workbook.sheets),
                workbook.header(sheet) if sheet in workbook.sheets else [],
            )
        except _WORKBOOK_READ_ERRORS:
            return False, [], []

    def inspect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        metadata_rows = (
            (*ids, len(content), *read_metadata(content))
            for *ids, content in _iter_files(batches)
        )
        while rows := list(islice(metadata_rows, _BATCH_ROWS)):
            yield _to_record_batch(
                rows,
                pa.int64(),
                pa.int64(),
                pa.int64(),
                pa.bool_(),
                _STRING_LIST_TYPE,
                _STRING_LIST_TYPE,
            )

    return files.select("file_id", "drop_id", "content").mapInArrow(
        inspect_partition,
        "file_id bigint, drop_id bigint, size_bytes bigint, readable boolean, "
        "sheets array<string>, header array<string>",
    )


def read_sheet_pages(
    files: DataFrame, sheet: str, validated: bool = False
) -> DataFrame:
    """Read the data rows of `sheet` in pages of bounded size, along with the workbook's metadata.

    `rows_before` is the page's row offset within its file. A workbook produces no pages if it is
    unreadable, or if the sheet is missing or corrupt at any point. Sheets that are already
    `validated` are parsed only once.
    """

    def iter_pages(content: bytes) -> Iterator[tuple]:
        try:
            workbook = _Workbook(content)
            header = workbook.header(sheet, validated)
        except _WORKBOOK_READ_ERRORS:
            return
        records, rows_before = workbook.records(sheet), 0
        while rows := list(islice(records, _BATCH_ROWS)):
            yield list(workbook.sheets), header, rows_before, rows
            rows_before += len(rows)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (
            pa.int64(),
            pa.int64(),
            _STRING_LIST_TYPE,
            _STRING_LIST_TYPE,
            pa.int64(),
            pa.list_(_STRING_LIST_TYPE),
        )
        buffer, row_count = [], 0
        for *ids, content in _iter_files(batches):
            for page in iter_pages(content):
                buffer.append((*ids, *page))
                row_count += len(page[-1])
                if row_count >= _BATCH_ROWS:
                    yield _to_record_batch(buffer, *types)
                    buffer, row_count = [], 0
        if buffer:
            yield _to_record_batch(buffer, *types)

    return files.select("file_id", "drop_id", "content").mapInArrow(
        read_partition,
        "file_id bigint, drop_id bigint, sheets array<string>, header array<string>, "
        "rows_before bigint, rows array<array<string>>",
    )
