"""Read records from delivered files as strings, resolving columns by name in each file.

Each file is validated, parsed and aligned to the schema in the task that reads it. Only large CSV
files are shuffled, in pages, so that a backfill delivery does not bottleneck on a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    lit,
    octet_length,
    posexplode,
    transform,
)

from waybill.functions import delimited
from waybill.operators.skew import fits_one_task, get_shuffle_partitions
from waybill.settings import PARSE_BYTES
from waybill.sources.specs import Source
from waybill.sources.validation import (
    OK,
    filter_files_by_source,
    outcome,
    inspect_csv_files,
)
from waybill.sources.xlsx import read_sheet_pages

RECORD_KEY = ("file_id", "drop_id", "record_no")
PAGE_RECORDS = 10_000
_FILE_METADATA_COLUMNS = ("file_id", "drop_id", "positions", "records_before")


@dataclass(frozen=True)
class _ScanOptions:
    """Scan options: the source, undeclared columns to read, and whether files are validated."""

    source: Source
    new_names: tuple[str, ...] = ()
    validated: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        """Return column names, with placeholders for undeclared ones as headers can be any text."""
        return (*self.source.columns, *(f"new_{n}" for n in range(len(self.new_names))))


@cache
def _column_positions(how: _ScanOptions) -> Column:
    """Return each column's zero-based index in a file's `names`, or -1 if it is missing."""
    names = (*map(str.upper, how.source.columns), *how.new_names)
    return array(*[array_position("names", name) - 1 for name in names]).cast(
        "array<int>"
    )


@cache
def _aligned_values(how: _ScanOptions) -> tuple[Column, ...]:
    """Map a record's `cells` to the scan's columns, using null for missing columns and cells."""
    cells = [get("cells", col("positions")[index]) for index in range(len(how.columns))]
    values = cells if how.source.sheets else map(delimited.unquoted, cells)
    return tuple(value.alias(name) for value, name in zip(values, how.columns))


@cache
def _nullify_missing_tokens(column: str) -> Column:
    return delimited.null_if_missing(col(column)).alias(column)


def _valid_files_with_positions(metadata: DataFrame, how: _ScanOptions) -> DataFrame:
    valid_files = (
        metadata if how.validated else metadata.filter(outcome(how.source) == OK)
    )
    normalized = valid_files.withColumn(
        "names", transform("header", delimited.normalized_name)
    )
    return normalized.withColumn("positions", _column_positions(how))


def _read_csv_pages(files: DataFrame, how: _ScanOptions) -> DataFrame:
    """Return the `text` of each `page` in valid CSV files. Only large files have multiple pages."""

    def filter_valid(df: DataFrame) -> DataFrame:
        return _valid_files_with_positions(inspect_csv_files(df), how)

    def read_single_page(df: DataFrame) -> DataFrame:
        return filter_valid(df).select(
            *_FILE_METADATA_COLUMNS, lit(0).alias("page"), "text"
        )

    if fits_one_task(files):
        return read_single_page(files)
    is_large = octet_length("content") > PARSE_BYTES.of(files.sparkSession)
    pages = posexplode(delimited.pages(col("text"), PAGE_RECORDS)).alias("page", "text")
    large_file_pages = filter_valid(files.filter(is_large)).select(
        *_FILE_METADATA_COLUMNS, pages
    )
    repartitioned = large_file_pages.repartition(
        get_shuffle_partitions(files), "file_id", "page"
    )
    return read_single_page(files.filter(~is_large)).unionByName(repartitioned)


def _read_csv_records(files: DataFrame, how: _ScanOptions) -> DataFrame:
    record_offset = col("records_before") + col("page").cast("bigint") * PAGE_RECORDS
    return (
        _read_csv_pages(files, how)
        .select(
            *_FILE_METADATA_COLUMNS, "page", posexplode(delimited.records(col("text")))
        )
        .withColumn(
            "record_no", record_offset + col("pos") + 1 - how.source.opening_records
        )
        .filter("record_no > 0")
        .withColumn("cells", delimited.fields(col("col")))
    )


def _read_sheet_records(files: DataFrame, how: _ScanOptions) -> DataFrame:
    pages = read_sheet_pages(files, how.source.sheets[0], how.validated)
    return (
        _valid_files_with_positions(pages.withColumn("readable", lit(True)), how)
        .withColumnRenamed("rows_before", "records_before")
        .select(*_FILE_METADATA_COLUMNS, posexplode("rows").alias("pos", "cells"))
        .withColumn("record_no", col("records_before") + col("pos") + 1)
    )


def _written(files: DataFrame, how: _ScanOptions) -> DataFrame:
    read_records = _read_sheet_records if how.source.sheets else _read_csv_records
    return read_records(filter_files_by_source(files, how.source), how).select(
        *RECORD_KEY, *_aligned_values(how)
    )


def read_verbatim_records(files: DataFrame, source: Source) -> DataFrame:
    """Read records from the source's valid files, preserving the original values."""
    return _written(files, _ScanOptions(source))


def scan(files: DataFrame, source: Source) -> DataFrame:
    """Read the source's valid files, converting empty values and null tokens to null."""
    return read_verbatim_records(files, source).select(
        *RECORD_KEY, *map(_nullify_missing_tokens, source.columns)
    )


def raw_rows(
    valid_files: DataFrame, source: Source, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read the same values as `scan`, plus `extra_columns`, from already validated files."""
    how = _ScanOptions(source, tuple(extra_columns), validated=True)
    records = _written(valid_files, how).select(
        *map(_nullify_missing_tokens, how.columns)
    )
    return records.toDF(*source.columns, *extra_columns)
