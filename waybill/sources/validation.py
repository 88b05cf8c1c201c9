"""Validate that delivered files are present, readable and have the required columns.

`files` is a table of `file_id`, `drop_id`, `file_name` and `content`, where a drop is one delivery.
A very large CSV file may span multiple rows; see `large_csv`.
Each file is validated in the task that reads it, so only results are shuffled, never file content.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    forall,
    inline,
    is_valid_utf8,
    lit,
    octet_length,
    struct,
    transform,
    when,
    zeroifnull,
)

from waybill.functions import delimited
from waybill.operators.reshape import (
    with_column_evaluated_once,
    prepend_labels,
    union_by_name,
)
from waybill.operators.skew import broadcast_if_small
from waybill.sources.large_csv import get_part_column
from waybill.sources.specs import SOURCES, Source
from waybill.sources.xlsx import inspect_workbooks

OK = "ok"
MISSING_FILE = "missing_file"
UNREADABLE = "unreadable"


def string_array_literal(values: Sequence[str]) -> Column:
    """Return `values` as an `array<string>` literal."""
    return lit(list(values)).cast("array<string>")


def filter_files_by_source(files: DataFrame, source: Source) -> DataFrame:
    return files.filter(col("file_name") == source.file_name)


def is_source_file(sources: Sequence[Source] = SOURCES) -> Column:
    return col("file_name").isin([source.file_name for source in sources])


def inspect_csv_files(files: DataFrame) -> DataFrame:
    """Return the text of each CSV file or part, with the file metadata needed for validation."""
    text = col("content").cast("string")
    size = octet_length("content")
    part = get_part_column(files)
    first_record = coalesce(part["first_record"], delimited.first_record(text))
    # Prepend a newline to later parts so their first character is never mistaken for a BOM.
    continuation_text = when(part["number"] > 0, concat(lit("\n"), text))
    return with_column_evaluated_once(files, "first_record", first_record).select(
        "file_id",
        "drop_id",
        "file_name",
        continuation_text.otherwise(text).alias("text"),
        zeroifnull(part["records_before"]).alias("records_before"),
        coalesce(part["file_bytes"], size).alias("size_bytes"),
        coalesce(part["readable"], (size > 0) & is_valid_utf8(text)).alias("readable"),
        transform(delimited.fields(col("first_record")), delimited.unquoted).alias(
            "header"
        ),
        coalesce(part["described"], delimited.has_second_line(text)).alias("described"),
    )


def _array_of_missing(required: Sequence[str], array_col: str) -> Column:
    return array_except(string_array_literal(sorted(required)), array_col)


@cache
def outcome(source: Source) -> Column:
    """Check file metadata against the source spec and return the first failure, or 'ok'."""
    result = when(~col("readable"), UNREADABLE)
    if source.sheets:
        result = result.when(
            F.size(_array_of_missing(source.sheets, "sheets")) > 0, "missing_sheets"
        )
    has_missing_columns = (
        F.size(_array_of_missing(source.required_headers, "header")) > 0
    )
    result = result.when(has_missing_columns, "missing_columns")
    if source.has_description_row:
        result = result.when(~col("described"), "missing_description")
    return result.otherwise(OK)


@cache
def _missing_required_names(source: Source) -> Column:
    status = col("outcome")
    missing = when(
        status == "missing_columns",
        _array_of_missing(source.required_headers, "header"),
    )
    if source.sheets:
        missing = missing.when(
            status == "missing_sheets", _array_of_missing(source.sheets, "sheets")
        )
    return missing.otherwise(string_array_literal([]))


def _validate_file_metadata(
    metadata: DataFrame, sources: Sequence[Source]
) -> DataFrame:
    def dispatch_by_source(value_fn: Callable[[Source], object]) -> Column:
        return coalesce(
            *[when(is_source_file([source]), value_fn(source)) for source in sources]
        )

    return metadata.withColumn("outcome", dispatch_by_source(outcome)).select(
        "file_id",
        "drop_id",
        dispatch_by_source(lambda source: source.name).alias("source"),
        "outcome",
        dispatch_by_source(_missing_required_names).alias("missing_names"),
        "header",
        "size_bytes",
    )


def validate_files(files: DataFrame, sources: Sequence[Source] = SOURCES) -> DataFrame:
    """Return `source`, `outcome`, `missing_names`, `header` and `size_bytes` per source file."""
    files = files.filter(zeroifnull(get_part_column(files)["number"]) == 0)
    results = []
    if csv_sources := [source for source in sources if not source.sheets]:
        metadata = inspect_csv_files(files.filter(is_source_file(csv_sources)))
        results.append(_validate_file_metadata(metadata, csv_sources))
    for source in sources:
        if source.sheets:
            metadata = inspect_workbooks(
                filter_files_by_source(files, source), source.sheets[0]
            )
            results.append(
                _validate_file_metadata(
                    prepend_labels(metadata, file_name=source.file_name), [source]
                )
            )
    return union_by_name(results)


def validate_deliveries(
    files: DataFrame, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Return `validate_files` results plus a row with only `drop_id` for each unrecognized file."""
    other_files = files.filter(~is_source_file(sources)).select("drop_id")
    return validate_files(files, sources).unionByName(
        other_files, allowMissingColumns=True
    )


def validate_drops(files: DataFrame, sources: Sequence[Source] = SOURCES) -> DataFrame:
    """Return one result per drop and source. A drop is accepted only if all sources are 'ok'."""
    return aggregate_drop_results(validate_deliveries(files, sources), sources)


def aggregate_drop_results(
    file_results: DataFrame, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Aggregate `validate_deliveries` results into one row per drop and source."""
    # If a drop contains a file twice, min() picks a failing result over a passing one.
    result = struct((col("outcome") == OK).alias("passed"), "outcome", "missing_names")
    agg_exprs = [
        F.min(when(col("source") == source.name, result)).alias(source.name)
        for source in sources
    ]
    source_results = [
        struct(
            lit(source.name).alias("source"),
            coalesce(f"{source.name}.outcome", lit(MISSING_FILE)).alias("outcome"),
            coalesce(f"{source.name}.missing_names", string_array_literal([])).alias(
                "missing_names"
            ),
        )
        for source in sources
    ]
    is_accepted = forall("lines", lambda source_result: source_result["outcome"] == OK)
    return (
        file_results.groupBy("drop_id")
        .agg(*agg_exprs)
        .withColumn("lines", array(*source_results))
        .select("drop_id", inline("lines"), is_accepted.alias("drop_accepted"))
    )


def filter_by_accepted_drops(df: DataFrame, drop_results: DataFrame) -> DataFrame:
    """Keep rows from drops marked as accepted in stored `validate_drops` results."""
    accepted_drops = drop_results.filter("drop_accepted").select("drop_id").distinct()
    return df.join(broadcast_if_small(accepted_drops), "drop_id", "semi")


def filter_accepted_files(files: DataFrame, drop_results: DataFrame) -> DataFrame:
    """Keep source files from drops marked as accepted in stored `validate_drops` results."""
    return filter_by_accepted_drops(files.filter(is_source_file()), drop_results)
