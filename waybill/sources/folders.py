"""Read deliveries and lookup files from folders into input DataFrames for the jobs."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    length,
    lit,
    nullif,
    posexplode,
    raise_error,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    timestamp_millis,
    transform,
    url_decode,
    when,
    xxhash64,
)

from waybill.functions import delimited
from waybill.operators.reshape import create_literal_df, union_by_name
from waybill.settings import BATCH_BYTES, WHOLE_FILE_BYTES
from waybill.sources.large_csv import FILE_COLUMNS, split_into_parts
from waybill.sources.specs import CSV_SOURCES
from waybill.storage import qualify_path, get_modification_time

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_URI_SCHEME_PATTERN = "^[^/]*/+"


def _parse_drop_id(folder: Column) -> Column:
    # Zero-pad months and days so that 2025-1-11 and 2025-11-1 stay distinct and sort correctly.
    padded = regexp_replace(folder, r"(?<!\d)\d(?!\d)", "0$0")
    digits = regexp_replace(padded, r"\D", "")
    return coalesce(folder.try_cast("bigint"), digits.try_cast("bigint"), lit(0))


def _extract_file_metadata(
    scan: DataFrame, inbox: str, *extra_cols: Column | str
) -> DataFrame:
    """Derive `FILE_COLUMNS`, `folder` and `file_bytes` from a file scan's `_metadata`."""
    root = regexp_replace(
        lit(qualify_path(scan.sparkSession, inbox)), _URI_SCHEME_PATTERN, ""
    )
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    relative_path = substr(
        regexp_replace(path, _URI_SCHEME_PATTERN, ""), length(root) + 2
    )
    subfolder = nullif(regexp_replace(relative_path, r"/?[^/]*\z", ""), lit(""))
    folder = coalesce(subfolder, substring_index(root, "/", -1))
    return scan.select(
        xxhash64(folder, substring_index(path, "/", -1)).alias("file_id"),
        _parse_drop_id(folder).alias("drop_id"),
        substring_index(path, "/", -1).alias("file_name"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        folder.alias("folder"),
        col("_metadata.file_size").alias("file_bytes"),
        *extra_cols,
    )


def _list_empty_files(scan: DataFrame, inbox: str) -> list[DataFrame]:
    """Build rows for any zero-byte files, which Spark lists but omits from the scan output."""
    spark = scan.sparkSession
    path_key = regexp_replace("file_path", _URI_SCHEME_PATTERN, "").alias("place")
    listed = spark.createDataFrame(
        pa.table([pa.array(scan.inputFiles(), "string")], ["file_path"])
    )
    scanned = scan.select("_metadata.file_path").select(path_key)
    empty_files = [
        {"file_path": uri, "millis": get_modification_time(spark, unquote(uri))}
        for _, uri in listed.select(path_key, "file_path")
        .join(scanned, "place", "anti")
        .collect()
    ]
    if not empty_files:
        return []
    modified_at = timestamp_millis("millis").alias("file_modification_time")
    metadata = struct("file_path", modified_at, lit(0).alias("file_size")).alias(
        "_metadata"
    )
    metadata_df = create_literal_df(spark, empty_files).select(metadata)
    return [_extract_file_metadata(metadata_df, inbox, lit(b"").alias("content"))]


def _validate_unique_drop_ids(files: DataFrame) -> None:
    folders = files.groupBy("drop_id").agg(
        F.min("folder").alias("a"), F.max("folder").alias("b")
    )
    if conflict := folders.filter("a != b").first():
        raise ValueError(
            f"{conflict.a} and {conflict.b} would both be drop {conflict.drop_id}; rename one"
        )


def read_deliveries(
    spark: SparkSession, inbox: str, predicate: str = "true"
) -> DataFrame:
    """Read each file under `inbox` as one binary row, or several for a very large CSV export.

    Each delivery has its own folder, and its `drop_id` is parsed from the digits in the folder's
    path: `17`, `drop-17`, `2025-3-1` or `2025/03/01`. A folder without digits is drop 0, and a
    single delivery needs no subfolder. Raises `ValueError` if two folders map to the same ID.
    `predicate` is a SQL filter on `FILE_COLUMNS` and `file_bytes`; excluded files are not opened.
    """
    scan = spark.read.load(
        inbox, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    files = union_by_name(
        [
            _extract_file_metadata(scan, inbox, "content"),
            *_list_empty_files(scan, inbox),
        ]
    )
    _validate_unique_drop_ids(files)
    is_export = col("file_name").isin([source.file_name for source in CSV_SOURCES])
    is_large = is_export & (col("file_bytes") > WHOLE_FILE_BYTES.of(spark))
    whole_files = (
        files.filter(predicate).filter(~is_large).select(*FILE_COLUMNS, "content")
    )
    if files.filter(predicate).filter(is_large).isEmpty():
        return whole_files
    text_scan = spark.read.text(
        inbox, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    lines = _extract_file_metadata(
        text_scan, inbox, "_metadata.file_block_start", "value"
    )
    return union_by_name(
        [whole_files, split_into_parts(lines.filter(predicate).filter(is_large))],
        fill_missing=True,
    )


def stream_arrivals(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream the `file_id` and `drop_id` of each new file under `inbox` without opening it."""
    reader = spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES.of(spark))
    scan = reader.load(
        inbox, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    return _extract_file_metadata(scan, inbox).select("file_id", "drop_id")


def read_text_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the given columns as verbatim strings from CSV files with a header row.

    An unquoted empty field becomes null, and a quoted one becomes an empty string. The job fails
    if a file is missing any of the columns.
    """
    text = col("content").cast("string")
    header = transform(
        delimited.fields(delimited.first_record(text)), delimited.unquoted
    )
    records = (
        spark.read.format("binaryFile")
        .load(path)
        .withColumn("header", header)
        .select("header", posexplode(delimited.records(text)))
        .filter("pos > 0")
        .select("header", delimited.fields(col("col")).alias("cells"))
    )
    value_cols = []
    for name in columns:
        position = array_position("header", name).cast("int")
        cell = nullif(get("cells", position - 1), lit(""))
        missing_error = raise_error(f"{path} lacks the column {name}")
        value_cols.append(
            when(position > 0, delimited.unquoted(cell))
            .otherwise(missing_error)
            .alias(name)
        )
    return records.select(*value_cols)


def read_sheet_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV export of a manually maintained sheet as `line_no` and `line_text`."""
    lines = split(regexp_replace("value", r"\A\x{FEFF}", ""), r"\r?\n")
    return (
        spark.read.text(path, wholetext=True)
        .select(posexplode(lines))
        .select(
            (col("pos") + 1).cast("bigint").alias("line_no"),
            col("col").alias("line_text"),
        )
    )
