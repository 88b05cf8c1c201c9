"""Audits of delivered files: manifests, header variants, schema drift and null tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from waybill.functions import delimited
from waybill.operators.ordered import sequence_rows
from waybill.operators.reshape import prepend_labels, union_by_name
from waybill.operators.skew import join_many_to_one
from waybill.sources.scans import read_verbatim_records
from waybill.sources.specs import SOURCES, Source
from waybill.sources.validation import OK, UNREADABLE, validate_files
from waybill.sources.whole_files import with_checksums
from waybill.storage import materialize


def manifest(files: DataFrame) -> DataFrame:
    """Return each file's size and checksum, and the earliest file with identical content."""
    checksums = materialize(with_checksums(files))
    first_file_id = F.min(struct("received_at", "file_id"))["file_id"]
    originals = checksums.groupBy("sha256").agg(first_file_id.alias("first_file_id"))
    return join_many_to_one(checksums, originals, "sha256").select(
        *checksums.columns,
        "first_file_id",
        (col("first_file_id") != col("file_id")).alias("is_resend"),
    )


def _header_layout() -> Column:
    """Return a file's headers in order, excluding null and empty ones."""
    return array_remove(array_compact("header"), "")


def header_spellings(files: DataFrame) -> DataFrame:
    """List the headers in valid files with their normalized names and name collision counts."""
    # Most files share a few layouts, so compare headers once per layout rather than per file.
    layouts = (
        validate_files(files)
        .filter(col("outcome") == OK)
        .groupBy("source", _header_layout().alias("layout"))
        .count()
    )
    headers = layouts.select(
        "source",
        "count",
        transform("layout", delimited.normalized_name).alias("names"),
        explode(array_distinct("layout")).alias("header"),
    ).withColumn("normalized_name", delimited.normalized_name(col("header")))
    has_collision = (
        size(F.filter("names", lambda name: name == col("normalized_name"))) > 1
    )
    is_required = coalesce(
        *[
            when(
                col("source") == source.name,
                col("header").isin(*source.required_headers),
            )
            for source in SOURCES
        ]
    ).alias("is_required")
    return headers.groupBy("source", "header", "normalized_name", is_required).agg(
        F.sum("count").alias("files"),
        F.sum(when(has_collision, col("count")).otherwise(0)).alias("colliding_files"),
    )


def detect_header_changes(files: DataFrame) -> DataFrame:
    """Report columns added, removed or reordered since each source's previous drop.

    Includes readable files that fail validation, since a renamed column is a common cause.
    """
    layout = array_distinct(_header_layout()).alias("layout")
    headers = materialize(
        validate_files(files).select("*", layout).drop("header", "missing_names")
    )
    headers = headers.filter((col("outcome") != UNREADABLE) & (size("layout") > 0))
    latest_first = [desc("drop_id"), desc("file_id")]
    pairs = sequence_rows(headers, "source", latest_first, ["drop_id", "layout"])
    current = col("layout")
    previous = col("next.layout")
    return pairs.filter(current != previous).select(
        "source",
        "drop_id",
        col("next.drop_id").alias("previous_drop_id"),
        sort_array(array_except(current, previous)).alias("added"),
        sort_array(array_except(previous, current)).alias("removed"),
        (
            array_intersect(current, previous) != array_intersect(previous, current)
        ).alias("reordered"),
    )


def null_tokens(files: DataFrame) -> DataFrame:
    """Count the occurrences of each null token per column, and the files containing it."""

    def unpivot_source(source: Source) -> DataFrame:
        records = prepend_labels(
            read_verbatim_records(files, source), source=source.name
        )
        return records.unpivot(
            ["source", "file_id"], source.columns, "column_name", "token"
        )

    return (
        union_by_name(map(unpivot_source, SOURCES))
        .filter(col("token").isin(*delimited.NULL_TOKENS))
        .groupBy("source", "column_name", "token")
        .agg(count("*").alias("occurrences"), count_distinct("file_id").alias("files"))
    )
