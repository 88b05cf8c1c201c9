"""Split CSV files that are too large for one task into parts aligned to record boundaries.

The parts of a file share its `FILE_COLUMNS`, and concatenating their `content` in order reproduces
the file byte for byte. Each also has a `part` struct (`PART_SCHEMA`) with its position and the
file-level metadata needed for validation. Checks, scans and audits therefore return the same
results as for the unsplit file.

Spark splits text at line feeds, but quoted fields can contain them too, and a task starting
mid-file cannot tell whether it is inside one. Each chunk of lines is therefore evaluated for both
initial quote states, and a window over the results resolves the actual state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    expr,
    first,
    inline,
    is_valid_utf8,
    isnull,
    last,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    nth_value,
    nullif,
    octet_length,
    regexp_extract,
    row_number,
    size,
    sort_array,
    struct,
    substr,
    substring,
    when,
    zeroifnull,
)

from waybill.functions import delimited
from waybill.operators.skew import broadcast_if_small
from waybill.storage import keeping_last_scratch, materialize

FILE_COLUMNS = ("file_id", "drop_id", "file_name", "received_at")
PART_SCHEMA = (
    "struct<number int, records_before bigint, "
    "file_bytes bigint, readable boolean, first_record string, described boolean>"
)
CHUNK_LINES = 2_000
_FILE_METADATA_COLUMNS = (*FILE_COLUMNS, "file_bytes")
_CHUNK_KEYS = ["file_id", "place"]
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()


def get_part_column(files: DataFrame) -> Column:
    """Return the `part` struct column, which is null for unsplit files."""
    return col("part") if "part" in files.columns else lit(None).cast(PART_SCHEMA)


def _concat_in_order(order_col: str) -> Column:
    fragments = sort_array(collect_list(struct(order_col, "text")))
    return array_join(fragments["text"], "").alias("text")


def _group_lines_into_chunks(lines: DataFrame) -> DataFrame:
    """Chunk consecutive lines and compute the final quote state for both initial states.

    `place` is the chunk's position in the file. If the chunk starts inside quotes, `overhang` is
    the number of bytes needed to finish that record, or -1 if it continues past the chunk.
    """
    quote_prefixed = concat(lit('"'), "text")
    continuation_bytes = delimited.first_record_byte_length(quote_prefixed) - 1
    chunk_position = struct(
        "file_block_start", expr(f"line div {CHUNK_LINES}").alias("run")
    )
    return (
        lines.withColumn("text", concat("value", lit("\n")))
        .withColumn("line", monotonically_increasing_id())
        .groupBy(*_FILE_METADATA_COLUMNS, chunk_position.alias("place"))
        .agg(_concat_in_order("line"))
        .withColumns(
            {
                "opens": delimited.ends_in_quotes(col("text")),
                "stays_open": delimited.ends_in_quotes(quote_prefixed),
                "closes": delimited.closes_first_quote(quote_prefixed),
                "overhang": when(is_valid_utf8("text"), continuation_bytes).otherwise(
                    0
                ),
            }
        )
    )


def _resolve_chunk_quote_state(chunks: DataFrame) -> DataFrame:
    """Determine whether each chunk starts inside quotes and, if so, where that record began."""
    file_window = Window.partitionBy("file_id")
    preceding_window = file_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    opens_quote = col("opens")
    stays_quoted = col("stays_open")
    # A chunk either preserves the quote state, toggles it, or resets it to a fixed value.
    toggle_count = count_if(opens_quote & ~stays_quoted).over(preceding_window)
    reset_state = when(
        opens_quote == stays_quoted, opens_quote.cast("int") + col("reversals")
    )
    has_open_quote = (
        zeroifnull(last(reset_state, True).over(preceding_window)) + col("reversals")
    ) % 2 == 1
    # An unterminated quote is treated as literal text.
    is_closed_later = bool_or("closes").over(file_window.orderBy(desc("place")))
    is_inside_record = col("in_quotes") & (col("overhang") < 0)
    return (
        chunks.withColumn("reversals", toggle_count)
        .withColumn("in_quotes", has_open_quote & is_closed_later)
        .withColumn(
            "began_in",
            last(when(~is_inside_record, col("place")), True).over(preceding_window),
        )
        .select(*_CHUNK_KEYS, "in_quotes", "began_in")
    )


def _align_to_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Move the remainder of each split record into the chunk where that record began."""
    raw_bytes = col("text").cast("binary")
    split_offset = when(col("overhang") < 0, length(raw_bytes)).otherwise(
        col("overhang")
    )
    split_offset = when(col("in_quotes"), split_offset).otherwise(0)

    def build_fragment(owner_col: str, content: Column) -> Column:
        return struct(
            col(owner_col).alias("owner"), content.cast("string").alias("text")
        )

    fragments = array(
        build_fragment("began_in", substring(raw_bytes, 1, split_offset)),
        build_fragment("place", substr(raw_bytes, split_offset + 1)),
    )
    return (
        chunks.join(
            broadcast_if_small(materialize(_resolve_chunk_quote_state(chunks))),
            _CHUNK_KEYS,
        )
        .select(*_FILE_METADATA_COLUMNS, "place", inline(fragments))
        .filter("text != ''")
        .groupBy(*_FILE_METADATA_COLUMNS, "owner")
        .agg(_concat_in_order("place"))
        .withColumnRenamed("owner", "place")
    )


def _build_part_metadata(parts: DataFrame) -> DataFrame:
    """Build each part's metadata struct and the flags needed to restore its original bytes.

    A text scan strips the byte order mark (BOM) and does not report whether the file had a
    trailing newline. Both are inferred from the file size.
    """
    text = concat(lit("\n"), "text")
    file_window = Window.partitionBy("file_id").orderBy("place")
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    part_stats = parts.select(
        *_CHUNK_KEYS,
        "file_bytes",
        octet_length("text").alias("bytes"),
        is_valid_utf8("text").alias("valid"),
        size(delimited.records(text)).alias("records"),
        nullif(delimited.first_record(text), lit("")).alias("first_record"),
        regexp_extract("text", r"\A(?:[^\n]*+\n){1,2}", 0).alias("head"),
    )
    part_number = row_number().over(file_window) - 1
    leading_lines = concat_ws(
        "", first("head").over(full_window), nth_value("head", 2).over(full_window)
    )
    part = struct(
        part_number,
        F.sum("records").over(file_window) - col("records"),
        "file_bytes",
        bool_and("valid").over(full_window),
        coalesce(first("first_record", ignorenulls=True).over(full_window), lit("")),
        delimited.has_second_line(leading_lines),
    )
    size_diff = col("file_bytes") - F.sum("bytes").over(full_window)
    is_last = isnull(lead("bytes").over(file_window))
    return part_stats.select(
        *_CHUNK_KEYS,
        part.cast(PART_SCHEMA).alias("part"),
        ((part_number == 0) & (size_diff > 0)).alias("lost_mark"),
        (is_last & (size_diff % len(_BYTE_ORDER_MARK) != 0)).alias("gained_line_end"),
    )


def split_into_parts(lines: DataFrame) -> DataFrame:
    """Split the files in a text scan into parts with `FILE_COLUMNS`, `content` and `part`.

    `lines` must contain `FILE_COLUMNS`, `file_bytes`, `file_block_start` and the line text as
    `value`. The scan must split on line feeds only.
    """
    with keeping_last_scratch():
        parts = materialize(
            _align_to_record_boundaries(materialize(_group_lines_into_chunks(lines)))
        )
    raw_bytes = col("text").cast("binary")
    content = concat(
        when(col("lost_mark"), lit(_BYTE_ORDER_MARK)).otherwise(lit(b"")),
        substring(raw_bytes, 1, length(raw_bytes) - col("gained_line_end").cast("int")),
    )
    metadata = broadcast_if_small(materialize(_build_part_metadata(parts)))
    return parts.join(metadata, _CHUNK_KEYS).select(
        *FILE_COLUMNS, content.alias("content"), "part"
    )
