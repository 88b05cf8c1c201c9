"""Deduplicate the manually maintained carrier sheet into a lookup with a unique join key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    desc,
    get,
    isnotnull,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from waybill.functions import delimited
from waybill.operators.reshape import keep_first
from waybill.sources.specs import LOOKUPS

COLUMNS = LOOKUPS["carrier_mapping"]
SPELLING, CODE, NAME, _ = COLUMNS


def parse_sheet_records(lines: DataFrame) -> DataFrame:
    """Parse spelling-to-code mappings, skipping titles, headers, comments and blank lines."""
    value_cols = [
        nullif(delimited.unquoted(get("cells", index)), lit("")).alias(name)
        for index, name in enumerate(COLUMNS)
    ]
    return (
        lines.withColumn("cells", delimited.fields(col("line_text")))
        .filter(size("cells") == len(COLUMNS))
        .select(*value_cols, "line_no")
        .filter((col(SPELLING) != SPELLING) & isnotnull(CODE))
    )


def build_deduplicated_lookup(lines: DataFrame) -> DataFrame:
    """Deduplicate by spelling, preferring the carrier with the most distinct spellings."""
    # A struct join key matches even when the carrier name is null.
    records = parse_sheet_records(lines).withColumn("carrier", struct(CODE, NAME))
    spelling_counts = records.groupBy("carrier").agg(
        count_distinct(SPELLING).alias("support")
    )
    deduplicated = keep_first(
        records.join(spelling_counts, "carrier"),
        [SPELLING],
        [desc("support"), CODE, "line_no"],
    )
    return deduplicated.select(*COLUMNS, "line_no")


def find_code_conflicts(lines: DataFrame, raw_tracking: DataFrame) -> DataFrame:
    """Find spellings with multiple codes and count the shipment rows a join would fan out."""
    conflicts = (
        parse_sheet_records(lines)
        .groupBy(SPELLING)
        .agg(sort_array(collect_set(CODE)).alias("codes"))
        .filter(size("codes") > 1)
    )
    chosen_codes = build_deduplicated_lookup(lines).select(
        SPELLING, col(CODE).alias("chosen_code")
    )
    shipment_counts = raw_tracking.groupBy(col("carrier").alias(SPELLING)).count()
    return (
        conflicts.join(chosen_codes, SPELLING)
        .join(shipment_counts, SPELLING, "left")
        .select(
            SPELLING, "codes", "chosen_code", zeroifnull("count").alias("shipment_rows")
        )
    )
