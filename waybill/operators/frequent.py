"""Frequency operators: heavy hitters in a column and the mode per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    inline,
    isnotnull,
    struct,
)


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return values in at least `min_share` of the column's non-null rows, with exact counts.

    The first pass builds a frequent-items sketch of at most `2 / min_share` entries, with no false
    negatives. The second pass counts these candidates and groups all other values into one bucket.
    """
    values = df.select(col(column).alias("value")).dropna()
    frequent_items = values.freqItems(["value"], min_share / 2)
    candidates = frequent_items.select(explode("value_freqItems").alias("key_value"))
    counts = (
        values.join(broadcast(candidates), col("value") == col("key_value"), "left")
        .groupBy("key_value")
        .count()
    )
    return (
        counts.agg(
            F.sum("count").alias("filled_rows"),
            collect_list(struct("key_value", "count")).alias("candidates"),
        )
        .select("filled_rows", inline("candidates"))
        .filter(
            isnotnull("key_value") & (col("count") / col("filled_rows") >= min_share)
        )
        .select("key_value", "filled_rows", "count")
    )


def compute_mode_by_key(df: DataFrame, key: str, value_column: str) -> DataFrame:
    """Return each key's mode, its frequency (`agreeing`) and the total row count (`observed`).

    Ties resolve to the smallest value. Rows with a null key or value are ignored.
    """
    mode = F.min(struct((-col("count")).alias("negated_count"), value_column))
    return (
        df.dropna(subset=[key, value_column])
        .groupBy(key, value_column)
        .count()
        .groupBy(key)
        .agg(
            mode[value_column].alias(value_column),
            F.max("count").alias("agreeing"),
            F.sum("count").alias("observed"),
        )
    )
