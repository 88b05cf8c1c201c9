"""Skew-aware joins for data in which one key holds a large share of the rows.

Adaptive execution splits a skewed partition only on the preserved side of an outer join, and only
if both sides come directly from a shuffle. The star schema joins meet neither condition, so they
detect hot keys explicitly. Non-hot keys use a regular join. Rows with hot keys avoid the shuffle
through a broadcast join with their few matching rows. The choice of hot keys affects only the
query plan, never the result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    grouping,
    isnotnull,
    isnull,
    lit,
)

from waybill.operators.reshape import keep_min_by_key
from waybill.settings import BROADCAST_BYTES, HOT_KEY_BYTES, HOT_KEY_ROWS

_SAMPLE_BYTES = 2 << 20
_SAMPLE_BYTES_PER_PARTITION = 16 << 10
_UNKNOWN_BYTES = (1 << 63) - 1

# Maps each hot key to its share of the rows, in descending order of share.
HotKeys = Mapping[object, float]


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is close for file scans but far too high after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_source_bytes(df: DataFrame) -> int | None:
    """Return the total size of the source tables of `df`, or None if any size is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    ]
    return None if _UNKNOWN_BYTES in sizes else sum(sizes)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast threshold."""
    return estimate_size_bytes(df) <= BROADCAST_BYTES.of(df.sparkSession)


def fits_one_task(df: DataFrame) -> bool:
    """Return whether `df` is small enough that skew does not matter."""
    return estimate_size_bytes(df) <= HOT_KEY_BYTES.of(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough; otherwise return it unchanged."""
    return broadcast(df) if is_broadcastable(df) else df


def join_by_size(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """Use a sort-merge join unless `right` has small source tables or a broadcast hint.

    Without a hint, Spark can mistake a few columns of a large, well-compressed table for a small
    table, then build a hash table a hundred times its estimate on the driver and every executor.
    """
    size = get_source_bytes(right)
    is_large = size is not None and size > BROADCAST_BYTES.of(right.sparkSession)
    return (left.hint("merge") if is_large else left).join(right, key, how)


def detect_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Sample `df` to find keys, including null, that would each fill half a shuffle partition.

    `df` should be a scan without joins, so that its size is known and only the key is read.
    The number of hot keys is at most twice the number of partitions.
    """
    if df.isStreaming or fits_one_task(df):
        return {}
    size = max(estimate_size_bytes(df), 1)
    num_partitions = get_shuffle_partitions(df)
    fraction = min(
        1.0, max(_SAMPLE_BYTES, num_partitions * _SAMPLE_BYTES_PER_PARTITION) / size
    )
    counts = (
        df.sample(fraction, seed=0)
        .rollup(key)
        .agg(F.count("*").alias("rows"), grouping(key).alias("is_total"))
        .orderBy(desc("is_total"), desc("rows"))
        .take(2 * num_partitions + 1)
    )
    if not counts:
        return {}
    sample_size = counts[0].rows
    min_rows = HOT_KEY_ROWS.of(df.sparkSession)
    threshold = max(sample_size / (2 * num_partitions), min_rows * fraction)
    return {
        value: count / sample_size
        for value, count, _ in counts[1:]
        if count >= threshold
    }


def is_hot_key(key: str, hot: HotKeys) -> Column:
    """Return a predicate that matches rows with a non-null hot key."""
    return isnotnull(key) & col(key).isin([value for value in hot if value is not None])


def join_many_to_one(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left, inner, semi or anti join to `right`, which must have at most one row per key.

    Pass `hot` if the hot keys can be found more cheaply than by sampling `left`.
    """
    hot = detect_hot_keys(left, key) if hot is None else hot
    if not hot:
        return join_by_size(left, right, key, how)
    # Null keys never match, so they can skip the shuffle too.
    is_hot_or_null = is_hot_key(key, hot) | isnull(key)
    hot_joined = left.filter(is_hot_or_null).join(
        broadcast(right.filter(is_hot_key(key, hot))), key, how
    )
    return join_by_size(left.filter(~is_hot_or_null), right, key, how).unionByName(
        hot_joined
    )


def join_one_to_many(
    left: DataFrame, right: DataFrame, key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Left join a table with at most one row per key to a table with any number.

    Pass `hot` if it is cheaper than sampling `right`. Every hot key must be present in `right`.
    """
    hot = detect_hot_keys(right, key) if hot is None else hot
    # Spark filters null keys from the right side before the shuffle.
    if not hot.keys() - {None}:
        return join_by_size(left, right, key, "left")
    is_hot = is_hot_key(key, hot)
    # Every hot key has a match in `right`, so an inner join drops no left rows.
    hot_joined = broadcast(left.filter(is_hot)).join(right.filter(is_hot), key)
    non_hot_joined = join_by_size(
        left.filter(~is_hot), right.filter(~is_hot), key, "left"
    )
    return non_hot_joined.unionByName(hot_joined)


def join_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join a lookup table, deduplicated to the minimum row per key."""
    # When Spark can prove the key is unique, it eliminates the join from plans that use none of
    # the lookup columns. Coalescing to one partition lets the deduplication run without a shuffle.
    value_columns = lookup.drop(key).columns
    if is_broadcastable(lookup):
        return df.join(
            broadcast(keep_min_by_key(lookup.coalesce(1), [key], value_columns)),
            key,
            "left",
        )
    return join_many_to_one(df, keep_min_by_key(lookup, [key], value_columns), key)


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, how: str = "semi"
) -> DataFrame:
    """Filter `df` with a null-safe 'semi' or 'anti' join against `keys_df`."""
    null_safe_key = coalesce(concat(lit("="), col(key).cast("string")), lit(""))
    filter_keys = broadcast_if_small(keys_df.select(null_safe_key.alias("_key")))
    hot = {} if is_broadcastable(filter_keys) else None
    keyed = df.withColumn("_key", null_safe_key)
    return join_many_to_one(keyed, filter_keys, "_key", how, hot).drop("_key")
