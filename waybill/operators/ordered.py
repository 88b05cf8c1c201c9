"""Order-dependent operators that do not require a whole group to fit in a single task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from waybill.operators.reshape import keep_first, union_by_name
from waybill.operators.skew import (
    HotKeys,
    detect_hot_keys,
    is_hot_key,
    join_many_to_one,
    get_shuffle_partitions,
    get_source_bytes,
)
from waybill.settings import SEQUENCE_BYTES
from waybill.storage import materialize


def sequence_rows(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column],
    lead_columns: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Deduplicate rows and add their 1-based `position` and the `next` row within each key.

    `next` is a struct of `lead_columns` and is null on a key's last row. Rows with a null key are
    dropped. Non-hot keys need one shuffle for both deduplication and the window; hot keys are
    range partitioned so that none is sorted by a single task. The partition count scales with
    the input size, which bounds memory per task.
    """
    return union_by_name(sequence_rows_in_parts(df, key, order_by, lead_columns, hot))


def sequence_rows_in_parts(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column],
    lead_columns: Sequence[str],
    hot: HotKeys | None = None,
) -> list[DataFrame]:
    """Return the result of `sequence_rows` as DataFrames with disjoint keys.

    The first can be grouped by key without another shuffle.
    """
    df = df.filter(isnotnull(key))
    hot = detect_hot_keys(df, key) if hot is None else hot
    is_hot = is_hot_key(key, hot)
    num_tasks = math.ceil(
        (get_source_bytes(df) or 0) / SEQUENCE_BYTES.of(df.sparkSession)
    )
    # Let adaptive execution partition inputs that are too small to give each core a task.
    partitioning = (
        (num_tasks, key)
        if num_tasks > df.sparkSession.sparkContext.defaultParallelism
        else (key,)
    )
    partitioned = df.filter(~is_hot).repartition(*partitioning)
    non_hot = _sequence_by_window(partitioned.distinct(), [key], order_by, lead_columns)
    if not hot.keys() - {None}:
        return [non_hot]
    num_ranges = max(
        get_shuffle_partitions(df), math.ceil(num_tasks * sum(hot.values()))
    )
    return [
        non_hot,
        _sequence_by_range(df.filter(is_hot), key, order_by, lead_columns, num_ranges),
    ]


def _sequence_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    lead_columns: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            "position": row_number().over(window).cast("bigint"),
            "next": lead(struct(*lead_columns)).over(window),
        }
    )


def _sequence_by_range(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column],
    lead_columns: Sequence[str],
    num_ranges: int,
) -> DataFrame:
    """Number rows within range partitions, then adjust `position` and `next` across boundaries."""
    range_keys = [key, "_range"]
    # Range boundaries are sampled, so materialize the partitions to keep them stable across uses.
    partitioned = materialize(
        df.distinct()
        .repartitionByRange(num_ranges, key, *order_by)
        .withColumn("_range", spark_partition_id())
    )
    # At most one row per range plus one per hot key, regardless of input size.
    first_rows = keep_first(partitioned, range_keys, order_by).join(
        partitioned.groupBy(*range_keys).count(), range_keys
    )
    range_window = Window.partitionBy(key).orderBy("_range")
    boundaries = first_rows.select(
        *range_keys,
        (F.sum("count").over(range_window) - col("count")).alias("_rows_before"),
        lead(struct(*lead_columns)).over(range_window).alias("_next_head"),
    )
    return (
        _sequence_by_window(partitioned, range_keys, order_by, lead_columns)
        .join(broadcast(boundaries), range_keys)
        .select(
            *df.columns,
            (col("_rows_before") + col("position")).alias("position"),
            coalesce("next", "_next_head").alias("next"),
        )
    )


def join_as_of(
    df: DataFrame, history: DataFrame, keys: Sequence[str], date_column: str
) -> DataFrame:
    """Left join each row to the latest `history` row with the same keys on or before its date.

    `history` must be unique on keys and date; null keys or dates never match. `df` is read twice.
    Both sides are unioned into a timeline with at most two entries per key and date, then forward
    filled, which avoids the fan-out of a range join.
    """
    join_columns = [*keys, date_column]
    payload = struct(*history.drop(*join_columns).columns).alias("_found")
    lookup_keys = df.select(join_columns).distinct()
    timeline = union_by_name(
        [history.select(*join_columns, payload), lookup_keys], fill_missing=True
    )
    is_lookup = isnull("_found")
    window = Window.partitionBy(*keys).orderBy(date_column, is_lookup)
    matches = (
        timeline.dropna(subset=join_columns)
        .withColumn("_latest", last("_found", ignorenulls=True).over(window))
        .filter(is_lookup)
    )
    # The skew-aware join takes a single key, which must distinguish null from any other value.
    join_key = to_json(struct(*join_columns)).alias("_key")
    joined = join_many_to_one(
        df.select("*", join_key), matches.select(join_key, "_latest.*"), "_key"
    )
    return joined.drop("_key")


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Fraction],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute nearest-rank quantiles per key from a row `count` per key and distinct value.

    Only distinct values are sorted, so the cost is independent of a group's original row count.
    `extra_aggs` are additional aggregates over the histogram.
    """
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "_reached": F.sum("count").over(window.orderBy(value_column)),
            "_size": F.sum("count").over(window),
        }
    )

    def compute_quantile(q: Fraction) -> Column:
        reaches_rank = col("_reached") * q.denominator >= col("_size") * q.numerator
        return F.min(when(reaches_rank, col(value_column)))

    return cumulative.groupBy(*keys).agg(
        *[compute_quantile(q).alias(name) for name, q in quantiles.items()], *extra_aggs
    )


def running_balances(
    deltas: DataFrame,
    key: str,
    period: str,
    last_period: Column,
    balances: Mapping[str, Column],
) -> DataFrame:
    """Compute running balances per key and forward fill periods with no activity.

    `deltas` has one row per key and period, where a period is a date or an integer. The result
    has a row for every period from the key's first delta through `last_period`, with `quiet` set
    on forward-filled rows. An item that stays open for years therefore needs only two deltas
    rather than one row per period.
    """
    window = Window.partitionBy(key).orderBy(period)
    valid_to = least(lead(period).over(window) - 1, col("_last"))
    return (
        deltas.withColumn("_last", last_period)
        .filter(col(period) <= col("_last"))
        .withColumns(
            {name: F.sum(delta).over(window) for name, delta in balances.items()}
        )
        .withColumns({"_from": col(period), "_until": valid_to})
        .withColumn(period, explode(sequence("_from", "_until")))
        .withColumn("quiet", col(period) > col("_from"))
        .drop("_last", "_from", "_until")
    )
