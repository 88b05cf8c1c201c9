"""Hilbert curve sharding, which enables file skipping for filters on any of several columns.

Each column is quantised into equal-frequency buckets, the buckets map to a Hilbert index, and the
rows are sorted by that index and split into contiguous shards. Everything is a Spark expression,
and full rows are shuffled only once, by range partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    grouping,
    lit,
    sequence,
    transform,
    when,
)

from waybill.llm.columns import let, long_array
from waybill.llm.ordering import with_row_index, with_exclusive_prefix_sum


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a point whose coordinates have `bits` bits each.

    Implements the transform from Skilling, "Programming the Hilbert curve" (2004).
    """
    if not 0 < bits * len(coordinates) < 64:
        raise ValueError("the curve needs from 1 to 63 bits over all dimensions")
    num_axes = len(coordinates)
    steps = sequence(lit(0), lit(bits * num_axes - 1))
    bit_masks = long_array(
        1 << level for level in reversed(range(bits)) for _ in coordinates
    )

    def is_bit_set(point: Column, step: Column) -> Column:
        return point[step % num_axes].bitwiseAND(bit_masks[step]) != 0

    def reflect_or_swap(point: Column, step: Column) -> Column:
        """Reflect the low bits of the first axis, or swap them with those of the current axis."""
        low_mask = bit_masks[step] - 1
        axis = step % num_axes
        diff_bits = point[0].bitwiseXOR(point[axis]).bitwiseAND(low_mask)

        def get_xor_mask(i: Column) -> Column:
            reflect_mask = when(i == 0, low_mask).otherwise(0)
            swap_mask = when((i == 0) | (i == axis), diff_bits).otherwise(0)
            return when(is_bit_set(point, step), reflect_mask).otherwise(swap_mask)

        return transform(point, lambda value, i: value.bitwiseXOR(get_xor_mask(i)))

    def decode_gray_code(point: Column) -> Column:
        return aggregate(
            steps,
            lit(0).cast("long"),
            lambda index, step: 2 * index
            + (index + is_bit_set(point, step).cast("long")) % 2,
        )

    return let(
        aggregate(steps, array(*coordinates).cast("array<long>"), reflect_or_swap),
        decode_gray_code,
    )


def _bucket_index(value: Column, lower_bounds: Column, num_buckets: int) -> Column:
    """Binary search the sorted `lower_bounds` for the last index <= `value`, defaulting to 0."""
    strides = lit([1 << power for power in reversed(range(num_buckets.bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(lower_bounds, index + stride) <= value, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)


def _quantise_dimensions(
    df: DataFrame, dimensions: Sequence[Column], bits: int
) -> list[Column]:
    """Map each dimension to equal-frequency buckets, using the midpoint rank of each value."""
    axis_names = [f"axis_{i}" for i in range(len(dimensions))]
    values = df.select(*dimensions).toDF(*axis_names)
    axis = coalesce(*[when(grouping(name) == 0, name) for name in axis_names])
    counts = values.groupingSets([[name] for name in axis_names], *axis_names).agg(
        axis.alias("axis"), count("*").alias("rows")
    )
    sorted_counts = with_row_index(counts, ["axis", *axis_names], "position")
    total = (sorted_counts.select(F.sum("rows")).first()[0] or 0) // len(axis_names)
    if not total:
        return [lit(0) for _ in axis_names]
    mid_rank = col("before") % total + col("rows") / 2
    buckets = (
        with_exclusive_prefix_sum(sorted_counts, "position", "rows", "before")
        .groupBy("axis", floor(mid_rank / total * (1 << bits)).alias("cell"))
        .agg(*[F.min(name).alias(name) for name in axis_names])
        .collect()
    )

    def assign_bucket(dimension: Column, name: str) -> Column:
        bucket_ids, min_values = zip(
            *sorted((row.cell, row[name]) for row in buckets if row.axis == name)
        )
        lower_bounds = lit(list(min_values))
        return long_array(bucket_ids)[
            let(dimension, lambda v: _bucket_index(v, lower_bounds, len(min_values)))
        ]

    return [
        assign_bucket(dimension, name)
        for dimension, name in zip(dimensions, axis_names)
    ]


def _compute_shard_offsets(
    sorted_df: DataFrame, num_shards: int, size: Column | None
) -> dict[int, int]:
    """Return the global row index at which each shard starts."""
    if size is None:
        total = sorted_df.count()
        return {shard: -(-shard * total // num_shards) for shard in range(num_shards)}
    sizes = sorted_df.select("slot", greatest(size.cast("long"), lit(1)).alias("size"))
    total = sizes.select(F.sum("size")).first()[0] or 1
    shard = floor((col("before") + col("size") / 2) / total * num_shards)
    offsets = (
        with_exclusive_prefix_sum(sizes, "slot", "size", "before")
        .groupBy(shard)
        .agg(F.min("slot"))
    )
    return dict(sorted(offsets.collect())) or {0: 0}


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[Column | str],
    num_shards: int,
    size: Column | None = None,
    tie_break: Sequence[Column | str] = (),
    bits: int = 8,
) -> DataFrame:
    """Add `curve_index`, a zero-based `shard`, and `slot`, a gapless zero-based index per shard.

    `dimensions` may be numeric, string or date columns; nulls sort first. Shards are contiguous
    ranges of the curve whose row counts differ by at most one. If `size` is given, shards are
    instead balanced by total size as evenly as the largest row allows. Sizes below 1 count as 1.

    Rows with the same index are ordered by `tie_break`. Remaining ties, such as duplicate rows, get
    adjacent slots in arbitrary order and may span a shard boundary. Small inputs can leave some
    shards empty, and empty input produces empty output.
    """
    dimensions = [col(name) if isinstance(name, str) else name for name in dimensions]
    index = hilbert_index(_quantise_dimensions(df, dimensions, bits), bits)
    sorted_df = with_row_index(
        df.withColumn("curve_index", index), ["curve_index", *tie_break], "slot"
    )
    shard_offsets = _compute_shard_offsets(sorted_df, num_shards, size)
    starts = long_array(shard_offsets.values())
    bucket = col("shard")
    return sorted_df.withColumn(
        "shard", _bucket_index(col("slot"), starts, len(shard_offsets))
    ).withColumns(
        {
            "shard": long_array(shard_offsets)[bucket].cast("int"),
            "slot": col("slot") - starts[bucket],
        }
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of `assign_shards` partitioned by shard, without another shuffle.

    Files preserve the curve order, so Parquet min/max statistics are tight in every dimension.
    If `path` exists, the write fails and leaves it unchanged. Empty input writes no partitions.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.parquet(path, mode="errorifexists", partitionBy="shard")
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
