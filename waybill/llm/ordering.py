"""Global row indexes and prefix sums that avoid shuffling all rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from waybill.llm.columns import long_array
from waybill.operators.skew import get_shuffle_partitions
from waybill.storage import materialize

# monotonically_increasing_id stores the row index in these low bits and the partition id above.
_ROW_BITS = 33
_CHUNKS_PER_PARTITION = 8


def row_index_in_partition() -> Column:
    """Return the 0-based index of each row within its partition."""
    return monotonically_increasing_id() % (1 << _ROW_BITS)


def _chunk_offset(df: DataFrame, chunk_id: Column, value: Column) -> Column:
    totals = dict(df.groupBy(chunk_id).agg(F.sum(value)).collect())
    ordered_totals = [totals.get(i, 0) for i in range(max(totals, default=0))]
    return long_array(accumulate(ordered_totals, initial=0))[chunk_id.cast("int")]


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Materialize `df` sorted by `order_by` and add a global 0-based row index as `output_col`."""
    # Use the input partition id as a tiebreaker so rows with equal sort keys can still be split.
    sorted_df = materialize(
        df.withColumn(output_col, spark_partition_id())
        .repartitionByRange(*order_by, output_col)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, monotonically_increasing_id())
    )
    partition_offset = _chunk_offset(
        sorted_df, shiftright(output_col, _ROW_BITS), lit(1)
    )
    return sorted_df.withColumn(
        output_col, partition_offset + col(output_col) % (1 << _ROW_BITS)
    )


def with_exclusive_prefix_sum(
    df: DataFrame, index_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of `value_col` over all preceding rows as `output_col`.

    `index_col` must come from `with_row_index`, and `value_col` must hold non-null integers.
    """
    chunk_size = df.count() // (_CHUNKS_PER_PARTITION * get_shuffle_partitions(df)) + 1
    chunk_id = floor(col(index_col) / chunk_size)
    local_sum = F.sum(value_col).over(
        Window.partitionBy(chunk_id).orderBy(index_col)
    ) - col(value_col)
    return df.withColumn(output_col, local_sum).withColumn(
        output_col, col(output_col) + _chunk_offset(df, chunk_id, col(value_col))
    )
