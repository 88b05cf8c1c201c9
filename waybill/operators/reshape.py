"""Operators for deduplicating, pivoting, unioning and labelling DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order, treating null as a regular key value.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles one row per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def keep_min_by_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the minimum tuple of `columns` per key (nulls last), plus any `extra_aggs`.

    Unlike `keep_first`, this is an aggregate, so queries that need only the keys avoid reading,
    parsing or sorting the other columns.
    """
    sort_key = [expr for name in columns for expr in (isnull(name), col(name))]
    return (
        df.withColumn("_row", struct(*sort_key))
        .groupBy(*keys)
        .agg(F.min("_row").alias("_row"), *extra_aggs)
        .withColumns({name: col("_row")[name] for name in columns})
        .drop("_row")
    )


def pivot_max_by_type(
    type_column: str, value_column: str, aliases: Mapping[str, str]
) -> list[Column]:
    """Return aggregates that pivot an event log to the maximum value per event type in one pass.

    `aliases` maps each event type to its output column. Taking the maximum makes the result
    independent of arrival order and duplicate events.
    """
    event_type = col(type_column)
    value = col(value_column)
    return [
        F.max(when(event_type == event, value)).alias(name)
        for event, name in aliases.items()
    ]


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of downstream use.

    Spark inlines a regular column's expression into every filter on it, but not a generator's.
    """
    return df.withColumn(name, explode(array(expr)))


def union_by_name(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, optionally filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def _literal_columns(values: Mapping[str, object]) -> list[Column]:
    return [lit(value).alias(name) for name, value in values.items()]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so it needs no Python worker."""
    structs = [struct(*_literal_columns(row)) for row in rows]
    return spark.range(0, 1, 1, 1).select(inline(array(*structs)))


def prepend_labels(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend `labels` to `df` as literal columns."""
    return df.select(*_literal_columns(labels), "*")


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(count("*").alias(name))
