"""Column expressions and DataFrame helpers shared by the corpus operators.

Operators that return their input rows preserve all input columns, except that an output column
overwrites an input column of the same name.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    lit,
    regexp_extract_all,
    transform,
    xxhash64,
)

from waybill.operators.reshape import with_column_evaluated_once

# In Java regexes, whitespace is the space and the control characters from tab to carriage return.
WORD_PATTERN = r"\S+"
_MAX_ID = (1 << 63) - 1


def split_words(text: Column | str) -> Column:
    """Split text on whitespace. Null text produces an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Return a key that identifies and sorts documents by `doc_id` (nulls last), then `text` hash."""
    return F.struct(
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("id"),
        xxhash64("text").alias("digest"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it in a loop."""
    return transform(array(value), lambda x: body(x))[0]


def array_sum(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Sum an integer-valued `func` over the elements of an array."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + func(x))


def long_array(values: Iterable[int]) -> Column:
    """Build a constant long array. Passing it as JSON avoids one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), "array<long>")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_names:
        pass
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of an expensive struct as a column, evaluating the struct once per row."""
    temp_col = unique_column_name(df, "fields")
    df = with_column_evaluated_once(df, temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the narrow side, which grows with the corpus and has few rows per key.

    Building a hash table per partition avoids sorting the wide side. The hint also stops Spark from
    broadcasting the narrow side based on its compressed size.
    """
    return df.hint("shuffle_hash")
