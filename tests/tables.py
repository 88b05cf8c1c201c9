"""Helpers for building small input tables and configuring Spark to treat them as large."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from waybill.models.catalog import Models
from waybill.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Simulate terabyte-scale tables: no broadcasts or coalescing, and every frequent key is a hot key.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    # Jobs must also produce correct results with this Spark default.
    "spark.sql.unionOutputPartitioning": "true",
    "spark.waybill.broadcast.maxBytes": "-1",
    "spark.waybill.hotKeys.minBytes": "0",
    "spark.waybill.hotKeys.minRows": "2",
    "spark.waybill.files.maxParseBytes": "1500",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_arrow_table(rows: Sequence[Sequence | Mapping], ddl: str) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(","))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, rows: Sequence[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing fields with null.

    `schema` is a DDL string or a table name.
    """
    ddl = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_to_arrow_table(rows, ddl), ddl)


def create_models(
    spark: SparkSession, **tables: Sequence[Sequence | Mapping]
) -> Models:
    """Create Models backed by the given rows. Omitted tables are empty."""
    return Models(lambda name: create_df(spark, tables.get(name, []), name))


def write_tables(folder: Path, tables: Mapping[str, Sequence], part: int = 0) -> str:
    """Write one Parquet part file for each table under `folder`."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(rows, SCHEMAS[name]), table_dir / f"part-{part}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]
