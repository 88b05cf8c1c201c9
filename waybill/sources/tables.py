"""Read input tables from a data folder containing a store or one `<name>.parquet` per table.

Explicit schemas keep raw values as strings and avoid running a schema inference job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from waybill.settings import BATCH_BYTES
from waybill.sources.folders import read_deliveries
from waybill.sources.large_csv import PART_SCHEMA
from waybill.sources.specs import LOOKUPS, SOURCES
from waybill.storage import LOAD, Store, exists


def build_string_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{column} string" for column in columns)


SCHEMAS = {
    **{source.name: build_string_schema(source.columns) for source in SOURCES},
    **{name: build_string_schema(columns) for name, columns in LOOKUPS.items()},
    "carrier_mapping_sheet": "line_no bigint, line_text string",
    "landing_files": (
        "file_id bigint, drop_id bigint, file_name string, received_at timestamp_ntz, "
        "content binary"
    ),
    "events": "user_id bigint, event_type string, ts timestamp_ntz, value double",
}
LANDED_SCHEMA = f"{SCHEMAS['landing_files']}, part {PART_SCHEMA}"
# (layer, table) location of each input table available in a store.
_STORE_LOCATIONS = {
    **{source.name: ("raw", source.name) for source in SOURCES},
    **{name: ("lookups", name) for name in LOOKUPS},
    "landing_files": ("landing", "files"),
}


def _resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    store_path = (
        Store(spark, data_dir).path(*_STORE_LOCATIONS[name])
        if name in _STORE_LOCATIONS
        else None
    )
    return (
        store_path
        if store_path and exists(spark, store_path)
        else f"{data_dir}/{name}.parquet"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables declared in `SCHEMAS`."""
    path = _resolve_table_path(spark, data_dir, name)
    if path == Store(spark, data_dir).path(*_STORE_LOCATIONS["landing_files"]):
        return spark.read.schema(LANDED_SCHEMA).parquet(path).drop(LOAD)
    return spark.read.schema(SCHEMAS[name]).parquet(path, recursiveFileLookup=True)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `landing_files` table if it exists; otherwise read `folder` as an inbox."""
    if exists(spark, _resolve_table_path(spark, folder, "landing_files")):
        return read_table(spark, folder, "landing_files")
    return read_deliveries(spark, folder)


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's new part files. It must be append-only: rewritten rows are read as new."""
    reader = spark.readStream.schema(SCHEMAS[name])
    parent, _, table = _resolve_table_path(spark, data_dir, name).rpartition("/")
    # The braces make the path a glob, which unlike a plain path can also match a single file.
    return reader.option("maxBytesPerTrigger", BATCH_BYTES.of(spark)).parquet(
        f"{parent}/{{{table}}}", recursiveFileLookup=True
    )
