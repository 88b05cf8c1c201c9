"""Expose tables to SQL as temporary views or persistent catalog entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from waybill.models import staging
from waybill.models.catalog import LAYERS, MATERIALIZED_MODELS, Models
from waybill.operators.reshape import create_literal_df
from waybill.plans.build import CUBE
from waybill.quality.quarantine import QUARANTINE_TABLE, TRUSTED_TABLE
from waybill.sources.specs import LOOKUPS, SOURCES
from waybill.storage import Store, qualify_path

PUBLISHED_TABLES = (
    *(("raw", source.name) for source in SOURCES),
    *(("lookups", name) for name in LOOKUPS),
    *MATERIALIZED_MODELS,
    CUBE,
    TRUSTED_TABLE,
    QUARANTINE_TABLE,
)
# Table that records the names and definitions a store has published.
CATALOG_ENTRIES_TABLE = ("catalog", "entries")
_CatalogEntry = Row("model", "layer", "materialized", "name", "definition")


def register_temp_views(spark: SparkSession, data_dir: str) -> None:
    """Register each table and model in a data directory or store as a same-named temporary view."""
    models = Models.open(spark, data_dir)
    store = Store(spark, data_dir)
    views = {
        name: models.table(name)
        for name in (*(source.name for source in SOURCES), *LOOKUPS)
    }
    views |= {name: models[name] for names in LAYERS.values() for name in names}
    non_model_tables = {*PUBLISHED_TABLES} - {*MATERIALIZED_MODELS}
    views |= {
        name: store.read(layer, name)
        for layer, name in non_model_tables
        if store.has(layer, name)
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def _get_table_location(spark: SparkSession, table_name: str) -> str | None:
    details = spark.sql("DESCRIBE EXTENDED IDENTIFIER(?)", args=[table_name]).collect()
    locations = [row.data_type for row in details if row.col_name == "Location"]
    return qualify_path(spark, locations[-1]) if locations else None


def _register_entry(store: Store, entry: Row) -> None:
    """Register a table or view in the session catalog, replacing this store's previous entry."""
    spark, name = store.spark, entry["name"]
    database_location = qualify_path(spark, store.path("catalog", entry.layer)).replace(
        "'", r"\'"
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]} LOCATION '{database_location}'"
    )
    if entry.materialized == "view":
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {entry.definition}")
        return
    location = qualify_path(spark, store.path(entry.layer, entry.model))
    if spark.catalog.tableExists(name):
        is_external = spark.catalog.getTable(name).tableType == "EXTERNAL"
        if not is_external or _get_table_location(spark, name) != location:
            raise ValueError(f"{name} exists and is not the table at {location}")
        spark.sql(f"DROP TABLE {name}")
    schema = store.read(entry.layer, entry.model).schema
    spark.catalog.createTable(
        name, location, "parquet", schema, recursiveFileLookup="true"
    )


def publish(store: Store, prefix: str = "") -> DataFrame:
    """Register the store's models in the session catalog as `<prefix><layer>.<name>`.

    Staging models become views over the current raw rows. The others become external tables, which
    copy no data, reflect later builds and can be dropped without affecting the store. Republishing
    replaces the definitions, but an existing table that points elsewhere is left unchanged and
    raises an error. The entries are returned and also saved in the store for `attach_store`.
    """
    if not f"{prefix}raw".isidentifier():
        raise ValueError(
            f"a prefix must be usable in a database name, unlike {prefix!r}"
        )

    def make_entry(
        layer: str, model: str, materialized: str, definition: str = ""
    ) -> Row:
        return _CatalogEntry(
            model, layer, materialized, f"{prefix}{layer}.{model}", definition
        )

    entries = [
        make_entry(*table, "table") for table in PUBLISHED_TABLES if store.has(*table)
    ]
    for source, model in zip(SOURCES, LAYERS["staging"]):
        if store.has("raw", source.name):
            view_sql = staging.render_staging_sql(
                store.spark, source, f"{prefix}raw.{source.name}"
            )
            entries.append(make_entry("staging", model, "view", view_sql))
    if not entries:
        raise ValueError(f"{store.root} has no tables to publish")
    for entry in entries:
        _register_entry(store, entry)
    entries_df = create_literal_df(store.spark, [entry.asDict() for entry in entries])
    return store.write(*CATALOG_ENTRIES_TABLE, entries_df).drop("definition")


def attach_store(store: Store) -> list[Row]:
    """Register a published store's tables and views in a session, even without a shared catalog.

    Returns the `model`, `layer`, `materialized` and `name` of each entry.
    """
    entries = sorted(
        store.read(*CATALOG_ENTRIES_TABLE).collect(),
        key=lambda entry: entry.materialized == "view",
    )
    for entry in entries:
        if not store.spark.catalog.tableExists(entry["name"]):
            _register_entry(store, entry)
    return entries
