"""The jobs by name. Each reads a data folder and writes to `output_dir` or scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.models.catalog import Models
from waybill.models.marts import FACT
from waybill.plans import tracking
from waybill.plans.build import build, ingest_and_build, verify_restart_idempotency
from waybill.plans.ingest import ingest, restore_files, get_undeclared_column_values
from waybill.plans.lookups import remap_carriers, store_lookups
from waybill.session import run_concurrently
from waybill.sources.specs import LOOKUPS
from waybill.sources.tables import read_files, read_table
from waybill.storage import Store, qualify_path


def _open_output_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    """Open the output store, raising if the job would overwrite its own input tables."""
    store = Store.at(spark, output_dir)
    if qualify_path(spark, store.root) == qualify_path(spark, data_dir):
        raise ValueError(f"this job would overwrite its own input in {data_dir}")
    return store


def _open_store_with_lookups(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    store = _open_output_store(spark, data_dir, output_dir)
    store_lookups({name: read_table(spark, data_dir, name) for name in LOOKUPS}, store)
    return store


def ingest_source_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the deliveries, land the accepted files unmodified and load the four raw tables."""
    store = _open_output_store(spark, data_dir, output_dir)
    return ingest(read_files(spark, data_dir), store)


def keep_new_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw tables with every delivered column and return the undeclared columns' values."""
    store = _open_output_store(spark, data_dir, output_dir)
    ingest(read_files(spark, data_dir), store)
    return get_undeclared_column_values(store)


def restore_landed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the accepted deliveries, export them back to files and return their checksums."""
    store = _open_output_store(spark, data_dir, output_dir)
    ingest(read_files(spark, data_dir), store)
    return restore_files(store, f"{store.root}/restored")


def build_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and test the full star schema and return a summary of each model."""
    return build(
        Models.open(spark, data_dir).afresh(), Store.at(spark, output_dir)
    ).summary()


def files_to_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the delivered files, build and test the star schema, and return the fact table."""
    store = _open_store_with_lookups(spark, data_dir, output_dir)
    return ingest_and_build(read_files(spark, data_dir), store).models.fact


def rerun_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and restart a build, then compare its tables with those of a clean build."""
    return verify_restart_idempotency(
        Models.open(spark, data_dir), Store.at(spark, None), Store.at(spark, None)
    )


def carrier_remap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table, restate it from the carrier sheet and report carrier reassignments."""
    store = _open_store_with_lookups(spark, data_dir, output_dir)
    models = Models.open(spark, data_dir).afresh()
    models.keep("shipment_costs", store)
    run_concurrently(
        spark, lambda name: models.keep(name, store), [FACT, "dim_carrier"]
    )
    return remap_carriers(read_table(spark, data_dir, "carrier_mapping_sheet"), store)


def tracking_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the tracking workbooks one load at a time and return each shipment's current state."""
    files_df = read_files(spark, data_dir)
    return tracking.backfill_shipments(files_df, Store.at(spark, output_dir))


def shipment_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each shipment's status history from successive tracking workbooks."""
    workbooks_df = tracking.filter_eligible_workbooks(read_files(spark, data_dir))
    return tracking.build_status_history(
        tracking.parse_tracking_workbooks(workbooks_df)
    )
