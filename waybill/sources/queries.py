"""Validation, scan and audit queries for the delivered files and carrier sheet in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.sources import audits, carrier_sheet
from waybill.sources.scans import scan
from waybill.sources.specs import EVENTS, INVOICES, ORDERS, TRACKING
from waybill.sources.tables import read_files, read_table
from waybill.sources.validation import validate_drops
from waybill.storage import Store


def validate_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every delivery has its files, sheets, required columns and description row."""
    return validate_drops(read_files(spark, data_dir))


def landing_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a manifest with the size and checksum of every received file, flagging duplicates."""
    manifest = audits.manifest(read_files(spark, data_dir))
    return Store.at(spark, output_dir).write("audit", "landing_manifest", manifest)


def scan_order_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid order exports as strings, skipping their description rows."""
    return scan(read_files(spark, data_dir), ORDERS).drop("drop_id")


def scan_event_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid warehouse scan event exports as strings."""
    return scan(read_files(spark, data_dir), EVENTS).drop("drop_id")


def scan_invoice_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid invoice exports as strings, including optional columns."""
    return scan(read_files(spark, data_dir), INVOICES).drop("drop_id")


def scan_tracking_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Shipments sheet of all valid tracking workbooks as strings."""
    return scan(read_files(spark, data_dir), TRACKING).drop("drop_id")


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every source header spelling with its normalized name and collision count."""
    return audits.header_spellings(read_files(spark, data_dir))


def header_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per source: columns added, removed, renamed or reordered across drops."""
    return audits.detect_header_changes(read_files(spark, data_dir))


def null_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that are converted to null on load because they match a null token."""
    return audits.null_tokens(read_files(spark, data_dir))


def clean_carrier_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the manually maintained carrier sheet to exactly one code per spelling."""
    return carrier_sheet.build_deduplicated_lookup(
        read_table(spark, data_dir, "carrier_mapping_sheet")
    )


def carrier_lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carrier spellings mapped to multiple codes and count the affected shipment rows."""
    lines = read_table(spark, data_dir, "carrier_mapping_sheet")
    return carrier_sheet.find_code_conflicts(
        lines, read_table(spark, data_dir, TRACKING.name)
    )
