"""Streaming job entry points. Each processes the available data in a folder and then stops.

When rerun with the same `output_dir`, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.models.catalog import Models
from waybill.sources.specs import EVENTS, INVOICES, ORDERS, TRACKING
from waybill.sources.tables import read_table_stream
from waybill.storage import Store
from waybill.streaming.deliveries import FileIngest
from waybill.streaming.invoices import InvoiceMatching
from waybill.streaming.orders import CurrentOrders, LateDeliveries
from waybill.streaming.scans import HourlyThroughput, Milestones, StalledOrders


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest source files as they arrive, loading each drop once it is complete and valid."""
    files = read_table_stream(spark, data_dir, "landing_files")
    return FileIngest(files, Store.at(spark, output_dir)).catch_up()


def stream_order_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming exports and re-exports into one typed row per order."""
    exports = read_table_stream(spark, data_dir, ORDERS.name)
    return CurrentOrders(exports, Store.at(spark, output_dir)).catch_up()


def stream_milestones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each order's warehouse milestones from scans that may arrive out of order."""
    events = read_table_stream(spark, data_dir, EVENTS.name)
    return Milestones(events, Store.at(spark, output_dir)).catch_up()


def stream_hourly_throughput(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each warehouse's picks, packs and goods issues per hour, as scans arrive."""
    events = read_table_stream(spark, data_dir, EVENTS.name)
    return HourlyThroughput(events, Store.at(spark, output_dir)).catch_up()


def stream_stalled_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track orders that have no goods issue and have not been scanned for over a day."""
    events = read_table_stream(spark, data_dir, EVENTS.name)
    return StalledOrders(events, Store.at(spark, output_dir)).catch_up()


def stream_invoice_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each shipment's invoice status, whether the shipment or the invoice arrives first."""
    tracking = read_table_stream(spark, data_dir, TRACKING.name)
    invoices = read_table_stream(spark, data_dir, INVOICES.name)
    return InvoiceMatching(tracking, invoices, Store.at(spark, output_dir)).catch_up()


def stream_late_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert as soon as a tracking row shows a delivery after the requested date."""
    models = Models.open(spark, data_dir)
    tracking = read_table_stream(spark, data_dir, TRACKING.name)
    orders = models.stg_sales_orders
    carriers = models.carrier_mapping
    return LateDeliveries(
        tracking, orders, carriers, Store.at(spark, output_dir)
    ).catch_up()
