"""Query entry points that build each model from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.models.catalog import Models
from waybill.models.marts import FACT
from waybill.operators.reshape import pivot_max_by_type
from waybill.sources.tables import read_table
from waybill.storage import Store

USER_EVENT_TYPES = ("signup", "view", "click", "purchase", "error")


def stg_sales_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed sales orders, one row per order."""
    return Models.open(spark, data_dir).stg_sales_orders


def stg_warehouse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed warehouse scan events."""
    return Models.open(spark, data_dir).stg_warehouse_events


def stg_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracking sheet with standardised shipment references, dates and yen amounts."""
    return Models.open(spark, data_dir).stg_shipments


def stg_carrier_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed invoice postings with standardised shipment references, including duplicates."""
    return Models.open(spark, data_dir).stg_carrier_invoices


def shipment_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse step timestamps and picked quantity for each order."""
    return Models.open(spark, data_dir).shipment_milestones


def orders_with_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders joined to their milestones and shipments, including orders with neither."""
    return Models.open(spark, data_dir).orders_with_shipments


def invoices_per_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice count, total amount and first invoice date per shipment reference."""
    return Models.open(spark, data_dir).invoice_totals


def shipment_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order and shipment row with its invoice totals and match status."""
    return Models.open(spark, data_dir).shipment_costs


def fct_logistics_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the shipment fact and overwrite it in the marts layer."""
    return Models.open(spark, data_dir).afresh().keep(FACT, Store.at(spark, output_dir))


def dim_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carrier dimension."""
    return Models.open(spark, data_dir).dim_carrier


def dim_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse dimension."""
    return Models.open(spark, data_dir).dim_warehouse


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, from the first order date to the latest shipment milestone."""
    return Models.open(spark, data_dir).dim_date


def event_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot user events to the latest timestamp of each type and max purchase value per user."""
    times = pivot_max_by_type(
        "event_type", "ts", {event: f"{event}_at" for event in USER_EVENT_TYPES}
    )
    values = pivot_max_by_type(
        "event_type", "value", {"purchase": "max_purchase_value"}
    )
    return read_table(spark, data_dir, "events").groupBy("user_id").agg(*times, *values)
