"""Intermediate models: orders, scans, shipments and invoices joined at a common grain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, when

from waybill.models.staging import ORDER_ID, SHIPMENT_REF
from waybill.operators.reshape import pivot_max_by_type
from waybill.operators.skew import (
    HotKeys,
    join_by_size,
    join_many_to_one,
    join_one_to_many,
)

# Maps each warehouse step to its milestone column, in normal process order.
STEPS = {
    "PICK_START": "pick_start_at",
    "PICK_CONFIRM": "pick_confirm_at",
    "PACK_START": "pack_start_at",
    "PACK_CONFIRM": "pack_confirm_at",
    "LOAD": "load_at",
    "GOODS_ISSUE": "goods_issue_at",
}
MATCHED = "matched"

ORDER_COLUMNS = (
    ORDER_ID,
    "customer_id",
    "material_id",
    "plant_code",
    "order_created_date",
    "order_quantity",
    "requested_delivery_date",
    "schedule_line_date",
    "shipping_condition_code",
    "delivery_priority_code",
    "order_status",
)
MILESTONE_COLUMNS = ("warehouse_code", *STEPS.values(), "quantity_picked")
INVOICE_COLUMNS = (
    "invoice_count",
    "total_invoiced_amount_jpy",
    "first_invoice_date",
    "invoice_match_status",
)
# Staged tracking columns that are excluded from downstream models.
UNPUBLISHED_COLUMNS = ("service_level_raw", "tracking_number")


def _step_aggregates() -> list[Column]:
    quantity_columns = {"PICK_CONFIRM": "quantity_picked"}
    return [
        *pivot_max_by_type("process_type", "confirmed_at", STEPS),
        *pivot_max_by_type("process_type", "quantity_confirmed", quantity_columns),
    ]


def pivot_steps(events: DataFrame) -> DataFrame:
    """Pivot to one row per order with each step's latest timestamp and the max picked quantity."""
    return events.groupBy(ORDER_ID).agg(*_step_aggregates())


def pivot_milestones(events: DataFrame) -> DataFrame:
    """Pivot like `pivot_steps`, adding the maximum warehouse code among the order's scans."""
    # max() on a string column forces a sort aggregate. Grouping by warehouse code first reduces
    # the full log with a hash aggregate, so only about one row per order is sorted.
    return combine_milestones(
        events.groupBy(ORDER_ID, "warehouse_code").agg(*_step_aggregates())
    )


def combine_milestones(partial: DataFrame) -> DataFrame:
    """Merge partial milestone aggregates into one row per order."""
    return partial.groupBy(ORDER_ID).agg(
        *[F.max(name).alias(name) for name in MILESTONE_COLUMNS]
    )


def join_orders_with_shipments(
    orders: DataFrame,
    milestones: DataFrame,
    shipments: DataFrame,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join orders to milestones and shipments: one row per shipment row or unshipped order.

    Scans and shipments with no matching order are dropped; the relationship check reports them.
    """
    joined = join_by_size(orders.select(*ORDER_COLUMNS), milestones, ORDER_ID, "left")
    return join_one_to_many(joined, shipments.drop(*UNPUBLISHED_COLUMNS), ORDER_ID, hot)


def aggregate_invoices(invoices: DataFrame) -> DataFrame:
    """Return the invoice count, total amount and first invoice date per shipment reference."""
    return invoices.groupBy(SHIPMENT_REF).agg(
        count("*").alias("invoice_count"),
        F.sum("invoice_amount_jpy").alias("total_invoiced_amount_jpy"),
        F.min("invoice_date").alias("first_invoice_date"),
    )


def invoice_rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up `aggregate_invoices` rows sharing a shipment reference."""
    return [
        F.sum("invoice_count").alias("invoice_count"),
        F.sum("total_invoiced_amount_jpy").alias("total_invoiced_amount_jpy"),
        F.min("first_invoice_date").alias("first_invoice_date"),
    ]


def invoice_status(
    is_invoiced: Column, is_delivered: Column, is_shipped: Column
) -> Column:
    """Derive the invoice match status. Invoices lag delivery, so a missing one is normal."""
    return (
        when(is_invoiced, MATCHED)
        .when(is_delivered, "delivered, awaiting invoice")
        .when(is_shipped, "shipped, awaiting invoice")
        .otherwise("not yet shipped")
    )


def join_invoice_totals(
    df: DataFrame, invoice_totals: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Left join invoice totals on the shipment reference, preserving the row count.

    Rows that share a reference each carry its full totals, so summing them would double count.
    """
    joined = join_many_to_one(df, invoice_totals, SHIPMENT_REF, hot=hot)
    return joined.select(*df.columns, *invoice_totals.drop(SHIPMENT_REF).columns)


def with_match_status(df: DataFrame) -> DataFrame:
    """Add `invoice_match_status` to order and shipment rows already joined to invoice totals."""
    status_inputs = ("invoice_count", "actual_delivery_date", "ship_date")
    return df.withColumn(
        "invoice_match_status", invoice_status(*map(isnotnull, status_inputs))
    )
