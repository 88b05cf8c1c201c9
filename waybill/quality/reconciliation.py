"""Reconcile row counts and invoice amounts between the raw tables and the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnull, lit, when

from waybill.functions.measures import total
from waybill.models.catalog import Models
from waybill.models.intermediate import MATCHED
from waybill.models.staging import ORDER_ID, SHIPMENT_REF
from waybill.operators.reshape import (
    create_literal_df,
    prepend_labels,
    row_count,
    union_by_name,
)
from waybill.operators.skew import join_many_to_one
from waybill.sources.specs import ORDERS

RECONCILIATION_CATEGORIES = (
    "no_reference",
    "no_shipment",
    "no_order",
    "counted_once",
    "counted_repeatedly",
)


def _count_rows_with_status(df: DataFrame, condition: Column) -> DataFrame:
    # Counting by status first lets unmaterialized models share one execution of their joins.
    counts = df.groupBy("invoice_match_status").count()
    return counts.agg(total(when(condition, col("count"))).alias("row_count"))


def reconcile_row_counts(models: Models) -> DataFrame:
    """Return row counts at seven pipeline stages to reveal dropped rows or join fan-out."""
    scanned_orders = models.stg_warehouse_events.select(ORDER_ID).dropna().distinct()
    # Downstream reports depend on these stage labels.
    stages = {
        "raw:sap_sales_orders": row_count(models.table(ORDERS.name)),
        "staging: stg_sap__sales_orders (deduped)": row_count(models.stg_sales_orders),
        "staging: stg_ewm__warehouse_events (distinct shipments w/events)": (
            row_count(scanned_orders)
        ),
        "staging: stg_transportation__shipments(shipped)": row_count(
            models.stg_shipments
        ),
        "staging: stg_finance__carrier_invoices (raw invoice postings)": (
            row_count(models.stg_carrier_invoices)
        ),
        "intermediate: int_shipment_costs (matched invoices)": (
            _count_rows_with_status(
                models.shipment_costs, col("invoice_match_status") == MATCHED
            )
        ),
        "marts: fct_logistics_performance(final grain)": (
            _count_rows_with_status(models.fact, lit(True))
        ),
    }
    return union_by_name(
        prepend_labels(count_df, stage_no=stage_no, stage=label)
        for stage_no, (label, count_df) in enumerate(stages.items(), start=1)
    )


def reconcile_invoice_totals(
    orders: DataFrame, shipments: DataFrame, invoice_totals: DataFrame
) -> DataFrame:
    """Compare invoice totals in finance and the fact table, one row per reconciliation category.

    A posting is excluded from the fact table if it has no reference, no shipment or no known order.
    Otherwise it is counted once for every fact row that has its reference.
    """
    known_orders = orders.select(ORDER_ID).distinct().withColumn("known", lit(True))
    fact_rows_by_ref = (
        join_many_to_one(shipments, known_orders, ORDER_ID)
        .groupBy(SHIPMENT_REF)
        .agg(count("known").alias("fact_rows"))
    )
    fact_rows = col("fact_rows")
    amount = col("total_invoiced_amount_jpy")
    no_reference, no_shipment, no_order, counted_once, counted_repeatedly = (
        RECONCILIATION_CATEGORIES
    )
    category = (
        when(isnull(SHIPMENT_REF), no_reference)
        .when(fact_rows.isNull(), no_shipment)
        .when(fact_rows == 0, no_order)
        .when(fact_rows == 1, counted_once)
        .otherwise(counted_repeatedly)
    )
    all_categories = create_literal_df(
        orders.sparkSession, [{"fate": name} for name in RECONCILIATION_CATEGORIES]
    )
    return (
        invoice_totals.join(fact_rows_by_ref, SHIPMENT_REF, "left")
        .withColumn("fate", category)
        .unionByName(all_categories, allowMissingColumns=True)
        .groupBy("fate")
        .agg(
            total("invoice_count").alias("postings"),
            total(amount).alias("posted_jpy"),
            total(amount * fact_rows).alias("in_fact_jpy"),
        )
    )
