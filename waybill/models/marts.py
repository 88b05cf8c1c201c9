"""Marts: the shipment fact table and its carrier, warehouse and date dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    day,
    dayname,
    dayofweek,
    explode,
    isnotnull,
    lit,
    month,
    monthname,
    quarter,
    sequence,
    when,
    year,
)

from waybill.functions.measures import hours_between
from waybill.models.intermediate import MATCHED
from waybill.models.staging import ORDER_ID, SHIPMENT_REF
from waybill.operators.skew import join_lookup

FACT = "fct_logistics_performance"
FACT_COLUMNS = (
    "shipment_id",
    "sales_order_id",
    "warehouse_id",
    "carrier_id",
    "order_date",
    "requested_delivery_date",
    "schedule_line_date",
    "pick_start_at",
    "pick_confirm_at",
    "pack_start_at",
    "pack_confirm_at",
    "goods_issue_at",
    "ship_date",
    "planned_delivery_date",
    "actual_delivery_date",
    "order_quantity",
    "quantity_picked",
    "freight_cost_jpy",
    "shipment_status",
    "invoice_count",
    "total_invoiced_amount_jpy",
    "invoice_match_status",
    "pick_time_hours",
    "pack_time_hours",
    "warehouse_processing_hours",
    "transit_days",
    "total_lead_time_days",
    "delay_days",
    "on_time_delivery_flag",
    "order_accuracy_flag",
    "invoice_match_flag",
)


def _target_met_flag(outcome_column: str, target_met: Column) -> Column:
    """Return `target_met`, or null if the outcome is null. A missing target counts as not met."""
    return when(isnotnull(outcome_column), coalesce(target_met, lit(False)))


def with_carrier_id(
    df: DataFrame, carrier_mapping: DataFrame, output_column: str = "carrier_id"
) -> DataFrame:
    """Look up the standard code for `carrier_raw` by exact match, including inactive mappings."""
    codes = carrier_mapping.select("raw_carrier_name", "standard_carrier_code")
    return join_lookup(df, codes.toDF("carrier_raw", output_column), "carrier_raw")


def with_order_columns(df: DataFrame, warehouse_mapping: DataFrame) -> DataFrame:
    """Add the fact's order columns. The warehouse is looked up by plant, so no scan is needed."""
    plants = warehouse_mapping.select("raw_warehouse_code", "standard_warehouse_id")
    return join_lookup(
        df, plants.toDF("plant_code", "warehouse_id"), "plant_code"
    ).withColumns(
        {"sales_order_id": col(ORDER_ID), "order_date": col("order_created_date")}
    )


def with_warehouse_metrics(df: DataFrame) -> DataFrame:
    """Add warehouse durations in hours and a flag for whether the ordered quantity was picked."""
    completed_at = coalesce("goods_issue_at", "pack_confirm_at")
    picked_in_full = col("quantity_picked") == col("order_quantity")
    return df.withColumns(
        {
            "pick_time_hours": hours_between("pick_start_at", "pick_confirm_at"),
            "pack_time_hours": hours_between("pack_start_at", "pack_confirm_at"),
            "warehouse_processing_hours": hours_between("pick_start_at", completed_at),
            "order_accuracy_flag": _target_met_flag("quantity_picked", picked_in_full),
        }
    )


def with_delivery_columns(df: DataFrame, carrier_mapping: DataFrame) -> DataFrame:
    """Add shipment and carrier IDs, transit, lead time and delay days, and the on-time flag."""
    is_on_time = col("actual_delivery_date") <= col("requested_delivery_date")
    return with_carrier_id(df, carrier_mapping).withColumns(
        {
            "shipment_id": coalesce(SHIPMENT_REF, ORDER_ID),
            "transit_days": datediff("actual_delivery_date", "ship_date"),
            "total_lead_time_days": datediff(
                "actual_delivery_date", "order_created_date"
            ),
            "delay_days": datediff("actual_delivery_date", "requested_delivery_date"),
            "on_time_delivery_flag": _target_met_flag(
                "actual_delivery_date", is_on_time
            ),
        }
    )


def with_fact_columns(
    df: DataFrame, carrier_mapping: DataFrame, warehouse_mapping: DataFrame
) -> DataFrame:
    """Add the fact's order, warehouse and delivery columns."""
    df = with_warehouse_metrics(with_order_columns(df, warehouse_mapping))
    return with_delivery_columns(df, carrier_mapping)


def build_shipment_fact(
    shipment_costs: DataFrame, carrier_mapping: DataFrame, warehouse_mapping: DataFrame
) -> DataFrame:
    """Build the fact at the grain of `shipment_costs`, with standard IDs, durations and flags."""
    return (
        with_fact_columns(shipment_costs, carrier_mapping, warehouse_mapping)
        .withColumn("invoice_match_flag", col("invoice_match_status") == MATCHED)
        .select(*FACT_COLUMNS)
    )


def shipments_by_reference(
    shipments: DataFrame, carrier_mapping: DataFrame
) -> DataFrame:
    """Return the minimum carrier ID, first ship date and total freight per non-empty reference.

    Within a reference, rows with the same order and freight cost are counted once.
    """
    min_aggs = [
        F.min("carrier_id").alias("carrier_id"),
        F.min("ship_date").alias("ship_date"),
    ]
    return (
        with_carrier_id(shipments.filter(col(SHIPMENT_REF) != ""), carrier_mapping)
        .groupBy(SHIPMENT_REF, ORDER_ID, "freight_cost_jpy")
        .agg(*min_aggs)
        .groupBy(SHIPMENT_REF)
        .agg(*min_aggs, F.sum("freight_cost_jpy").alias("freight_jpy"))
    )


def build_carrier_dimension(carrier_mapping: DataFrame) -> DataFrame:
    """Build one row per standard carrier code. Reports show the code, so it is also the name."""
    code = col("standard_carrier_code")
    return carrier_mapping.select(
        code.alias("carrier_id"), code.alias("carrier_name")
    ).distinct()


def build_warehouse_dimension(warehouse_mapping: DataFrame) -> DataFrame:
    """Build one row per plant. Duplicate warehouse IDs are retained so tests can detect them."""
    return warehouse_mapping.select(
        col("standard_warehouse_id").alias("warehouse_id"),
        "warehouse_name",
        "region_site_type",
    )


def last_milestone_date(order_date_column: str) -> Column:
    """Return the date of a row's most advanced milestone, which may not be its latest date."""
    return coalesce(
        "actual_delivery_date", "planned_delivery_date", "ship_date", order_date_column
    )


def calendar_bounds(order_shipments: DataFrame) -> DataFrame:
    """Return a single row with the earliest order date and the latest `last_milestone_date`."""
    return order_shipments.agg(
        F.min("order_created_date").alias("first_day"),
        F.max(last_milestone_date("order_created_date")).alias("last_day"),
    )


def build_date_dimension(order_shipments: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per day within `calendar_bounds`."""
    dates = (
        calendar_bounds(order_shipments)
        .filter("first_day <= last_day")
        .select(explode(sequence("first_day", "last_day")).alias("date_id"))
    )
    day_of_week = dayofweek("date_id") - 1  # 0 = Sunday
    return dates.select(
        "date_id",
        year("date_id").alias("year_number"),
        quarter("date_id").alias("quarter_number"),
        month("date_id").alias("month_number"),
        monthname("date_id").alias("month_name"),
        day("date_id").alias("day_of_month"),
        day_of_week.alias("day_of_week_number"),
        dayname("date_id").alias("day_of_week_name"),
        day_of_week.isin(0, 6).alias("is_weekend"),
    )
