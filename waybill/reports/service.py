"""Service level reports: on-time trends, late delivery causes and overdue shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    try_divide,
    unix_date,
    when,
)

from waybill.functions.measures import total

ROLLING_DAYS = 28


def rolling_on_time_rate(fact: DataFrame) -> DataFrame:
    """Compute on-time rates for the trailing and prior 28 days, per carrier and delivery date."""
    daily_counts = (
        fact.dropna(subset=["carrier_id", "actual_delivery_date"])
        .groupBy("carrier_id", col("actual_delivery_date").alias("delivery_date"))
        .agg(
            count("*").alias("deliveries"),
            count_if("on_time_delivery_flag").alias("on_time"),
        )
    )
    carrier_window = Window.partitionBy("carrier_id").orderBy(
        unix_date("delivery_date")
    )
    current_window = carrier_window.rangeBetween(1 - ROLLING_DAYS, 0)
    prior_window = carrier_window.rangeBetween(1 - 2 * ROLLING_DAYS, -ROLLING_DAYS)
    deliveries = F.sum("deliveries")
    on_time = F.sum("on_time")
    return daily_counts.select(
        "carrier_id",
        "delivery_date",
        "deliveries",
        deliveries.over(current_window).alias("deliveries_28d"),
        (on_time.over(current_window) / deliveries.over(current_window)).alias(
            "on_time_rate_28d"
        ),
        (on_time.over(prior_window) / deliveries.over(prior_window)).alias(
            "previous_rate_28d"
        ),
    )


def service_level_by_customer(order_shipments: DataFrame) -> DataFrame:
    """Compute on-time in-full (OTIF) metrics per customer from fact rows with `customer_id`.

    An order counts as delivered or on time only if all of its shipments are.
    """
    orders = order_shipments.groupBy("sales_order_id", "customer_id").agg(
        bool_and(isnotnull("actual_delivery_date")).alias("delivered"),
        bool_and(col("on_time_delivery_flag").eqNullSafe(True)).alias("on_time"),
        bool_and("order_accuracy_flag").alias("in_full"),
        F.max("delay_days").alias("delay_days"),
    )
    delivered_count = count_if("delivered")
    otif_count = count_if(col("on_time") & col("in_full"))
    days_late = when(col("delivered") & (col("delay_days") > 0), col("delay_days"))
    return orders.groupBy("customer_id").agg(
        count("*").alias("orders"),
        delivered_count.alias("delivered_orders"),
        count_if("on_time").alias("on_time_orders"),
        otif_count.alias("otif_orders"),
        try_divide(otif_count, delivered_count).alias("otif_rate"),
        total(days_late).alias("days_lost"),
    )


def classify_late_deliveries(fact: DataFrame) -> DataFrame:
    """Attribute late deliveries to late dispatch, carrier delay, both or neither."""
    dispatch_late = col("ship_date") > col("schedule_line_date")
    carrier_late = col("actual_delivery_date") > col("planned_delivery_date")
    cause = (
        when(dispatch_late.isNull() | carrier_late.isNull(), "unknown")
        .when(dispatch_late & carrier_late, "both")
        .when(dispatch_late, "dispatch")
        .when(carrier_late, "carrier")
        .otherwise("neither")
    )
    total_late = F.sum("late_shipments").over(
        Window.partitionBy("warehouse_id", "carrier_id")
    )
    return (
        fact.filter("delay_days > 0")
        .groupBy("warehouse_id", "carrier_id", cause.alias("cause"))
        .agg(
            count("*").alias("late_shipments"),
            F.sum("delay_days").alias("total_delay_days"),
            F.max("delay_days").alias("max_delay_days"),
        )
        .withColumn("cause_share", col("late_shipments") / total_late)
    )


def find_overdue_shipments(
    fact: DataFrame, orders: DataFrame | None = None
) -> DataFrame:
    """Find shipments past their planned date with no recorded delivery, as of the latest order date.

    The as-of date comes from `orders` if given, to avoid rerunning the join of an unmaterialized fact.
    """
    as_of = (fact if orders is None else orders).agg(F.max("order_date")).scalar()
    shipments = (
        fact.filter(isnotnull("ship_date") & (col("shipment_id") != ""))
        .groupBy("shipment_id", "sales_order_id")
        .agg(
            F.min("carrier_id").alias("carrier_id"),
            F.min("ship_date").alias("ship_date"),
            F.max("planned_delivery_date").alias("planned_delivery_date"),
            count("actual_delivery_date").alias("deliveries"),
        )
        .groupBy("shipment_id")
        .agg(
            F.min("carrier_id").alias("carrier_id"),
            F.min("ship_date").alias("ship_date"),
            F.max("planned_delivery_date").alias("planned_delivery_date"),
            F.sum("deliveries").alias("deliveries"),
            count("sales_order_id").alias("orders"),
        )
    )
    return (
        shipments.withColumn("days_overdue", datediff(as_of, "planned_delivery_date"))
        .filter("deliveries = 0 AND days_overdue > 0")
        .select(
            "shipment_id",
            "carrier_id",
            "ship_date",
            "planned_delivery_date",
            "days_overdue",
            "orders",
        )
    )
