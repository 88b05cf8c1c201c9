"""The standard delivery, warehouse, lead time and cost KPIs.

Reports count fact rows, so an order with two shipments counts twice. Those that take `orders` expect
one fact row per order, like `Models.warehouse_work`. Rates range from 0 to 1 and are not rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    grouping,
    grouping_id,
    isnotnull,
    isnull,
    row_number,
    try_divide,
    when,
)

from waybill.functions.measures import month_start, fraction_true, total, decimal_sum
from waybill.operators.skew import join_lookup
from waybill.storage import materialize


def order_month() -> Column:
    return month_start("order_date").alias("order_month")


def _late_shipments() -> Column:
    return count_if(col("delay_days") > 0).alias("late_shipments")


def _on_time_delivery_rate() -> Column:
    return fraction_true("on_time_delivery_flag").alias("on_time_delivery_rate")


def _on_target_rate(actual_col: str, target_col: str) -> Column:
    """Return the share of non-null actual dates on or before target. Null targets are misses."""
    return try_divide(count_if(col(actual_col) <= col(target_col)), count(actual_col))


def delivery(fact: DataFrame) -> DataFrame:
    """Compute on-time delivery, dispatch and carrier SLA rates per warehouse and order month."""
    return fact.groupBy("warehouse_id", order_month()).agg(
        count("*").alias("fact_rows"),
        count("ship_date").alias("shipped"),
        count("actual_delivery_date").alias("delivered"),
        _on_time_delivery_rate(),
        _on_target_rate("ship_date", "schedule_line_date").alias(
            "on_time_dispatch_rate"
        ),
        _on_target_rate("actual_delivery_date", "planned_delivery_date").alias(
            "sla_compliance"
        ),
        _late_shipments(),
    )


def warehouse(orders: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    """Compute mean pick, pack and processing hours, pick rate and order accuracy per warehouse."""
    has_pick_data = isnotnull("quantity_picked") & isnotnull("pick_time_hours")
    units = decimal_sum(when(has_pick_data, col("quantity_picked")))
    # Sum integer tenths of an hour so offsetting values give exactly zero, not a tiny float divisor.
    hour_tenths = F.sum(
        when(has_pick_data, F.round(col("pick_time_hours") * 10).cast("bigint"))
    )
    metrics = orders.groupBy("warehouse_id").agg(
        count("*").alias("orders"),
        avg("pick_time_hours").alias("avg_pick_hours"),
        avg("pack_time_hours").alias("avg_pack_hours"),
        avg("warehouse_processing_hours").alias("avg_processing_hours"),
        try_divide(units.cast("double"), hour_tenths / 10).alias("units_per_pick_hour"),
        fraction_true("order_accuracy_flag").alias("order_accuracy_rate"),
    )
    names = dim_warehouse.groupBy("warehouse_id").agg(
        F.min("warehouse_name").alias("warehouse_name")
    )
    return join_lookup(metrics, names, "warehouse_id").select(
        *names.columns, *metrics.columns[1:]
    )


def throughput(orders: DataFrame) -> DataFrame:
    """Count orders and units issued per warehouse and day."""
    return (
        orders.filter(isnotnull("goods_issue_at"))
        .groupBy("warehouse_id", col("goods_issue_at").cast("date").alias("issue_date"))
        .agg(
            count("*").alias("orders_issued"),
            total("quantity_picked").alias("units_issued"),
        )
    )


def lead_time(fact: DataFrame) -> DataFrame:
    """Compute mean days in transit and from order entry to delivery, dispatch and goods issue."""
    issue_date = col("goods_issue_at").cast("date")
    return fact.groupBy("warehouse_id", order_month()).agg(
        count("*").alias("fact_rows"),
        avg("transit_days").alias("avg_transit_days"),
        avg("total_lead_time_days").alias("avg_total_lead_time_days"),
        avg(datediff("ship_date", "order_date")).alias("avg_order_cycle_days"),
        avg(datediff(issue_date, "order_date")).alias("avg_fulfillment_days"),
    )


def backlog(fact: DataFrame) -> DataFrame:
    """Compute unshipped volume and age, as of the latest order date so reruns are deterministic."""
    orders = fact.groupBy(
        "sales_order_id", "warehouse_id", "order_date", "order_quantity"
    ).agg(count_if(isnull("ship_date")).alias("waiting"))
    daily_totals = materialize(
        orders.groupBy("warehouse_id", "order_date").agg(
            F.sum("waiting").alias("waiting"),
            total(when(col("waiting") > 0, col("order_quantity"))).alias("units"),
        )
    )
    age = datediff("as_of_date", "order_date")
    age_bucket = (
        when(age <= 7, "0-7")
        .when(age <= 30, "8-30")
        .when(age > 30, "31+")
        .otherwise("unknown")
    )
    return (
        daily_totals.filter("waiting > 0")
        .withColumn("as_of_date", daily_totals.agg(F.max("order_date")).scalar())
        .groupBy("warehouse_id", age_bucket.alias("age_bucket"), "as_of_date")
        .agg(
            F.sum("waiting").alias("backlog_volume"),
            F.sum("units").alias("backlog_units"),
            (F.sum(age * col("waiting")) / F.sum("waiting")).alias("avg_age_days"),
            F.max(age).alias("max_age_days"),
        )
    )


def cost(fact: DataFrame) -> DataFrame:
    """Compute freight spend and cost per order, summing across each order's shipments."""
    return (
        fact.filter(isnotnull("freight_cost_jpy"))
        .groupBy("warehouse_id", order_month())
        .agg(
            count("*").alias("costed_rows"),
            count_distinct("sales_order_id").alias("orders"),
            F.sum("freight_cost_jpy").alias("freight_jpy"),
        )
        .withColumn("cost_per_order_jpy", try_divide("freight_jpy", "orders"))
    )


def carrier(fact: DataFrame) -> DataFrame:
    """Compute volume, on-time rate, transit time and freight cost per carrier."""
    total_freight = decimal_sum("freight_cost_jpy").cast("double")
    metrics = materialize(
        fact.filter(isnotnull("ship_date"))
        .groupBy("carrier_id")
        .agg(
            count("*").alias("shipments"),
            _on_time_delivery_rate(),
            _late_shipments(),
            avg("transit_days").alias("avg_transit_days"),
            try_divide(total_freight, count("freight_cost_jpy")).alias(
                "avg_freight_jpy"
            ),
        )
    )
    share = col("shipments") / metrics.agg(F.sum("shipments")).scalar()
    return metrics.select(
        "carrier_id", "shipments", share.alias("shipment_share"), *metrics.columns[2:]
    )


def shipping_performance(fact: DataFrame) -> DataFrame:
    """Compute on-time rate and mean delay per dispatch month and shipment status."""
    return (
        fact.filter(isnotnull("ship_date"))
        .groupBy(month_start("ship_date").alias("ship_month"), "shipment_status")
        .agg(
            count("*").alias("shipments"),
            _on_time_delivery_rate(),
            avg("delay_days").alias("avg_delay_days"),
        )
    )


def cube(fact: DataFrame) -> DataFrame:
    """Compute the headline KPIs for every combination of warehouse, carrier and order month.

    `rollup_level` is a bitmask of rolled-up dimensions: warehouse (4), carrier (2) and month (1).
    Rows are pre-aggregated before expanding to eight grouping sets. The exact order count is additive:
    an order has one warehouse and month, and carrier rollups count it under its first carrier only.
    """
    dimensions = ["warehouse_id", "carrier_id", "order_month"]
    additive_measures = {
        "fact_rows": count("*"),
        "backlog_volume": count_if(isnull("ship_date")),
        "late_shipments": count_if(col("delay_days") > 0),
        "on_time": count_if("on_time_delivery_flag"),
        "delivered": count("on_time_delivery_flag"),
        "matched": count_if("invoice_match_flag"),
        "lead_days": F.sum("total_lead_time_days"),
        "lead_rows": count("total_lead_time_days"),
        "freight_jpy": total("freight_cost_jpy"),
    }
    has_order_id = isnotnull("sales_order_id")
    carrier_rank = row_number().over(
        Window.partitionBy("sales_order_id").orderBy("carrier_id")
    )
    pre_aggregated = (
        fact.withColumn("order_month", order_month())
        .groupBy("sales_order_id", *dimensions)
        .agg(*[expr.alias(name) for name, expr in additive_measures.items()])
        .withColumn("first_carrier", carrier_rank == 1)
        .groupBy(*dimensions)
        .agg(
            *[F.sum(name).alias(name) for name in additive_measures],
            count_if(has_order_id).alias("carrier_orders"),
            count_if(has_order_id & col("first_carrier")).alias("own_orders"),
        )
    )
    is_carrier_rollup = grouping("carrier_id") == 1
    order_count = when(is_carrier_rollup, F.sum("own_orders")).otherwise(
        F.sum("carrier_orders")
    )
    kpi_cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rollup_level"),
        F.sum("fact_rows").alias("fact_rows"),
        order_count.alias("orders"),
        F.sum("backlog_volume").alias("backlog_volume"),
        F.sum("late_shipments").alias("late_shipments"),
        try_divide(F.sum("on_time"), F.sum("delivered")).alias("on_time_delivery_rate"),
        (F.sum("matched") / F.sum("fact_rows")).alias("invoice_match_rate"),
        try_divide(F.sum("lead_days"), F.sum("lead_rows")).alias(
            "avg_total_lead_time_days"
        ),
        F.sum("freight_jpy").alias("freight_jpy"),
    )
    return kpi_cube.select("rollup_level", *kpi_cube.drop("rollup_level").columns)
