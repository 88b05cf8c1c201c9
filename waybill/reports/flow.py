"""Warehouse order flow reports: backlog, work in progress, funnel, wait times and short picks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    row_number,
    struct,
    when,
)

from waybill.functions.measures import seconds_between, decimal_sum
from waybill.models.marts import last_milestone_date
from waybill.models.staging import ORDER_ID
from waybill.operators.ordered import running_balances, sequence_rows_in_parts
from waybill.operators.reshape import union_by_name
from waybill.reports.kpis import order_month
from waybill.storage import materialize

# Funnel stages in order, each mapped to a SQL predicate for fact rows that have reached it.
FUNNEL_STAGES = {
    "ordered": "true",
    "picked": "pick_confirm_at IS NOT NULL",
    "packed": "pack_confirm_at IS NOT NULL",
    "issued": "goods_issue_at IS NOT NULL",
    "shipped": "ship_date IS NOT NULL",
    "delivered": "actual_delivery_date IS NOT NULL",
    "invoiced": "invoice_match_flag",
}


def backlog_by_day(fact: DataFrame) -> DataFrame:
    """Count opened, closed and still-open fact rows per warehouse for every calendar day."""
    closed_on = when(isnotnull("ship_date"), greatest("order_date", "ship_date"))
    intervals = materialize(
        fact.groupBy("warehouse_id", "order_date", closed_on.alias("closed_on")).agg(
            count("*").alias("size"),
            F.max(last_milestone_date("order_date")).alias("last_day"),
        )
    )

    def build_delta(date_col: str, opened: Column, closed: Column) -> Column:
        return struct(
            col(date_col).alias("date_id"),
            opened.alias("opened"),
            closed.alias("closed"),
        )

    row_count = col("size")
    zero = lit(0).cast("bigint")
    deltas = array(
        build_delta("first_day", zero, zero),
        build_delta("order_date", row_count, zero),
        build_delta("closed_on", zero, row_count),
    )
    daily_deltas = (
        intervals.filter(isnotnull("order_date"))
        .withColumn("first_day", intervals.agg(F.min("order_date")).scalar())
        .select("warehouse_id", inline(deltas))
        .groupBy("warehouse_id", "date_id")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    end_date = intervals.agg(F.max("last_day")).scalar()
    balances = {"backlog": col("opened") - col("closed")}
    return running_balances(
        daily_deltas, "warehouse_id", "date_id", end_date, balances
    ).select(
        "warehouse_id",
        "date_id",
        when(col("quiet"), 0).otherwise(col("opened")).alias("opened"),
        when(col("quiet"), 0).otherwise(col("closed")).alias("closed"),
        "backlog",
    )


def work_in_progress(orders: DataFrame) -> DataFrame:
    """Compute peak concurrent orders between pick start and goods issue, per warehouse and day.

    Covers every day from a warehouse's first pick to its last goods issue, including idle days.
    Orders with missing or out-of-order timestamps are excluded. The running count is partitioned by
    day, so each window holds at most one row per second, and is then carried forward across days.
    """

    def build_delta(ts_col: str, sign: int) -> Column:
        is_valid = col("pick_start_at") < col("goods_issue_at")
        return struct(
            when(is_valid, col(ts_col)).alias("time"), lit(sign).alias("sign")
        )

    deltas = array(build_delta("pick_start_at", 1), build_delta("goods_issue_at", -1))
    net_change = F.sum(col("started") - col("finished"))
    intraday_window = Window.partitionBy("warehouse_id", "work_date").orderBy("time")
    peak = F.min(struct((-col("rise")).alias("negated_rise"), "time"))
    daily = (
        orders.select("warehouse_id", inline(deltas))
        .filter(isnotnull("time"))
        .groupBy("warehouse_id", "time")
        .agg(
            expr("count_if(sign > 0) AS started"),
            expr("count_if(sign < 0) AS finished"),
        )
        .withColumn("work_date", col("time").cast("date"))
        .withColumn("rise", net_change.over(intraday_window))
        .groupBy("warehouse_id", "work_date")
        .agg(
            F.sum("started").alias("started"),
            F.sum("finished").alias("finished"),
            F.max("rise").alias("rise"),
            peak["time"].alias("time"),
        )
    )
    end_date = F.max("work_date").over(Window.partitionBy("warehouse_id"))
    daily_delta = col("started") - col("finished")
    daily = running_balances(
        daily, "warehouse_id", "work_date", end_date, {"closing": daily_delta}
    )
    for name in ("started", "finished", "rise"):
        daily = daily.withColumn(name, when(col("quiet"), 0).otherwise(col(name)))
    midnight = col("work_date").cast("timestamp_ntz")
    return daily.withColumn("carried_over", col("closing") - daily_delta).select(
        "warehouse_id",
        "work_date",
        "carried_over",
        "started",
        "finished",
        (col("carried_over") + greatest("rise", lit(0))).alias("peak_orders"),
        when(col("rise") > 0, col("time")).otherwise(midnight).alias("peak_at"),
    )


def funnel(fact: DataFrame) -> DataFrame:
    """Count orders currently at each stage, and those at or beyond it, per order month."""
    stages = list(enumerate(FUNNEL_STAGES, start=1))
    max_stage = greatest(
        *[when(expr(FUNNEL_STAGES[stage]), stage_no) for stage_no, stage in stages]
    )
    orders = fact.groupBy("sales_order_id", order_month()).agg(
        F.max(max_stage).alias("furthest")
    )
    stage_counts = [
        struct(
            lit(stage_no).alias("stage_no"),
            lit(stage).alias("stage"),
            count_if(col("furthest") == stage_no).alias("orders_at_stage"),
            count_if(col("furthest") >= stage_no).alias("orders_reached"),
        )
        for stage_no, stage in stages
    ]
    return (
        orders.groupBy("order_month")
        .agg(array(*stage_counts).alias("lines"), count("*").alias("orders"))
        .select("order_month", inline("lines"), "orders")
        .withColumn("reached_share", col("orders_reached") / col("orders"))
        .drop("orders")
    )


def transitions(events: DataFrame) -> DataFrame:
    """Compute counts and durations of transitions between consecutive scans within an order."""
    scans = events.filter(isnotnull("process_type"))
    sort_keys = ("confirmed_at", "warehouse_task_id", "process_type", "warehouse_code")
    order_by = [asc_nulls_last(name) for name in sort_keys]
    gap = seconds_between("confirmed_at", "next.confirmed_at")
    steps = [
        col("process_type").alias("from_step"),
        col("next.process_type").alias("to_step"),
    ]
    # Null timestamps sort last. Filtering them out earlier would parse every timestamp twice.
    order_transitions = union_by_name(
        pairs.filter(isnotnull("next.confirmed_at"))
        .groupBy(ORDER_ID, "warehouse_code", *steps)
        .agg(
            count("*").alias("pairs"),
            F.sum(gap).alias("seconds"),
            F.max(gap).alias("longest"),
        )
        for pairs in sequence_rows_in_parts(
            scans, ORDER_ID, order_by, ["process_type", "confirmed_at"]
        )
    )
    return order_transitions.groupBy("warehouse_code", "from_step", "to_step").agg(
        F.sum("pairs").alias("transitions"),
        count("*").alias("orders"),
        (decimal_sum("seconds").cast("double") / F.sum("pairs")).alias("avg_seconds"),
        F.max("longest").alias("max_seconds"),
    )


def top_short_picked_materials(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top materials by units short per warehouse. `orders` must have `material_id`."""
    shortfall = col("order_quantity") - least("order_quantity", "quantity_picked")
    rank_window = Window.partitionBy("warehouse_id").orderBy(
        desc("units_short"), desc("short_orders"), "material_id"
    )
    return (
        orders.dropna(
            subset=["warehouse_id", "material_id", "order_quantity", "quantity_picked"]
        )
        .groupBy("warehouse_id", "material_id")
        .agg(
            count("*").alias("picked_orders"),
            count_if(shortfall > 0).alias("short_orders"),
            F.sum(shortfall).alias("units_short"),
        )
        .filter("units_short > 0")
        .withColumn("short_rank", row_number().over(rank_window))
        .filter(col("short_rank") <= top_n)
        .select(
            "warehouse_id",
            "short_rank",
            "material_id",
            "picked_orders",
            "short_orders",
            "units_short",
        )
    )
