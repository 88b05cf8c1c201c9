"""Freight and invoice reconciliation: variances, accruals, consignments and cost outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    month,
    product,
    struct,
    sum_distinct,
    when,
    year,
    zeroifnull,
)

from waybill.functions.measures import total
from waybill.models.marts import with_carrier_id
from waybill.models.staging import ORDER_ID, SHIPMENT_REF
from waybill.operators.clipping import get_clipped_rows, clipping_limits
from waybill.operators.components import connected_components
from waybill.operators.ordered import running_balances
from waybill.operators.skew import HotKeys, join_many_to_one
from waybill.storage import materialize

AGED_AFTER_DAYS = 60


def variance_by_shipment(shipments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compare invoiced amount with freight cost per shipment, after deduplicating both inputs."""

    def sum_by_shipment(
        rows: DataFrame, amount_col: str, count_col: str, sum_col: str
    ) -> DataFrame:
        return (
            rows.filter(col(SHIPMENT_REF) != "")
            .distinct()
            .groupBy(SHIPMENT_REF)
            .agg(count("*").alias(count_col), F.sum(amount_col).alias(sum_col))
        )

    freight = sum_by_shipment(
        shipments, "freight_cost_jpy", "shipment_rows", "freight_jpy"
    )
    invoiced = sum_by_shipment(
        invoices, "invoice_amount_jpy", "postings", "invoiced_jpy"
    )
    variance = col("invoiced_jpy") - col("freight_jpy")
    finding = (
        when(isnull("shipment_rows"), "no shipment")
        .when(isnull("postings"), "no invoice")
        .when(variance.isNull(), "amount missing")
        .when(variance > 0, "overbilled")
        .when(variance < 0, "underbilled")
        .otherwise("agreed")
    )
    return freight.join(invoiced, SHIPMENT_REF, "full").select(
        SHIPMENT_REF,
        zeroifnull("shipment_rows").alias("shipment_rows"),
        zeroifnull("postings").alias("postings"),
        "freight_jpy",
        "invoiced_jpy",
        variance.alias("variance_jpy"),
        finding.alias("finding"),
    )


def _month_number(day: Column | str) -> Column:
    return year(day) * 12 + month(day) - 1


def monthly_accruals(
    rows: DataFrame, invoices: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Compute month-end accruals per carrier for shipped freight with no invoice posted yet.

    `rows` are fact rows with their shipment reference. Each is accrued in its dispatch month, counts
    as aged after `AGED_AFTER_DAYS`, and is reversed in the month of its first invoice posting.
    """
    first_postings = invoices.groupBy(SHIPMENT_REF).agg(
        F.min("posting_date").alias("settled_on")
    )
    shipped = rows.filter(isnotnull("ship_date"))
    intervals = materialize(
        join_many_to_one(shipped, first_postings, SHIPMENT_REF, hot=hot)
        .groupBy(
            "carrier_id",
            _month_number("ship_date").alias("shipped"),
            _month_number(date_add("ship_date", AGED_AFTER_DAYS + 1)).alias("aged"),
            _month_number("settled_on").alias("settled"),
        )
        .agg(count("*").alias("size"), total("freight_cost_jpy").alias("freight"))
    )

    def build_deltas(start_col: str) -> list[Column]:
        was_open = isnull("settled") | (col("settled") > col(start_col))
        return [
            struct(
                when(was_open, col(month_col)).alias("month"),
                lit(sign * (start_col == "shipped")).alias("open_sign"),
                lit(sign * (start_col == "aged")).alias("aged_sign"),
            )
            for month_col, sign in ((start_col, 1), ("settled", -1))
        ]

    monthly_deltas = (
        intervals.select(
            "*", inline(array(*build_deltas("shipped"), *build_deltas("aged")))
        )
        .groupBy("carrier_id", "month")
        .agg(
            expr("sum(open_sign * size)").alias("size"),
            expr("sum(open_sign * freight)").alias("freight"),
            expr("sum(aged_sign * freight)").alias("aged_freight"),
        )
    )
    balances = {
        "open_shipments": col("size"),
        "accrued_jpy": col("freight"),
        "over_60_days_jpy": col("aged_freight"),
    }
    month_end = expr("last_day(make_date(month div 12, month % 12 + 1, 1))").alias(
        "month_end"
    )
    last_month = intervals.agg(F.max("shipped")).scalar()
    return (
        running_balances(monthly_deltas, "carrier_id", "month", last_month, balances)
        .filter("open_shipments > 0")
        .select(month_end, "carrier_id", *balances)
    )


def billing_lags(
    shipments: DataFrame, invoices: DataFrame, carrier_mapping: DataFrame
) -> DataFrame:
    """Compute each carrier's cumulative share of shipments invoiced, by days since delivery.

    Uses a Kaplan-Meier estimate, with uninvoiced shipments right-censored at the latest posting
    date. The windows sort only counts pre-aggregated by carrier and lag.
    """
    as_of = invoices.agg(F.max("posting_date")).scalar()
    first_postings = invoices.groupBy(SHIPMENT_REF).agg(
        F.min("posting_date").alias("posted")
    )
    delivery_date = F.max("actual_delivery_date").alias("delivered")
    lag_days = greatest(datediff(coalesce("posted", as_of), "delivered"), lit(0))
    window = Window.partitionBy("carrier_id")
    survival_prob = product(1 - col("invoiced") / col("waiting"))
    return (
        with_carrier_id(shipments.filter(col(SHIPMENT_REF) != ""), carrier_mapping)
        .groupBy(SHIPMENT_REF)
        .agg(delivery_date, F.min("carrier_id").alias("carrier_id"))
        .filter(col("delivered") <= as_of)
        .join(first_postings, SHIPMENT_REF, "left")
        .withColumn("lag_days", lag_days)
        .groupBy("carrier_id", "lag_days")
        .agg(count("*").alias("waiting"), count("posted").alias("invoiced"))
        .withColumn("waiting", F.sum("waiting").over(window.orderBy(desc("lag_days"))))
        .filter("invoiced > 0")
        .withColumn(
            "invoiced_share", 1 - survival_prob.over(window.orderBy("lag_days"))
        )
    )


def _build_shipment_order_bridge(shipments: DataFrame) -> DataFrame:
    """Materialize one row per shipment-order pair with its total `freight`."""
    return materialize(
        shipments.filter(isnotnull(ORDER_ID) & (col(SHIPMENT_REF) != ""))
        .groupBy(SHIPMENT_REF, ORDER_ID)
        .agg(total("freight_cost_jpy").alias("freight"))
    )


def allocate_costs_by_order(
    shipments: DataFrame, invoice_totals: DataFrame
) -> DataFrame:
    """Allocate shipment invoices to orders. Unlike the fact table totals, the result is additive.

    Invoices are prorated by each order's freight, deduplicated on order and cost within a shipment.
    Weights have a minimum of one yen, and null freight is imputed with the mean weight of the
    shipment's other orders. Allocations are truncated to whole yen, and the remainder goes to the
    shipment's lowest order ID.
    """
    bridge = materialize(
        shipments.filter(isnotnull(ORDER_ID) & (col(SHIPMENT_REF) != ""))
        .groupBy(SHIPMENT_REF, ORDER_ID)
        .agg(sum_distinct("freight_cost_jpy").alias("freight"))
    )
    weight = when(isnotnull("freight"), greatest("freight", lit(1))).cast(
        "decimal(19,0)"
    )
    bridge = bridge.withColumn("weight", weight)
    default_weight = expr("ifnull(sum(weight) div nullif(count(weight), 0), 1)")
    imputed_weight = count_if(isnull("weight")) * default_weight.cast("decimal(19,0)")
    total_weight = zeroifnull(F.sum("weight")) + imputed_weight
    shipment_totals = (
        bridge.groupBy(SHIPMENT_REF)
        .agg(default_weight.alias("neutral"), total_weight.alias("total_weight"))
        .join(
            invoice_totals.select(SHIPMENT_REF, "total_invoiced_amount_jpy"),
            SHIPMENT_REF,
        )
    )
    invoiced_amount = col("total_invoiced_amount_jpy")
    share = expr(
        "total_invoiced_amount_jpy * ifnull(weight, neutral) div total_weight AS share"
    )
    allocations = materialize(
        join_many_to_one(bridge, shipment_totals, SHIPMENT_REF).select(
            SHIPMENT_REF, ORDER_ID, "freight", invoiced_amount, share
        )
    )
    # Invoices allocated entirely to one order have no remainder, so most rows skip this shuffle.
    remainders = (
        allocations.filter(col("share") != invoiced_amount)
        .groupBy(SHIPMENT_REF, invoiced_amount)
        .agg(
            F.min(ORDER_ID).alias(ORDER_ID),
            (invoiced_amount - F.sum("share")).alias("share"),
        )
        .select(ORDER_ID, "share")
    )
    return (
        allocations.unionByName(remainders, allowMissingColumns=True)
        .groupBy(ORDER_ID)
        .agg(
            count(SHIPMENT_REF).alias("shipments"),
            count(invoiced_amount).alias("invoiced_shipments"),
            total("freight").alias("freight_jpy"),
            total("share").alias("invoiced_jpy"),
        )
    )


def group_consignments(shipments: DataFrame, invoice_totals: DataFrame) -> DataFrame:
    """Group orders connected by split or shared shipments and return each with its group totals.

    Each shipment is represented by its lowest order ID (`leader`). Only orders that share a
    shipment form edges, so connected components runs on a small subset of the data.
    """
    bridge = _build_shipment_order_bridge(shipments)
    invoiced_amounts = invoice_totals.select(SHIPMENT_REF, "total_invoiced_amount_jpy")
    leaders = (
        bridge.groupBy(SHIPMENT_REF)
        .agg(F.min(ORDER_ID).alias("leader"))
        .join(invoiced_amounts, SHIPMENT_REF, "left")
    )
    edges = materialize(
        join_many_to_one(bridge, leaders, SHIPMENT_REF).drop(SHIPMENT_REF)
    )
    components = connected_components(edges.select(ORDER_ID, "leader")).toDF(
        ORDER_ID, "group_id"
    )

    is_leader = col(ORDER_ID) == col("leader")
    orders = materialize(
        edges.groupBy(ORDER_ID)
        .agg(
            count_if(is_leader).alias("shipments"),
            F.sum("freight").alias("freight"),
            total(when(is_leader, col("total_invoiced_amount_jpy"))).alias("invoiced"),
        )
        .join(components, ORDER_ID, "left")
        .withColumn("group_id", coalesce("group_id", ORDER_ID))
    )
    groups = orders.groupBy("group_id").agg(
        count("*").alias("group_orders"),
        F.sum("shipments").alias("group_shipments"),
        F.sum("freight").alias("group_freight_jpy"),
        F.sum("invoiced").alias("group_invoiced_jpy"),
    )
    return join_many_to_one(orders, groups, "group_id").select(
        ORDER_ID, *groups.columns
    )


def find_freight_outliers(fact: DataFrame) -> DataFrame:
    """Find costs over three standard deviations from the mean for their carrier and warehouse.

    Sigma clipping repeats until convergence, since removing extreme outliers lowers the standard
    deviation and exposes smaller ones. `round_no` is the iteration that flagged the row.
    """
    keys = ["carrier_id", "warehouse_id"]
    cost_col = "freight_cost_jpy"
    costs = materialize(
        fact.filter(col(cost_col) > 0)
        .dropna(subset=keys)
        .select("shipment_id", "sales_order_id", *keys, cost_col)
    )
    return get_clipped_rows(
        costs, clipping_limits(costs, keys, cost_col), keys, cost_col
    ).select(
        *costs.columns,
        col("pass_no").alias("round_no"),
        col("mean").alias("usual_freight_jpy"),
    )
