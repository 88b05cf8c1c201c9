"""Approximate metrics from mergeable sketches: all rollup levels in one pass and bounded memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from waybill.reports.kpis import order_month

PERCENTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# 2^14 buckets give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def lead_time_percentiles(fact: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 total lead time, per carrier and overall."""
    percentile_values = percentile_approx(
        "total_lead_time_days", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    scope = when(grouping("carrier_id") == 1, "all").otherwise("carrier")
    return (
        fact.filter(isnotnull("total_lead_time_days"))
        .rollup("carrier_id")
        .agg(
            scope.alias("scope"),
            count("*").alias("shipments"),
            percentile_values.alias("days"),
        )
        .select(
            "scope",
            "carrier_id",
            "shipments",
            *[col("days")[index].alias(name) for index, name in enumerate(PERCENTILES)],
        )
    )


def _hll_sketch(column: str) -> Column:
    # Hash the values first because the HLL sketch ignores empty strings, which are valid IDs.
    hashed = when(isnotnull(column), xxhash64(column))
    return hll_sketch_agg(hashed, HLL_LG_CONFIG_K)


def distinct_customers_and_materials(orders: DataFrame) -> DataFrame:
    """Estimate distinct customers and materials per warehouse-month, per warehouse and overall."""
    monthly_sketches = orders.groupBy("warehouse_id", order_month()).agg(
        count("*").alias("orders"),
        _hll_sketch("customer_id").alias("customers"),
        _hll_sketch("material_id").alias("materials"),
    )
    scope = (
        when(grouping("warehouse_id") == 1, "all")
        .when(grouping("order_month") == 1, "warehouse")
        .otherwise("warehouse_month")
    )
    return (
        monthly_sketches.rollup("warehouse_id", "order_month")
        .agg(
            scope.alias("scope"),
            F.sum("orders").alias("orders"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers"),
            hll_sketch_estimate(hll_union_agg("materials")).alias("materials"),
        )
        .select("scope", *monthly_sketches.columns)
    )
