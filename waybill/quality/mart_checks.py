"""Star schema data quality checks. Each returns its failures in enough detail to act on them."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from waybill.functions.measures import seconds_between
from waybill.models.marts import FACT
from waybill.models.staging import ORDER_ID, SHIPMENT_REF
from waybill.operators.reshape import prepend_labels, union_by_name
from waybill.quality.schema_tests import ACCEPTED_STATUSES, get_tests_by_kind

# (child model, parent model, join key). Every exported order id also exists in staging, so the
# exports can be used in place of the orders without being deduplicated first.
RELATIONSHIPS = {
    "fact_carrier": (FACT, "dim_carrier", "carrier_id"),
    "fact_warehouse": (FACT, "dim_warehouse", "warehouse_id"),
    "event_order": ("stg_warehouse_events", "order_exports", ORDER_ID),
    "shipment_order": ("stg_shipments", "order_exports", ORDER_ID),
    "invoice_shipment": ("stg_carrier_invoices", "stg_shipments", SHIPMENT_REF),
}
# Fact table columns in their expected chronological order.
CHRONOLOGICAL_COLUMNS = (
    ("order_date", "ship_date", "actual_delivery_date"),
    (
        "pick_start_at",
        "pick_confirm_at",
        "pack_start_at",
        "pack_confirm_at",
        "goods_issue_at",
    ),
)
# Predicates that flag conflicts between the order system, the warehouse and the tracking sheet.
INCONSISTENCY_RULES = {
    "delivered without a date": "shipment_status = 'Delivered' AND actual_delivery_date IS NULL",
    "in transit after delivery": (
        "shipment_status = 'In Transit' AND actual_delivery_date IS NOT NULL"
    ),
    "stopped but shipped": "order_status IN ('BLOCKED', 'CANCELLED') AND ship_date IS NOT NULL",
    "completed but not shipped": "order_status = 'COMPLETED' AND ship_date IS NULL",
    "shipped before goods issue": "ship_date < CAST(goods_issue_at AS DATE)",
}


def repeated_keys(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate values in columns that are declared unique.

    For the fact table, `order_count` distinguishes duplicate rows from multi-order shipments.
    """

    def find_duplicates(model: str, column: str) -> DataFrame:
        order_count = (
            count_distinct("sales_order_id")
            if model == FACT
            else lit(None).cast("bigint")
        )
        return (
            models[model]
            .filter(isnotnull(column))
            .groupBy(lit(model).alias("model"), col(column).alias("key_value"))
            .agg(
                lit(column).alias("column_name"),
                count("*").alias("row_count"),
                order_count.alias("order_count"),
            )
            .filter("row_count > 1")
        )

    return union_by_name(
        find_duplicates(test.model, test.column) for test in get_tests_by_kind("unique")
    )


def profile_nulls(models: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls in every column of the models with required columns, in one pass per model."""
    required_columns = [
        (test.model, test.column) for test in get_tests_by_kind("not_null")
    ]

    def profile_model(model: str) -> DataFrame:
        column_stats = [
            struct(
                lit(model).alias("model"),
                lit(column).alias("column_name"),
                count("*").alias("total_rows"),
                (count("*") - count(column)).alias("null_rows"),
                lit((model, column) in required_columns).alias("is_required"),
            )
            for column in models[model].columns
        ]
        return (
            models[model]
            .agg(array(*column_stats).alias("lines"))
            .select(inline("lines"))
        )

    profiles = union_by_name(profile_model(model) for model in dict(required_columns))
    return profiles.withColumn("passed", expr("NOT is_required OR null_rows = 0"))


def _find_orphan_keys(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return the keys in `child` that are missing from `parent`, with row counts. Ignore nulls.

    Both sides are unioned into one aggregation, which pre-aggregates hot keys before the shuffle.
    Spark would push an anti join below the child's aggregation, sending all rows of a hot key to
    one task.
    """
    key_dfs = [
        child.select(column),
        prepend_labels(parent.select(column), in_parent=True),
    ]
    return (
        union_by_name(key_dfs, fill_missing=True)
        .filter(isnotnull(column))
        .groupBy(column)
        .agg(count("*").alias("count"), count("in_parent").alias("parents"))
        .filter("parents = 0")
        .drop("parents")
    )


def orphan_keys(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return orphan foreign keys in the star schema and in the rows that its joins drop."""
    return union_by_name(
        prepend_labels(
            _find_orphan_keys(models[child], models[parent], column).toDF(
                "orphan_value", "child_rows"
            ),
            relationship=name,
        )
        for name, (child, parent, column) in RELATIONSHIPS.items()
    )


def find_unexpected_statuses(fact: DataFrame) -> DataFrame:
    """Return shipment statuses outside the accepted set, with row counts and ship date ranges."""
    return (
        fact.filter(~col("shipment_status").isin(*ACCEPTED_STATUSES))
        .groupBy("shipment_status")
        .agg(
            count("*").alias("row_count"),
            F.min("ship_date").alias("first_ship_date"),
            F.max("ship_date").alias("last_ship_date"),
        )
    )


def find_negative_freight(fact: DataFrame) -> DataFrame:
    """Return rows with a negative freight cost."""
    return fact.filter("freight_cost_jpy < 0").select(
        "shipment_id", "sales_order_id", "carrier_id", "ship_date", "freight_cost_jpy"
    )


def find_out_of_order_steps(fact: DataFrame) -> DataFrame:
    """Return one row per fact row and out-of-order pair of consecutive dates or timestamps."""
    step_pairs = [
        struct(
            lit(first).alias("first_column"),
            lit(second).alias("second_column"),
            seconds_between(second, first).alias("seconds_reversed"),
        )
        for sequence in CHRONOLOGICAL_COLUMNS
        for first, second in pairwise(sequence)
    ]
    return fact.select(
        "shipment_id", "sales_order_id", inline(array(*step_pairs))
    ).filter("seconds_reversed > 0")


def find_inconsistencies(df: DataFrame) -> DataFrame:
    """Return one row per fact row and inconsistency. `df` must include `order_status`."""
    conflicts = array(
        *[when(expr(rule), name) for name, rule in INCONSISTENCY_RULES.items()]
    )
    return df.select(
        "shipment_id",
        "sales_order_id",
        "order_status",
        "shipment_status",
        explode(conflicts).alias("conflict"),
    ).filter(isnotnull("conflict"))
