"""Split the fact table into trusted rows, which pass every test, and quarantined rows."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from waybill.operators.skew import broadcast_if_small, join_many_to_one
from waybill.quality.mart_checks import CHRONOLOGICAL_COLUMNS
from waybill.quality.schema_tests import ACCEPTED_STATUSES
from waybill.session import run_concurrently
from waybill.storage import Store, materialize

TRUSTED_TABLE = ("marts", "fct_trusted")
QUARANTINE_TABLE = ("quality", "fct_quarantine")


def with_failed_tests(fact: DataFrame) -> DataFrame:
    """Add a sorted array of failed test names to each row of a materialized fact table."""
    key_counts = fact.groupBy("shipment_id").agg(count("*").alias("holders"))
    duplicate_keys = broadcast_if_small(materialize(key_counts.filter("holders > 1")))
    out_of_order = [
        col(a) > col(b)
        for sequence in CHRONOLOGICAL_COLUMNS
        for a, b in pairwise(sequence)
    ]
    failure_conditions = {
        "accepted_values": ~col("shipment_status").isin(*ACCEPTED_STATUSES),
        "date_sequence": greatest(*out_of_order),
        "non_negative": col("freight_cost_jpy") < 0,
        "not_null": isnull("shipment_id") | isnull("sales_order_id"),
        "unique": isnotnull("holders"),
    }
    failed_tests = array_compact(
        array(
            *[when(condition, name) for name, condition in failure_conditions.items()]
        )
    )
    joined = join_many_to_one(fact, duplicate_keys, "shipment_id")
    return joined.select(*fact.columns, failed_tests.alias("failed_tests"))


def quarantine_failed_rows(fact: DataFrame, store: Store) -> DataFrame:
    """Overwrite `TRUSTED_TABLE` and `QUARANTINE_TABLE` and return their union with `stored_in`."""
    validated = with_failed_tests(fact)
    is_valid = size("failed_tests") == 0
    outputs = {
        TRUSTED_TABLE: validated.filter(is_valid).drop("failed_tests"),
        QUARANTINE_TABLE: validated.filter(~is_valid),
    }
    stored = run_concurrently(
        store.spark, lambda table: store.write(*table, outputs[table]), outputs
    )
    empty_array = array().cast("array<string>")
    trusted = stored[TRUSTED_TABLE].withColumns(
        {"failed_tests": empty_array, "stored_in": lit("trusted")}
    )
    return trusted.unionByName(
        stored[QUARANTINE_TABLE].withColumn("stored_in", lit("quarantine"))
    )
