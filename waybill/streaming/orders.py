"""Streaming jobs for customer orders: current order state and late delivery alerts."""

from __future__ import annotations

from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from waybill.merging import AppendTable, MergeTable, id_range
from waybill.models.marts import with_delivery_columns
from waybill.models.staging import (
    ORDER_ID,
    SHIPMENT_REF,
    deduplicate_orders,
    stage_shipments,
    stage_order_exports,
)
from waybill.operators.skew import join_many_to_one
from waybill.storage import LOAD, Store, fingerprint_files, overwrite
from waybill.streaming.job import StreamJob


def _deduplicate_orders(exports: DataFrame) -> DataFrame:
    """Deduplicate orders using the staging rules, summing `export_rows` across duplicates."""
    return deduplicate_orders(exports, summed=["export_rows"])


class CurrentOrders(StreamJob):
    """Upserts one typed row per order, keeping the top-ranked export however late it arrives."""

    name = "orders"

    def __init__(self, raw_orders: DataFrame, store: Store):
        exports = stage_order_exports(raw_orders).withColumn(
            "export_rows", lit(1).cast("bigint")
        )
        super().__init__(exports, store)
        self.orders = MergeTable(
            self.spark, self.path("current"), exports.schema, ORDER_ID
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.orders.fold_in(_deduplicate_orders(batch), _deduplicate_orders, batch_id)

    def current(self) -> DataFrame:
        return self.orders.read()


class LateDeliveries(StreamJob):
    """Emits one alert per delivery made after the requested date. Orders and carriers are static."""

    name = "late_deliveries"

    def __init__(
        self,
        raw_tracking: DataFrame,
        orders: DataFrame,
        carrier_mapping: DataFrame,
        store: Store,
    ):
        shipments = stage_shipments(raw_tracking).select(
            ORDER_ID, SHIPMENT_REF, "carrier_raw", "ship_date", "actual_delivery_date"
        )
        super().__init__(shipments, store)
        self.carrier_mapping = carrier_mapping
        self.orders = orders.select(
            ORDER_ID, "customer_id", "order_created_date", "requested_delivery_date"
        )
        schema = self._late(self.rows.join(self.orders, ORDER_ID)).schema
        self.alerts = AppendTable(
            self.spark, self.path("alerts"), schema, id_range("sales_order_id")
        )

    @cached_property
    def _orders_in_blocks(self) -> MergeTable:
        """The orders table, partitioned so that a batch reads only the partitions it needs.

        The table persists in the store and is rebuilt on restart only if an input file has changed.
        """
        files = self.orders.inputFiles()
        version = fingerprint_files(self.spark, map(unquote, files)) if files else None
        table = MergeTable(
            self.spark, self.path("orders"), self.orders.schema, ORDER_ID
        )
        if not table.has_merged(version):
            table.create(self.orders, version)
        return table

    def _late(self, joined_df: DataFrame) -> DataFrame:
        return (
            with_delivery_columns(joined_df, self.carrier_mapping)
            .filter("delay_days > 0")
            .select(
                "shipment_id",
                col(ORDER_ID).alias("sales_order_id"),
                "carrier_id",
                "actual_delivery_date",
                "customer_id",
                "requested_delivery_date",
                "delay_days",
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch to avoid reparsing it for each of the three reads below.
        batch = overwrite(
            batch.filter(isnotnull("actual_delivery_date")), self.path("last_batch")
        )
        joined_df = join_many_to_one(
            batch, self._orders_in_blocks.read_near(batch), ORDER_ID, "inner"
        )
        self.alerts.append_unseen(self._late(joined_df), batch_id)

    def current(self) -> DataFrame:
        return self.alerts.read().drop(LOAD)
