"""Match a stream of invoices against a stream of shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, lit, when

from waybill.merging import MergeTable
from waybill.models.intermediate import invoice_rollup_aggregates, invoice_status
from waybill.models.staging import SHIPMENT_REF, stage_carrier_invoices, stage_shipments
from waybill.operators.reshape import union_by_name
from waybill.storage import Store
from waybill.streaming.job import StreamJob


def _aggregate_match_states(evidence: DataFrame) -> DataFrame:
    """Aggregate shipments, invoices and previous states into one state per shipment reference."""
    status = when(col("shipment_rows") == 0, "invoice without shipment").otherwise(
        invoice_status(col("invoice_count") > 0, col("delivered"), col("shipped"))
    )
    return (
        evidence.groupBy(SHIPMENT_REF)
        .agg(
            F.sum("shipment_rows").alias("shipment_rows"),
            *invoice_rollup_aggregates(),
            bool_or("shipped").alias("shipped"),
            bool_or("delivered").alias("delivered"),
        )
        .withColumn("match_status", status)
    )


class InvoiceMatching(StreamJob):
    """Maintains each shipment's invoice status, regardless of arrival order or delay.

    The two streams are unioned and aggregated rather than joined, so the state is one row per
    shipment reference no matter how many shipment rows and invoice postings it has.
    """

    name = "invoice_matching"

    def __init__(self, raw_tracking: DataFrame, raw_invoices: DataFrame, store: Store):
        shipments = stage_shipments(raw_tracking).select(
            SHIPMENT_REF,
            lit(1).alias("shipment_rows"),
            lit(0).alias("invoice_count"),
            isnotnull("ship_date").alias("shipped"),
            isnotnull("actual_delivery_date").alias("delivered"),
        )
        invoices = stage_carrier_invoices(raw_invoices).select(
            SHIPMENT_REF,
            lit(0).alias("shipment_rows"),
            lit(1).alias("invoice_count"),
            col("invoice_amount_jpy").alias("total_invoiced_amount_jpy"),
            col("invoice_date").alias("first_invoice_date"),
        )
        events = union_by_name([shipments, invoices], fill_missing=True).filter(
            col(SHIPMENT_REF) != ""
        )
        super().__init__(events, store)
        schema = _aggregate_match_states(events).schema
        self.states = MergeTable(self.spark, self.path("current"), schema, SHIPMENT_REF)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.states.fold_in(
            _aggregate_match_states(batch), _aggregate_match_states, batch_id
        )

    def current(self) -> DataFrame:
        return self.states.read().drop("shipped", "delivered")
