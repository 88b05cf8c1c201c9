"""Staging models: parse raw string columns into typed columns with business names."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from waybill.functions.parsing import (
    digits_only,
    dotted_date,
    dotted_timestamp,
    sheet_date,
    whole_number,
    yen_amount,
)
from waybill.operators.reshape import keep_min_by_key
from waybill.sources.specs import EVENTS, INVOICES, ORDERS, TRACKING, Source

ORDER_ID = "sales_document_id"
SHIPMENT_REF = "shipment_ref_standardized"

ColumnParser = Callable[[Column], Column]


class Field(NamedTuple):
    """A column mapping: staged name, raw source column and parser (None keeps it a string)."""

    name: str
    raw: str
    read: ColumnParser | None = None

    def value(self) -> Column:
        return self.read(col(self.raw)) if self.read else col(self.raw)


FIELDS = {
    ORDERS: (
        Field(ORDER_ID, "vbeln"),
        Field("order_created_date", "erdat", dotted_date),
        Field("customer_id", "kunnr"),
        Field("material_id", "matnr"),
        Field("order_quantity", "kwmeng", whole_number),
        Field("plant_code", "werks"),
        Field("requested_delivery_date", "vdatu", dotted_date),
        Field("schedule_line_date", "edatu", dotted_date),
        Field("shipping_condition_code", "vsbed"),
        Field("delivery_priority_code", "lprio"),
        Field("order_status", "auft_status"),
    ),
    EVENTS: (
        Field("warehouse_task_id", "tanum"),
        Field(ORDER_ID, "vbeln"),
        Field("warehouse_code", "lgnum"),
        Field("process_type", "vorga"),
        Field("confirmed_at", "confirm_ts", dotted_timestamp),
        Field("quantity_confirmed", "menge_conf", whole_number),
    ),
    TRACKING: (
        Field(SHIPMENT_REF, "shipment_ref", digits_only),
        Field(ORDER_ID, "order_ref"),
        Field("carrier_raw", "carrier"),
        Field("ship_date", "ship_date", sheet_date),
        Field("planned_delivery_date", "planned_delivery_date", sheet_date),
        Field("actual_delivery_date", "actual_delivery_date", sheet_date),
        Field("freight_cost_jpy", "freight_cost_jpy", yen_amount),
        Field("shipment_status", "status"),
        Field("destination_city", "destination_city"),
        Field("service_level_raw", "service_level"),
        Field("tracking_number", "tracking_number"),
    ),
    INVOICES: (
        Field("invoice_document_id", "belnr"),
        Field("vendor_id", "lifnr"),
        Field(SHIPMENT_REF, "vbeln_ref", digits_only),
        Field("posting_date", "budat", dotted_date),
        Field("invoice_date", "rechnungsdatum", dotted_date),
        Field("invoice_amount_jpy", "wrbtr", whole_number),
        Field("currency_code", "waers"),
    ),
}


@cache
def _staged_column(field: Field) -> Column:
    # Cached: building a parser expression takes many JVM calls, and most queries use every parser.
    return field.value().alias(field.name)


def _parse_fields(
    raw: DataFrame, fields: Sequence[Field], carry: Sequence[str] = ()
) -> DataFrame:
    return raw.select(*map(_staged_column, fields), *carry)


def stage_order_exports(raw: DataFrame) -> DataFrame:
    """Parse every exported order row without deduplicating re-exports."""
    return _parse_fields(raw, FIELDS[ORDERS])


def deduplicate_orders(
    exports: DataFrame, keys: Sequence[str] = (ORDER_ID,), summed: Sequence[str] = ()
) -> DataFrame:
    """Keep the earliest-created row per order, and sum the `summed` columns across its duplicates.

    The remaining columns break ties, so the result is independent of input order. Add
    `material_id` to `keys` to keep every line of a multi-line order.
    """
    staged_columns = [field.name for field in FIELDS[ORDERS]]
    sort_columns = [name for name in staged_columns if name not in keys]
    sums = [F.sum(name).alias(name) for name in summed]
    return keep_min_by_key(exports, keys, sort_columns, *sums).select(
        *staged_columns, *summed
    )


def stage_warehouse_events(raw: DataFrame) -> DataFrame:
    """Parse each warehouse scan into a typed row."""
    return _parse_fields(raw, FIELDS[EVENTS])


def stage_shipments(
    raw: DataFrame, date_parser: ColumnParser = sheet_date, carry: Sequence[str] = ()
) -> DataFrame:
    """Parse each tracking row and append the `carry` columns unchanged.

    Pass `any_style_date` as `date_parser` to also accept less common date formats.
    """
    fields = [
        field._replace(read=date_parser) if field.read is sheet_date else field
        for field in FIELDS[TRACKING]
    ]
    return _parse_fields(raw, fields, carry)


def stage_carrier_invoices(raw: DataFrame) -> DataFrame:
    """Parse each invoice posting. Duplicates are kept because they may indicate double billing."""
    return _parse_fields(raw, FIELDS[INVOICES])


def render_staging_sql(spark: SparkSession, source: Source, raw_table: str) -> str:
    """Render the source's staging model as view SQL, using Spark's SQL for each parser."""
    raw = spark.range(0).select(*[lit("").alias(column) for column in source.columns])
    columns = (
        _parse_fields(raw, FIELDS[source])
        ._jdf.queryExecution()
        .analyzed()
        .projectList()
    )
    select_list = ", ".join(columns.apply(i).sql() for i in range(columns.size()))
    typed_sql = f"SELECT {select_list} FROM {raw_table}"
    if source is not ORDERS:
        return typed_sql
    # Aggregate as in `keep_min_by_key`, so queries that need only order IDs skip parsing and sorting.
    sort_columns = [field.name for field in FIELDS[ORDERS] if field.name != ORDER_ID]
    sort_key = ", ".join(
        f"isnull({name}) AS no_{name}, {name}" for name in sort_columns
    )
    dedup_sql = f"SELECT {ORDER_ID}, min(struct({sort_key})) AS kept FROM ({typed_sql}) GROUP BY {ORDER_ID}"
    output_columns = ", ".join(f"kept.{name} AS {name}" for name in sort_columns)
    return f"SELECT {ORDER_ID}, {output_columns} FROM ({dedup_sql})"
