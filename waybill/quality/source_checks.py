"""Source data checks for data loss and duplicates that the models would otherwise hide."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    count_distinct,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from waybill.functions.measures import total
from waybill.functions.parsing import digits_only
from waybill.models.staging import FIELDS, ORDER_ID, SHIPMENT_REF, Field
from waybill.operators.reshape import create_literal_df, prepend_labels, union_by_name
from waybill.operators.skew import join_many_to_one, join_lookup
from waybill.sources.specs import Source


def find_duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Find postings with the same shipment, vendor and amount but different document numbers."""
    group_keys = [SHIPMENT_REF, "vendor_id", "invoice_amount_jpy"]
    valid_invoices = invoices.dropna(
        subset=["invoice_document_id", "invoice_amount_jpy"]
    ).filter(col(SHIPMENT_REF) != "")
    # collect_set deduplicates before the shuffle, so each set holds only the ids that are reported.
    grouped = valid_invoices.groupBy(*group_keys).agg(
        collect_set("invoice_document_id").alias("ids"),
        F.min("posting_date").alias("first_posting_date"),
        F.max("posting_date").alias("last_posting_date"),
    )
    document_count = size("ids").cast("bigint")
    return grouped.filter(document_count > 1).select(
        *group_keys,
        document_count.alias("documents"),
        sort_array("ids").alias("document_ids"),
        "first_posting_date",
        "last_posting_date",
        (col("invoice_amount_jpy") * (document_count - 1)).alias("excess_amount_jpy"),
    )


def _is_parse_failure(field: Field) -> Column:
    return field.value() == "" if field.read is digits_only else field.value().isNull()


def _parsed_fields(source: Source) -> list[Field]:
    return [field for field in FIELDS[source] if field.read]


def _count_parse_failures(raw_df: DataFrame, source: Source) -> DataFrame:
    """Count each unparseable value per column. Values that parse are grouped under null."""
    fields = _parsed_fields(source)
    flagged = raw_df.withColumns(
        {f"{field.raw}_lost": _is_parse_failure(field) for field in fields}
    )
    field_structs = [
        struct(
            lit(field.raw).alias("column_name"),
            isnotnull(field.raw).alias("present"),
            when(col(f"{field.raw}_lost"), col(field.raw)).alias("lost"),
        )
        for field in fields
    ]
    non_null = flagged.select(inline(array(*field_structs))).filter("present")
    return prepend_labels(
        non_null.groupBy("column_name", "lost").count(), raw_table=source.name
    )


def profile_parse_failures(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return the failure count and most frequent failing value for each column staging parses."""
    counts = union_by_name(
        _count_parse_failures(read_table(source.name), source) for source in FIELDS
    )
    parsed_columns = create_literal_df(
        counts.sparkSession,
        [
            {"raw_table": source.name, "column_name": field.raw}
            for source in FIELDS
            for field in _parsed_fields(source)
        ],
    )
    is_failure = isnotnull("lost")
    top_failure = F.min(
        when(is_failure, struct((-col("count")).alias("negated_count"), "lost"))
    )
    return (
        counts.unionByName(parsed_columns, allowMissingColumns=True)
        .groupBy("raw_table", "column_name")
        .agg(
            total("count").alias("present"),
            total(when(is_failure, col("count"))).alias("failed"),
            top_failure["lost"].alias("top_failed_value"),
            zeroifnull(-top_failure["negated_count"]).alias("top_failed_count"),
        )
    )


def find_unmapped_values(
    order_shipments: DataFrame, carrier_mapping: DataFrame, warehouse_mapping: DataFrame
) -> DataFrame:
    """Return unmapped carrier names and plant codes, with the rows, orders and freight affected."""
    lookups = {
        "carrier": ("carrier_raw", carrier_mapping.select("raw_carrier_name")),
        "warehouse": ("plant_code", warehouse_mapping.select("raw_warehouse_code")),
    }
    df, unmapped_structs = order_shipments, []
    for name, (column, keys) in lookups.items():
        df = join_lookup(
            df, keys.toDF(column).withColumn(f"{name}_listed", lit(True)), column
        )
        unmapped_value = when(isnull(f"{name}_listed"), col(column))
        unmapped_structs.append(
            struct(lit(name).alias("lookup"), unmapped_value.alias("raw_value"))
        )
    return (
        df.select("*", inline(array(*unmapped_structs)))
        .filter(isnotnull("raw_value"))
        .groupBy("lookup", "raw_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct(ORDER_ID).alias("orders"),
            total("freight_cost_jpy").alias("freight_jpy"),
            F.max("order_created_date").alias("last_order_date"),
        )
    )


def find_export_conflicts(order_exports: DataFrame) -> DataFrame:
    """Return orders exported more than once, with the columns that differ between exports."""
    # Duplicates are rare, so find them by id first to avoid comparing every column of every order.
    duplicate_ids = order_exports.groupBy(ORDER_ID).count().filter("count > 1")
    duplicate_exports = join_many_to_one(order_exports, duplicate_ids, ORDER_ID, "semi")
    versions = duplicate_exports.groupBy(order_exports.columns).count()

    def get_name_if_differing(column: str) -> Column:
        is_partly_null = (count(column) > 0) & (count(column) < count("*"))
        return when((F.min(column) != F.max(column)) | is_partly_null, column)

    compared_columns = sorted(set(order_exports.columns) - {ORDER_ID})
    return (
        versions.groupBy(ORDER_ID)
        .agg(
            F.sum("count").alias("export_rows"),
            count("*").alias("versions"),
            array(*map(get_name_if_differing, compared_columns)).alias(
                "differing_columns"
            ),
        )
        .withColumn("differing_columns", array_compact("differing_columns"))
    )
