"""Suggested fixes for parse failures, unmapped values and unmatched join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    sequence,
    struct,
    to_json,
    translate,
    when,
)

from waybill.functions.parsing import (
    digits_only,
    parse_fallback_date_formats,
    lower_ascii,
    sheet_date,
)
from waybill.models.staging import FIELDS, ORDER_ID, SHIPMENT_REF
from waybill.operators.frequent import compute_mode_by_key
from waybill.operators.ordered import sequence_rows, join_as_of
from waybill.operators.reshape import keep_first, prepend_labels, union_by_name
from waybill.operators.skew import broadcast_if_small, join_many_to_one, join_lookup
from waybill.sources.specs import EVENTS, TRACKING
from waybill.storage import materialize

# Fuzzy match threshold: at most one edit per this many characters of the longer name.
CHARACTERS_PER_EDIT = 3


def recover_unparsed_dates(raw_tracking: DataFrame) -> DataFrame:
    """Return each tracking date that staging cannot parse, with any matching fallback format."""
    date_columns = [field.raw for field in FIELDS[TRACKING] if field.read is sheet_date]
    raw_value = col("raw_value")
    parsed_by_format = parse_fallback_date_formats(raw_value)
    id_columns = ["shipment_ref", "order_ref"]
    return (
        raw_tracking.unpivot(id_columns, date_columns, "column_name", "raw_value")
        .filter(raw_value.isNotNull() & sheet_date(raw_value).isNull())
        .withColumns(parsed_by_format)
        .select(
            digits_only(col("shipment_ref")).alias(SHIPMENT_REF),
            col("order_ref").alias(ORDER_ID),
            "column_name",
            "raw_value",
            coalesce(*[when(isnotnull(fmt), fmt) for fmt in parsed_by_format]).alias(
                "style"
            ),
            coalesce(*parsed_by_format).alias("recovered_date"),
        )
    )


def _normalize_name(column: str) -> Column:
    return translate(lower_ascii(col(column)), " \N{IDEOGRAPHIC SPACE}", "")


def suggest_carrier_matches(
    shipments: DataFrame, carrier_mapping: DataFrame
) -> DataFrame:
    """Match each unmapped carrier name to the closest lookup entry by Levenshtein distance.

    Each distinct name is compared once, and only with entries whose length allows a match.
    """
    mapped_names = carrier_mapping.select(col("raw_carrier_name").alias("carrier_raw"))
    unmapped_names = (
        shipments.filter(isnotnull("carrier_raw"))
        .groupBy("carrier_raw")
        .agg(count("*").alias("shipment_rows"))
        .join(broadcast_if_small(mapped_names), "carrier_raw", "left_anti")
        .withColumn("spelling", _normalize_name("carrier_raw"))
    )
    entry_length = length("entry")
    min_length = entry_length - floor(entry_length / CHARACTERS_PER_EDIT)
    max_length = entry_length + floor(entry_length / (CHARACTERS_PER_EDIT - 1))
    entries = (
        carrier_mapping.filter(isnotnull("standard_carrier_code"))
        .select(
            col("raw_carrier_name").alias("matched_name"),
            col("standard_carrier_code").alias("suggested_carrier_id"),
            _normalize_name("raw_carrier_name").alias("entry"),
        )
        .withColumn("reachable_size", explode(sequence(min_length, max_length)))
    )
    distance = levenshtein("spelling", "entry")
    is_similar = distance * CHARACTERS_PER_EDIT <= greatest(
        length("spelling"), entry_length
    )
    length_matches = length("spelling") == col("reachable_size")
    candidates = unmapped_names.join(
        broadcast_if_small(entries), length_matches & is_similar, "left"
    ).select(
        "carrier_raw",
        "shipment_rows",
        "matched_name",
        "suggested_carrier_id",
        distance.alias("distance"),
    )
    return keep_first(candidates, ["carrier_raw"], ["distance", "matched_name"])


def _normalize_id(column: str) -> Column:
    """Convert full-width digits to ASCII and strip spaces and leading zeros, which can vary."""
    half_width_id = translate(
        column, "０１２３４５６７８９ \N{IDEOGRAPHIC SPACE}", "0123456789"
    )
    return nullif(regexp_replace(half_width_id, r"\A0+", ""), lit("")).alias("bare_id")


def suggest_order_matches(
    orders: DataFrame, events: DataFrame, shipments: DataFrame
) -> DataFrame:
    """The order that was meant by each unknown order id among the scans and shipments.

    An id is listed if exactly one order has the same digits. Its rows are missing from the fact.
    """
    known_ids = orders.select(ORDER_ID).distinct()
    unambiguous_ids = (
        known_ids.groupBy(_normalize_id(ORDER_ID))
        .agg(F.min(ORDER_ID).alias("suggested_order_id"), count("*").alias("orders"))
        .filter("orders = 1")
    )
    id_counts = union_by_name(
        prepend_labels(
            df.groupBy(col(ORDER_ID).alias("written_id")).count(), raw_table=source.name
        )
        for source, df in ((EVENTS, events), (TRACKING, shipments))
    )
    return (
        id_counts.select("*", _normalize_id("written_id"))
        .join(unambiguous_ids, "bare_id")
        .filter("written_id != suggested_order_id")
        .select(
            "raw_table",
            "written_id",
            col("count").alias("lost_rows"),
            "suggested_order_id",
        )
    )


def infer_mappings(
    invoices: DataFrame, references: DataFrame, orders: DataFrame, milestones: DataFrame
) -> DataFrame:
    """Infer two mappings that have no maintained lookup table from rows that have both codes.

    A vendor account maps to the most frequent carrier of the shipments that it bills, and a
    warehouse number in the event log maps to the most frequent warehouse of its orders.
    `references` and `orders` are the `Models` attributes of the same names.
    """
    matched_invoices = join_many_to_one(invoices, references, SHIPMENT_REF, "inner")
    scanned_orders = orders.join(milestones, ORDER_ID)
    mappings = {
        "vendor": compute_mode_by_key(matched_invoices, "vendor_id", "carrier_id"),
        "warehouse_number": compute_mode_by_key(
            scanned_orders, "warehouse_code", "warehouse_id"
        ),
    }
    return union_by_name(
        prepend_labels(
            df.toDF("raw_value", "standard_id", "agreeing", "observed"), lookup=name
        )
        for name, df in mappings.items()
    )


def _rank_within_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Materialize `df` with a composite `group` key and add each row's `position` in its group."""
    keyed = materialize(df.withColumn("group", to_json(struct(*group_by))))
    return sequence_rows(
        keyed, "group", [*map(asc_nulls_last, order_by)], order_by
    ).drop("next")


def suggest_shipment_matches(invoices: DataFrame, references: DataFrame) -> DataFrame:
    """Return each unmatched posting with the uninvoiced shipment that it most likely bills.

    Candidates have the vendor's most frequent carrier and a freight cost equal to the invoice
    amount, and come from the latest such ship date on or before the invoice date.
    `equal_candidates` counts the candidates on that date, and `billing_days` is the number of days
    from that date to the invoice. Postings that resolve to the same date are paired with its
    shipments by rank, so no shipment is suggested twice; surplus postings get no suggestion.
    `references` is `Models.references`.
    """
    references = materialize(references)
    carriers = references.select(
        SHIPMENT_REF, "carrier_id", lit(True).alias("is_known")
    )
    postings = materialize(join_many_to_one(invoices, carriers, SHIPMENT_REF))
    vendor_carriers = compute_mode_by_key(postings, "vendor_id", "carrier_id").select(
        "vendor_id", "carrier_id"
    )
    unmatched = postings.filter(isnull("is_known")).drop("carrier_id")
    unmatched = materialize(
        join_lookup(unmatched, materialize(vendor_carriers), "vendor_id")
    )

    join_keys = ["carrier_id", "invoice_amount_jpy"]
    group_keys = [*join_keys, "ship_date"]
    uninvoiced = materialize(
        references.join(postings.select(SHIPMENT_REF).distinct(), SHIPMENT_REF, "anti")
        .withColumnsRenamed(
            {"freight_jpy": "invoice_amount_jpy", SHIPMENT_REF: "suggested_ref"}
        )
        .dropna(subset=group_keys)
    )
    daily_counts = uninvoiced.groupBy(*group_keys).agg(
        count("*").alias("equal_candidates")
    )
    daily_counts = daily_counts.withColumn("invoice_date", col("ship_date"))
    with_ship_date = join_as_of(unmatched, daily_counts, join_keys, "invoice_date")
    posting_columns = ["invoice_document_id", "vendor_id", SHIPMENT_REF]
    # Use a row id as the final tiebreaker so that exact duplicate postings get distinct ranks.
    ranked_postings = with_ship_date.withColumn("row_no", monotonically_increasing_id())
    ranked_postings = _rank_within_group(
        ranked_postings, group_keys, ["invoice_date", *posting_columns, "row_no"]
    )
    ranked_shipments = _rank_within_group(
        uninvoiced, group_keys, ["suggested_ref"]
    ).drop(*group_keys)
    return ranked_postings.join(ranked_shipments, ["group", "position"], "left").select(
        *posting_columns,
        "invoice_date",
        *join_keys,
        "suggested_ref",
        "ship_date",
        "equal_candidates",
        datediff("invoice_date", "ship_date").alias("billing_days"),
    )
