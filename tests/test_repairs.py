"""Test data quality checks and repairs by injecting errors into the sample tables."""

from datetime import date

from pyspark.sql.functions import col, explode, expr, lit, when

from tests.compare import assert_same_rows
from tests.tables import create_models
from waybill.models.catalog import Models
from waybill.models.staging import SHIPMENT_REF
from waybill.quality import repairs, volumes
from waybill.sources.specs import EVENTS, TRACKING


def test_invoices_with_masked_reference_are_matched_to_original_shipment(
    spark, medium_dir
):
    models = Models.open(spark, medium_dir)
    is_masked = col(SHIPMENT_REF).endswith("7")
    invoices_df = models.stg_carrier_invoices.withColumns(
        {
            "invoice_document_id": when(is_masked, col(SHIPMENT_REF)),
            SHIPMENT_REF: when(~is_masked, col(SHIPMENT_REF)),
        }
    )
    suggestions = repairs.suggest_shipment_matches(
        invoices_df, models.references
    ).collect()
    held_out = [row for row in suggestions if row.invoice_document_id]
    hits = [
        row.suggested_ref == row.invoice_document_id
        for row in held_out
        if row.suggested_ref
    ]
    assert len(held_out) > 400
    assert sum(hits) > 0.95 * len(hits)
    assert sum(hits) > 0.7 * len(held_out)


def test_order_is_suggested_only_if_normalized_id_is_unique(spark):
    order_refs = ["17", " 0017", "１７", "0017", "23", "023", "0", "99", None]
    models = create_models(
        spark,
        sap_sales_orders=[("0017",), ("0017",), ("023",), ("0023",), ("000",), (None,)],
        sap_ewm_warehouse_events=[{"vbeln": "17"}] * 2,
        transportation_tracking=[{"order_ref": order_ref} for order_ref in order_refs],
    )
    suggestions_df = repairs.suggest_order_matches(
        models.order_exports, models.stg_warehouse_events, models.stg_shipments
    )
    expected = [(TRACKING.name, order_ref, 1, "0017") for order_ref in order_refs[:3]]
    assert_same_rows(suggestions_df, [(EVENTS.name, "17", 2, "0017"), *expected])


def test_missing_and_duplicate_exports_raise_volume_alerts(spark, large_dir):
    models = Models.open(spark, large_dir)
    events_df = models.stg_warehouse_events
    day = col("confirmed_at").cast("date")
    missing_day = date(2024, 10, 9)
    duplicated_day = date(2024, 10, 17)
    duplicates_df = events_df.filter(day == duplicated_day)
    models.use(
        "stg_warehouse_events",
        events_df.filter(day != missing_day).union(duplicates_df),
    )
    alerts_df = volumes.detect_volume_anomalies(volumes.daily_volumes(models)).filter(
        "month(day) = 10"
    )
    expected = [
        (EVENTS.name, missing_day, "no rows"),
        (EVENTS.name, duplicated_day, "high"),
    ]
    assert_same_rows(alerts_df.select("raw_table", "day", "finding"), expected)


def test_doubled_weekday_volumes_are_detected_with_few_false_positives(
    spark, large_dir
):
    counts_df = volumes.daily_volumes(Models.open(spark, large_dir))
    day_filter = "day BETWEEN '2024-04-01' AND '2025-03-28' AND weekday(day) < 5"
    event_counts_df = counts_df.filter(col("raw_table") == EVENTS.name)
    days = [str(row.day) for row in event_counts_df.filter(day_filter).collect()]
    # Copy the time series once per weekday, label it with that date and double only that day.
    copies_df = event_counts_df.withColumn("raw_table", explode(lit(days))).withColumn(
        "count", expr("if(raw_table = string(day), 2, 1) * count")
    )
    alerts_df = volumes.detect_volume_anomalies(
        counts_df.unionByName(copies_df)
    ).filter(day_filter)
    high_alerts = alerts_df.filter("finding = 'high'").collect()
    assert sum(row.raw_table == str(row.day) for row in high_alerts) >= 0.95 * len(days)
    assert sum(row.raw_table == EVENTS.name for row in high_alerts) <= 0.05 * len(days)
