"""Tests for the models' business rules, using small inputs that can be verified by hand."""

from datetime import date, datetime

from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import create_models
from waybill.crosscheck import build_duckdb_sql
from waybill.functions.parsing import any_style_date
from waybill.models.catalog import LAYERS
from waybill.models.staging import (
    render_staging_sql,
    deduplicate_orders,
    stage_shipments,
)
from waybill.sources.specs import SOURCES


def test_order_deduplication_keeps_entire_row_with_earliest_valid_date(spark):
    exports = [
        ("1", "31.02.2024", "unreadable day", "M1"),
        ("1", "02.03.2024", "later", "M1"),
        ("1", "01.03.2024", None, "M1"),
        ("1", "01.03.2024", "earliest", "M2"),
        (None, "02.03.2024", "b"),
        (None, "02.03.2024", "a"),
    ]
    models = create_models(spark, sap_sales_orders=exports)
    assert_same_rows(
        models.stg_sales_orders.select("customer_id"), [("earliest",), ("a",)]
    )
    order_lines_df = deduplicate_orders(
        models.order_exports, ["sales_document_id", "material_id"]
    )
    assert_same_rows(
        order_lines_df.select("customer_id"), [("earliest",), (None,), ("a",)]
    )


def test_milestones_use_latest_timestamp_and_max_quantity(spark):
    events = [
        ("t1", "1", "K2", "PICK_CONFIRM", "01.03.2024 09:00:00", "4"),
        ("t2", "1", "K1", "PICK_CONFIRM", "01.03.2024 08:00:00", "5"),
        ("t3", "1", None, "PICK_CONFIRM", "never", "6"),
        ("t4", "1", "K3", "pick_confirm", "01.03.2024 10:00:00", "7"),
    ]
    row = create_models(
        spark, sap_ewm_warehouse_events=events
    ).shipment_milestones.first()
    assert row.pick_confirm_at == datetime(2024, 3, 1, 9)
    assert (row.warehouse_code, row.quantity_picked, row.load_at) == ("K3", 6, None)


def test_fact_avoids_invoice_fan_out_and_drops_orphan_records(spark):
    models = create_models(
        spark,
        sap_sales_orders=[("A",), ("B",), ("C",), ("D",), ("E",), ("F",), (None,)],
        transportation_tracking=[
            ("SH-1", "A"),
            ("1", "B"),
            ("TBD", "C"),
            (None, "D", None, "3/1/2024"),
            ("SH2", "E", None, None, None, "3/2/2024"),
            ("SH3", "unknown order"),
            ("SH4", None),
        ],
        carrier_invoices=[
            {"vbeln_ref": reference, "wrbtr": amount}
            for reference, amount in [
                ("SH1", "10"),
                ("1", "10"),
                ("?", "x"),
                (None, "9"),
                ("3", "9"),
            ]
        ],
    )
    columns = ["invoice_count", "total_invoiced_amount_jpy", "invoice_match_status"]
    assert_same_rows(
        models.fact.select("sales_order_id", "shipment_id", *columns),
        [
            ("A", "1", 2, 20, "matched"),
            ("B", "1", 2, 20, "matched"),
            ("C", "", 1, None, "matched"),
            ("D", "D", None, None, "shipped, awaiting invoice"),
            ("E", "2", None, None, "delivered, awaiting invoice"),
            ("F", "F", None, None, "not yet shipped"),
            (None, None, None, None, "not yet shipped"),
        ],
    )


def test_on_time_flag_is_null_if_undelivered_and_false_without_requested_date(spark):
    requested_dates = {
        "on the day": "02.03.2024",
        "late": "01.03.2024",
        "no target": None,
    }
    orders = [{"vbeln": name, "vdatu": day} for name, day in requested_dates.items()]
    models = create_models(
        spark,
        sap_sales_orders=[*orders, {"vbeln": "on its way", "vdatu": "01.03.2024"}],
        transportation_tracking=[
            {"order_ref": name, "actual_delivery_date": "3/2/2024"}
            for name in requested_dates
        ],
    )
    assert_same_rows(
        models.fact.select("sales_order_id", "delay_days", "on_time_delivery_flag"),
        [
            ("on the day", 0, True),
            ("late", 1, False),
            ("no target", None, False),
            ("on its way", None, None),
        ],
    )


def test_lookups_require_exact_match_and_ignore_active_flag(spark):
    models = create_models(
        spark,
        sap_sales_orders=[
            {"vbeln": "A", "werks": "0100"},
            {"vbeln": "B", "werks": "100"},
        ],
        transportation_tracking=[("1", "A", "Heron"), ("2", "B", "heron")],
        carrier_mapping=[("Heron", "HRN", "Heron Freight", "N")],
        warehouse_mapping=[("0100", "W1")],
    )
    assert_same_rows(
        models.fact.select("warehouse_id", "carrier_id"), [("W1", "HRN"), (None, None)]
    )


def test_rendered_staging_sql_matches_duckdb_results(spark, awkward_dir):
    for source, name in zip(SOURCES, LAYERS["staging"]):
        statement = render_staging_sql(
            spark, source, f"parquet.`{awkward_dir}/{source.name}.parquet`"
        )
        assert_matches_sql(spark.sql(statement), build_duckdb_sql(name), awkward_dir)


def test_dim_date_has_no_length_limit(spark):
    models = create_models(
        spark, sap_sales_orders=[("A", "31.12.2023"), ("B", "31.12.2024")]
    )
    days = models.dim_date.orderBy("date_id").collect()
    assert len(days) == 367
    assert days[0] == (date(2023, 12, 31), 2023, 4, 12, "Dec", 31, 0, "Sun", True)


def test_dim_date_is_empty_when_end_precedes_start(spark):
    models = create_models(
        spark,
        sap_sales_orders=[("A", "05.03.2024")],
        transportation_tracking=[
            {"order_ref": "A", "actual_delivery_date": "3/1/2024"}
        ],
    )
    assert models.dim_date.isEmpty()


def test_staging_supports_lenient_date_parsing(spark):
    models = create_models(spark, transportation_tracking=[{"ship_date": "2024-03-05"}])
    assert models.stg_shipments.first().ship_date is None
    lenient_df = stage_shipments(
        models.table("transportation_tracking"), any_style_date
    )
    assert lenient_df.first().ship_date == date(2024, 3, 5)
