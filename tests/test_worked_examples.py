"""Test KPIs, checks and reports against hand-calculated values for a few synthetic orders."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests.compare import assert_same_rows
from tests.tables import create_models, write_tables
from waybill.cli import discover_queries
from waybill.models.intermediate import STEPS
from waybill.models.marts import FACT
from waybill.quality import repairs
from waybill.reports import finance, flow

FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)


def day(month, day_of_month):
    return date(2024, month, day_of_month)


def order(order_id, order_date, requested_date=None, scheduled_date=None):
    return (
        order_id,
        order_date,
        "K",
        "M",
        "10",
        "0100",
        requested_date,
        scheduled_date,
    )


def scans(order_id, scan_date, quantity, *times):
    return [
        (None, order_id, "L1", step, f"{scan_date} {time}:00", quantity)
        for step, time in zip(STEPS, times)
    ]


def make_posting(document_id, shipment_ref, posting_date, amount):
    return (document_id, "V", shipment_ref, posting_date, posting_date, amount, "JPY")


# A meets every target on the due date. B misses each by one day and has a second shipment. C, D, E
# and F are awaiting dispatch, and are 0, 7, 8 and 31 days old as of the latest order date.
TABLES = {
    "sap_sales_orders": [
        order("A", "1.3.2024", "5.3.2024", "2.3.2024"),
        order("B", "1.3.2024", "1.4.2024", "30.3.2024"),
        order("C", "31.3.2024"),
        order("D", "24.3.2024"),
        order("E", "23.3.2024"),
        order("F", "29.2.2024"),
    ],
    "sap_ewm_warehouse_events": [
        *scans("A", "2.3.2024", "10", "8:00", "9:00", "9:00", "9:30", "9:45", "10:00"),
        *scans(
            "B", "4.3.2024", "8", "8:00", "10:00", "9:59", "11:29", "11:45", "12:00"
        ),
        *scans("Z", "4.3.2024", None, "8:00"),
    ],
    "transportation_tracking": [
        ("SH-1", "A", "Heron", "3/2/2024", "3/5/2024", "3/5/2024", "1000", "Delivered"),
        ("SH-2", "B", "Heron", "3/31/2024", "4/1/2024", "4/2/2024", "0", "delivered"),
        ("2", "B", "heron", "5/1/2024", None, None, "-1", "In Transit"),
    ],
    "carrier_invoices": [
        make_posting("i1", "1", "30.4.2024", "1001"),
        make_posting("i2", "9", "2.5.2024", "5"),
    ],
    "carrier_mapping": [("Heron", "HRN", "Heron Freight", "Y")],
    "warehouse_mapping": [("0100", "W", "North", None)],
}
# Query name -> (filter predicate, expected rows).
EXPECTED = {
    "kpi_delivery": (
        "true",
        [
            ("W", MARCH, 6, 3, 2, 1 / 2, 1 / 3, 1 / 2, 1),
            ("W", FEBRUARY, 1, 0, 0, *[None] * 3, 0),
        ],
    ),
    "kpi_warehouse": ("true", [("W", "North", 6, 1.5, 1.0, 3.0, 18 / 3, 1 / 2)]),
    "kpi_throughput": ("true", [("W", day(3, 2), 1, 10), ("W", day(3, 4), 1, 8)]),
    "kpi_lead_time": (
        "true",
        [
            ("W", MARCH, 6, 5 / 2, 36 / 2, 92 / 3, 7 / 3),
            ("W", FEBRUARY, 1, *[None] * 4),
        ],
    ),
    "kpi_backlog": (
        "true",
        [
            ("W", "0-7", day(3, 31), 2, 20, 3.5, 7),
            ("W", "8-30", day(3, 31), 1, 10, 8.0, 8),
            ("W", "31+", day(3, 31), 1, 10, 31.0, 31),
        ],
    ),
    "kpi_cost": ("true", [("W", MARCH, 3, 2, 999, 499.5)]),
    "kpi_carrier": (
        "true",
        [
            ("HRN", 2, 2 / 3, 1 / 2, 1, 2.5, 500.0),
            (None, 1, 1 / 3, None, 0, None, -1.0),
        ],
    ),
    "kpi_shipping": (
        "true",
        [
            (MARCH, "Delivered", 1, 1.0, 0.0),
            (MARCH, "delivered", 1, 0.0, 1.0),
            (day(5, 1), "In Transit", 1, None, None),
        ],
    ),
    "kpi_cube": (
        "rollup_level IN (5, 7)",
        [
            (5, None, "HRN", None, 2, 2, 0, 1, 1 / 2, 1 / 2, 18.0, 1000),
            (5, None, None, None, 5, 5, 4, 0, None, 0.0, None, -1),
            (7, None, None, None, 7, 6, 4, 1, 1 / 2, 1 / 7, 18.0, 999),
        ],
    ),
    "dq_unique": ("true", [(FACT, "2", "shipment_id", 2, 1)]),
    "dq_not_null": (
        "column_name IN ('shipment_id', 'ship_date', 'region_site_type')",
        [
            (FACT, "shipment_id", 7, 0, True, True),
            (FACT, "ship_date", 7, 4, False, True),
            ("dim_warehouse", "region_site_type", 1, 1, False, True),
        ],
    ),
    "dq_relationships": (
        "true",
        [("event_order", "Z", 1), ("invoice_shipment", "9", 1)],
    ),
    "dq_accepted_values": ("true", [("delivered", 1, day(3, 31), day(3, 31))]),
    "dq_non_negative": ("true", [("2", "B", None, day(5, 1), -1)]),
    "dq_date_sequence": (
        "true",
        [("2", "B", "pick_confirm_at", "pack_start_at", 60)] * 2,
    ),
    "dq_status_conflicts": ("true", []),
    "dq_summary": (
        "NOT passed",
        [
            ("dq_unique", 1, False),
            ("dq_relationships", 2, False),
            ("dq_accepted_values", 1, False),
            ("dq_non_negative", 1, False),
            ("dq_date_sequence", 2, False),
            ("unmapped_codes", 1, False),
        ],
    ),
    "quarantine_fact_rows": (
        "ship_date IS NOT NULL",
        [
            ("1", "A", day(3, 2), 1000, "Delivered", [], "trusted"),
            ("2", "B", day(3, 31), 0, "delivered")
            + (["accepted_values", "date_sequence", "unique"], "quarantine"),
            ("2", "B", day(5, 1), -1, "In Transit")
            + (["date_sequence", "non_negative", "unique"], "quarantine"),
        ],
    ),
    "daily_backlog": (
        "date_id <= '2024-03-03' OR date_id = '2024-03-31'",
        [
            ("W", day(2, 29), 1, 0, 1),
            ("W", day(3, 1), 3, 0, 4),
            ("W", day(3, 2), 0, 1, 3),
            ("W", day(3, 3), 0, 0, 3),
            ("W", day(3, 31), 1, 1, 5),
        ],
    ),
    "order_funnel": (
        "order_month = '2024-03-01' AND stage_no IN (1, 2, 6, 7)",
        [
            (MARCH, 1, "ordered", 3, 5, 1.0),
            (MARCH, 2, "picked", 0, 2, 2 / 5),
            (MARCH, 6, "delivered", 1, 2, 2 / 5),
            (MARCH, 7, "invoiced", 1, 1, 1 / 5),
        ],
    ),
    # The two deliveries are exactly 28 days apart.
    "rolling_on_time": (
        "true",
        [("HRN", day(3, 5), 1, 1, 1.0, None), ("HRN", day(4, 2), 1, 1, 0.0, 1.0)],
    ),
    # The first shipment's invoice is posted on the last day of April.
    "uninvoiced_accrual": (
        "true",
        [
            (day(3, 31), "HRN", 2, 1000, 0),
            (day(4, 30), "HRN", 1, 0, 0),
            (day(5, 31), "HRN", 1, 0, 0),
            (day(5, 31), None, 1, -1, 0),
        ],
    ),
    "invoice_variance": (
        "true",
        [
            ("1", 1, 1, 1000, 1001, 1, "overbilled"),
            ("2", 2, 0, -1, None, None, "no invoice"),
            ("9", 0, 1, None, 5, None, "no shipment"),
        ],
    ),
    # The second shipment is right-censored at 30 days, so it is excluded at a lag of 56.
    "invoice_lag_curve": ("true", [("HRN", 56, 1, 1, 1.0)]),
    "inferred_lookups": (
        "true",
        [("vendor", "V", "HRN", 1, 1), ("warehouse_number", "L1", "W", 2, 2)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), TABLES)

    def run_query(name):
        return (
            discover_queries()[name](spark, data_dir)
            .filter(EXPECTED[name][0])
            .collect()
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name][1])


def test_equal_postings_match_distinct_shipments_regardless_of_billing_lag(spark):
    shipments = [(ref, "A", "Heron", "3/1/2024", None, None, "500") for ref in "123"]
    models = create_models(
        spark,
        transportation_tracking=shipments,
        carrier_invoices=[
            make_posting("known", "1", "2.3.2024", "500"),
            *[
                make_posting(document_id, None, "15.4.2024", "500")
                for document_id in "abc"
            ],
        ],
        carrier_mapping=TABLES["carrier_mapping"],
    )
    matches_df = repairs.suggest_shipment_matches(
        models.stg_carrier_invoices, models.references
    )
    columns = [
        "invoice_document_id",
        "suggested_ref",
        "equal_candidates",
        "billing_days",
    ]
    expected = [("a", "2", 2, 45), ("b", "3", 2, 45), ("c", None, 2, 45)]
    assert_same_rows(matches_df.select(columns), expected)


def test_work_in_progress_counts_open_orders_on_days_without_events(spark):
    steps = {"PICK_START": "4.3.2024 9:00:00", "GOODS_ISSUE": "7.3.2024 9:00:00"}
    models = create_models(
        spark,
        sap_sales_orders=[order("A", "1.3.2024")],
        sap_ewm_warehouse_events=[(None, "A", None, *step) for step in steps.items()],
    )
    assert_same_rows(
        flow.work_in_progress(models.warehouse_work).drop("warehouse_id"),
        [
            (day(3, 4), 0, 1, 0, 1, datetime(2024, 3, 4, 9)),
            (day(3, 5), 1, 0, 0, 1, datetime(2024, 3, 5)),
            (day(3, 6), 1, 0, 0, 1, datetime(2024, 3, 6)),
            (day(3, 7), 1, 0, 1, 1, datetime(2024, 3, 7)),
        ],
    )


def test_cost_allocation_deduplicates_rows_and_imputes_missing_freight_with_mean(spark):
    rows = [("1", "A", "400"), ("1", "A", "400"), ("1", "B", "400")]
    rows += [("2", "C", "100"), ("2", "D", "300"), ("2", "E", None)]
    models = create_models(
        spark,
        transportation_tracking=[
            (ref, order_id, *[None] * 4, cost) for ref, order_id, cost in rows
        ],
        carrier_invoices=[make_posting(None, ref, None, "1000") for ref in "12"],
    )
    costs_df = finance.allocate_costs_by_order(
        models.stg_shipments, models.invoice_totals
    )
    assert_same_rows(
        costs_df.drop("shipments", "invoiced_shipments"),
        [
            ("A", 400, 500),
            ("B", 400, 500),
            ("C", 100, 167),
            ("D", 300, 500),
            ("E", 0, 333),
        ],
    )
