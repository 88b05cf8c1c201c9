"""Test reports with no exact SQL equivalent against brute-force results and error bounds."""

from statistics import fmean

import pytest

from tests.brute_force import clip, group_by_key
from tests.compare import assert_same_rows, run_named_sql
from tests.tables import create_models
from waybill.reports import flow, kpis, queries


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def fact(data_dir):
    return run_named_sql("fact_with_staged_columns", data_dir)


def test_freight_outliers(spark, data_dir, fact):
    cost_rows = [row for row in fact if (row.freight_cost_jpy or 0) > 0]
    expected = []
    for key, rows in group_by_key(
        cost_rows, lambda row: (row.carrier_id, row.warehouse_id)
    ).items():
        passes, mean = clip([row.freight_cost_jpy for row in rows])
        expected += [
            (row.shipment_id, row.sales_order_id, *key, cost, passes[cost], mean)
            for row in rows
            if (cost := row.freight_cost_jpy) in passes and None not in key
        ]
    assert_same_rows(queries.freight_outliers(spark, data_dir), expected)


def test_adjusted_transit(spark, data_dir, fact):
    def get_lane(row):
        return row.warehouse_id, row.destination_city

    non_null = [
        row
        for row in fact
        if None not in (*get_lane(row), row.carrier_id, row.transit_days)
    ]
    trips = [row for row in non_null if row.transit_days >= 0]
    by_lane = group_by_key(trips, get_lane)
    by_carrier = group_by_key(trips, lambda row: row.carrier_id)
    carrier_effects = dict.fromkeys(by_carrier, 0.0)
    for _ in range(10):
        lane_baselines = {
            key: fmean(
                row.transit_days - carrier_effects[row.carrier_id] for row in rows
            )
            for key, rows in by_lane.items()
        }
        carrier_effects = {
            key: fmean(row.transit_days - lane_baselines[get_lane(row)] for row in rows)
            for key, rows in by_carrier.items()
        }
    expected = [
        (
            carrier,
            len(rows),
            len(set(map(get_lane, rows))),
            fmean(row.transit_days for row in rows),
            fmean(row.transit_days for row in trips) + carrier_effects[carrier],
        )
        for carrier, rows in by_carrier.items()
    ]
    assert_same_rows(queries.adjusted_carrier_transit(spark, data_dir), expected)


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir, fact):
    lead_time_rows = [row for row in fact if row.total_lead_time_days is not None]
    groups = group_by_key(lead_time_rows, lambda row: ("carrier", row.carrier_id))
    groups |= group_by_key(lead_time_rows, lambda row: ("all", None))
    estimates = queries.approx_lead_time_percentiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*key, len(rows)) for key, rows in groups.items()],
    )
    for row in estimates:
        lead_times = [fact_row.total_lead_time_days for fact_row in groups[row[:2]]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in lead_times
            assert sum(x < estimate for x in lead_times) <= (quantile + 0.002) * len(
                lead_times
            )
            assert sum(x <= estimate for x in lead_times) >= (quantile - 0.002) * len(
                lead_times
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir, fact):
    def get_month(row):
        return row.order_date and row.order_date.replace(day=1)

    orders = {row.sales_order_id: row for row in fact}.values()
    groups = group_by_key(
        orders, lambda row: ("warehouse_month", row.warehouse_id, get_month(row))
    )
    groups |= group_by_key(orders, lambda row: ("warehouse", row.warehouse_id, None))
    groups |= group_by_key(orders, lambda row: ("all", None, None))
    estimates = queries.approx_distinct_customers(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in estimates],
        [(*key, len(rows)) for key, rows in groups.items()],
    )
    for row in estimates:
        for column, estimate in (
            ("customer_id", row.customers),
            ("material_id", row.materials),
        ):
            exact_count = len(
                {getattr(order, column) for order in groups[row[:3]]} - {None}
            )
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_allocation_preserves_total_invoiced_amount(spark, data_dir):
    shipments = run_named_sql("stg_shipments", data_dir)
    refs = {row[0] for row in shipments if row[0] and row.sales_document_id is not None}
    invoices = [
        row
        for row in run_named_sql("invoices_per_shipment", data_dir)
        if row[0] in refs
    ]
    allocations = queries.allocated_order_costs(spark, data_dir).collect()
    total_invoiced = sum(invoice.total_invoiced_amount_jpy or 0 for invoice in invoices)
    assert sum(row.invoiced_jpy for row in allocations) == total_invoiced


def test_extreme_values_do_not_overflow_or_lose_precision(spark):
    order = {"vbeln": "1", "matnr": "M", "kwmeng": str(-(2**63)), "werks": "0100"}
    shipment = {"order_ref": "1", "ship_date": "3/1/2024"}
    models = create_models(
        spark,
        sap_sales_orders=[order],
        sap_ewm_warehouse_events=[
            {"vbeln": "1", "vorga": "PICK_CONFIRM", "menge_conf": "3"}
        ],
        transportation_tracking=[
            shipment | {"freight_cost_jpy": cost} for cost in ("1E18", "3", "-1E18")
        ],
        warehouse_mapping=[("0100", "W1")],
    )
    assert flow.top_short_picked_materials(models.warehouse_work).collect() == []
    assert kpis.carrier(models.deliveries).first().avg_freight_jpy == 1
