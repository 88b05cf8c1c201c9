"""Tests for prediction accuracy on held-out data and for target leakage."""

import math
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from tests.compare import assert_same_rows, run_named_sql
from tests.tables import create_df, create_models
from waybill.learning import queries, shipments
from waybill.learning.anomalies import score_invoices
from waybill.learning.forecast import forecast_goods_issues
from waybill.learning.queries import CUTOFF_DATE
from waybill.models.catalog import Models
from waybill.storage import materialize

JOBS = (
    shipments.score_lateness,
    shipments.estimate_transit,
    shipments.estimate_freight,
)
parametrize_jobs = pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)


def table(df):
    return pd.DataFrame([row.asDict() for row in df.collect()])


@pytest.fixture(scope="module")
def fact(medium_dir):
    return run_named_sql("fct_logistics_performance", medium_dir)


@pytest.fixture(scope="module")
def trips(spark, awkward_dir):
    return materialize(Models.open(spark, awkward_dir).trips)


def test_late_orders_get_higher_probabilities(spark, medium_dir, fact, store):
    scored_df = queries.late_delivery_risk(spark, medium_dir, store.root)
    delays = {}
    for row in fact:
        if (
            row.sales_order_id is not None
            and row.order_date
            and row.order_date >= CUTOFF_DATE
        ):
            delays.setdefault((row.sales_order_id, row.order_date), set()).add(
                row.delay_days
            )
    labels = [
        (*key, max(days - {None}) > 0 if days - {None} else None)
        for key, days in delays.items()
    ]
    assert_same_rows(scored_df.drop("late_probability"), labels)

    labeled_pdf = table(scored_df.dropna())
    num_late = labeled_pdf.was_late.sum()
    ranks = labeled_pdf.late_probability.rank()
    auc = (ranks[labeled_pdf.was_late].mean() - (num_late + 1) / 2) / (
        len(labeled_pdf) - num_late
    )
    assert auc >= 0.6
    bias = labeled_pdf.late_probability.mean() - labeled_pdf.was_late.mean()
    assert abs(bias) <= 0.05
    assert store.read(
        "models", "late_delivery_risk_error"
    ).first().bias == pytest.approx(bias)


@pytest.mark.parametrize(
    ("query", "name", "column", "least", "bound"),
    [
        (queries.transit_days_estimate, "transit_days", "transit_days", 0, 0.7),
        (queries.freight_cost_estimate, "freight_cost", "freight_cost_jpy", 1, 0.75),
    ],
)
def test_predictions_outperform_training_mean_baseline(
    spark, medium_dir, fact, store, query, name, column, least, bound
):
    def is_valid(value):
        return value is not None and value >= least

    shipped = [
        (*row[:2], row.carrier_id, row.ship_date, getattr(row, column)) for row in fact
    ]
    history = [row for row in shipped if row[3] and row[3] < CUTOFF_DATE]
    expected = [row for row in shipped if row[3] and row[3] >= CUTOFF_DATE]
    if query is queries.freight_cost_estimate:
        expected += [row for row in history if not is_valid(row[4])]
    scored = query(spark, medium_dir, store.root).collect()
    assert_same_rows([row[:5] for row in scored], expected)

    train_mean = pd.Series([row[4] for row in history if is_valid(row[4])]).mean()
    actual, predicted = map(
        pd.Series, zip(*[row[4:] for row in scored if is_valid(row[4])])
    )
    mae = (actual - predicted).abs().mean()
    baseline_mae = (actual - train_mean).abs().mean()
    assert mae <= bound * baseline_mae
    metrics = store.read("models", f"{name}_error").first()
    assert metrics.mean_absolute_error == pytest.approx(mae)
    assert metrics.baseline_mean_absolute_error == pytest.approx(baseline_mae)


@parametrize_jobs
def test_predictions_are_finite_and_have_no_target_leakage(trips, store, job):
    def collect_predictions(df):
        scored_df = job(df, CUTOFF_DATE, store)
        return scored_df.drop(scored_df.columns[-2]).collect()

    is_test = (
        col("order_date" if job is shipments.score_lateness else "ship_date")
        >= CUTOFF_DATE
    )
    label_columns = ("delay_days", "transit_days", "freight_cost_jpy")
    perturbed_df = trips.withColumns(
        {name: when(is_test, 77).otherwise(col(name)) for name in label_columns}
    )
    original = collect_predictions(trips)
    assert original and all(math.isfinite(row[-1]) and row[-1] >= 0 for row in original)
    assert_same_rows(collect_predictions(perturbed_df), original)


@parametrize_jobs
def test_predictions_are_null_without_training_data(trips, store, job):
    assert {row[-1] for row in job(trips, date(2000, 1, 1), store).collect()} == {None}


@parametrize_jobs
@pytest.mark.parametrize("rows", [1, 20])
def test_trains_on_small_dataset_with_constant_label(trips, store, job, rows):
    train_date = lit(CUTOFF_DATE - timedelta(9))
    labels = dict.fromkeys(("delay_days", "transit_days", "freight_cost_jpy"), lit(2))
    train_df = trips.dropna(subset="sales_order_id").limit(rows)
    train_df = train_df.withColumns(
        {"order_date": train_date, "ship_date": train_date, **labels}
    )
    test_df = trips.where(
        (col("order_date") >= CUTOFF_DATE) & (col("ship_date") >= CUTOFF_DATE)
    )
    preds = [
        row[-1]
        for row in job(train_df.unionByName(test_df), CUTOFF_DATE, store).collect()
    ]
    expected = 1 if job is shipments.score_lateness else 2
    assert preds and preds == pytest.approx([expected] * len(preds), abs=0.01)


def test_loaded_model_matches_trained_model_predictions(trips, store):
    estimator = shipments.TRANSIT_ESTIMATOR
    trained = estimator.train(trips.where("transit_days >= 0"), store)
    loaded = estimator.load(store)
    assert_same_rows(
        estimator.predict(trips, loaded, store),
        estimator.predict(trips, trained, store),
    )


@pytest.mark.parametrize(("folder", "bound"), [("medium_dir", 1.0), ("large_dir", 0.8)])
def test_forecast_outperforms_trailing_mean_baseline(spark, request, folder, bound):
    data_dir = request.getfixturevalue(folder)
    issued = {
        row[:2]: row.orders_issued
        for row in run_named_sql("kpi_throughput", data_dir)
        if row[0]
    }
    start = max(day for _, day in issued) - timedelta(27)
    warehouses = {warehouse for warehouse, day in issued if day < start}
    horizon = [
        (warehouse, start + timedelta(n)) for warehouse in warehouses for n in range(28)
    ]
    forecast = queries.throughput_forecast(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in forecast], [(*key, issued.get(key, 0)) for key in horizon]
    )

    def baseline(warehouse):
        return (
            sum(issued.get((warehouse, start - timedelta(n)), 0) for n in range(1, 29))
            / 28
        )

    error = sum(abs(row.orders_issued - row.forecast_orders) for row in forecast)
    assert error <= bound * sum(
        abs(row.orders_issued - baseline(row.warehouse_id)) for row in forecast
    )


def test_forecast_captures_weekly_seasonality_without_leakage(spark):
    monday = date(2024, 1, 1)
    days = [monday + timedelta(n) for n in range(84) if n % 7 != 5]
    rows = [("W1", day, 30 if day < monday + timedelta(56) else 999) for day in days]
    throughput = create_df(
        spark, rows, "warehouse_id string, issue_date date, orders_issued bigint"
    )
    forecast = forecast_goods_issues(throughput).orderBy("issue_date").collect()
    assert [row.forecast_orders for row in forecast] == [30, 30, 30, 30, 30, 0, 30] * 4
    future_row = (
        forecast_goods_issues(throughput, backtest=False).orderBy("issue_date").first()
    )
    assert (future_row.issue_date, future_row.orders_issued) == (
        monday + timedelta(84),
        None,
    )


def test_injected_anomalies_rank_highest(spark):
    shipment_rows = [
        (str(n), None, ["Heron", "Kite"][n % 2], "3/1/2024", None, None, str(5000 + n))
        for n in range(400)
    ]
    postings = [
        [f"D{n}", f"V{n % 2}", str(n), "6.3.2024", "4.3.2024", str(5000 + n), "JPY"]
        for n in range(400)
    ]
    postings[1][5] = "50010"
    postings[2][3] = "6.9.2024"
    postings[3][1] = "V0"
    postings[4][3:6] = "6.3.2026", "4.3.2025", "-900000"
    models = create_models(
        spark,
        transportation_tracking=shipment_rows,
        carrier_invoices=postings,
        carrier_mapping=[("Heron", "HRN"), ("Kite", "KTL")],
    )
    scored_df = score_invoices(models.stg_carrier_invoices, models.references)
    top = {
        row.invoice_document_id: row
        for row in scored_df.where("audit_rank <= 4").collect()
    }
    assert top.keys() == {"D1", "D2", "D3", "D4"}
    assert top["D4"].audit_rank == 1
    assert top["D2"].main_reason == "days from invoice to posting"
    assert top["D3"].main_reason == "carrier of the shipment"


def test_inflated_postings_rank_above_background_noise(spark, medium_dir):
    models = Models.open(spark, medium_dir)
    amount = col("invoice_amount_jpy")
    is_injected = col("invoice_document_id").rlike("[05]00$") & (amount > 0)
    inflated_amount = when(is_injected, amount * 100).otherwise(amount)
    invoices_df = models.stg_carrier_invoices.withColumn(
        "invoice_amount_jpy", inflated_amount
    )
    ranks = [
        row.audit_rank
        for row in score_invoices(invoices_df, models.references)
        .where(is_injected)
        .collect()
    ]
    assert len(ranks) >= 8
    assert max(ranks) <= 0.03 * invoices_df.count()


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_every_posting_is_scored_and_ranked_by_score(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scored = queries.invoice_anomaly_scores(spark, data_dir).collect()
    assert_same_rows(
        [row[:7] for row in scored], run_named_sql("stg_carrier_invoices", data_dir)
    )
    for row in scored:
        assert row.audit_rank == 1 + sum(
            other.anomaly_score > row.anomaly_score for other in scored
        )


def test_forecast_is_empty_without_history(spark, empty_dir):
    assert queries.throughput_forecast(spark, empty_dir).isEmpty()
