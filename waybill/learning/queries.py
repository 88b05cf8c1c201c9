"""Named machine learning queries, each computed from a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waybill.learning.anomalies import score_invoices
from waybill.learning.forecast import forecast_goods_issues
from waybill.learning.shipments import (
    estimate_freight,
    estimate_transit,
    score_lateness,
)
from waybill.models.catalog import Models
from waybill.reports.kpis import throughput
from waybill.storage import Store

# First date of the prediction period. Training uses only earlier dates.
CUTOFF_DATE = date(2025, 1, 1)


def late_delivery_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF_DATE,
) -> DataFrame:
    """Train on past orders and score each new order's risk of arriving after the requested date."""
    trips = Models.open(spark, data_dir).trips
    return score_lateness(trips, cutoff, Store.at(spark, output_dir))


def transit_days_estimate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF_DATE,
) -> DataFrame:
    """Train on past deliveries and predict transit times for new shipments at dispatch."""
    trips = Models.open(spark, data_dir).trips
    return estimate_transit(trips, cutoff, Store.at(spark, output_dir))


def freight_cost_estimate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF_DATE,
) -> DataFrame:
    """Predict typical freight costs, for validating new costs and imputing missing or invalid ones."""
    trips = Models.open(spark, data_dir).trips
    return estimate_freight(trips, cutoff, Store.at(spark, output_dir))


def throughput_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each warehouse's goods issue forecast against the last four weeks of actuals."""
    return forecast_goods_issues(
        throughput(Models.open(spark, data_dir).warehouse_work)
    )


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank invoice postings for audit by how anomalous their amount, timing and vendor are."""
    models = Models.open(spark, data_dir)
    return score_invoices(models.stg_carrier_invoices, models.references)
