"""Named data quality queries, each computed from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.models.catalog import Models
from waybill.models.marts import FACT
from waybill.operators.frequent import find_heavy_hitters
from waybill.operators.reshape import prepend_labels, union_by_name
from waybill.quality import mart_checks, repairs, source_checks, volumes
from waybill.quality.quarantine import quarantine_failed_rows
from waybill.quality.reconciliation import (
    reconcile_invoice_totals,
    reconcile_row_counts,
)
from waybill.quality.schema_tests import (
    list_failures,
    read_tests,
    run_tests,
    materialize_failing_values,
    get_tested_columns,
)
from waybill.quality.suite import run_suite
from waybill.sources.specs import EVENTS, INVOICES, ORDERS, TRACKING
from waybill.storage import Store, materialize

# Raw columns that the models use as join or grouping keys.
ID_COLUMNS = {
    ORDERS.name: ("vbeln", "kunnr", "matnr"),
    EVENTS.name: ("vbeln",),
    TRACKING.name: ("order_ref",),
    INVOICES.name: ("vbeln_ref", "lifnr"),
}


def run_schema_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the built-in schema tests on the fact and dimension tables and report which pass."""
    models = Models.open(spark, data_dir)
    models.use(FACT, models.fact_columns(*get_tested_columns(FACT)))
    return run_tests(models).report


def run_declared_tests(
    spark: SparkSession, data_dir: str, tests_file: str | None = None
) -> DataFrame:
    """Run the tests declared in a file, on any model or lookup, and list the values that fail."""
    models = Models.open(spark, data_dir)
    tests = read_tests(spark, models, tests_file)
    return list_failures(materialize_failing_values(models, tests), tests)


def quarantine_fact_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid fact rows to a trusted mart and quarantine the rest with their failed tests."""
    result = quarantine_failed_rows(
        materialize(Models.open(spark, data_dir).fact), Store.at(spark, output_dir)
    )
    output_columns = [
        "shipment_id",
        "sales_order_id",
        "ship_date",
        "freight_cost_jpy",
        "shipment_status",
    ]
    return result.select(*output_columns, "failed_tests", "stored_in")


def reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from the raw orders to the fact table."""
    return reconcile_row_counts(Models.open(spark, data_dir))


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys that violate the grain of the fact table or a dimension."""
    models = Models.open(spark, data_dir)
    models.use(FACT, models.fact_columns("shipment_id", "sales_order_id"))
    return mart_checks.repeated_keys(models)


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every column of the fact table and its lookup dimensions."""
    return mart_checks.profile_nulls(Models.open(spark, data_dir))


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan foreign keys in the star schema, warehouse events, shipments and invoices."""
    models = Models.open(spark, data_dir)
    models.use(FACT, materialize(models.fact_columns("carrier_id", "warehouse_id")))
    return mart_checks.orphan_keys(models)


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment statuses outside the accepted set, with row counts and ship date ranges."""
    return mart_checks.find_unexpected_statuses(Models.open(spark, data_dir).deliveries)


def dq_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with a negative freight cost."""
    return mart_checks.find_negative_freight(Models.open(spark, data_dir).deliveries)


def dq_date_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows whose dates or warehouse steps are out of chronological order."""
    return mart_checks.find_out_of_order_steps(Models.open(spark, data_dir).journeys)


def dq_status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows where the order system, warehouse and tracking sheet are inconsistent."""
    return mart_checks.find_inconsistencies(Models.open(spark, data_dir).journeys)


def source_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which a source's row count is unusually low or high for that weekday."""
    return volumes.detect_volume_anomalies(
        volumes.daily_volumes(Models.open(spark, data_dir))
    )


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible double billing: documents with the same shipment, vendor and amount."""
    return source_checks.find_duplicate_invoices(
        Models.open(spark, data_dir).stg_carrier_invoices
    )


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staging parse failures per column and report the most frequent failing value."""
    return source_checks.profile_parse_failures(Models.open(spark, data_dir).table)


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmapped carrier names and plant codes, with the freight cost left unassigned."""
    models = Models.open(spark, data_dir)
    return source_checks.find_unmapped_values(
        models.deliveries, models.carrier_mapping, models.warehouse_mapping
    )


def order_export_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish exact duplicate order exports from conflicting versions that staging drops."""
    return source_checks.find_export_conflicts(
        Models.open(spark, data_dir).order_exports
    )


def dq_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full data quality suite, write its findings and return one row per check."""
    models = Models.open(spark, data_dir)
    models.use("shipment_costs", materialize(models.shipment_costs))
    return run_suite(models, Store.at(spark, output_dir)).report


def invoice_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the invoice total in the finance source with the total in the fact table."""
    models = Models.open(spark, data_dir)
    return reconcile_invoice_totals(
        models.order_exports, models.stg_shipments, models.invoice_totals
    )


def recover_tracking_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover tracking dates that staging cannot parse by trying fallback date formats."""
    return repairs.recover_unparsed_dates(
        Models.open(spark, data_dir).table(TRACKING.name)
    )


def carrier_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a lookup entry for each unmapped carrier name."""
    models = Models.open(spark, data_dir)
    return repairs.suggest_carrier_matches(models.stg_shipments, models.carrier_mapping)


def order_id_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest orders for events and shipments whose order id lacks leading zeros or has spaces."""
    models = Models.open(spark, data_dir)
    return repairs.suggest_order_matches(
        models.order_exports, models.stg_warehouse_events, models.stg_shipments
    )


def inferred_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the carrier of each vendor account and the warehouse of each warehouse number."""
    models = Models.open(spark, data_dir).afresh()
    return repairs.infer_mappings(
        models.stg_carrier_invoices,
        models.references,
        models.orders,
        models.shipment_milestones,
    )


def invoice_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an uninvoiced shipment for each posting whose reference is missing or unknown."""
    models = Models.open(spark, data_dir)
    return repairs.suggest_shipment_matches(
        models.stg_carrier_invoices, models.references
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find hot keys in raw sources, such as blanket orders, which distort milestones and KPIs."""
    models = Models.open(spark, data_dir)
    return union_by_name(
        prepend_labels(
            find_heavy_hitters(models.table(table), column, min_share),
            raw_table=table,
            column_name=column,
        )
        for table, columns in ID_COLUMNS.items()
        for column in columns
    ).withColumnRenamed("count", "estimated_rows")
