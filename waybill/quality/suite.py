"""Run the full data quality suite on one dataset and persist its findings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from waybill.models.catalog import Models
from waybill.operators.reshape import prepend_labels, row_count, union_by_name
from waybill.quality import mart_checks, source_checks
from waybill.quality.outcome import Outcome
from waybill.session import run_concurrently
from waybill.storage import Store

# Each check returns a DataFrame of findings and passes if it is empty.
CHECKS: dict[str, Callable[[Models], DataFrame]] = {
    "dq_unique": mart_checks.repeated_keys,
    "dq_not_null": lambda models: mart_checks.profile_nulls(models).filter(
        "NOT passed"
    ),
    "dq_relationships": mart_checks.orphan_keys,
    "dq_accepted_values": lambda models: mart_checks.find_unexpected_statuses(
        models.fact
    ),
    "dq_non_negative": lambda models: mart_checks.find_negative_freight(models.fact),
    "dq_date_sequence": lambda models: mart_checks.find_out_of_order_steps(models.fact),
    "duplicate_invoices": lambda models: source_checks.find_duplicate_invoices(
        models.stg_carrier_invoices
    ),
    "parse_failures": lambda models: source_checks.profile_parse_failures(
        models.table
    ).filter("failed > 0"),
    "unmapped_codes": lambda models: source_checks.find_unmapped_values(
        models.shipment_costs, models.carrier_mapping, models.warehouse_mapping
    ),
}


def run_suite(models: Models, store: Store) -> Outcome:
    """Run all checks and overwrite their findings and the summary in the store's quality layer.

    Most checks read `shipment_costs` or the fact table, so `shipment_costs` should be materialized.
    """
    findings = run_concurrently(
        store.spark,
        lambda name: store.write("quality", name, CHECKS[name](models)),
        CHECKS,
    )
    summary = union_by_name(
        prepend_labels(row_count(df, "findings"), check_name=name)
        for name, df in findings.items()
    ).withColumn("passed", col("findings") == 0)
    return Outcome(store.write("quality", "summary", summary))
