"""Full build of the star schema from raw tables and lookups, including schema tests."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, xxhash64

from waybill.functions.measures import total
from waybill.models.catalog import BUILT_WITH, LAYERS, MATERIALIZED_MODELS, Models
from waybill.operators.reshape import prepend_labels, row_count, union_by_name
from waybill.plans.ingest import ingest
from waybill.quality.outcome import Outcome
from waybill.quality.quarantine import TRUSTED_TABLE, quarantine_failed_rows
from waybill.quality.reconciliation import reconcile_row_counts
from waybill.quality.schema_tests import run_tests
from waybill.reports import kpis
from waybill.session import run_concurrently
from waybill.sources.specs import LOOKUPS
from waybill.storage import Store, exists

CUBE = ("marts", "kpi_cube")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildResult:
    """The stored models and test results of a completed build."""

    models: Models
    tests: Outcome

    def summary(self) -> DataFrame:
        """Return one row per model with its layer, materialization, row count and test counts."""
        row_counts_df = union_by_name(
            prepend_labels(
                row_count(self.models[name]),
                model=name,
                layer=layer,
                materialized="view" if layer == "staging" else "table",
            )
            for layer, names in LAYERS.items()
            for name in names
        )
        test_counts_df = self.tests.report.groupBy("model").agg(
            count("*").alias("tests_run"),
            count_if(~col("passed")).alias("tests_failed"),
        )
        return row_counts_df.join(test_counts_df, "model", "left").fillna(
            0, ["tests_run", "tests_failed"]
        )


def write_marts(
    models: Models, store: Store, names: Sequence[str] = LAYERS["marts"]
) -> None:
    """Write the given marts and a snapshot of the lookups used to build them."""

    def write_table(name: str) -> DataFrame:
        if name in LOOKUPS:
            return store.write(BUILT_WITH, name, models[name])
        return models.keep(name, store)

    run_concurrently(store.spark, write_table, [*names, *LOOKUPS])


def refresh_derived_tables(fact_df: DataFrame, store: Store) -> None:
    """Rebuild any existing tables derived from the fact table so they do not go stale."""
    if exists(store.spark, store.path(*CUBE)):
        store.write(*CUBE, kpis.cube(fact_df))
    if exists(store.spark, store.path(*TRUSTED_TABLE)):
        quarantine_failed_rows(fact_df, store)


def run_and_record_tests(models: Models, store: Store) -> BuildResult:
    """Run the schema tests on stored models and write the results to `audit/schema_tests`."""
    test_results = Outcome(
        store.write("audit", "schema_tests", run_tests(models).report)
    )
    if not test_results.passed:
        log.warning("some schema tests failed: %s", store.path("audit", "schema_tests"))
    return BuildResult(models, test_results)


def build(
    models: Models, store: Store, stop_after: str | None = None
) -> BuildResult | None:
    """Register staging as temporary views, overwrite the other layers and test the stored marts.

    Every table is fully overwritten, so it is safe to rerun after a complete or partial build.
    Test failures are recorded in `audit/schema_tests` and do not remove any data. With
    `stop_after`, the build stops after that layer, skips the tests and returns None.
    """
    for layer, names in LAYERS.items():
        if layer == "staging":
            for name in names:
                models[name].createOrReplaceTempView(name)
        elif layer == "intermediate":
            for name in names:
                models.keep(name, store)
        else:
            write_marts(models, store)
            refresh_derived_tables(models.fact, store)
        if layer == stop_after:
            return None
    return run_and_record_tests(models, store)


def ingest_and_build(
    files_df: DataFrame, store: Store, strict: bool = False
) -> BuildResult:
    """Ingest delivered files, then build and test the marts. The store must already have lookups.

    The row counts of all stages are recorded in `audit/reconciliation`.
    """
    ingest(files_df, store, strict)
    build_result = build(Models.of_store(store), store)
    store.write("audit", "reconciliation", reconcile_row_counts(build_result.models))
    return build_result


def _row_digest(columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes of the columns, including null flags since xxhash64 skips nulls."""
    hash_inputs = [expr for name in columns for expr in (isnull(name), col(name))]
    return [
        xxhash64(*hash_inputs).alias("forwards"),
        xxhash64(*hash_inputs[::-1]).alias("backwards"),
    ]


def compare_tables(clean_df: DataFrame, rerun_df: DataFrame) -> DataFrame:
    """Return both row counts and the number of unmatched rows, shuffling the data once.

    Rows are matched on a 128-bit digest, so the shuffle size is independent of the table width.
    """
    digest_counts_df = (
        union_by_name(
            [
                prepend_labels(clean_df, is_clean=True),
                prepend_labels(rerun_df, is_clean=False),
            ]
        )
        .groupBy(*_row_digest(clean_df.columns))
        .agg(
            count_if("is_clean").alias("clean"),
            count_if(~col("is_clean")).alias("rerun"),
        )
    )
    return digest_counts_df.agg(
        total("clean").alias("clean_rows"),
        total("rerun").alias("rerun_rows"),
        total(F.abs(col("clean") - col("rerun"))).alias("differing_rows"),
    )


def verify_restart_idempotency(
    models: Models, clean_store: Store, rerun_store: Store
) -> DataFrame:
    """Compare the tables of an interrupted and restarted build with those of a clean build."""
    build(models.afresh(), rerun_store, stop_after="intermediate")
    present_at_stop = {table: rerun_store.has(*table) for table in MATERIALIZED_MODELS}
    run_concurrently(
        clean_store.spark,
        lambda store: build(models.afresh(), store),
        [clean_store, rerun_store],
    )
    return union_by_name(
        prepend_labels(
            compare_tables(
                clean_store.read(layer, name), rerun_store.read(layer, name)
            ),
            model=name,
            present_at_stop=present_at_stop[layer, name],
        )
        for layer, name in MATERIALIZED_MODELS
    )
