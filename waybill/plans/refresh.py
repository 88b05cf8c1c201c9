"""Refresh a store incrementally as deliveries arrive: land new drops, merge, publish and test."""

from __future__ import annotations

from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from waybill.functions.measures import total
from waybill.models.catalog import Models
from waybill.operators.reshape import union_by_name
from waybill.operators.skew import broadcast_if_small
from waybill.plans.build import CUBE, BuildResult, run_and_record_tests
from waybill.plans.incremental import LoadTracker, merge_load
from waybill.plans.ingest import AcceptedFiles, validate
from waybill.reports import kpis
from waybill.sources.specs import LOOKUPS, SOURCES
from waybill.storage import LOAD, Store, load_partition_name, materialize


def _is_landed(store: Store, load_id: str) -> bool:
    return all(
        store.has("landing", load_partition_name(name, load_id))
        for name in ("files", "outlines")
    )


def _get_landed_drops(store: Store) -> DataFrame:
    """Return each landed `drop_id` with its load ID."""
    reader = store.spark.read.schema(f"drop_id bigint, {LOAD} string")
    return reader.parquet(store.path("landing", "outlines")).distinct()


def _merge(store: Store, load_id: str) -> None:
    raw_tables = AcceptedFiles.landed(store, load_id).raw_tables()
    merge_load(Models(raw_tables.get), store, load_id)


def refresh(files_df: DataFrame, store: Store, strict: bool = False) -> BuildResult:
    """Load the new drops that pass validation and update every table.

    The store must contain its lookups but may otherwise be empty. Previously loaded drops are
    skipped without revalidation. Each load is landed before it is merged, so a later call can
    resume an interrupted merge from the landing area.
    """
    if missing_lookups := [name for name in LOOKUPS if not store.has("lookups", name)]:
        raise ValueError(
            f"{store.root} needs its lookups first: {', '.join(missing_lookups)}"
        )
    load_ids = (f"drops-{index}" for index in count())
    landed_load_ids = list(
        takewhile(lambda load_id: _is_landed(store, load_id), load_ids)
    )
    tracker = LoadTracker(store)
    load_id = f"drops-{len(landed_load_ids)}"
    if landed_load_ids and not tracker.has(landed_load_ids[-1]):
        _merge(store, landed_load_ids[-1])

    if store.has("landing", "outlines"):
        loaded_drops_df = materialize(
            _get_landed_drops(store).filter(col(LOAD) != load_id)
        )
        files_df = files_df.join(broadcast_if_small(loaded_drops_df), "drop_id", "anti")
    accepted, _ = validate(files_df, store, strict)
    if not landed_load_ids or not accepted.outlines.isEmpty():
        accepted.land(store, load_id)
        _merge(store, load_id)

    models = Models.as_built(store)
    if not store.has(*CUBE):
        store.write(*CUBE, kpis.cube(models.fact))
    return run_and_record_tests(models, store)


def summarise_store(store: Store, build_result: BuildResult) -> DataFrame:
    """Return one row with a refreshed store's row counts, headline KPIs and test failures."""
    models, one = build_result.models, lit(1)
    issued_flag = isnotnull("goods_issue_at").cast("int").alias("issued_rows")
    matched_flag = col("invoice_match_flag").cast("int").alias("matched_rows")
    grand_totals_df = store.read(*CUBE).filter("rollup_level = 7")
    metric_dfs = [
        _get_landed_drops(store).select(one.alias("drops_loaded")),
        *[
            models.table(source.name).select(one.alias("raw_rows"))
            for source in SOURCES
        ],
        models.shipment_milestones.select(one.alias("milestone_rows")),
        models.fact.select(one.alias("fact_rows")),
        models.dim_date.select(one.alias("calendar_days")),
        models.fact.select(issued_flag, matched_flag),
        grand_totals_df.select("backlog_volume", "late_shipments", "freight_jpy"),
        build_result.tests.report.select(col("failures").alias("test_failures")),
    ]
    metrics_df = union_by_name(metric_dfs, fill_missing=True)
    return metrics_df.select(*[total(name).alias(name) for name in metrics_df.columns])
