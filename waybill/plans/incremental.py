"""Incremental updates that recompute only the orders affected by each load.

A merge appends its rows to the raw tables and updates the same intermediate tables and marts as a
full build. The store's `incremental` layer holds the state needed to recompute any order: its
deduplicated export row, its shipment rows, the invoice totals per shipment reference, and the
mapping from references to orders. The first merge after any other job has written to the store
rebuilds this state from all raw rows, which costs as much as a full build.

Each load is applied to each table exactly once, so an interrupted merge can be rerun to finish it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from waybill.merging import AppendTable, MergeTable, id_range
from waybill.models import intermediate
from waybill.models.catalog import BUILT_WITH, LAYER_BY_MODEL, Models
from waybill.models.marts import FACT, build_date_dimension
from waybill.models.staging import ORDER_ID, SHIPMENT_REF, deduplicate_orders
from waybill.operators.reshape import union_by_name
from waybill.operators.skew import filter_by_keys
from waybill.plans.build import refresh_derived_tables, write_marts
from waybill.plans.lookups import store_lookups
from waybill.session import run_concurrently
from waybill.sources.specs import LOOKUPS, ORDERS, SOURCES
from waybill.storage import (
    LOAD,
    Store,
    exists,
    load_partition_name,
    list_matching_names,
    materialize,
    touch,
)

LAYER = "incremental"
# Order ID column of each model that is recomputed per order.
_ORDER_KEY_BY_MODEL = {
    "shipment_costs": ORDER_ID,
    "orders_with_shipments": ORDER_ID,
    FACT: "sales_order_id",
}
_RAW_TABLES = tuple(source.name for source in SOURCES)


def _merge_invoice_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(SHIPMENT_REF).agg(*intermediate.invoice_rollup_aggregates())


def _get_shipment_order_pairs(shipments_df: DataFrame) -> DataFrame:
    return shipments_df.select(SHIPMENT_REF, ORDER_ID).dropna()


class _StagedHistory:
    """Staged state from all previous loads, plus the rows of `load` that are yet to be merged."""

    def __init__(self, store: Store, load: Models):
        self.spark = store.spark
        self.load = load
        self._new_rows = {}

        def register_table(table_cls: type, name: str, rows: DataFrame, layout: object):
            path = store.path(LAYER_BY_MODEL.get(name, LAYER), name)
            table = table_cls(store.spark, path, rows.schema, layout)
            self._new_rows[table] = rows
            return table

        shipments_df = load.stg_shipments
        milestones_df = load.shipment_milestones
        self.orders = register_table(
            MergeTable, "orders", load.stg_sales_orders, ORDER_ID
        )
        self.milestones = register_table(
            MergeTable, "shipment_milestones", milestones_df, ORDER_ID
        )
        self.invoices = register_table(
            MergeTable, "invoice_totals", load.invoice_totals, SHIPMENT_REF
        )
        self.shipments = register_table(
            AppendTable, "shipments", shipments_df, id_range(ORDER_ID)
        )
        self.uses = register_table(
            AppendTable,
            "reference_uses",
            _get_shipment_order_pairs(shipments_df),
            id_range(SHIPMENT_REF),
        )

    def start_over(self) -> None:
        """Overwrite every state table with the rows of this load."""
        run_concurrently(
            self.spark,
            lambda table: table.create(self._new_rows[table]),
            self._new_rows,
        )

    def add(self, load_id: str) -> None:
        merge_functions = {
            self.orders: deduplicate_orders,
            self.milestones: intermediate.combine_milestones,
            self.invoices: _merge_invoice_totals,
        }

        def apply_load(table: MergeTable | AppendTable) -> None:
            if table in merge_functions:
                table.fold_in(self._new_rows[table], merge_functions[table], load_id)
            else:
                table.append(self._new_rows[table], load_id)

        run_concurrently(self.spark, apply_load, self._new_rows)

    def touched_orders(self) -> DataFrame:
        """Return the order IDs the load references, directly or through an invoiced shipment."""
        invoiced_refs_df = self.load.stg_carrier_invoices.select(
            SHIPMENT_REF
        ).distinct()
        source_dfs = (
            self.load.order_exports,
            self.load.stg_warehouse_events,
            self.load.stg_shipments,
            filter_by_keys(
                self.uses.read_near(invoiced_refs_df), invoiced_refs_df, SHIPMENT_REF
            ),
        )
        return materialize(
            union_by_name(df.select(ORDER_ID) for df in source_dfs).distinct()
        )

    def models(
        self, lookups: Mapping[str, DataFrame], order_ids_df: DataFrame | None
    ) -> Models:
        """Return models over the full history of the given orders, or of all orders if None."""

        def read_order_rows(table: MergeTable | AppendTable) -> DataFrame:
            if order_ids_df is None:
                return table.read().drop(LOAD)
            return filter_by_keys(
                table.read_near(order_ids_df), order_ids_df, ORDER_ID
            ).drop(LOAD)

        df_by_table = run_concurrently(
            self.spark, read_order_rows, [self.orders, self.milestones, self.shipments]
        )
        shipments_df = (
            df_by_table[self.shipments]
            if order_ids_df is None
            else materialize(df_by_table[self.shipments])
        )
        invoice_totals_df = (
            self.invoices.read()
            if order_ids_df is None
            else self.invoices.read_near(shipments_df)
        )
        return Models(
            lookups.get,
            stg_sales_orders=df_by_table[self.orders],
            shipment_milestones=df_by_table[self.milestones],
            stg_shipments=shipments_df,
            invoice_totals=invoice_totals_df,
        )


class LoadTracker:
    """Track which raw loads have been merged into the models. Marker files are stored in the table
    directories, so they are removed when an ingestion, build or restatement overwrites a table.
    """

    def __init__(self, store: Store):
        self.store, self.spark = store, store.spark
        self._merged = store.path("raw", f"{ORDERS.name}/_merged")
        table_names = (*_RAW_TABLES, "shipment_milestones", *_ORDER_KEY_BY_MODEL)
        self._seals = [
            store.path(LAYER_BY_MODEL.get(name, "raw"), f"{name}/_in_step")
            for name in table_names
        ]

    def has(self, load_id: str) -> bool:
        return exists(self.spark, f"{self._merged}/{load_id}")

    def _open_loads(self) -> set[str]:
        partitions = list_matching_names(
            self.spark, self.store.path("raw", f"*/{LOAD}=*")
        )
        load_ids = {partition.removeprefix(f"{LOAD}=") for partition in partitions}
        return load_ids - {*list_matching_names(self.spark, f"{self._merged}/*")}

    def lacks_only(self, load_id: str) -> bool:
        """Return whether all sync markers exist and this is the only load still to be merged."""
        is_in_sync = all(exists(self.spark, marker_path) for marker_path in self._seals)
        return is_in_sync and self._open_loads() == {load_id}

    def record_all(self) -> None:
        """Mark all fully written raw loads as merged. Partially written loads remain pending."""
        pending_loads = self._open_loads()
        has_table = self.store.has
        complete_loads = {
            load
            for load in pending_loads
            if all(
                has_table("raw", load_partition_name(name, load))
                for name in _RAW_TABLES
            )
        }
        for load_id in complete_loads:
            touch(self.spark, f"{self._merged}/{load_id}")
        for marker_path in self._seals if complete_loads == pending_loads else ():
            touch(self.spark, marker_path)


def _rebuild_models(
    history: _StagedHistory, store: Store, order_ids_df: DataFrame | None, load_id: str
) -> None:
    """Rebuild the models for the given orders (all if None), then refresh the derived tables."""
    models = history.models(
        {name: store.read(BUILT_WITH, name) for name in LOOKUPS}, order_ids_df
    )

    def get_merge_table(name: str) -> MergeTable:
        path = store.path(LAYER_BY_MODEL[name], name)
        return MergeTable(
            store.spark, path, models[name].schema, _ORDER_KEY_BY_MODEL[name]
        )

    # Materialize the joins so they run only once. On a full rebuild, the result is written directly
    # to `shipment_costs`, and the other tables are derived from it block by block.
    materialize_costs = (
        get_merge_table("shipment_costs").create
        if order_ids_df is None
        else materialize
    )
    models.use("shipment_costs", materialize_costs(models.shipment_costs))

    def write_model(name: str) -> DataFrame:
        table = get_merge_table(name)
        if order_ids_df is not None:
            table.replace(order_ids_df.toDF(table.key), models[name], load_id)
        elif name != "shipment_costs":
            table.create(models[name], gathered=True)
        return table.read()

    stored_tables = run_concurrently(store.spark, write_model, _ORDER_KEY_BY_MODEL)
    store.write(
        "marts",
        "dim_date",
        build_date_dimension(stored_tables["orders_with_shipments"]),
    )
    refresh_derived_tables(stored_tables[FACT], store)


def merge_load(load: Models, store: Store, load_id: str) -> DataFrame:
    """Merge a load, given as models over only its new raw rows, and return the stored fact table.

    The result matches a full build over all raw rows. The load's lookups are used only where the
    store is missing them. Merging an already merged `load_id` is a no-op.
    """
    tracker = LoadTracker(store)
    if not tracker.has(load_id):
        if missing_lookups := [
            name for name in LOOKUPS if not store.has("lookups", name)
        ]:
            store_lookups({name: load.table(name) for name in missing_lookups}, store)

        def write_raw_partition(name: str) -> DataFrame:
            return store.write(
                "raw", load_partition_name(name, load_id), load.table(name)
            )

        raw_partitions = run_concurrently(store.spark, write_raw_partition, _RAW_TABLES)
        if tracker.lacks_only(load_id):
            history = _StagedHistory(store, Models(raw_partitions.get))
            history.add(load_id)
            _rebuild_models(history, store, history.touched_orders(), load_id)
        else:
            history = _StagedHistory(store, Models.of_store(store))
            history.start_over()
            write_marts(history.load, store, ["dim_carrier", "dim_warehouse"])
            _rebuild_models(history, store, None, load_id)
        tracker.record_all()
    return store.read("marts", FACT)
