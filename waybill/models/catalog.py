"""A lazily built catalog of all models over one set of raw and lookup tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, trunc

from waybill.models import intermediate, marts, staging
from waybill.models.marts import FACT
from waybill.models.staging import ORDER_ID, SHIPMENT_REF
from waybill.operators.skew import (
    HotKeys,
    detect_hot_keys,
    is_hot_key,
    join_one_to_many,
    get_source_bytes,
)
from waybill.settings import JOIN_BYTES
from waybill.sources.specs import EVENTS, INVOICES, LOOKUPS, ORDERS, TRACKING
from waybill.sources.tables import read_table
from waybill.storage import Store, exists

# The published models of each layer, in dependency order.
LAYERS = {
    "staging": (
        "stg_sales_orders",
        "stg_warehouse_events",
        "stg_shipments",
        "stg_carrier_invoices",
    ),
    "intermediate": ("shipment_milestones", "shipment_costs", "orders_with_shipments"),
    "marts": (FACT, "dim_carrier", "dim_warehouse", "dim_date"),
}
MATERIALIZED_MODELS = tuple(
    (layer, name) for layer in ("intermediate", "marts") for name in LAYERS[layer]
)
LAYER_BY_MODEL = {name: layer for layer, names in LAYERS.items() for name in names}
# Layer with snapshots of the lookups used to build the marts. Later edits apply on the next build.
BUILT_WITH = "built_with"


class Models:
    """Exposes each model as a DataFrame attribute, built from its upstream models on first access.

    A model can be overridden with an existing table, which models built afterwards then read.
    Without overrides, each model uses the most direct plan from the raw tables.
    """

    def __init__(self, load_table: Callable[[str], DataFrame], **overrides: DataFrame):
        """`load_table` returns a raw or lookup table by name."""
        self.table = cache(load_table)
        self._given: set[str] = set()
        for name, df in overrides.items():
            self.use(name, df)

    @classmethod
    def of_store(cls, store: Store) -> Models:
        """Create a catalog over the raw and lookup tables in a store."""
        return cls(partial(read_table, store.spark, store.root))

    @classmethod
    def as_built(cls, store: Store) -> Models:
        """Like `of_store`, but reuse the tables and lookups from the last build or merge.

        Only staging and `trips` then read the raw tables, which may have changed since.
        """
        tables = (*MATERIALIZED_MODELS, *((BUILT_WITH, name) for name in LOOKUPS))
        materialized = {
            name: store.read(layer, name)
            for layer, name in tables
            if store.has(layer, name)
        }
        return cls(cls.of_store(store).table, **materialized)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Models:
        """Open a catalog over a store or a directory with one `<name>.parquet` per table."""
        store = Store(spark, data_dir)
        is_store = exists(spark, store.path("raw", ORDERS.name))
        return cls.as_built(store) if is_store else cls.of_store(store)

    def afresh(self) -> Models:
        """Return a new catalog over the same raw and lookup tables, without overrides."""
        return Models(self.table)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def use(self, name: str, df: DataFrame) -> DataFrame:
        """Override the named model with `df`."""
        self._given.add(name)
        setattr(self, name, df)
        return df

    def keep(self, name: str, store: Store) -> DataFrame:
        """Materialize a model in its layer of the store and use that table for subsequent reads."""
        df, layer = self[name], LAYER_BY_MODEL[name]
        codec = (
            store.spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
        )
        if name != FACT or "shipment_costs" not in self._given:
            return self.use(name, store.write(layer, name, df, (), codec))
        # Each task writes its split of the stored costs to monthly partitions, without a shuffle.
        # A filter on the order date then skips the files of all other months.
        df_with_month = df.withColumn("month", trunc("order_date", "month"))
        return self.use(
            name,
            store.write(layer, name, df_with_month, ["month"], codec).drop("month"),
        )

    @cached_property
    def carrier_mapping(self) -> DataFrame:
        return self.table("carrier_mapping")

    @cached_property
    def warehouse_mapping(self) -> DataFrame:
        return self.table("warehouse_mapping")

    # Staging

    @cached_property
    def order_exports(self) -> DataFrame:
        return staging.stage_order_exports(self.table(ORDERS.name))

    @cached_property
    def stg_sales_orders(self) -> DataFrame:
        return staging.deduplicate_orders(self.order_exports)

    @cached_property
    def stg_warehouse_events(self) -> DataFrame:
        return staging.stage_warehouse_events(self.table(EVENTS.name))

    @cached_property
    def stg_shipments(self) -> DataFrame:
        return staging.stage_shipments(self.table(TRACKING.name))

    @cached_property
    def stg_carrier_invoices(self) -> DataFrame:
        return staging.stage_carrier_invoices(self.table(INVOICES.name))

    # Intermediate

    @cached_property
    def hot_orders(self) -> HotKeys:
        return detect_hot_keys(self.stg_shipments, ORDER_ID)

    @cached_property
    def hot_references(self) -> HotKeys:
        return detect_hot_keys(self.stg_shipments, SHIPMENT_REF)

    @cached_property
    def shipment_milestones(self) -> DataFrame:
        return intermediate.pivot_milestones(self.stg_warehouse_events)

    @cached_property
    def step_times(self) -> DataFrame:
        """Milestones without the warehouse code, which requires a shuffle and no mart uses."""
        if "shipment_milestones" in self._given:
            return self.shipment_milestones.drop("warehouse_code")
        return intermediate.pivot_steps(self.stg_warehouse_events)

    @cached_property
    def invoice_totals(self) -> DataFrame:
        return intermediate.aggregate_invoices(self.stg_carrier_invoices)

    def _beside_orders(self, milestones: DataFrame, shipments: DataFrame) -> DataFrame:
        return intermediate.join_orders_with_shipments(
            self.stg_sales_orders, milestones, shipments, self.hot_orders
        )

    def _costs(self, milestones: DataFrame) -> DataFrame:
        # Join invoices to the narrow shipment rows first to avoid shuffling the wide rows.
        shipments_with_invoices = intermediate.join_invoice_totals(
            self.stg_shipments, self.invoice_totals, self.hot_references
        )
        return intermediate.with_match_status(
            self._beside_orders(milestones, shipments_with_invoices)
        )

    @cached_property
    def orders_with_shipments(self) -> DataFrame:
        if "shipment_costs" in self._given:
            return self.shipment_costs.drop(*intermediate.INVOICE_COLUMNS)
        return self._beside_orders(self.shipment_milestones, self.stg_shipments)

    @cached_property
    def _order_shipments(self) -> DataFrame:
        """`orders_with_shipments` for downstream models that do not need the warehouse code."""
        if "orders_with_shipments" in self._given:
            return self.orders_with_shipments
        return self._beside_orders(self.step_times, self.stg_shipments)

    @cached_property
    def shipment_costs(self) -> DataFrame:
        return self._costs(self.shipment_milestones)

    # Marts

    @cached_property
    def fct_logistics_performance(self) -> DataFrame:
        has_costs_override = "shipment_costs" in self._given
        costs = (
            self.shipment_costs if has_costs_override else self._costs(self.step_times)
        )
        return marts.build_shipment_fact(
            costs, self.carrier_mapping, self.warehouse_mapping
        )

    @property
    def fact(self) -> DataFrame:
        return self.fct_logistics_performance

    @cached_property
    def dim_carrier(self) -> DataFrame:
        return marts.build_carrier_dimension(self.carrier_mapping)

    @cached_property
    def dim_warehouse(self) -> DataFrame:
        return marts.build_warehouse_dimension(self.warehouse_mapping)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.build_date_dimension(self._order_shipments)

    @cached_property
    def references(self) -> DataFrame:
        """One row per shipment reference on the tracking sheet, with or without a known order."""
        return marts.shipments_by_reference(self.stg_shipments, self.carrier_mapping)

    # Narrow views of the fact table. They share its column definitions, join only the sources they
    # need and retain staging columns that the fact table omits, such as customer and destination.

    def _per_order(self, *columns: str) -> DataFrame:
        df = self.orders_with_shipments.select(*intermediate.ORDER_COLUMNS, *columns)
        return marts.with_order_columns(df.distinct(), self.warehouse_mapping)

    @cached_property
    def _staged_orders(self) -> DataFrame:
        return marts.with_order_columns(self.stg_sales_orders, self.warehouse_mapping)

    @cached_property
    def orders(self) -> DataFrame:
        """One row per order, with the fact table's order columns."""
        return (
            self._per_order()
            if "orders_with_shipments" in self._given
            else self._staged_orders
        )

    @cached_property
    def warehouse_work(self) -> DataFrame:
        """One row per order, with the fact table's order and warehouse columns."""
        if "orders_with_shipments" in self._given:
            df = self._per_order(*intermediate.STEPS.values(), "quantity_picked")
        else:
            df = self.orders.join(self.step_times, ORDER_ID, "left")
        return marts.with_warehouse_metrics(df)

    def _orders_in_small_tasks(self) -> DataFrame:
        """Return the orders, repartitioned based on the combined size of orders and shipments.

        Order ids compress so well that adaptive query execution would coalesce millions of them
        into one task, which would have to hold them all to deduplicate and sort them.
        """
        if "stg_sales_orders" in self._given:
            return self._staged_orders
        exports, spark = self.order_exports, self.order_exports.sparkSession
        total_bytes = sum(
            get_source_bytes(df) or 0 for df in (exports, self.stg_shipments)
        )
        if (num_partitions := total_bytes // JOIN_BYTES.of(spark)) < 2:
            return self._staged_orders
        if hot_keys := detect_hot_keys(exports, ORDER_ID):
            # Deduplicate hot keys before repartitioning to avoid skewed partitions.
            is_skewed = is_hot_key(ORDER_ID, hot_keys) | isnull(ORDER_ID)
            deduplicated_df = staging.deduplicate_orders(exports.filter(is_skewed))
            exports = exports.filter(~is_skewed).unionByName(deduplicated_df)
        repartitioned_df = exports.repartition(
            max(num_partitions, spark.sparkContext.defaultParallelism), ORDER_ID
        )
        return marts.with_order_columns(
            staging.deduplicate_orders(repartitioned_df), self.warehouse_mapping
        )

    @cached_property
    def trips(self) -> DataFrame:
        """`deliveries` with every staged tracking column, such as the service level."""
        orders = self._orders_in_small_tasks()
        df = join_one_to_many(orders, self.stg_shipments, ORDER_ID, self.hot_orders)
        return marts.with_delivery_columns(df, self.carrier_mapping)

    @cached_property
    def deliveries(self) -> DataFrame:
        """The fact table's order and shipment columns, at the same grain."""
        if "orders_with_shipments" in self._given:
            return self.journeys
        return self.trips.drop(*intermediate.UNPUBLISHED_COLUMNS)

    @cached_property
    def journeys(self) -> DataFrame:
        """All fact table columns except those from invoices, at the same grain."""
        df = self._order_shipments
        return marts.with_fact_columns(df, self.carrier_mapping, self.warehouse_mapping)

    def fact_columns(self, *columns: str) -> DataFrame:
        """Select `columns` from the fact override if set, else the narrowest view that has them."""
        for name in () if FACT in self._given else ("deliveries", "journeys"):
            if set(columns) <= set(self[name].columns):
                return self[name].select(*columns)
        return self.fact.select(*columns)
