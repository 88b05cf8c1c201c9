"""Load lookup tables from CSV files and restate the marts when carrier mappings change."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr

from waybill.functions.measures import total
from waybill.models import marts
from waybill.models.catalog import BUILT_WITH, Models
from waybill.operators.reshape import prepend_labels, union_by_name
from waybill.plans.build import refresh_derived_tables
from waybill.session import run_concurrently
from waybill.sources.carrier_sheet import build_deduplicated_lookup
from waybill.sources.folders import read_text_csv
from waybill.sources.specs import LOOKUPS
from waybill.storage import Store, materialize


def store_lookups(
    lookups: Mapping[str, DataFrame], store: Store
) -> dict[str, DataFrame]:
    """Overwrite the stored lookups. Raise on duplicate keys, which would fan out fact rows."""
    keys_df = union_by_name(
        prepend_labels(df.select(col(LOOKUPS[name][0]).alias("key")), lookup=name)
        for name, df in lookups.items()
    )
    if (
        duplicate := keys_df.dropna()
        .groupBy("lookup", "key")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(f"{duplicate.lookup} lists {duplicate.key!r} more than once")
    return run_concurrently(
        store.spark, lambda name: store.write("lookups", name, lookups[name]), lookups
    )


def load_lookups(csv_dir: str, store: Store) -> DataFrame:
    """Load both lookups from `<csv_dir>/<lookup>.csv` as strings and return the stored entries."""

    def read_lookup(name: str) -> DataFrame:
        # Materialize before writing so that a malformed file leaves the stored lookup unchanged.
        return materialize(
            read_text_csv(store.spark, f"{csv_dir}/{name}.csv", LOOKUPS[name])
        )

    lookups = run_concurrently(store.spark, read_lookup, LOOKUPS)
    return union_by_name(
        prepend_labels(
            df.toDF("raw_value", "standard_id", "standard_name", "detail"), lookup=name
        )
        for name, df in store_lookups(lookups, store).items()
    )


def remap_carriers(sheet_lines_df: DataFrame, store: Store) -> DataFrame:
    """Apply the carrier mapping sheet to a built store and report the carrier reassignments.

    The fact table is rebuilt from the stored `shipment_costs`, which has the raw carrier names, and
    the original build's warehouse lookup, so only the carrier changes. The lookups are overwritten
    last, so rerunning an interrupted job reports the same reassignments.
    """
    built_models = Models.as_built(store)
    costs_df = built_models.shipment_costs
    old_mapping_df = built_models.carrier_mapping
    new_mapping_df = materialize(
        build_deduplicated_lookup(sheet_lines_df).drop("line_no")
    )
    mapped_costs_df = marts.with_carrier_id(costs_df, old_mapping_df, "old_carrier_id")
    reassignments_df = (
        marts.with_carrier_id(mapped_costs_df, new_mapping_df, "new_carrier_id")
        .groupBy("old_carrier_id", "new_carrier_id")
        .agg(
            expr("old_carrier_id IS DISTINCT FROM new_carrier_id").alias("changed"),
            count("*").alias("fact_rows"),
            count_distinct("carrier_raw").alias("spellings"),
            total("freight_cost_jpy").alias("freight_jpy"),
        )
    )
    reassignments_df = store.write("audit", "carrier_moves", reassignments_df)
    lookups = {
        "carrier_mapping": new_mapping_df,
        "warehouse_mapping": built_models.warehouse_mapping,
    }
    restated_models = Models(built_models.table, shipment_costs=costs_df, **lookups)
    run_concurrently(
        store.spark,
        lambda name: restated_models.keep(name, store),
        [marts.FACT, "dim_carrier"],
    )
    refresh_derived_tables(restated_models.fact, store)
    for layer in ("lookups", BUILT_WITH):
        store.write(layer, "carrier_mapping", new_mapping_df)
    return reassignments_df
