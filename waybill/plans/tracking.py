"""Current state and status history of shipments across successive tracking workbooks.

A higher `drop_id` means a newer export, regardless of arrival time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat_ws,
    desc,
    floor,
    isnotnull,
    isnull,
    lit,
    zeroifnull,
)

from waybill.merging import MergeTable, id_range
from waybill.models.staging import ORDER_ID, SHIPMENT_REF, stage_shipments
from waybill.operators.ordered import sequence_rows
from waybill.operators.reshape import keep_first
from waybill.operators.skew import detect_hot_keys
from waybill.session import run_concurrently
from waybill.sources.scans import scan
from waybill.sources.specs import CSV_SOURCES, TRACKING
from waybill.sources.validation import (
    filter_accepted_files,
    filter_files_by_source,
    validate_drops,
)
from waybill.storage import Store, materialize

KEY = (SHIPMENT_REF, ORDER_ID)


def _has_key() -> Column:
    return isnotnull(SHIPMENT_REF) & (col(SHIPMENT_REF) != "") & isnotnull(ORDER_ID)


def filter_eligible_workbooks(files_df: DataFrame) -> DataFrame:
    """Return the workbooks of drops with valid CSV files. Workbooks are validated when scanned."""
    validation_df = materialize(validate_drops(files_df, CSV_SOURCES))
    return filter_accepted_files(
        filter_files_by_source(files_df, TRACKING), validation_df
    )


def parse_tracking_workbooks(workbooks_df: DataFrame) -> DataFrame:
    """Parse the workbooks into typed rows, each with its `drop_id` and `record_no`."""
    return materialize(
        stage_shipments(scan(workbooks_df, TRACKING), carry=["drop_id", "record_no"])
    )


def _get_latest_records(rows: DataFrame) -> DataFrame:
    return keep_first(rows, KEY, [desc("drop_id"), desc("record_no")])


def upsert_shipments(tracking_df: DataFrame, store: Store) -> DataFrame:
    """Upsert one load into `tracking/current`, routing rows without a key to `tracking/set_aside`.

    Keeps the latest record per key, so loads can be reordered or replayed. Returns the current table.
    """

    def get_merge_table(name: str, *layout: object) -> MergeTable:
        return MergeTable(
            store.spark, store.path("tracking", name), tracking_df.schema, *layout
        )

    current_table = get_merge_table("current", ORDER_ID)
    rejected_table = get_merge_table(
        "set_aside", "drop_id", partial(id_range, digits=4)
    )
    updates = (
        lambda: current_table.fold_in(
            _get_latest_records(tracking_df.filter(_has_key())), _get_latest_records
        ),
        lambda: rejected_table.fold_in(
            tracking_df.filter(~_has_key()), lambda rows: rows.distinct()
        ),
    )
    run_concurrently(store.spark, lambda update: update(), updates)
    return current_table.read()


def backfill_shipments(
    files_df: DataFrame, store: Store, num_loads: int = 2
) -> DataFrame:
    """Upsert the delivered workbooks in `num_loads` equal arrival-time windows, earliest first."""
    arrival_seconds = (
        col("received_at") - lit("1970-01-01").cast("timestamp_ntz")
    ).cast("bigint")
    min_arrival, max_arrival = files_df.agg(
        zeroifnull(F.min(arrival_seconds)), zeroifnull(F.max(arrival_seconds))
    ).first()
    file_load_index = floor(
        (arrival_seconds - min_arrival) * num_loads / (max_arrival - min_arrival + 1)
    )
    workbooks_df = filter_eligible_workbooks(files_df)
    for load_index in range(num_loads):
        current_df = upsert_shipments(
            parse_tracking_workbooks(
                workbooks_df.filter(file_load_index == load_index)
            ),
            store,
        )
    return current_df


def build_status_history(tracking_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per shipment, order and period of unchanged status."""
    keyed_df = tracking_df.filter(_has_key()).select(
        concat_ws("/", *KEY).alias("key"),
        *KEY,
        "shipment_status",
        "drop_id",
        "record_no",
    )
    hot_keys = detect_hot_keys(keyed_df, "key")
    deduplicated_df = keep_first(keyed_df, ["key", "drop_id"], [desc("record_no")])
    # In descending order, `next` is the previous record and `position` counts this and later ones.
    status_changes_df = (
        sequence_rows(
            deduplicated_df, "key", [desc("drop_id")], ["shipment_status"], hot_keys
        )
        .filter("next IS NULL OR next.shipment_status IS DISTINCT FROM shipment_status")
        .select(
            "key",
            *KEY,
            "shipment_status",
            "drop_id",
            col("position").alias("reports_left"),
        )
    )
    return sequence_rows(
        status_changes_df,
        "key",
        [asc("drop_id")],
        ["drop_id", "reports_left"],
        hot_keys,
    ).select(
        *KEY,
        col("position").cast("int").alias("version_no"),
        "shipment_status",
        col("drop_id").alias("from_drop_id"),
        col("next.drop_id").alias("to_drop_id"),
        isnull("next").alias("is_current"),
        (col("reports_left") - zeroifnull("next.reports_left")).alias("drops_seen"),
    )
