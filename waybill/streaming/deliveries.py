"""Ingest source files as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    isnotnull,
    size,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from waybill.merging import MergeTable, id_range
from waybill.operators.skew import broadcast_if_small, filter_by_keys
from waybill.session import run_concurrently
from waybill.sources.folders import read_deliveries, stream_arrivals
from waybill.sources.large_csv import FILE_COLUMNS, get_part_column
from waybill.sources.scans import scan
from waybill.sources.specs import EVENTS, INVOICES, ORDERS, SOURCES, TRACKING, Source
from waybill.sources.tables import LANDED_SCHEMA
from waybill.sources.validation import OK, is_source_file, validate_files
from waybill.storage import Store, exists, load_partition_name, overwrite
from waybill.streaming.job import StreamJob

ROW_COUNT_COLUMNS = {
    ORDERS: "order_rows",
    EVENTS: "event_rows",
    TRACKING: "tracking_rows",
    INVOICES: "invoice_rows",
}


def _compute_drop_states(arrivals: DataFrame) -> DataFrame:
    """Return each drop's state and, for loaded drops, the completion time."""
    files_seen = size(collect_set("source"))
    state = (
        when(bool_or(col("outcome") != OK), "rejected")
        .when(files_seen < len(SOURCES), "waiting")
        .otherwise("loaded")
    )
    last_arrival = F.max(when(isnotnull("source"), col("received_at")))
    return arrivals.groupBy("drop_id").agg(
        files_seen.alias("files_seen"),
        state.alias("state"),
        when(state == "loaded", last_arrival).alias("completed_at"),
    )


class FileIngest(StreamJob):
    """Validates each file on arrival and loads a drop once all four files are present and valid.

    Every file's validation result is retained, but its content only while the drop is waiting. Each
    batch writes its own partition of the raw tables, with `drop_id` added to every row. Populate a
    store's raw tables with either this job or `ingest`, not both.
    """

    name = "file_ingest"

    def __init__(self, files: DataFrame, store: Store):
        super().__init__(files, store)
        schema = StructType.fromDDL(f"{LANDED_SCHEMA}, source string, outcome string")
        partitioner = partial(id_range, digits=3)
        self.arrivals = MergeTable(
            self.spark, self.path("arrivals"), schema, "drop_id", partitioner
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.arrivals.finish_pending()
        if self.arrivals.has_merged(batch_id):
            return
        content = when(is_source_file(), col("content")).alias("content")
        batch = batch.select(
            *FILE_COLUMNS, content, get_part_column(batch).alias("part")
        )
        batch = overwrite(batch, self.path("last_batch"))
        validation_results = validate_files(batch).select(
            "file_id", "source", "outcome"
        )
        validation_results = broadcast_if_small(
            overwrite(validation_results, self.path("last_verdicts"))
        )
        drop_ids = batch.select("drop_id")
        existing_files = filter_by_keys(
            self.arrivals.read_near(drop_ids), drop_ids, "drop_id"
        )
        files = existing_files.unionByName(
            batch.join(validation_results, "file_id", "left")
        )
        states = overwrite(
            _compute_drop_states(files).select("drop_id", "state"),
            self.path("last_states"),
        )
        files = files.join(broadcast_if_small(states), "drop_id")

        def load_source(source: Source) -> None:
            records = scan(
                files.filter("state = 'loaded' AND content IS NOT NULL"), source
            )
            raw_df = records.select(*source.columns, "drop_id")
            self.store.write("raw", load_partition_name(source.name, batch_id), raw_df)

        run_concurrently(self.spark, load_source, SOURCES)
        updates = files.withColumn(
            "content", when(col("state") == "waiting", col("content"))
        )
        self.arrivals.replace(states.select("drop_id"), updates.drop("state"), batch_id)

    def current(self) -> DataFrame:
        drops = _compute_drop_states(self.arrivals.read())
        for source, column in ROW_COUNT_COLUMNS.items():
            path = self.store.path("raw", source.name)
            reader = self.spark.read.schema("drop_id bigint")
            raw_df = (
                reader.parquet(path) if exists(self.spark, path) else drops.limit(0)
            )
            drops = drops.join(
                raw_df.groupBy("drop_id").agg(count("*").alias(column)),
                "drop_id",
                "left",
            )
        counts = [
            zeroifnull(column).alias(column) for column in ROW_COUNT_COLUMNS.values()
        ]
        return drops.select("drop_id", "files_seen", "state", *counts, "completed_at")


class InboxIngest(FileIngest):
    """A `FileIngest` job for files of any size that arrive in an inbox folder."""

    def __init__(self, inbox: str, store: Store):
        super().__init__(stream_arrivals(store.spark, inbox), store)
        self.inbox = inbox

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Collecting is safe because Spark has already listed these files on the driver. Spark skips
        # empty files, so pick those up with the other files in their drop.
        if new_files := batch.collect():
            file_ids, drop_ids = (
                ", ".join(map(str, set(ids))) for ids in zip(*new_files)
            )
            predicate = (
                f"file_id IN ({file_ids}) OR file_bytes = 0 AND drop_id IN ({drop_ids})"
            )
            super().process(
                read_deliveries(self.spark, self.inbox, predicate), batch_id
            )
