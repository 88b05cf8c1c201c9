"""Streaming jobs for warehouse scan events: milestones, hourly throughput and stalled orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    unix_date,
    when,
    year,
)

from waybill.functions.measures import hour_start, seconds_between, total
from waybill.merging import AppendTable, MergeTable
from waybill.models.intermediate import STEPS, combine_milestones, pivot_milestones
from waybill.models.staging import ORDER_ID, stage_warehouse_events
from waybill.operators.reshape import pivot_max_by_type
from waybill.storage import Store, exists, overwrite
from waybill.streaming.job import StreamJob

STALLED_AFTER_SECONDS = 24 * 60 * 60


class Milestones(StreamJob):
    """Maintains each order's warehouse milestones, handling out-of-order scans."""

    name = "milestones"

    def __init__(self, raw_events: DataFrame, store: Store):
        super().__init__(
            stage_warehouse_events(raw_events).drop("warehouse_task_id"), store
        )
        schema = pivot_milestones(self.rows).schema
        self.milestones = MergeTable(self.spark, self.path("current"), schema, ORDER_ID)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.milestones.fold_in(pivot_milestones(batch), combine_milestones, batch_id)

    def current(self) -> DataFrame:
        return self.milestones.read()


def _count_by_hour(events: DataFrame) -> DataFrame:
    def is_step(step: str) -> Column:
        return col("process_type") == step

    return events.groupBy(
        "warehouse_code", hour_start("confirmed_at").alias("hour_start")
    ).agg(
        count("*").alias("scans"),
        count_if(is_step("PICK_CONFIRM")).alias("picks"),
        count_if(is_step("PACK_CONFIRM")).alias("packs"),
        count_if(is_step("GOODS_ISSUE")).alias("goods_issues"),
        total(when(is_step("GOODS_ISSUE"), col("quantity_confirmed"))).alias(
            "units_issued"
        ),
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    keys = counts.columns[:2]
    measures = counts.columns[2:]
    return counts.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures])


class HourlyThroughput(StreamJob):
    """Counts scans per warehouse and event-time hour, dropping duplicates however late they arrive.

    A duplicate has the same timestamp as the original, so each batch is deduplicated only against
    the stored scans for the dates it contains.
    """

    name = "hourly_throughput"

    def __init__(self, raw_events: DataFrame, store: Store):
        super().__init__(stage_warehouse_events(raw_events), store)
        epoch_day = unix_date(col("confirmed_at").cast("date"))
        self.seen = AppendTable(
            self.spark, self.path("seen_scans"), self.rows.schema, epoch_day
        )
        schema = _count_by_hour(self.rows).schema
        self.counts = MergeTable(
            self.spark, self.path("current"), schema, "hour_start", year
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_scans = self.seen.append_unseen(
            batch.filter(isnotnull("confirmed_at")), batch_id
        )
        self.counts.fold_in(_count_by_hour(new_scans), _sum_counts, batch_id)

    def current(self) -> DataFrame:
        return self.counts.read()


def _pivot_step_times(events: DataFrame) -> DataFrame:
    step_events = events.filter(col("process_type").isin(*STEPS)).dropna()
    return step_events.groupBy(ORDER_ID).agg(
        *pivot_max_by_type("process_type", "confirmed_at", STEPS)
    )


def _get_latest_step_times(times: DataFrame) -> DataFrame:
    return times.groupBy(ORDER_ID).agg(
        *[F.max(name).alias(name) for name in STEPS.values()]
    )


def _get_last_scans(times: DataFrame) -> DataFrame:
    last_scan_at = greatest(*STEPS.values())
    step_exprs = [
        when(col(name) == last_scan_at, step) for step, name in reversed(STEPS.items())
    ]
    return times.select(
        ORDER_ID,
        coalesce(*step_exprs).alias("last_step"),
        last_scan_at.alias("last_scan_at"),
        isnotnull("goods_issue_at").alias("issued"),
    )


def _max_event_time(last_scans: DataFrame) -> Column:
    return last_scans.agg(F.max("last_scan_at")).scalar()


def _find_stalled_orders(last_scans: DataFrame) -> DataFrame:
    return (
        last_scans.withColumn(
            "idle_seconds", seconds_between("last_scan_at", _max_event_time(last_scans))
        )
        .filter(~col("issued") & (col("idle_seconds") > STALLED_AFTER_SECONDS))
        .drop("issued")
    )


class StalledOrders(StreamJob):
    """Tracks unissued orders with no scan for over a day, measured against the max event time.

    Whenever event time advances, orders outside the current batch can become stalled. To find them
    without a full table scan, the job keeps a watch list of unissued orders, plus the orders that
    determine the max event time.
    """

    name = "stalled_orders"

    def __init__(self, raw_events: DataFrame, store: Store):
        events = stage_warehouse_events(raw_events).select(
            ORDER_ID, "process_type", "confirmed_at"
        )
        super().__init__(events, store)
        schema = _pivot_step_times(events).schema
        self.times = MergeTable(self.spark, self.path("step_times"), schema, ORDER_ID)

    def _watch_list(self, batch_id: int) -> str:
        # Alternate between two paths so a replayed batch can still read the previous batch's list.
        return self.path(f"watch_list_{batch_id % 2}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        last_scans = _get_last_scans(
            self.times.fold_in(
                _pivot_step_times(batch), _get_latest_step_times, batch_id
            )
        )
        if batch_id > 0:
            previous_watch_list = self.spark.read.schema(last_scans.schema).parquet(
                self._watch_list(batch_id - 1)
            )
            last_scans = last_scans.unionByName(
                previous_watch_list.join(last_scans, ORDER_ID, "anti")
            )
        watch_list = last_scans.filter(
            ~col("issued") | (col("last_scan_at") == _max_event_time(last_scans))
        )
        overwrite(
            _find_stalled_orders(overwrite(watch_list, self._watch_list(batch_id))),
            self.path("alerts"),
        )

    def current(self) -> DataFrame:
        if exists(self.spark, self.path("alerts/_SUCCESS")):
            return self.spark.read.parquet(self.path("alerts"))
        return _find_stalled_orders(_get_last_scans(self.times.read()))
