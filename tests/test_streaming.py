"""Streams give the batch result however they are cut, and if stopped at the worst time."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.brute_force import group_by_key
from tests.compare import assert_matches_sql, assert_same_rows
from tests.plain_files import read_reference_files, raw_tables
from tests.tables import LARGE_INPUT_CONF, read_rows, settings, write_tables
from waybill.crosscheck import build_duckdb_sql
from waybill.settings import BATCH_BYTES
from waybill.sources.specs import EVENTS, INVOICES, ORDERS, SOURCES, TRACKING
from waybill.streaming import queries
from waybill.streaming.deliveries import FileIngest
from waybill.streaming.invoices import InvoiceMatching
from waybill.streaming.orders import CurrentOrders, LateDeliveries
from waybill.streaming.scans import HourlyThroughput, Milestones, StalledOrders

JOBS = {
    queries.stream_order_dedup: (CurrentOrders, [ORDERS.name]),
    queries.stream_milestones: (Milestones, [EVENTS.name]),
    queries.stream_hourly_throughput: (HourlyThroughput, [EVENTS.name]),
    queries.stream_stalled_orders: (StalledOrders, [EVENTS.name]),
    queries.stream_invoice_matching: (InvoiceMatching, [TRACKING.name, INVOICES.name]),
    queries.stream_late_deliveries: (LateDeliveries, [TRACKING.name]),
    queries.stream_file_ingest: (FileIngest, ["landing_files"]),
}
parametrize_jobs = pytest.mark.parametrize(
    "query", JOBS, ids=lambda query: query.__name__
)


def assert_drops_loaded(result, data_dir, store):
    drops = group_by_key(read_reference_files(data_dir), lambda file: file.drop_id)
    expected = []
    for drop in {row[1] for row in read_rows(data_dir, "landing_files")}:
        files = drops[drop]
        if any(file.outcome != "ok" for file in files):
            expected.append((drop, len(files), "rejected", 0, 0, 0, 0, None))
        elif len(files) < len(SOURCES):
            expected.append((drop, len(files), "waiting", 0, 0, 0, 0, None))
        else:
            rows = {file.source: len(file.records) for file in files}
            completed = max(file.received_at for file in files)
            expected.append(
                (drop, len(files), "loaded", *map(rows.get, SOURCES), completed)
            )
    assert_same_rows(result, expected)
    held = (
        store.read("live", "file_ingest/arrivals")
        .filter("content IS NOT NULL")
        .collect()
    )
    assert {file.drop_id for file in held} <= {
        row[0] for row in expected if row[2] == "waiting"
    }
    records = raw_tables(data_dir)
    for source in SOURCES:
        assert_same_rows(
            store.read("raw", source.name).select(*source.columns), records[source.name]
        )


@parametrize_jobs
def test_a_batch_that_is_applied_but_not_committed_counts_once(
    spark, query, tmp_path, store, monkeypatch
):
    (job, streamed), tables, folder = (
        JOBS[query],
        generate_edge_case_tables(),
        tmp_path / "data",
    )
    data_dir = write_tables(
        folder, {name: tables[name] for name in tables.keys() - streamed}
    )
    process = job.process

    def deliver(part):
        write_tables(folder, {name: tables[name][part::3] for name in streamed}, part)

    def run_and_compare():
        result = query(spark, data_dir, store.root)
        if job is FileIngest:
            assert_drops_loaded(result, data_dir, store)
        else:
            assert_matches_sql(result, build_duckdb_sql(query.__name__), data_dir)

    def process_then_stop(*arguments):
        process(*arguments)
        raise InterruptedError

    with settings(spark, {**LARGE_INPUT_CONF, BATCH_BYTES.name: "1"}):
        deliver(0)
        run_and_compare()
        deliver(1)
        deliver(2)
        with monkeypatch.context() as patch:
            patch.setattr(job, "process", process_then_stop)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                query(spark, data_dir, store.root)
        run_and_compare()


@parametrize_jobs
def test_a_stream_without_any_file_gives_no_rows(spark, query, tmp_path):
    write_tables(
        tmp_path,
        dict.fromkeys({ORDERS.name, "carrier_mapping"} - {*JOBS[query][1]}, []),
    )
    for name in JOBS[query][1]:
        Path(tmp_path, f"{name}.parquet").mkdir()
    assert query(spark, str(tmp_path)).isEmpty()


def test_a_batch_of_scans_opens_only_the_stored_scans_of_its_own_days(
    spark, tmp_path, store
):
    def scans_per_day(part, *times):
        rows = [
            {"vbeln": "A", "vorga": "PICK_CONFIRM", "confirm_ts": time}
            for time in times
        ]
        data_dir = write_tables(tmp_path / "data", {EVENTS.name: rows}, part)
        counts = queries.stream_hourly_throughput(spark, data_dir, store.root)
        return counts.selectExpr("day(hour_start)", "scans")

    scans_per_day(0, "1.3.2024 8:00:00")
    # The first day's file is damaged for the test, so that a batch that opens it fails.
    (first_day,) = Path(store.path("live", "hourly_throughput/seen_scans")).rglob(
        "*.parquet"
    )
    first_day.write_bytes(b"damaged")
    scans_per_day(1, "2.3.2024 8:00:00")
    assert_same_rows(
        scans_per_day(2, "2.3.2024 8:00:00", "2.3.2024 8:30:00"), [(1, 1), (2, 2)]
    )


def test_alerts_are_raised_by_the_clock_and_withdrawn_by_late_scans(
    spark, tmp_path, store
):
    def alerts_after(part, *scans):
        rows = [
            {"vbeln": order, "vorga": step, "confirm_ts": time}
            for order, step, time in scans
        ]
        data_dir = write_tables(tmp_path / "data", {EVENTS.name: rows}, part)
        return queries.stream_stalled_orders(spark, data_dir, store.root).drop(
            "last_scan_at"
        )

    first = [
        ("A", "PACK_START", "1.3.2024 8:00:00"),
        ("A", "PICK_CONFIRM", "1.3.2024 8:00:00"),
    ]
    assert_same_rows(
        alerts_after(0, *first, ("B", "GOODS_ISSUE", "2.3.2024 8:00:00")), []
    )
    moved = alerts_after(1, ("9000000000", "GOODS_ISSUE", "2.3.2024 8:00:01"))
    assert_same_rows(moved, [("A", "PACK_START", 86_401)])
    older = alerts_after(2, ("A", "PICK_START", "1.3.2024 7:00:00"))
    assert_same_rows(older, [("A", "PACK_START", 86_401)])
    assert_same_rows(alerts_after(3, ("A", "GOODS_ISSUE", "1.3.2024 7:30:00")), [])
