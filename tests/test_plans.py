"""Tests for the jobs that write to a store. The invalid files are synthetic."""

import random
from hashlib import sha256
from itertools import groupby

import pytest

from tests.awkward import CARRIERS, WAREHOUSES, generate_edge_case_tables
from tests.brute_force import group_by_key
from tests.compare import assert_matches_sql, assert_same_rows, run_named_sql
from tests.plain_files import filter_accepted_files, read_reference_files, raw_tables
from tests.tables import (
    LARGE_INPUT_CONF,
    create_df,
    create_models,
    read_rows,
    settings,
    write_tables,
)
from waybill.crosscheck import build_duckdb_sql
from waybill.functions.delimited import NULL_TOKENS
from waybill.merging import MergeTable
from waybill.models.catalog import LAYERS, MATERIALIZED_MODELS, Models
from waybill.models.marts import FACT
from waybill.plans import queries, tracking
from waybill.plans.incremental import merge_load
from waybill.plans.ingest import DeliveryRejected, ingest
from waybill.plans.lookups import load_lookups, store_lookups
from waybill.sources.specs import LOOKUPS, ORDERS, SOURCES, TRACKING
from waybill.sources.tables import read_table


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request, spark):
    with settings(spark, LARGE_INPUT_CONF if request.param == "awkward_dir" else {}):
        yield request.getfixturevalue(request.param)


def test_ingestion_lands_and_loads_only_accepted_drops(
    spark, data_dir, medium_dir, store
):
    queries.ingest_source_files(spark, medium_dir, store.root)
    report_df = queries.ingest_source_files(spark, data_dir, store.root)

    files = read_reference_files(data_dir)
    raw = raw_tables(data_dir)
    expected = []
    for source in SOURCES:
        sizes = [
            len(file.content)
            for file in filter_accepted_files(files)
            if file.source is source
        ]
        rejected_count = sum(file.source is source for file in files) - len(sizes)
        null_count = sum(row.count(None) for row in raw[source.name])
        expected.append(
            (
                source.name,
                len(sizes),
                sum(sizes),
                rejected_count,
                len(raw[source.name]),
                null_count,
            )
        )
        assert_same_rows(
            store.read("raw", source.name).select(*source.columns), raw[source.name]
        )
    assert_same_rows(report_df, expected)
    landed_df = spark.read.schema("file_id bigint, content binary").parquet(
        store.path("landing", "files")
    )
    assert_same_rows(
        landed_df.select("file_id", "content"),
        [(file.file_id, file.content) for file in filter_accepted_files(files)],
    )
    assert_same_rows(
        store.read("audit", "failed_files").filter("outcome != 'missing_file'"),
        [
            (f.drop_id, f.source.name, f.outcome, f.missing)
            for f in files
            if f.outcome != "ok"
        ],
    )


def test_restored_files_match_original_checksums(spark, data_dir):
    expected = [
        (
            file.drop_id,
            file.source.file_name,
            len(file.content),
            sha256(file.content).hexdigest(),
        )
        for file in filter_accepted_files(read_reference_files(data_dir))
    ]
    assert_same_rows(queries.restore_landed_files(spark, data_dir), expected)


def test_values_of_undeclared_columns_are_loaded(spark, medium_dir):
    expected = [
        (file.source.name, record[0], name, value)
        for file in filter_accepted_files(read_reference_files(medium_dir))
        for record, cells in zip(file.records, file.named)
        for name, value in cells.items()
        if name
        and name.lower() not in file.source.columns
        and value not in ("", *NULL_TOKENS)
    ]
    assert expected
    assert_same_rows(queries.keep_new_columns(spark, medium_dir), expected)


def test_strict_ingestion_writes_no_data_if_any_file_fails(spark, awkward_dir, store):
    with pytest.raises(DeliveryRejected):
        ingest(read_table(spark, awkward_dir, "landing_files"), store, strict=True)
    assert not store.has("landing", "files") and not store.has("raw", ORDERS.name)


@pytest.mark.parametrize(
    "job", [queries.ingest_source_files, queries.files_to_marts, queries.carrier_remap]
)
def test_job_rejects_overwriting_its_own_input(spark, store, job):
    with pytest.raises(ValueError, match="its own input"):
        job(spark, f"{store.root}/", f"file://{store.root}")


def test_lookups_round_trip_through_csv(tmp_path, store):
    def format_csv_line(row):
        cells = (
            "" if cell is None else '"' + cell.replace('"', '""') + '"' for cell in row
        )
        return ",".join(reversed(list(cells))) + "\r\n"

    lookups = {"carrier_mapping": CARRIERS, "warehouse_mapping": WAREHOUSES}
    for name, rows in lookups.items():
        text = "".join(map(format_csv_line, [LOOKUPS[name], *rows]))
        (tmp_path / f"{name}.csv").write_bytes(text.encode("utf-8-sig"))
    load_lookups(str(tmp_path), store)
    expected = [(name, *row) for name, rows in lookups.items() for row in rows]
    assert_same_rows(load_lookups(str(tmp_path), store), expected)

    (tmp_path / "carrier_mapping.csv").write_text("raw_carrier_name,code\nHeron,HRN\n")
    with pytest.raises(Exception, match="lacks the column standard_carrier_code"):
        load_lookups(str(tmp_path), store)
    assert_same_rows(store.read("lookups", "carrier_mapping"), CARRIERS)


def test_lookup_with_duplicate_key_is_rejected(spark, store):
    lookup_df = create_df(spark, [("Heron", "A"), ("Heron", "B")], "carrier_mapping")
    with pytest.raises(ValueError, match="'Heron' more than once"):
        store_lookups({"carrier_mapping": lookup_df}, store)
    assert not store.has("lookups", "carrier_mapping")


def test_build_stores_and_reports_every_model(spark, data_dir, store):
    summary_df = queries.build_star_schema(spark, data_dir, store.root)
    tests = group_by_key(
        run_named_sql("run_schema_tests", data_dir), lambda test: test.model
    )
    expected = []
    for layer, names in LAYERS.items():
        for name in names:
            rows = run_named_sql(name, data_dir)
            is_view = layer == "staging"
            assert_same_rows(
                spark.table(name) if is_view else store.read(layer, name), rows
            )
            outcomes = [test.passed for test in tests[name]]
            kind = "view" if is_view else "table"
            expected.append(
                (name, layer, kind, len(rows), len(outcomes), outcomes.count(False))
            )
    assert_same_rows(summary_df, expected)


def test_restarted_build_matches_uninterrupted_build(spark, small_dir):
    expected = [
        (name, layer == "intermediate", *[len(run_named_sql(name, small_dir))] * 2, 0)
        for layer, name in MATERIALIZED_MODELS
    ]
    assert_same_rows(queries.rerun_after_stop(spark, small_dir), expected)


def test_fact_built_from_files_matches_reference_sql(spark, data_dir, store, tmp_path):
    lookups = {name: read_rows(data_dir, name) for name in LOOKUPS}
    loaded_dir = write_tables(tmp_path / "loaded", raw_tables(data_dir) | lookups)
    assert_matches_sql(
        queries.files_to_marts(spark, data_dir, store.root),
        build_duckdb_sql(FACT),
        loaded_dir,
    )
    assert_same_rows(
        store.read("audit", "reconciliation"),
        run_named_sql("reconciliation", loaded_dir),
    )
    assert_same_rows(
        store.read("audit", "schema_tests"),
        run_named_sql("run_schema_tests", loaded_dir),
    )


def test_remapping_restates_only_carriers(spark, data_dir, store, tmp_path):
    changes_df = queries.carrier_remap(spark, data_dir, store.root)

    cleaned_rows = [row[:4] for row in run_named_sql("clean_carrier_lookup", data_dir)]
    tables = {
        name: read_rows(data_dir, name)
        for name in (*LOOKUPS, *(s.name for s in SOURCES))
    }
    remapped_dir = write_tables(
        tmp_path / "remapped", tables | {"carrier_mapping": cleaned_rows}
    )
    assert_same_rows(store.read("lookups", "carrier_mapping"), cleaned_rows)
    for name in (FACT, "dim_carrier"):
        assert_same_rows(store.read("marts", name), run_named_sql(name, remapped_dir))

    carrier_codes = {raw_name: code for raw_name, code, *_ in cleaned_rows}
    fact_rows = run_named_sql("fact_with_staged_columns", data_dir)
    expected = [
        (
            *code_pair,
            code_pair[0] != code_pair[1],
            len(rows),
            len({row.carrier_raw for row in rows} - {None}),
            sum(row.freight_cost_jpy or 0 for row in rows),
        )
        for code_pair, rows in group_by_key(
            fact_rows, lambda row: (row.carrier_id, carrier_codes.get(row.carrier_raw))
        ).items()
    ]
    assert_same_rows(changes_df, expected)


@pytest.mark.parametrize("size", [{}, LARGE_INPUT_CONF], ids=["small", "large"])
def test_incremental_merge_matches_full_build_after_interruption(
    spark, store, tmp_path, monkeypatch, size
):
    tables = generate_edge_case_tables()
    rng = random.Random(0)
    loads = [{name: tables[name] for name in LOOKUPS} for _ in range(3)]
    for source in SOURCES:
        splits = group_by_key(
            tables[source.name], lambda _: rng.choices(range(3), [12, 7, 1])[0]
        )
        for index, load in enumerate(loads):
            load[source.name] = splits[index]
    load_dirs = [
        write_tables(tmp_path / f"load{index}", load)
        for index, load in enumerate(loads)
    ]
    replace_partitions = MergeTable._replace_partitions

    def fail_before_fact_write(table, *args):
        if table.path.endswith(FACT):
            raise InterruptedError
        replace_partitions(table, *args)

    def merge(index):
        return merge_load(Models.open(spark, load_dirs[index]), store, f"load{index}")

    with settings(spark, size):
        merge(0)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(MergeTable, "_replace_partitions", fail_before_fact_write)
            merge(1)
        for index in (1, 2, 1):
            fact_df = merge(index)
    assert_matches_sql(
        fact_df, build_duckdb_sql(FACT), write_tables(tmp_path / "all", tables)
    )


def test_single_invoice_load_rewrites_only_affected_partition(spark, store, tmp_path):
    orders = ["0100000001", "0200000001", "0300000001"]
    shipments = [(f"SH-{index}", order) for index, order in enumerate(orders)]
    base = create_models(
        spark, sap_sales_orders=list(zip(orders)), transportation_tracking=shipments
    )
    merge_load(base, store, "base")
    fact_dir = tmp_path / "store" / "marts" / FACT
    files_before = set(fact_dir.rglob("*.parquet"))
    fact_df = merge_load(
        create_models(spark, carrier_invoices=[{"vbeln_ref": "1"}]), store, "invoice"
    )
    assert_same_rows(
        fact_df.select("sales_order_id", "invoice_count"), zip(orders, [None, 1, None])
    )
    assert len(files_before - set(fact_dir.rglob("*.parquet"))) == 1


def group_tracking_rows_by_key(data_dir, tmp_path):
    """Group typed workbook rows by key, oldest first, with their drop ID and record number.

    Rows with an incomplete key are grouped under None.
    """
    records = [
        (record, file.drop_id, record_no)
        for file in filter_accepted_files(read_reference_files(data_dir))
        if file.source is TRACKING
        for record_no, record in enumerate(file.records, start=1)
    ]
    # Staging leaves the last column unchanged, so use it to carry each row's index.
    indexed_records = [
        (*record[:-1], str(index)) for index, (record, *_) in enumerate(records)
    ]
    staged_rows = []
    for row in run_named_sql(
        "stg_shipments",
        write_tables(tmp_path / "tagged", {TRACKING.name: indexed_records}),
    ):
        record, *lineage = records[int(row.tracking_number)]
        staged_rows.append((*row[:-1], record[-1], *lineage))
    staged_rows.sort(key=lambda row: row[-2:])
    return group_by_key(
        staged_rows, lambda row: row[:2] if row[0] and row[1] is not None else None
    )


def test_upsert_keeps_latest_record_regardless_of_load_order(
    spark, data_dir, store, tmp_path
):
    rows_by_key = group_tracking_rows_by_key(data_dir, tmp_path)
    unkeyed_rows = rows_by_key.pop(None, [])
    latest_rows = [rows[-1] for rows in rows_by_key.values()]
    assert_same_rows(queries.tracking_upsert(spark, data_dir, store.root), latest_rows)

    old_drops_df = read_table(spark, data_dir, "landing_files").filter("drop_id < 4")
    replay_df = tracking.parse_tracking_workbooks(
        tracking.filter_eligible_workbooks(old_drops_df)
    )
    assert_same_rows(tracking.upsert_shipments(replay_df, store), latest_rows)
    quarantine_df = spark.read.schema(replay_df.schema).parquet(
        store.path("tracking", "set_aside")
    )
    assert_same_rows(quarantine_df.select(*replay_df.columns), unkeyed_rows)


def test_status_history(spark, data_dir, tmp_path):
    rows_by_key = group_tracking_rows_by_key(data_dir, tmp_path)
    rows_by_key.pop(None, None)
    expected = []
    for key, rows in rows_by_key.items():
        status_by_drop = {row[-2]: row[7] for row in rows}
        versions = [
            list(drops) for _, drops in groupby(status_by_drop, status_by_drop.get)
        ]
        end_drops = [drops[0] for drops in versions[1:]] + [None]
        expected += [
            (
                *key,
                version_no,
                status_by_drop[drops[0]],
                drops[0],
                end,
                end is None,
                len(drops),
            )
            for version_no, (drops, end) in enumerate(zip(versions, end_drops), start=1)
        ]
    assert_same_rows(queries.shipment_status_history(spark, data_dir), expected)
