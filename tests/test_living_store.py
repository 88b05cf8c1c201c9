"""Tests that a store stays consistent across builds, merges, restatements and reloads.

All rows and files are synthetic test data.
"""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import TRACKING_HEADER
from tests.compare import assert_same_rows, run_named_sql
from tests.file_makers import build_csv, build_workbook
from tests.tables import create_df, write_tables
from tests.test_worked_examples import TABLES, order, make_posting
from waybill.cli import main, discover_queries
from waybill.models.catalog import MATERIALIZED_MODELS, Models
from waybill.models.marts import FACT
from waybill.plans import refresh as refreshing
from waybill.plans.build import CUBE, build, compare_tables
from waybill.plans.ingest import ingest, get_undeclared_column_values
from waybill.plans.lookups import remap_carriers, store_lookups
from waybill.sources.specs import EVENTS, INVOICES, LOOKUPS, ORDERS, SOURCES, TRACKING

EMPTY_TABLES = {source.name: [] for source in SOURCES}


def load_lookups(store, **overrides):
    tables = TABLES | overrides
    store_lookups(
        {name: create_df(store.spark, tables[name], name) for name in LOOKUPS}, store
    )


@pytest.fixture
def built(spark, store):
    load_lookups(store)
    for name in EMPTY_TABLES:
        store.write("raw", name, create_df(spark, TABLES[name], name))
    build(Models.of_store(store), store)
    discover_queries()["kpi_cube"](spark, store.root, store.root)
    return store


def drop(drop_id, *orders, extra=()):
    """Return the four landing file rows for a drop containing only the given order records."""
    contents = {
        ORDERS: build_csv(
            [[*extra, *ORDERS.required_headers], ["description"], *orders]
        ),
        EVENTS: build_csv([EVENTS.required_headers]),
        TRACKING: build_workbook({"Shipments": [TRACKING_HEADER], "Notes": []}),
        INVOICES: build_csv([INVOICES.required_headers]),
    }
    return [
        (4 * drop_id + index, drop_id, source.file_name, datetime(2025, 1, 1), content)
        for index, (source, content) in enumerate(contents.items())
    ]


def test_merges_after_build_propagate_to_tables_reports_and_catalog(
    spark, built, tmp_path
):
    first = {ORDERS.name: [order("G", "2.6.2024")]}
    second = {
        INVOICES.name: [make_posting("i3", "2", "3.6.2024", "7")],
        TRACKING.name: [("3", "C")],
    }
    for load_id, tables in (("first", first), ("second", second), ("first", first)):
        load_dir = write_tables(tmp_path / load_id, EMPTY_TABLES | tables)
        assert main(["merge", load_dir, built.root, load_id]) == 0
    updated_tables = {
        name: TABLES[name] + rows for name, rows in (first | second).items()
    }
    full_dir = write_tables(tmp_path / "all", TABLES | updated_tables)

    assert main(["publish", built.root, "--prefix", "merged_"]) == 0
    for layer, name in (*MATERIALIZED_MODELS, CUBE, ("staging", "stg_sales_orders")):
        assert_same_rows(
            spark.table(f"merged_{layer}.{name}"), run_named_sql(name, full_dir)
        )
    for name in ("kpi_delivery", "kpi_warehouse", "reconciliation"):
        assert_same_rows(
            discover_queries()[name](spark, built.root), run_named_sql(name, full_dir)
        )
    spark.sql(f"DROP TABLE merged_marts.{FACT}")
    statement = f"SELECT * FROM {FACT} INTERSECT ALL SELECT * FROM merged_marts.{FACT}"
    assert main(["sql", statement, built.root, "--save", f"{tmp_path}/fact"]) == 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/fact"), run_named_sql(FACT, full_dir)
    )


def test_reloads_require_rebuild_and_remap_updates_only_carriers(
    spark, built, tmp_path
):
    files = Path(built.path("marts", FACT)).rglob("*.parquet")
    date_stats = [
        pq.read_metadata(file).row_group(0).column(4).statistics for file in files
    ]
    assert sorted((stats.min.month, stats.max.month) for stats in date_stats) == [
        (2, 2),
        (3, 3),
    ]

    built.write(
        "raw", ORDERS.name, create_df(spark, [order("X", "1.1.2020")], ORDERS.name)
    )
    load_lookups(built, warehouse_mapping=[("0100", "OTHER")])
    original_dir = write_tables(tmp_path / "as built", TABLES)
    for name in ("kpi_delivery", "kpi_warehouse"):
        assert_same_rows(
            discover_queries()[name](spark, built.root),
            run_named_sql(name, original_dir),
        )

    carriers = [("heron", "NEW", "New", "Y")]
    sheet = list(
        enumerate(map(",".join, [LOOKUPS["carrier_mapping"], *carriers]), start=1)
    )
    remap_carriers(create_df(spark, sheet, "carrier_mapping_sheet"), built)
    remapped_dir = write_tables(
        tmp_path / "remapped", TABLES | {"carrier_mapping": carriers}
    )
    for name in (FACT, "kpi_cube"):
        assert_same_rows(built.read("marts", name), run_named_sql(name, remapped_dir))


def test_refresh_resumes_interrupted_load_and_skips_processed_drops(
    spark, store, monkeypatch
):
    def run_refresh(*drops):
        return refreshing.refresh(
            create_df(spark, sum(drops, []), "landing_files"), store
        )

    def fail_merge(*_):
        raise InterruptedError

    old = drop(1, ["A"])
    interrupted = drop(2, ["B"])
    new = drop(3, ["x", "C"], extra=["Note"])
    load_lookups(store)
    ingest(create_df(spark, old, "landing_files"), store)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refreshing, "merge_load", fail_merge)
        run_refresh(old, interrupted)
    run_refresh(old, interrupted, new)
    assert_same_rows(run_refresh(new).models.fact.select("sales_order_id"), zip("ABC"))
    raw_df = store.read("raw", ORDERS.name)
    assert_same_rows(
        raw_df.select("vbeln", "NOTE"), [("A", None), ("B", None), ("C", "x")]
    )


def test_raw_tables_preserve_undeclared_columns(spark, store):
    headers = ["note", " NOTE", "a.b`", "Blank", "file_id"]
    files = drop(1, ["", "hidden", "1.5", "NA", "7", "A"], extra=headers)
    files += drop(2, ["kept", "nameless", "B"], extra=["Note", ""])
    files += drop(3, ["rejected", "C"], extra=["Lost"])[:3]
    ingest(create_df(spark, files, "landing_files"), store)
    new_columns = ["A.B`", "BLANK", "FILE_ID", "NOTE"]
    assert store.read("raw", ORDERS.name).columns == [*ORDERS.columns, *new_columns]
    assert_same_rows(
        get_undeclared_column_values(store).drop("raw_table"),
        [("A", "A.B`", "1.5"), ("A", "FILE_ID", "7"), ("B", "NOTE", "kept")],
    )


def test_compare_tables_detects_corrupted_copy(spark):
    clean_df = create_df(spark, [("a",), ("a",), (None,), ("b",)], "value string")
    corrupted_df = create_df(spark, [("a",), (None,), ("B",)], "value string")
    assert_same_rows(compare_tables(clean_df, corrupted_df), [(4, 3, 3)])


def test_loads_data_tests_from_toml_and_logs_invalid_definitions(
    store, tmp_path, caplog
):
    def run_tests(config):
        Path(tmp_path, "tests.toml").write_text(config)
        return main(["test", store.root, "--tests", f"{tmp_path}/tests.toml"])

    load_lookups(store)
    assert run_tests("warehouse_mapping.warehouse_name = ['unique', 'not_null']") == 0
    only_inactive = (
        "carrier_mapping.active_flag = {kind = 'accepted_values', values = ['N']}"
    )
    assert run_tests(only_inactive) == 1
    expected_failures = [("carrier_mapping", "active_flag", "accepted_values", "Y", 1)]
    assert_same_rows(store.read("audit", "failing_values"), expected_failures)
    invalid_config = (
        "nowhere.a = 'unique'\n[carrier_mapping]\nb = 'unique'\nactive_flag = 'odd'"
    )
    assert run_tests(invalid_config) == 1
    assert all(
        error in caplog.text for error in ("model nowhere", "no column b", "test odd")
    )
