"""End-to-end CLI tests, from source files to reports."""

from pathlib import Path

import pytest

from tests.awkward import CARRIER_CSV_LINES, generate_edge_case_tables
from tests.compare import assert_same_rows, run_named_sql
from tests.file_makers import build_csv
from tests.plain_files import raw_tables
from tests.tables import settings, write_tables
from waybill.cli import main, discover_queries
from waybill.models.marts import FACT
from waybill.session import build_session
from waybill.sources.specs import LOOKUPS, ORDERS, SOURCES, TRACKING
from waybill.storage import Store

LOOKUP_ROWS = {
    "carrier_mapping": [("Heron", "HRN", "Heron Freight", "Y")],
    "warehouse_mapping": [("0100", "W1", "North", "North / Hub")],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("files")
    for _, drop_id, name, _, content in generate_edge_case_tables()["landing_files"]:
        path = Path(base_dir, "inbox", f"drop-{drop_id}", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    for name, rows in LOOKUP_ROWS.items():
        Path(base_dir, f"{name}.csv").write_bytes(build_csv([LOOKUPS[name], *rows]))
    Path(base_dir, "sheet.csv").write_text("\r\n".join(CARRIER_CSV_LINES), "utf-8-sig")
    return base_dir


def test_pipeline_end_to_end(spark, folder, awkward_dir, store, tmp_path):
    loaded_dir = write_tables(
        tmp_path / "loaded", raw_tables(awkward_dir) | LOOKUP_ROWS
    )
    assert main(["lookups", str(folder), store.root]) == 0
    assert main(["ingest", f"{folder}/inbox", store.root, "--strict"]) == 1
    assert not store.has("raw", ORDERS.name)

    assert main(["run", f"{folder}/inbox", store.root]) == 1
    assert_same_rows(store.read("marts", FACT), run_named_sql(FACT, loaded_dir))
    assert main(["check", store.root]) == 1
    assert_same_rows(
        store.read("quality", "summary"), run_named_sql("dq_summary", loaded_dir)
    )
    assert_same_rows(
        store.read("quality", "dq_unique"), run_named_sql("dq_unique", loaded_dir)
    )
    for name in ("kpi_delivery", "kpi_warehouse", "lane_carrier_ranking"):
        assert main(["query", name, store.root, "--save", f"{tmp_path}/{name}"]) == 0
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{name}"), run_named_sql(name, loaded_dir)
        )

    assert main(["remap", f"{folder}/sheet.csv", store.root]) == 0
    cleaned_rows = [
        row[:4] for row in run_named_sql("clean_carrier_lookup", awkward_dir)
    ]
    assert_same_rows(store.read("lookups", "carrier_mapping"), cleaned_rows)


def test_valid_data_passes_all_tests_and_checks(spark, folder, tmp_path, capsys):
    tables = dict.fromkeys((source.name for source in SOURCES), []) | LOOKUP_ROWS
    tables[ORDERS.name] = [{"vbeln": "1", "erdat": "1.3.2024", "werks": "0100"}]
    tables[TRACKING.name] = [
        ("SH-7", "1", "Heron", "3/2/2024", None, None, "900", "In Transit")
    ]
    data_dir = write_tables(tmp_path / "data", tables)
    store = Store(spark, f"{tmp_path}/store")
    for source in SOURCES:
        store.write(
            "raw", source.name, spark.read.parquet(f"{data_dir}/{source.name}.parquet")
        )
    assert main(["lookups", str(folder), store.root]) == 0
    assert main(["build", store.root, "--stop-after", "intermediate"]) == 0
    assert not store.has("marts", FACT)
    for command in ("build", "test", "check", "reconcile"):
        assert main([command, store.root]) == 0
    assert "final grain" in capsys.readouterr().out
    merged_store = Store(spark, f"{tmp_path}/merged")
    assert main(["merge", data_dir, merged_store.root, "first"]) == 0
    assert_same_rows(merged_store.read("marts", FACT), store.read("marts", FACT))


def test_sql_resolves_raw_tables_and_models_by_name(spark, small_dir, tmp_path):
    statement = f"SELECT (SELECT count(*) FROM {ORDERS.name}) AS raw, count(*) AS fact FROM {FACT}"
    assert main(["sql", statement, small_dir, "--save", f"{tmp_path}/counts"]) == 0
    counts = {
        row.stage_no: row.row_count
        for row in run_named_sql("reconciliation", small_dir)
    }
    assert_same_rows(spark.read.parquet(f"{tmp_path}/counts"), [(counts[1], counts[7])])


def test_publish_refreshes_tables_and_rejects_different_store(spark, folder, tmp_path):
    store = Store(spark, f"{tmp_path}/our store")
    other = Store(spark, f"{tmp_path}/other")
    for root in (store.root, other.root):
        assert main(["lookups", str(folder), root]) == 0
    assert main(["publish", store.root, "--prefix", "test_"]) == 0
    assert_same_rows(
        spark.table("test_lookups.carrier_mapping"), LOOKUP_ROWS["carrier_mapping"]
    )

    store.write(
        "lookups", "carrier_mapping", other.read("lookups", "carrier_mapping").limit(0)
    )
    assert main(["publish", store.root, "--prefix", "test_"]) == 0
    assert spark.table("test_lookups.carrier_mapping").isEmpty()
    with pytest.raises(ValueError, match="is not the table at"):
        main(["publish", other.root, "--prefix", "test_"])


def test_watch_loads_complete_drops_exactly_once(folder, awkward_dir, store):
    for _ in range(2):
        assert main(["watch", f"{folder}/inbox", store.root]) == 0
    loaded_df = store.read("raw", ORDERS.name).select(*ORDERS.columns)
    assert_same_rows(loaded_df, raw_tables(awkward_dir)[ORDERS.name])


def test_file_queries_accept_inbox_and_streams_accept_store(
    spark, folder, awkward_dir, store
):
    queries = discover_queries()
    inbox = f"{folder}/inbox"
    expected_df = queries["validate_source_files"](spark, awkward_dir)
    assert_same_rows(queries["validate_source_files"](spark, inbox), expected_df)
    manifests = (
        queries["landing_manifest"](spark, source) for source in (inbox, awkward_dir)
    )
    assert_same_rows(*[df.select("drop_id", "file_name", "sha256") for df in manifests])

    assert main(["watch", inbox, store.root]) == 0
    streamed_df = queries["stream_milestones"](spark, store.root)
    assert not streamed_df.isEmpty()
    assert_same_rows(streamed_df, queries["shipment_milestones"](spark, store.root))


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_docs_list_every_query_with_description():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    for name, query in discover_queries().items():
        assert f"| `{name}` | {query.__doc__} |" in text


def test_build_session_preserves_user_config(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5m"}):
        assert build_session().conf.get("spark.sql.autoBroadcastJoinThreshold") == "5m"


@pytest.mark.parametrize(
    "arguments", [["nothing", "data"], ["dim_date", "data", "--store", "out"]]
)
def test_invalid_query_arguments_exit_with_error_message(arguments, capsys):
    with pytest.raises(SystemExit):
        main(["query", *arguments])
    assert arguments[0] in capsys.readouterr().err
