"""Command line: `python -m waybill <command>`. A failed validation, test or check exits with 1."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from waybill.models.catalog import LAYERS, Models
from waybill.plans.build import build, ingest_and_build, run_and_record_tests
from waybill.plans.incremental import merge_load
from waybill.plans.ingest import DeliveryRejected, ingest, restore_files
from waybill.plans.lookups import load_lookups, remap_carriers
from waybill.plans.publish import (
    CATALOG_ENTRIES_TABLE,
    attach_store,
    register_temp_views,
    publish,
)
from waybill.plans.refresh import refresh
from waybill.quality import schema_tests
from waybill.quality.outcome import Outcome
from waybill.quality.reconciliation import reconcile_row_counts
from waybill.quality.suite import run_suite
from waybill.session import build_session
from waybill.sources.folders import read_deliveries, read_sheet_lines
from waybill.storage import Store
from waybill.streaming.deliveries import InboxIngest

QUERY_PACKAGES = (
    "sources",
    "models",
    "quality",
    "reports",
    "plans",
    "streaming",
    "learning",
)
MAX_DISPLAY_ROWS = 50

Arguments = argparse.Namespace
Result = DataFrame | Outcome | None


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of every package's `queries` module."""
    modules = [
        import_module(f"waybill.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _lookups(spark: SparkSession, args: Arguments) -> Result:
    """Load carrier_mapping.csv and warehouse_mapping.csv into the store."""
    return load_lookups(args.csv_dir, Store.at(spark, args.store))


def _ingest(spark: SparkSession, args: Arguments) -> Result:
    """Validate the deliveries in a folder, land them and overwrite the raw tables."""
    return ingest(
        read_deliveries(spark, args.inbox), Store.at(spark, args.store), args.strict
    )


def _build(spark: SparkSession, args: Arguments) -> Result:
    """Build the star schema from the store's raw tables, and test it."""
    store = Store.at(spark, args.store)
    built = build(Models.of_store(store), store, args.stop_after)
    return built.tests if built else None


def _run(spark: SparkSession, args: Arguments) -> Result:
    """Ingest, build, test and reconcile in one go."""
    files = read_deliveries(spark, args.inbox)
    return ingest_and_build(files, Store.at(spark, args.store), args.strict).tests


def _refresh(spark: SparkSession, args: Arguments) -> Result:
    """Load the deliveries that the store lacks, bring all its tables up to date and test them."""
    files = read_deliveries(spark, args.inbox)
    return refresh(files, Store.at(spark, args.store), args.strict).tests


def _restore(spark: SparkSession, args: Arguments) -> Result:
    """Write the landed files out again, byte for byte, into one folder per delivery."""
    return restore_files(Store.at(spark, args.store), args.folder)


def _test(spark: SparkSession, args: Arguments) -> Result:
    """Run the schema tests on the stored marts, or the tests that a file declares."""
    store = Store.at(spark, args.store)
    models = Models.as_built(store)
    if not args.tests:
        return run_and_record_tests(models, store).tests
    tests = schema_tests.read_tests(spark, models, args.tests)
    failing = schema_tests.materialize_failing_values(models, tests)
    store.write("audit", "failing_values", schema_tests.list_failures(failing, tests))
    return schema_tests.summarise_test_results(failing, tests)


def _check(spark: SparkSession, args: Arguments) -> Result:
    """Run the full quality suite on a built store, and store the findings."""
    store = Store.at(spark, args.store)
    return run_suite(Models.as_built(store), store)


def _reconcile(spark: SparkSession, args: Arguments) -> Result:
    """Trace row counts through a built store."""
    return reconcile_row_counts(Models.as_built(Store.at(spark, args.store)))


def _remap(spark: SparkSession, args: Arguments) -> Result:
    """Restate a built store from the CSV export of the carrier sheet."""
    return remap_carriers(
        read_sheet_lines(spark, args.sheet), Store.at(spark, args.store)
    )


def _merge(spark: SparkSession, args: Arguments) -> Result:
    """Merge a data folder of new raw rows into the store's raw tables and models."""
    load = Models.open(spark, args.data_dir).afresh()
    return merge_load(load, Store.at(spark, args.store), args.load_id)


def _watch(spark: SparkSession, args: Arguments) -> Result:
    """Append each delivery in a folder to the raw tables as soon as it is complete."""
    job = InboxIngest(args.inbox, Store.at(spark, args.store))
    job.start(args.every).awaitTermination()
    return job.current()


def _query(spark: SparkSession, args: Arguments) -> Result:
    """Run a named query on a data folder or a store."""
    outputs = {"output_dir": args.store} if args.store else {}
    result = discover_queries()[args.name](spark, args.data_dir, **outputs)
    return result.write.parquet(args.save) if args.save else result


def _sql(spark: SparkSession, args: Arguments) -> Result:
    """Run a SQL statement over the raw tables, lookups and models of a data folder or a store."""
    register_temp_views(spark, args.data_dir)
    if (store := Store.at(spark, args.data_dir)).has(*CATALOG_ENTRIES_TABLE):
        attach_store(store)
    result = spark.sql(args.statement)
    return result.write.parquet(args.save) if args.save else result


def _publish(spark: SparkSession, args: Arguments) -> Result:
    """Enter a store's models in the catalog, one database per layer, for reporting tools."""
    return publish(Store.at(spark, args.store), args.prefix)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="waybill", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(action: Callable, *positional: str) -> argparse.ArgumentParser:
        added = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        added.set_defaults(action=action)
        for name in positional:
            added.add_argument(name)
        return added

    command(_lookups, "csv_dir", "store")
    for loading in (
        command(action, "inbox", "store") for action in (_ingest, _run, _refresh)
    ):
        loading.add_argument(
            "--strict", action="store_true", help="load nothing if any file fails"
        )
    command(_build, "store").add_argument(
        "--stop-after", choices=LAYERS, help="last layer to build"
    )
    command(_restore, "store", "folder")
    command(_test, "store").add_argument(
        "--tests", help="TOML file of tests by model and column"
    )
    for action in (_check, _reconcile):
        command(action, "store")
    command(_remap, "sheet", "store")
    command(_merge, "data_dir", "store", "load_id")
    command(_watch, "inbox", "store").add_argument(
        "--every", help="keep running, e.g. '5 minutes'"
    )
    query = command(_query, "name", "data_dir")
    query.add_argument("--store", help="where a query that keeps tables writes them")
    for reading in (query, command(_sql, "statement", "data_dir")):
        reading.add_argument(
            "--save", help="write the result to this new folder, not the screen"
        )
    command(_publish, "store").add_argument(
        "--prefix", default="", help="for the database names"
    )
    commands.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    queries = discover_queries()
    if args.command == "list":
        for name, function in queries.items():
            print(f"{name:31}{function.__doc__}")
        return 0
    if args.command == "query":
        if args.name not in queries:
            parser.error(f"no query is named {args.name}; see the list command")
        if (
            args.store
            and "output_dir" not in inspect.signature(queries[args.name]).parameters
        ):
            parser.error(f"{args.name} keeps no tables; use --save for its result")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("waybill").setLevel(logging.INFO)
    try:
        result = args.action(build_session(args.master), args)
    except (DeliveryRejected, schema_tests.FaultyDeclaration) as rejection:
        logging.error(rejection)
        return 1
    if isinstance(result, Outcome):
        result.report.orderBy(result.report.columns).show(
            MAX_DISPLAY_ROWS, truncate=False
        )
        return 0 if result.passed else 1
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0
