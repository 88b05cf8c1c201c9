"""Test column pruning, scan counts and shuffle counts in the physical plans for large tables."""

import re

import pytest

from tests.tables import settings
from waybill.models.catalog import Models
from waybill.quality import queries as quality
from waybill.reports import queries as reports
from waybill.sources import queries as sources

# The JVM interprets larger methods instead of JIT-compiling them, which is many times slower.
JIT_LIMIT_BYTES = 8000


@pytest.fixture(autouse=True)
def planned_for_large_tables(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def get_scanned_columns(plan_text):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan_text)
    return [re.findall(r"(\w+)#", scan) for scan in scans]


def test_fact_scans_each_table_once_and_broadcasts_only_lookups(spark, small_dir, plan):
    plan_text = plan(Models.open(spark, small_dir).fact)
    assert len(get_scanned_columns(plan_text)) == 6
    assert plan_text.count("BroadcastExchange") == 2
    assert plan_text.count("Exchange hashpartitioning") == 5
    assert "sgtxt" not in plan_text and "tracking_number" not in plan_text


def test_skew_join_shuffles_non_hot_orders_only_once(spark, small_dir, plan):
    models = Models.open(spark, small_dir)
    models.hot_orders, models.hot_references = {"0099000417": 0.3}, {"": 0.3}
    non_hot, hot = (
        plan(models.fact.filter("sales_order_id > '00'"))
        .split("Union", 1)[1]
        .split("BroadcastHashJoin [sales_document_id", 1)
    )
    # Orders, scan events and shipments are each shuffled once; the join output is not reshuffled.
    assert non_hot.count("Exchange hashpartitioning(sales_document_id") == 3
    assert "GreaterThan(vbeln,00)" in non_hot and "EqualTo(vbeln,0099000417)" in hot


def test_delivery_report_does_not_read_events_or_invoices(spark, small_dir, plan):
    plan_text = plan(reports.kpi_delivery(spark, small_dir))
    assert "confirm_ts" not in plan_text and "vbeln_ref" not in plan_text
    assert plan_text.count("Exchange hashpartitioning") == 3


def test_accepted_values_check_prunes_orders_to_id_column(spark, small_dir, plan):
    assert ["vbeln"] in get_scanned_columns(
        plan(quality.dq_accepted_values(spark, small_dir))
    )


@pytest.mark.parametrize("query", [quality.run_schema_tests, quality.reconciliation])
def test_fact_is_computed_once_for_multiple_counts(spark, small_dir, plan, query):
    scans = get_scanned_columns(plan(query(spark, small_dir)))
    assert sum("order_ref" in columns for columns in scans) == 1


def test_orphan_detection_uses_no_joins(spark, small_dir, plan):
    assert "Join" not in plan(quality.dq_relationships(spark, small_dir))


def test_validation_shuffles_results_not_file_contents(spark, small_dir, plan):
    plan_text = plan(sources.validate_source_files(spark, small_dir))
    assert sum("content" in columns for columns in get_scanned_columns(plan_text)) == 2
    assert plan_text.count("Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [quality.dq_not_null, quality.parse_failures, reports.lane_carrier_ranking],
    ids=lambda query: query.__name__,
)
def test_generated_parsing_code_stays_below_jit_limit(spark, small_dir, plan, query):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan(query(spark, small_dir), "codegen")
    )
    assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES
