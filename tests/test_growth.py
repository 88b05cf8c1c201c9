"""Tests that large tables are not broadcast when Spark underestimates their column-pruned size."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from tests.tables import settings
from waybill.models.catalog import Models
from waybill.quality import queries as quality
from waybill.reports import finance
from waybill.storage import materialize


def explain_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_broadcast_join_keys(df):
    return set(re.findall(r"BroadcastHashJoin \[(\w+)#", explain_plan(df)))


@pytest.fixture
def underestimated(spark):
    """Treat every table as too large to broadcast, though under Spark's broadcast threshold."""
    conf = {
        "spark.waybill.broadcast.maxBytes": "0",
        "spark.sql.autoBroadcastJoinThreshold": "10m",
    }
    with settings(spark, conf):
        yield


@pytest.mark.parametrize("hot", [{}, {"1": 0.3}])
def test_accruals_avoid_large_broadcasts(
    spark, awkward_dir, underestimated, monkeypatch, hot
):
    plans = []

    def spy_materialize(df):
        plans.append(explain_plan(df))
        return materialize(df)

    monkeypatch.setattr(finance, "materialize", spy_materialize)
    models = Models.open(spark, awkward_dir)
    finance.monthly_accruals(models.deliveries, models.stg_carrier_invoices, hot)
    # Only postings with hot (skewed) reference keys are broadcast.
    assert [plan.count("BroadcastHashJoin") for plan in plans] == [len(hot)]


def test_accepted_values_check_avoids_large_broadcasts(
    spark, awkward_dir, underestimated
):
    assert not get_broadcast_join_keys(quality.dq_accepted_values(spark, awkward_dir))


def test_single_column_fact_projection_avoids_large_broadcasts(
    spark, awkward_dir, underestimated
):
    assert not get_broadcast_join_keys(
        Models.open(spark, awkward_dir).fact.select("goods_issue_at")
    )
