"""Tests for the shuffle cost of the initial merge into an empty store."""

from tests.compare import assert_same_rows
from waybill.merging import MergeTable
from waybill.models.catalog import Models
from waybill.plans.incremental import merge_load


def test_initial_merge_shuffles_joined_rows_once(
    spark, awkward_dir, store, monkeypatch
):
    shuffled = []
    original_in_blocks = MergeTable._in_blocks

    def spy_in_blocks(table, df):
        shuffled.append(table.path.rpartition("/")[2])
        return original_in_blocks(table, df)

    monkeypatch.setattr(MergeTable, "_in_blocks", spy_in_blocks)
    models = Models.open(spark, awkward_dir)
    assert_same_rows(merge_load(models, store, "first"), models.fact)
    assert sorted(shuffled) == [
        "invoice_totals",
        "orders",
        "shipment_costs",
        "shipment_milestones",
    ]
