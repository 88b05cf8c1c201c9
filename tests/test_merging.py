"""Tests that table loads are applied exactly once, even when a run is interrupted."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows
from tests.tables import LARGE_INPUT_CONF, create_df, settings
from waybill import merging
from waybill.merging import AppendTable, MergeTable, id_range
from waybill.settings import BLOCK_RANGES

SCHEMA = "id string, amount bigint"


class SimulatedFailure(Exception):
    pass


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("amount").alias("amount"))


@pytest.fixture
def open_table(spark, tmp_path):
    def make_table(table_cls=MergeTable):
        layout = (
            ["id", partial(id_range, digits=1)]
            if table_cls is MergeTable
            else [id_range("id", 1)]
        )
        return table_cls(
            spark, str(tmp_path / "table"), StructType.fromDDL(SCHEMA), *layout
        )

    return make_table


@pytest.fixture
def load(spark, open_table):
    return lambda rows, load_id: open_table().fold_in(
        create_df(spark, rows, SCHEMA), add_up, load_id
    )


def test_merge_is_idempotent_per_load_id(open_table, load):
    assert open_table().read().isEmpty()
    loads = {
        "empty": [],
        "first": [("11", 1), (None, 2)],
        "second": [("11", 10), ("21", 5), (None, 3)],
    }
    for load_id in [*loads, "first", "second"]:
        load(loads[load_id], load_id)
    load([], "also-empty")
    assert_same_rows(open_table().read(), [("11", 11), ("21", 5), (None, 5)])


def test_merge_rewrites_only_affected_partitions(tmp_path, load):
    load([("11", 1), ("21", 1), ("31", 1)], 0)
    before = set(Path(tmp_path, "table").rglob("*.parquet"))
    assert_same_rows(load([("12", 1)], 1), [("11", 1), ("12", 1)])
    assert len(before) == 3
    assert len(before & set(Path(tmp_path, "table").rglob("*.parquet"))) == 2


def test_write_volume_for_new_ids_does_not_grow_with_history(
    spark, tmp_path, open_table
):
    def create_ids_df(start, count, step=1):
        range_df = spark.range(start, start + count * step, step, 1)
        return range_df.selectExpr("string(id) AS id", "1L AS amount")

    def get_file_sizes():
        return {
            file: file.stat().st_size
            for file in Path(tmp_path, "table").rglob("*.parquet")
        }

    open_table().create(create_ids_df(0, 30, step=10_240))
    initial_files = get_file_sizes()
    bytes_replaced = []
    bytes_written = []
    for batch in range(20):
        before = get_file_sizes()
        open_table().fold_in(create_ids_df(1_000_000 + 10 * batch, 15), add_up, batch)
        after = get_file_sizes()
        bytes_replaced.append(
            sum(before[file] for file in before.keys() - after.keys())
        )
        bytes_written.append(sum(after[file] for file in after.keys() - before.keys()))
    assert initial_files.keys() <= get_file_sizes().keys()
    assert all(
        max(sizes[1:]) < 1.2 * min(sizes[1:])
        for sizes in (bytes_replaced, bytes_written)
    )


def test_id_range_uses_numeric_part_of_malformed_ids(spark):
    expected_ranges = dict.fromkeys(
        ["0100000945", "100000945", " 0100099999 ", "3/0100000945-2"], 1000
    )
    expected_ranges |= {"0100100000": 1001, "00000": 0, "945": 0, "TBD": 0, None: 0}
    ids_df = create_df(spark, list(zip(expected_ranges)), "id string")
    assert_same_rows(ids_df.select("id", id_range("id")), expected_ranges.items())


def test_table_keeps_partition_width_after_config_change(spark, open_table, load):
    with settings(spark, {BLOCK_RANGES.name: "3"}):
        load([("11", 1), ("21", 1)], 0)
    load([("11", 1), ("21", 1)], 1)
    assert_same_rows(open_table().read(), [("11", 2), ("21", 2)])


@pytest.mark.parametrize("marker", ["_ready-1", "merged/1"])
@pytest.mark.parametrize("next_loads", [(1, 2), (2, 1)])
def test_interrupted_merge_recovers_without_data_loss_or_double_counting(
    monkeypatch, open_table, load, marker, next_loads
):
    loads = [[("11", 1), ("21", 1)], [("11", 10), ("31", 10)], [("11", 100)]]
    original_touch = merging.touch

    def fail_at_marker(spark, path):
        if path.endswith(marker):
            raise SimulatedFailure
        original_touch(spark, path)

    load(loads[0], 0)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(merging, "touch", fail_at_marker)
        load(loads[1], 1)
    for load_id in next_loads:
        load(loads[load_id], load_id)
    assert_same_rows(open_table().read(), [("11", 111), ("21", 1), ("31", 10)])


def test_retry_restores_partition_corrupted_during_overwrite(
    tmp_path, monkeypatch, open_table, load
):
    def corrupt_files_and_fail(*_):
        for file in Path(tmp_path, "table").rglob("*.parquet"):
            file.write_bytes(b"")
        raise SimulatedFailure

    load([("11", 1), ("12", 1)], 0)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(MergeTable, "_replace_partitions", corrupt_files_and_fail)
        load([("11", 10)], 1)
    load([("11", 10)], 1)
    assert_same_rows(open_table().read(), [("11", 11), ("12", 1)])


def test_rejects_path_traversal_in_load_id(load):
    with pytest.raises(ValueError, match="load id"):
        load([], "../elsewhere")


@pytest.mark.parametrize("size", [{}, LARGE_INPUT_CONF], ids=["small", "large"])
def test_append_deduplicates_rows_across_loads_and_replays(spark, open_table, size):
    def append(rows, load_id):
        return open_table(AppendTable).append_unseen(
            create_df(spark, rows, SCHEMA), load_id
        )

    first_batch = [("11", 1), (None, None)]
    second_batch = [("11", 2), ("21", None)]
    with settings(spark, size):
        for _ in range(2):
            assert_same_rows(append(first_batch * 2, 0), first_batch)
        for _ in range(2):
            assert_same_rows(append(first_batch + second_batch * 2, 1), second_batch)
        assert_same_rows(append(first_batch, 2), [])
    assert_same_rows(
        open_table(AppendTable).read().drop("load_id"), first_batch + second_batch
    )
