"""Test Hilbert curve invariants and range sharding by curve index."""

import zlib
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import array, octet_length, shiftright

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    table,
)
from waybill.llm import queries
from waybill.llm.ordering import with_row_index, with_exclusive_prefix_sum
from waybill.llm.sharding import assign_shards, hilbert_index, write_shards


def assert_contiguous_curve_ranges(rows):
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    counts = Counter(row.shard for row in rows)
    assert [row.slot for row in rows] == [
        n for count in counts.values() for n in range(count)
    ]
    assert all(prev.curve_index <= curr.curve_index for prev, curr in pairwise(rows))
    return counts


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    coordinates = [shiftright("id", bits * axis) % (1 << bits) for axis in range(axes)]
    grid = spark.range(1 << bits * axes).select(
        hilbert_index(coordinates, bits), array(*coordinates)
    )
    indexes, path = zip(*sorted(grid.collect()))
    assert indexes == tuple(range(len(path)))
    assert all(sum(abs(a - b) for a, b in zip(*step)) == 1 for step in pairwise(path))


def test_row_index_and_prefix_sum_handle_duplicate_keys(spark):
    numbers = spark.range(0, 3_000, 1, 6)
    df = numbers.selectExpr("if(id % 2 = 0, 7, id) AS key", "id % 5 AS amount")
    prefix_sums = with_exclusive_prefix_sum(
        with_row_index(df, ["key"], "at"), "at", "amount", "before"
    )
    result = prefix_sums.orderBy("at").collect()
    assert [row.at for row in result] == list(range(3_000)) and result[0].before == 0
    assert all(
        a.key <= b.key and a.before + a.amount == b.before for a, b in pairwise(result)
    )


def test_filter_on_any_dimension_skips_most_files(spark, tmp_path):
    grid = spark.range(4_096).selectExpr(
        "pow(id % 64, 3) AS x", "lpad(id div 64, 2, '0') AS y"
    )
    stored = write_shards(assign_shards(grid, ["x", "y"], 16), str(tmp_path / "shards"))
    assert_same_rows(stored.select("x", "y"), grid)
    row_groups = [
        pq.read_metadata(path).row_group(0)
        for path in tmp_path.glob("shards/*/*.parquet")
    ]
    for column, value in ((0, 8_000.0), (1, "40")):
        column_stats = [row_group.column(column).statistics for row_group in row_groups]
        assert (
            sum(stats.min <= value <= stats.max for stats in column_stats)
            == len(row_groups) / 4
        )


def test_write_shards_does_not_overwrite_existing_files(spark, tmp_path):
    empty_df = assign_shards(spark.range(0), ["id"], 2)
    assert write_shards(empty_df, str(tmp_path / "shards")).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(empty_df, str(tmp_path))
    assert (tmp_path / "shards/_SUCCESS").exists()


def test_shards_are_balanced_by_size(spark):
    docs = documents(
        spark,
        [(n, generate_text(n, n % 97) or None, "en", f"s{n % 5}") for n in range(800)],
    )
    rows = assign_shards(
        docs, ["source", "doc_id"], 7, size=octet_length("text")
    ).collect()
    assert_contiguous_curve_ranges(rows)
    sizes = [(row.shard, len((row.text or " ").encode())) for row in rows]
    target_size = sum(size for _, size in sizes) / 7
    max_row_size = max(size for _, size in sizes)
    assert all(
        abs(sum(size for s, size in sizes if s == n) - target_size) <= max_row_size
        for n in range(7)
    )


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS[:3]], ids=["empty", "fewer rows than shards"]
)
def test_small_tables_with_column_name_collisions(spark, rows):
    docs = documents(
        spark, rows, clashing=["shard", "slot", "curve_index", "axis", "rows"]
    )
    sharded = assign_shards(docs, ["lang", "n_chars"], 16).collect()
    assert list(assert_contiguous_curve_ranges(sharded).values()) == [1] * len(rows)


def test_sharding_query_distributes_rows_evenly_despite_duplicates(
    spark, small_dir, tmp_path
):
    rows = [
        *read_sample_rows(small_dir),
        *EDGE_CASE_ROWS,
        *[(5, "the same row", "en", "a")] * 110,
    ]
    pq.write_table(table(rows), tmp_path / "documents.parquet")
    result = queries.document_shards(spark, str(tmp_path)).collect()
    counts = assert_contiguous_curve_ranges(result)
    assert (
        list(counts) == list(range(16))
        and max(counts.values()) - min(counts.values()) <= 1
    )
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert_same_rows([row[:3] for row in result], expected)
    pq.write_table(table(rows[::-1]), tmp_path / "documents.parquet")
    assert_same_rows(queries.document_shards(spark, str(tmp_path)), result)
