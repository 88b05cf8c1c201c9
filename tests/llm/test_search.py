"""Test dual-tree search against brute-force scoring of all pairs."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_matches_sql, assert_same_rows
from waybill.llm import queries
from waybill.llm.cover_tree import DualTreeSearch, build_cover_tree
from waybill.llm.search import VectorIndex, to_fixed_point, top_k_inner_product
from waybill.llm.statements import NEAREST_VECTORS_SQL

RNG = np.random.default_rng(0)
CENTRES = RNG.integers(-1_000, 1_000, (12, 16))
POINTS = {
    "scattered": RNG.integers(-200, 200, (1_500, 64)),
    "clustered": CENTRES[RNG.integers(0, 12, 6_000)]
    + RNG.integers(-20, 20, (6_000, 16)),
    "full of ties": RNG.integers(-1, 2, (1_500, 2)),
    "all equal": np.zeros((700, 3), np.int64),
    "beyond doubles": 10**9 + RNG.integers(0, 3, (600, 4)),
}


def brute_force_top_k(points, query_id, k):
    scores = (points @ points[query_id]).tolist()
    ranked = sorted(
        (-score, vec_id) for vec_id, score in enumerate(scores) if vec_id != query_id
    )
    return [(vec_id, -neg_score) for neg_score, vec_id in ranked[:k]]


def expected_rankings(points, query_ids, k):
    return [
        (q, n + 1, *hit)
        for q in query_ids
        for n, hit in enumerate(brute_force_top_k(points, q, k))
    ]


def vectors(spark, points):
    """Build a vector DataFrame with dummy columns that collide with the search's internal names."""
    df = spark.createDataFrame(
        pa.table({"vec_id": range(len(points)), "vector": list(points)})
    )
    return df.withColumns(
        dict.fromkeys(["score", "cell", "floor", "query_id"], lit("junk"))
    )


@pytest.mark.parametrize("kind", POINTS)
def test_search_matches_brute_force(kind):
    points = POINTS[kind]
    ids = np.random.default_rng(1).permutation(len(points))
    query_ids = ids[:300]
    search = DualTreeSearch(query_ids, points[query_ids], ids, points[ids], 10)
    for query_id, neighbour_ids, scores in zip(query_ids, search.ids, search.scores):
        assert list(zip(neighbour_ids, scores)) == brute_force_top_k(
            points, query_id, 10
        )
    if kind == "clustered":
        assert search.pairs_scored < len(query_ids) * len(points) / 4


def test_children_partition_parent_and_lie_within_its_radius():
    points = POINTS["clustered"]
    nodes = [build_cover_tree(points, np.arange(len(points)))]
    for node in nodes:
        assert (
            np.linalg.norm(points[node.members] - node.centre, axis=1).max()
            <= node.radius
        )
        if node.children:
            child_members = np.concatenate([child.members for child in node.children])
            assert sorted(child_members) == sorted(node.members)
        nodes += node.children


def test_min_score_prunes_search_and_keeps_ties():
    points = POINTS["clustered"]
    ids = np.arange(len(points))
    query_ids = np.arange(100)
    expected = [brute_force_top_k(points, query_id, 10) for query_id in query_ids]
    min_scores = np.array([hits[2][1] for hits in expected])
    search = DualTreeSearch(query_ids, points[query_ids], ids, points, 10, min_scores)
    for hits, min_score, neighbour_ids, found_mask in zip(
        expected, min_scores, search.ids, search.found
    ):
        assert neighbour_ids[found_mask].tolist() == [
            vec_id for vec_id, score in hits if score >= min_score
        ]
    assert (
        search.pairs_scored
        < DualTreeSearch(query_ids, points[query_ids], ids, points, 10).pairs_scored
    )


@pytest.mark.parametrize("kind", POINTS)
def test_partitioned_search_matches_brute_force(spark, kind):
    points = POINTS[kind][:400]
    df = vectors(spark, points)
    result = top_k_inner_product(
        df.filter("vec_id % 3 = 0"), df, 4, block_rows=50, max_cells=5
    )
    assert_same_rows(result, expected_rankings(points, range(0, 400, 3), 4))


def test_search_prunes_distant_cells(spark):
    points = POINTS["clustered"]
    df = vectors(spark, points)
    index = VectorIndex.build(df, 200, max_cells=12)
    query_df = df.filter("vec_id % 50 = 0")
    assert index.cells.rows.sum() == len(points)
    candidate_counts = [
        index.cells.rows[row.cells].sum()
        for row in index.first_pass(query_df, 5).collect()
    ]
    assert np.mean(candidate_counts) < len(points) / 6
    assert_same_rows(
        index.search(query_df, 5),
        expected_rankings(points, range(0, len(points), 50), 5),
    )


def test_cell_skewed_by_duplicate_vectors_is_split_into_blocks(spark):
    points = POINTS["scattered"].copy()
    points[::3] = points[0]
    index = VectorIndex.build(vectors(spark, points), 100, max_cells=15)
    blocks = index.vectors.groupBy("cell", "data_block").count().collect()
    assert index.cells.rows.max() >= 500 and max(row["count"] for row in blocks) < 150


@pytest.mark.parametrize("block_rows", [1, 100])
def test_handles_edge_case_vectors(spark, block_rows):
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e30, 1.0],
        [1e10, 1.0],
    ]
    rows = [
        *[(0, [1.0, -0.75])] * 2,
        *[(1, [2.0, 1.0])] * 2,
        (2, [3.0]),
        (3, []),
        (None, [9.0, 0.0]),
        *enumerate(invalid_vectors, 100),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    df = df.withColumn("vector", to_fixed_point("embedding", 2))
    result = top_k_inner_product(
        df.filter("vec_id = 0 OR vec_id >= 100"), df, 10, block_rows
    )
    assert_same_rows(result, [(0, 1, 2, 12), (0, 2, 1, 4), (0, 3, 1, 4), (0, 4, 3, 0)])


def test_empty_tables(spark):
    df = vectors(spark, POINTS["scattered"][:20])
    assert top_k_inner_product(df, df.limit(0), 10).isEmpty()
    assert top_k_inner_product(df.limit(0), df, 10).isEmpty()


def test_query_matches_reference_sql(spark, large_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, large_dir), NEAREST_VECTORS_SQL, large_dir
    )
