"""Test the large-input code paths of the operators against brute-force reference results."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import asc, spark_partition_id

from tests.brute_force import clip
from tests.compare import assert_same_rows
from tests.tables import LARGE_INPUT_CONF, create_df, settings
from waybill.operators import skew
from waybill.operators.clipping import get_clipped_rows, clipping_limits
from waybill.operators.components import connected_components
from waybill.operators.frequent import find_heavy_hitters
from waybill.operators.ordered import exact_quantiles, sequence_rows, join_as_of
from waybill.storage import materialize


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(scope="module")
def many(spark):
    """Skewed join input: a third of the rows share a matched key and a third an unmatched key."""
    rows = (
        [("hot", 0)] * 900 + [("stray", 1)] * 900 + [(f"k{n}", n) for n in range(800)]
    )
    return materialize(
        create_df(spark, rows + [(None, 2)] * 100, "key string, a bigint").repartition(
            4
        )
    )


@pytest.fixture(scope="module")
def one(spark):
    keys = ["hot", "lonely", None, *(f"k{n}" for n in range(0, 800, 2))]
    return create_df(
        spark, [(key, f"of {key}") for key in keys], "key string, b string"
    )


def test_hot_keys_are_detected_only_above_size_threshold(spark, many):
    assert sorted(skew.detect_hot_keys(many, "key")) == ["hot", "stray"]
    with settings(spark, {"spark.waybill.hotKeys.minBytes": "1000000"}):
        assert skew.detect_hot_keys(many, "key") == {}


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_many_to_one_skew_join_matches_standard_join(many, one, how):
    assert_same_rows(
        skew.join_many_to_one(many, one, "key", how), many.join(one, "key", how)
    )


def test_one_to_many_skew_join_matches_standard_left_join(many, one):
    assert_same_rows(
        skew.join_one_to_many(one, many, "key"), one.join(many, "key", "left")
    )


def test_duplicate_hot_key_rows_are_distributed_by_input_partition(many, one):
    joined_df = skew.join_one_to_many(one, many.repartition(64), "key")
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows if row.key == "hot").values()) < 300


@pytest.mark.parametrize("limit", ["-1", "1000000"], ids=["large", "small"])
def test_duplicate_lookup_key_resolves_to_minimum_row_at_any_size(spark, limit):
    df = create_df(spark, [("a",), ("b",)], "key string")
    lookup_df = create_df(
        spark, [("a", None), ("a", "y"), ("a", "x")], "key string, value string"
    )
    with settings(spark, {"spark.waybill.broadcast.maxBytes": limit}):
        assert_same_rows(
            skew.join_lookup(df, lookup_df, "key"), [("a", "x"), ("b", None)]
        )


def test_filter_by_keys_distinguishes_null_from_empty_string(spark):
    df = create_df(
        spark, [(None,), (None,), ("",), ("a",), ("a",), ("b",)], "key string"
    )
    keys_df = create_df(spark, [(None,), ("a",)], "key string")
    assert_same_rows(
        skew.filter_by_keys(df, keys_df, "key"), [(None,), (None,), ("a",), ("a",)]
    )
    assert_same_rows(skew.filter_by_keys(df, keys_df, "key", "anti"), [("",), ("b",)])


def test_sequence_is_continuous_across_hot_key_ranges(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hotter", f"k{n % 90}"]), rng.randrange(400))
        for n in range(900)
    ]
    expected = []
    for key in {key for key, _ in rows}:
        times = sorted({time for row_key, time in rows if row_key == key})
        expected += zip([key] * len(times), times, range(1, 999), [*times[1:], None])
    df = create_df(spark, [*rows, (None, 1)], "key string, time bigint")
    sequenced_df = sequence_rows(df, "key", [asc("time")], ["time"])
    assert_same_rows(
        sequenced_df.select("key", "time", "position", "next.time"), expected
    )


def test_as_of_join_matches_latest_entry_on_or_before_day(spark):
    rng = random.Random(0)
    history = [
        (key, day, f"{key} {day}")
        for key in ("a", "", None)
        for day in (None, 3, 4, 20)
    ]
    rows = [
        (rng.choice(["a", "", "b", None]), rng.choice([None, *range(25)]))
        for _ in range(300)
    ]
    rows += [("a", 19)] * 150

    def get_latest(key, day):
        days = [
            start for start in (3, 4, 20) if key in ("a", "") and start <= (day or 0)
        ]
        return f"{key} {max(days)}" if days else None

    schema = "key string, day int"
    dfs = create_df(spark, rows, schema), create_df(
        spark, history, f"{schema}, entry string"
    )
    assert_same_rows(
        join_as_of(*dfs, ["key"], "day"), [(*row, get_latest(*row)) for row in rows]
    )


def test_quantiles_use_nearest_rank_method(spark):
    rows = [
        ("ten", 1, 5),
        ("ten", 2, 4),
        ("ten", 3, 1),
        ("eleven", 1, 9),
        ("eleven", 7, 2),
    ]
    histogram_df = create_df(spark, rows, "key string, value int, count bigint")
    probabilities = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    quantiles_df = exact_quantiles(histogram_df, ["key"], "value", probabilities)
    assert_same_rows(quantiles_df, [("ten", 1, 2), ("eleven", 1, 7)])


def test_heavy_hitter_threshold_is_inclusive(spark):
    values = ["on"] * 20 + ["under"] * 19 + [""] * 700 + [str(n) for n in range(1261)]
    df = create_df(
        spark, [(value,) for value in values + [None] * 5000], "id string"
    ).repartition(5)
    assert_same_rows(
        find_heavy_hitters(df, "id", 0.01), [("on", 2000, 20), ("", 2000, 700)]
    )


def test_connected_components_of_paths_stars_and_cycles(spark):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(range(100), range(1, 101)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2150, leaf) for leaf in range(2000, 2300)),
        *((rng.randrange(3000, 3150), rng.randrange(3000, 3150)) for _ in range(110)),
        (4000, 4000),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]
    edges_df = create_df(spark, [*edges, (5, None)], "one bigint, other bigint")
    assert_same_rows(connected_components(edges_df), expected)


@pytest.mark.parametrize("ends", [3, 1000])
def test_clipping_is_exact_regardless_of_tail_size(spark, ends, tmp_path, monkeypatch):
    rng = random.Random(0)
    groups = {
        "exactly on the limit": [5] * 9 + [10**6],
        "just beyond it": [5] * 10 + [6],
        "all equal": [7] * 30,
        "too close for doubles": [2**63 - 2] * 20 + [2**63 - 1],
        "negative": [-(2**63)] + list(range(-20, 20)),
        "nested errors": [100, 101] * 20 + [10**power for power in range(3, 12)],
        "both tails": [
            round(rng.gauss(0, 10) / (rng.random() + 0.1)) for _ in range(300)
        ],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    expected = []
    for name, values in groups.items():
        passes, mean = clip(values)
        expected += [
            (name, value, mean, passes[value]) for value in values if value in passes
        ]
    df = create_df(spark, rows, "name string, cost bigint")
    monkeypatch.setattr("waybill.storage._shared_folder", lambda _: str(tmp_path))
    limits_df = clipping_limits(df, ["name"], "cost", ends=ends)
    assert_same_rows(get_clipped_rows(df, limits_df, ["name"], "cost"), expected)
    assert len(list(tmp_path.iterdir())) == 1, "only the result stays in scratch space"
