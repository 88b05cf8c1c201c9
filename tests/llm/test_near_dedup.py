"""Tests for near-duplicate grouping against exact all-pairs Jaccard similarity of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_text,
    read_sample_rows,
    write_sample_with_edge_cases,
    words,
)
from waybill.llm import near_dedup, queries
from waybill.llm.minhash import BBitMinHash
from waybill.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from waybill.llm.statements import NEAR_DUPLICATES_SQL


def shingles(text):
    tokens = words(lower_ascii(text))
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def expected_groups(rows, threshold_pct):
    shingle_sets = {row[0]: shingles(row[1]) for row in rows}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        sizes = len(shingle_sets[left]), len(shingle_sets[right])
        if (
            components[left] != components[right]
            and 100 * min(sizes) >= threshold_pct * max(sizes) > 0
        ):
            intersection_size = len(shingle_sets[left] & shingle_sets[right])
            if 100 * intersection_size >= threshold_pct * (
                sum(sizes) - intersection_size
            ):
                min_id, max_id = sorted((components[left], components[right]))
                components = {
                    doc_id: min_id if old_id == max_id else old_id
                    for doc_id, old_id in components.items()
                }
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in components.items()
    ]


def make_distinct_shingle_text(prefix, start, n_shingles):
    """Build a text with `n_shingles` shingles, all distinct."""
    return " ".join(f"{prefix}{i}" for i in range(start, start + n_shingles + 4))


def test_groups_transitive_chains_clusters_and_pairs_at_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", 1 << 14)
    rng = random.Random(0)

    def apply_random_edits(text, n_edits):
        tokens = text.split()
        for i in rng.choices(range(0, len(tokens), 6), k=n_edits):
            tokens[i] = rng.choice(["x", "y"])
        return " ".join(tokens)

    texts = [
        *[
            make_distinct_shingle_text("at", 0, 85),
            make_distinct_shingle_text("AT", 0, 100),
        ],
        *[
            make_distinct_shingle_text("under", 0, 84),
            make_distinct_shingle_text("under", 0, 100),
        ],
        *[make_distinct_shingle_text("chain", 7 * n, 100) for n in range(25)],
        *[
            apply_random_edits(generate_text("family", 150), rng.randint(0, 5))
            for _ in range(200)
        ],
        *[
            f"{generate_text('passage', 120)} {generate_text(n, rng.randint(2, 40))}"
            for n in range(80)
        ],
        *["a b", "A\tB", "a b c", "É", "é"],
    ]
    rows = list(zip(rng.sample(range(-50, 1_000), len(texts)), texts))
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows), 0.85), expected_groups(rows, 85)
    )


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_similarity_estimate_corrects_for_hash_collisions(spark, bits):
    minhash = BBitMinHash(bits=bits)
    pairs = [
        (
            similarity,
            make_distinct_shingle_text(f"{n}-", 0, 90),
            make_distinct_shingle_text(f"{n}-", shift, 90),
        )
        for similarity, shift in ((0.0, 90), (0.5, 30), (0.8, 10), (1.0, 0))
        for n in range(100)
    ]
    signatures_df = spark.createDataFrame(
        pairs, "similarity double, a string, b string"
    ).withColumns({name: minhash.sketch(name)["signature"] for name in "ab"})
    estimate = minhash.estimate(col("a"), col("b"))
    a, b, spark_estimates = map(
        np.array, zip(*signatures_df.select("a", "b", estimate).collect())
    )
    assert minhash.estimate(a.T, b.T) == pytest.approx(spark_estimates)
    summary_df = signatures_df.groupBy("similarity").agg(avg(estimate), F.min(estimate))
    for similarity, mean_estimate, min_estimate in summary_df.collect():
        assert mean_estimate == pytest.approx(similarity, abs=0.025)
        assert min_estimate > minhash.least_estimate(similarity) > similarity - 0.5


def test_handles_edge_case_rows(spark):
    duplicate_rows = [
        (9100, generate_text("long", 59_000)),
        (None, generate_text("twice", 50)),
        (9101, generate_text("no id", 40)),
    ]
    colliding_columns = ["node", "document", "_document", "n_shingles", "kept", "first"]
    docs = documents(spark, [*EDGE_CASE_ROWS, *duplicate_rows], colliding_columns)
    retained_ids = [
        9001,
        9002,
        9003,
        None,
        9004,
        9004,
        9005,
        9005,
        9006,
        9007,
        -9008,
        9101,
    ]
    dropped_rows = [(9100, 9006, False), (None, 9004, False), (None, 9101, False)]
    expected = [(doc_id, doc_id, True) for doc_id in retained_ids] + dropped_rows
    assert_same_rows(near_duplicate_groups(docs).drop("n_shingles"), expected)
    deduplicated_df = drop_near_duplicates(docs)
    retained_ids.remove(9004)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in retained_ids]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, medium_dir):
    expected = expected_groups(read_sample_rows(medium_dir), 85)
    assert_same_rows(queries.near_duplicates(spark, medium_dir), expected)


def test_query_matches_reference_sql(spark, medium_dir, tmp_path):
    data_dir = write_sample_with_edge_cases(medium_dir, tmp_path)
    assert_matches_sql(
        queries.near_duplicates(spark, data_dir), NEAR_DUPLICATES_SQL, data_dir
    )
