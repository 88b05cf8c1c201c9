"""Tests for source mixing against reference targets and samples computed in pure Python."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words
from waybill.llm import queries
from waybill.llm.mixing import assign_cyclic_weights, plan_mix, explode_epochs


def expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    source_weights = {source: rank % 3 + 1 for rank, source in enumerate(sources)}
    capped = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            source_weights[source] for source in sources if source not in capped
        )
        targets = {
            s: Fraction(remaining_budget * source_weights[s], uncapped_weight)
            for s in sources
            if s not in capped
        }
        newly_capped = {
            s: 3 * sizes[s] for s, target in targets.items() if target > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_meets_targets(rows):
    sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
    for source, target in expected_targets(sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(row.target == pytest.approx(float(target)) for row in source_rows)
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 3
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def weights(spark, **source_weights):
    return spark.createDataFrame(
        list(source_weights.items()), "source string, weight double"
    )


def test_allocates_full_epochs_then_samples_by_smallest_key(spark):
    rows = [
        (n, generate_text(n, 20 + n % 150), "en", "hot" if n % 3 else f"s{n % 4}")
        for n in range(900)
    ]
    rows += [*EDGE_CASE_ROWS, (1, None, "en", "no words")]
    docs = documents(
        spark, rows, clashing=["size", "weight", "key", "copies", "_draw", "_plan"]
    )
    plan_df = plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)))
    plan_rows = plan_df.collect()
    assert_same_rows(
        [(r.doc_id, r.size) for r in plan_rows],
        [(r[0], len(words(r[1]))) for r in rows],
    )
    assert_meets_targets(plan_rows)
    for source in ("hot", "s0", "s1", "s2", "s3"):
        source_rows = sorted(
            (row for row in plan_rows if row.source == source),
            key=lambda r: r.sample_key,
        )
        epochs, budget = divmod(source_rows[0].target, source_rows[0].source_size)
        for row in source_rows:
            assert row.copies == epochs + (row.size / 2 < budget)
            budget -= row.size
    assert_same_rows(
        explode_epochs(plan_df).select("doc_id", "epoch"),
        [(row.doc_id, epoch + 1) for row in plan_rows for epoch in range(row.copies)],
    )
    repartitioned_df = docs.repartition(5)
    assert_same_rows(
        plan_mix(repartitioned_df, assign_cyclic_weights(repartitioned_df, (1, 2, 3))),
        plan_rows,
    )


def test_samples_documents_in_proportion_to_quality(spark):
    docs = spark.range(9_000).selectExpr(
        "id AS doc_id", "'one word' AS text", "'a' AS source"
    )
    quality = lit([1.0, 4.0, None])[col("doc_id") % 3]
    plan_df = plan_mix(docs, weights(spark, a=1.0), share=0.05, quality=quality)
    sample_counts = Counter(row.doc_id % 3 for row in explode_epochs(plan_df).collect())
    assert sample_counts.total() == 450 and sample_counts[2] == 0
    assert 3 < sample_counts[1] / sample_counts[0] < 5


def test_excludes_sources_without_positive_weight_even_if_budget_remains(spark):
    docs = documents(
        spark, [(1, "a", None, "a"), (2, "b " * 20, None, "b"), (3, "c", None, "c")]
    )
    plan_df = plan_mix(docs, weights(spark, a=1.0, b=-1.0, unknown=9.0))
    expected = [(1, 3.0, 3), (2, 0.0, 0), (3, 0.0, 0)]
    assert_same_rows(plan_df.select("doc_id", "target", "copies"), expected)


def test_empty_input_returns_empty_mix(spark):
    empty_df = documents(spark, [])
    assert plan_mix(empty_df, assign_cyclic_weights(empty_df, (1, 2, 3))).isEmpty()


def test_query_meets_source_targets(spark, medium_dir):
    assert_meets_targets(queries.source_mix(spark, medium_dir).collect())
