"""Tests for classifier accuracy on held-out labels and for training and scoring invariants."""

import zlib
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows
from waybill.llm import queries
from waybill.llm.classifier import (
    TrainingConfig,
    classify,
    load_examples,
    train_classifier,
    sample_training_data,
)

SMALL_CONFIG = TrainingConfig(buckets=1 << 14, min_steps=2_000)
CLEAN_DOCS = [(n, generate_text(n, 80)) for n in range(30)]
# Synthetic low-quality text: prose with a run of symbols after every word.
NOISY_DOCS = [(n, generate_text(n, 80).replace(" ", "### ")) for n in range(30, 40)]


def labels(spark, *extra_rows):
    rows = [*[(n, int(n < 30)) for n in range(40)], *extra_rows]
    return spark.createDataFrame(rows, "doc_id long, label int")


def sample_examples(spark, **limits):
    docs = documents(spark, CLEAN_DOCS + NOISY_DOCS)
    config = replace(SMALL_CONFIG, **limits)
    return load_examples(
        sample_training_data(docs, labels(spark), config).toArrow().to_batches()
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_classifier(
        documents(spark, CLEAN_DOCS + NOISY_DOCS), labels(spark), SMALL_CONFIG
    )


def test_score_is_softmax_of_mean_embedding_logits(spark, model):
    docs = documents(spark, CLEAN_DOCS + NOISY_DOCS)
    logits = [
        example.shares @ model.embeddings[example.buckets] @ model.output
        for example in sample_examples(spark)
    ]
    expected = sorted(
        np.exp(doc_logits[1]) / np.exp(doc_logits).sum() for doc_logits in logits
    )
    scores = sorted(row.score for row in classify(docs, model).collect())
    assert scores == pytest.approx(expected, rel=1e-3)


def test_training_ignores_duplicates_row_order_and_invalid_labels(spark, model):
    docs = documents(
        spark,
        NOISY_DOCS + CLEAN_DOCS + CLEAN_DOCS + EDGE_CASE_ROWS,
        clashing=["label", "draw", "bag"],
    )
    noisy_labels = labels(
        spark, (0, 1), (None, 1), (9004, None), (9005, 7), (123_456, 0)
    )
    retrained_model = train_classifier(docs.repartition(3), noisy_labels, SMALL_CONFIG)
    assert all(np.array_equal(*pair) for pair in zip(model, retrained_model))


def test_sample_respects_example_and_feature_limits(spark):
    assert len(sample_examples(spark, max_examples=7)) == 7
    *all_but_last, _ = sample_examples(spark, max_features=3_000)
    assert 0 < sum(len(example.buckets) for example in all_but_last) < 3_000


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    trailing_noise_row = (
        1,
        generate_text(0, 2_000) + " " + generate_text(1, 60_000).replace(" ", "### "),
    )
    docs = documents(
        spark, [*EDGE_CASE_ROWS, trailing_noise_row], clashing=["score", "predicted"]
    )
    rows = classify(docs, model).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    assert scores[9001] == scores[9002] == scores[9003] == 0.5
    assert scores[9006] > 0.9 and scores[1] < 0.1
    isolated_row = classify(
        documents(spark, [(7, generate_text("twice", 50))]), model
    ).first()
    assert isolated_row.score == scores[9004]
    assert classify(documents(spark, [(1, None)]), model).first().score == 0.5


def test_handles_empty_input(spark):
    untrained_model = train_classifier(
        documents(spark, []), labels(spark).limit(0), SMALL_CONFIG
    )
    assert {
        row.score
        for row in classify(documents(spark, CLEAN_DOCS), untrained_model).collect()
    } == {0.5}
    assert classify(documents(spark, []), untrained_model).isEmpty()


def test_query_is_accurate_on_held_out_labels(spark, large_dir):
    true_labels = {
        doc_id: label for doc_id, label, _ in read_sample_rows(large_dir, "labels")
    }
    rows = queries.quality_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        class_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert (
            sum(row.predicted == label for row in class_rows)
            >= 0.95 * len(class_rows)
            > 0
        )
