"""Test text metrics against a Python reference, and the likelihood ratio on held-out labels."""

import math
import random
from collections import Counter

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    words,
)
from waybill.llm import queries
from waybill.llm.quality_rules import LikelihoodRatio, apply_quality_rules, ngram_hashes

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
NEUTRAL_RATIO = LikelihoodRatio((0,))


def expected_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n"], k=n)) for n in range(120)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate([*repetitive_texts, "again " * 50_000])]
    docs = documents(spark, rows, clashing=["n_words", "kept", "log_ratio", "_fields"])
    assert_same_rows(
        apply_quality_rules(docs, NEUTRAL_RATIO).select(
            "doc_id", *METRIC_COLUMNS, "kept"
        ),
        [
            (row[0], *expected_metrics(row[1]), not expected_metrics(row[1])[-1])
            for row in rows
        ],
    )


def test_quality_thresholds_are_inclusive(spark):
    def make_distinct_text(start, count):
        return " ".join(f"w{number}" for number in range(start, start + count))

    def make_repetitive_text(count):
        return f"{make_distinct_text(0, 15)} {make_distinct_text(100, count - 30)} {make_distinct_text(0, 15)}"

    texts = [
        make_distinct_text(0, 19),
        make_distinct_text(0, 20),
        make_repetitive_text(99),
        make_repetitive_text(100),
    ]
    verdicts = apply_quality_rules(
        documents(spark, enumerate(texts)), NEUTRAL_RATIO, min_log_ratio=0.0
    )
    assert [row.kept for row in verdicts.orderBy("doc_id").collect()] == [
        False,
        True,
        False,
        True,
    ]


def test_likelihood_ratio_matches_smoothed_multinomials(spark):
    docs = documents(
        spark,
        enumerate(
            [generate_text(0, 200), generate_text(1, 300), "BUY!! NOW!! " * 40, None]
        ),
    )
    rows = docs.select("doc_id", ngram_hashes("text")).collect()
    ngrams = {doc_id: [ngram % 64 for ngram in hashes] for doc_id, hashes in rows}
    assert len(ngrams[2]) == 160 + 159
    target_counts = Counter(ngrams[0])
    raw_counts = Counter(sum(ngrams.values(), []))

    def log_ratio(bucket):
        raw_prob = (raw_counts[bucket] + 1) / (raw_counts.total() + 64)
        return math.log(
            (target_counts[bucket] + 64 * raw_prob)
            / (target_counts.total() + 64)
            / raw_prob
        )

    ratio = LikelihoodRatio.fit(docs.filter("doc_id = 0"), docs, buckets=64)
    for row in apply_quality_rules(docs, ratio).collect():
        doc_ngrams = ngrams[row.doc_id]
        assert row.log_ratio == pytest.approx(
            sum(map(log_ratio, doc_ngrams)) / (len(doc_ngrams) or 1), abs=1e-4
        )


def test_empty_tables_return_neutral_ratio_and_no_rows(spark):
    empty_df = documents(spark, [])
    ratio = LikelihoodRatio.fit(empty_df, empty_df, buckets=8)
    assert ratio.log_ratios == (0,) * 8
    assert apply_quality_rules(empty_df, ratio).isEmpty()


def test_verdicts_agree_with_held_out_labels(spark, medium_dir):
    docs, labels = (
        queries.read_table(spark, medium_dir, n) for n in ("documents", "labels")
    )
    labelled = docs.join(labels, "doc_id")
    ratio = LikelihoodRatio.fit(labelled.filter("quality = 1 AND doc_id % 2 = 0"), docs)
    verdicts = apply_quality_rules(labelled.filter("doc_id % 2 = 1"), ratio).filter(
        "n_words >= 20"
    )
    rows = verdicts.select("quality", "kept", "base_failed").collect()
    assert sum(row.kept == row.quality for row in rows) >= 0.97 * len(rows)
    assert any(not row.kept and not row.base_failed for row in rows)


def test_quality_query_computes_metrics_for_every_document(spark, medium_dir):
    assert_same_rows(
        queries.quality_verdicts(spark, medium_dir).select("doc_id", *METRIC_COLUMNS),
        [(row[0], *expected_metrics(row[1])) for row in read_sample_rows(medium_dir)],
    )
