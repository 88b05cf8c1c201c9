"""Tests for degenerate crawl text: invalid UTF-8, a very long word, and repeated words or lines."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from waybill.llm.classifier import SubwordClassifier, TrainingConfig, classify
from waybill.llm.licenses import scan_licenses
from waybill.llm.line_dedup import dedup_lines
from waybill.llm.near_dedup import near_duplicate_groups
from waybill.llm.packing import pack_documents, explode_pieces
from waybill.llm.quality_rules import LikelihoodRatio, apply_quality_rules
from waybill.llm.queries import resolve_tokenizer_path

# Synthetic test data, deliberately corrupted.
INVALID_UTF8 = b"one \xff\xfe two MIT License three \xc3"
REPEAT_COUNT = 30_000
TEXTS = [
    INVALID_UTF8,
    INVALID_UTF8,
    b"x" * REPEAT_COUNT,
    b"a b c\n" * REPEAT_COUNT,
    b"la " * REPEAT_COUNT,
    b"la " * (REPEAT_COUNT + 1),
]
WORD_COUNTS = [len(text.split()) for text in TEXTS]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("degenerate") / "documents.parquet"
    texts = pa.array(TEXTS, pa.binary()).view(pa.string())
    pq.write_table(pa.table({"doc_id": range(len(TEXTS)), "text": texts}), path)
    return spark.read.parquet(str(path))


def assert_per_text(result_df, **expected_columns):
    expected = [*zip(range(len(TEXTS)), *expected_columns.values())]
    assert_same_rows(result_df.select("doc_id", *expected_columns), expected)


def test_quality_metrics_cover_full_text(docs):
    metrics_df = apply_quality_rules(docs, LikelihoodRatio((0,)))
    assert_per_text(
        metrics_df, n_words=WORD_COUNTS, n_repeat_words=[0, 0, 0, *WORD_COUNTS[3:]]
    )


def test_classifier_scores_every_text(docs):
    untrained_model = SubwordClassifier.fit([], TrainingConfig(buckets=64))
    assert_per_text(classify(docs, untrained_model), score=[0.5] * len(TEXTS))


def test_detects_license_between_invalid_bytes(docs):
    licenses_df = scan_licenses(docs).selectExpr("*", "size(licenses) AS matches")
    assert_per_text(licenses_df, n_words=WORD_COUNTS, matches=[1, 1, 0, 0, 0, 0])


def test_removes_duplicate_lines(docs):
    assert_per_text(
        dedup_lines(docs), n_removed_lines=[0, 1, 0, REPEAT_COUNT - 1, 0, 1]
    )


def test_groups_near_duplicates(docs):
    groups_df = near_duplicate_groups(docs)
    assert_per_text(
        groups_df, n_shingles=[3, 3, 1, 3, 1, 1], component_id=[0, 0, 2, 3, 4, 4]
    )


def test_packs_invalid_bytes_as_replacement_characters(docs):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    texts = [text.decode(errors="replace") for text in TEXTS]
    token_counts = [
        len(tokenizer.encode(text, add_special_tokens=False)) + 1 for text in texts
    ]
    packed_df = (
        explode_pieces(pack_documents(docs, resolve_tokenizer_path()))
        .groupBy("doc_id")
        .sum("length")
    )
    assert_same_rows(packed_df, [*enumerate(token_counts)])
