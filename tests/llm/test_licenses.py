"""Tests for license scanning: edited notices, and mentions checked against a brute-force search."""

import random
import re

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_text,
    read_sample_rows,
    table,
)
from waybill.llm import queries
from waybill.llm.license_templates import NOTICE, TEMPLATES
from waybill.llm.licenses import RareWordIndex, scan_licenses

INDEX = RareWordIndex(TEMPLATES)
NOTICES = [template for template in TEMPLATES if template.kind == NOTICE]
MIT = next(template.text for template in NOTICES if template.label == "mit")
PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}


def find_notices(text):
    ((_, matches),) = INDEX.scan([text.encode()], min_score=0.6)
    return [match for match in matches if match["kind"] == NOTICE]


def expected_mentions(text):
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    labels_by_offset = {
        offset: label
        for label, phrase in PHRASES.items()
        for offset in range(len(tokens))
        if tokens[offset : offset + len(phrase.split())] == phrase.split()
    }
    first = min(labels_by_offset, default=None)
    last = max(labels_by_offset, default=None)
    return (
        len(tokens),
        len(labels_by_offset),
        first,
        last,
        ",".join(sorted(set(labels_by_offset.values()))),
    )


@pytest.mark.parametrize("template", NOTICES, ids=lambda template: template.label)
def test_each_notice_matches_only_its_own_template(template):
    matches = find_notices(
        f"{generate_text(0, 50)}\n{template.text.upper()}\n{generate_text(1, 50)}"
    )
    assert [(m["label"], m["start"], m["score"]) for m in matches] == [
        (template.label, 50, 1.0)
    ]


def test_edited_notice_matches_once_with_lower_score():
    edited = MIT.replace("any person", "any natural or legal entity").replace(
        "merge, ", ""
    )
    (match,) = find_notices(edited.replace(" ", "\n * "))
    assert match["label"] == "mit" and 0.9 < match["score"] < 1


def test_notice_requires_key_phrases_and_minimum_word_coverage():
    assert not find_notices(MIT.replace("free of charge", "for a fee"))
    assert not find_notices(" ".join(re.findall("{{.*?}}", MIT)))


def test_phrases_do_not_match_across_documents():
    assert INDEX.scan([b"general public", b"license", b""], 0.6) == [
        (2, []),
        (1, []),
        (0, []),
    ]


def test_handles_column_name_collisions_and_empty_input(spark):
    docs = documents(
        spark, [(1, "MIT-License")], clashing=["licenses", "n_words", "_fields"]
    )
    (row,) = scan_licenses(docs).collect()
    assert (row.n_words, row.licenses, row["_fields"]) == (
        2,
        [("mit", "mention", 0, 2, 1)],
        "junk",
    )
    assert scan_licenses(docs.limit(0)).isEmpty()


def test_query_finds_all_mentions(spark, medium_dir, tmp_path):
    rng = random.Random(0)
    fragments = ["MIT ", "apache_", "General\n", "public, ", "License ", "é"]
    random_rows = [(-n, "".join(rng.choices(fragments, k=n))) for n in range(200)]
    rows = [*read_sample_rows(medium_dir), *EDGE_CASE_ROWS, *random_rows]
    pq.write_table(table(rows), tmp_path / "documents.parquet")
    findings = queries.license_findings(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:6] for row in findings],
        [(row[0], *expected_mentions(row[1])) for row in rows],
    )
    for row in findings:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)
    assert {"cc-by-nc-4.0", "apache,apache-2.0", "gpl,gpl-3.0"} <= {
        row.labels for row in findings
    }
