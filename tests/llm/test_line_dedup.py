"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

import random

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    write_sample_with_edge_cases,
    words,
)
from waybill.llm import queries
from waybill.llm.line_dedup import dedup_lines
from waybill.llm.statements import DEDUPLICATED_LINES_SQL

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_removed_lines"]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left):
        prev_row, row = row, [i + 1]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


def reference_dedup_lines(rows, max_edits=1, min_words=5):
    def is_duplicate(left, right):
        if (
            min(len(left), len(right)) < min_words
            or abs(len(left) - len(right)) > max_edits
        ):
            return left == right
        return (
            len(set(left) - set(right)) <= max_edits
            and edit_distance(left, right) <= max_edits
        )

    seen = []
    for doc_id, text, *_ in sorted(rows):
        retained_lines, lines = [], text.split("\n")
        for line in lines:
            tokens = words(line)
            if not tokens or not any(
                is_duplicate(tokens, seen_tokens) for seen_tokens in seen
            ):
                retained_lines.append(line)
            seen.append(tokens)
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_matches_brute_force_on_small_vocabulary(spark, max_edits):
    rng = random.Random(max_edits)

    def generate_line():
        return rng.choice([" ", " \t"]).join(rng.choices("abc", k=rng.randint(0, 11)))

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(8)))
        for doc_id in range(-10, 60)
    ]
    result_df = dedup_lines(documents(spark, rows), max_edits, min_words=4)
    assert_same_rows(
        result_df.select(RESULT_COLUMNS),
        reference_dedup_lines(rows, max_edits, min_words=4),
    )


def test_handles_edge_cases_long_lines_and_boilerplate(spark):
    long_line = generate_text("long", 60_000)
    repetitive_line = "again " * 5_000
    cases = [
        (9100, f"{long_line} more\nkept", "kept"),
        (9101, f"{long_line} and two more", f"{long_line} and two more"),
        (9102, f"{repetitive_line}\n\n{repetitive_line} again", f"{repetitive_line}\n"),
        (None, "word\nonly here", "only here"),
        *[
            (n, f"own{n}\nposted by user{n} at noon", f"own{n}")
            for n in range(1, 2_000)
        ],
        (0, "posted by user0 at noon", "posted by user0 at noon"),
        *[(9103, "word", "")] * 2,
    ]
    rows = [*EDGE_CASE_ROWS, *[case[:2] for case in cases]]
    docs = documents(
        spark, rows, clashing=["document", "line_nos", "n_lines", "_removed"]
    )
    result_df = dedup_lines(docs)
    assert result_df.columns == [*docs.columns, "n_removed_lines"]
    expected = [*[row[:2] for row in EDGE_CASE_ROWS], *[case[::2] for case in cases]]
    assert_same_rows(result_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_dir):
    result_df = queries.deduplicated_lines(spark, small_dir)
    assert_same_rows(result_df, reference_dedup_lines(read_sample_rows(small_dir)))


def test_query_matches_reference_sql(spark, large_dir, tmp_path):
    data_dir = write_sample_with_edge_cases(large_dir, tmp_path)
    assert_matches_sql(
        queries.deduplicated_lines(spark, data_dir), DEDUPLICATED_LINES_SQL, data_dir
    )
