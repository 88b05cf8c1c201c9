"""Tests for comparing two copies of a table."""

import re

from tests.compare import assert_same_rows
from tests.tables import create_df
from waybill.plans.build import compare_tables


def test_compare_tables_detects_differences_without_shuffling_data_columns(
    spark, capsys
):
    shared = [("a", "b", 0.5), (None, None, None), ("a", "b", 0.5)]
    baseline = [
        ("x", None, 1.0),
        ("ab", "c", 1.0),
        ("", "y", 1.0),
        ("p", "q", 1.0),
        *shared,
    ]
    rerun = [
        (None, "x", 1.0),
        ("a", "bc", 1.0),
        (None, "y", 1.0),
        ("q", "p", 1.0),
        *shared[1:],
    ]
    schema = "origin string, destination string, hours double"
    result_df = compare_tables(
        create_df(spark, baseline, schema), create_df(spark, rerun, schema)
    )
    result_df.explain()
    shuffles = re.findall(r"Exchange hashpartitioning.*", capsys.readouterr().out)
    assert len(shuffles) == 1 and "destination" not in shuffles[0]
    assert_same_rows(result_df, [(7, 6, 9)])
