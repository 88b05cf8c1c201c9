"""Declarative column tests for any model or lookup, either built in or loaded from a file."""

from __future__ import annotations

import tomllib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from waybill.functions.measures import total
from waybill.models.catalog import LAYER_BY_MODEL
from waybill.models.marts import FACT
from waybill.operators.reshape import create_literal_df, prepend_labels, union_by_name
from waybill.operators.skew import get_shuffle_partitions, get_source_bytes
from waybill.quality.outcome import Outcome
from waybill.session import with_settings
from waybill.settings import TEST_BYTES
from waybill.sources.specs import LOOKUPS
from waybill.storage import materialize

# Valid shipment statuses in the tracking sheet.
ACCEPTED_STATUSES = ("Delivered", "In Transit", "Delayed", "delayed - customs")

# Failure count of a candidate value for each test kind, where `rows` is the value's row count.
_FAILURE_COUNT_EXPRS = {
    "unique": "if(rows > 1, 1, 0)",
    "not_null": "rows",
    "accepted_values": "if(rows > 0, 1, 0)",
    "relationships": "if(in_parent, 0, rows)",
}


@dataclass(frozen=True)
class SchemaTest:
    """A column test of one `kind`: 'unique', 'not_null', 'relationships' or 'accepted_values'."""

    model: str
    column: str
    kind: str
    # For 'relationships': the referenced model, and the referenced column if its name differs.
    parent: str | None = None
    field: str | None = None
    # For 'accepted_values'.
    values: Sequence[object] = ()

    def __post_init__(self) -> None:
        if self.kind not in _FAILURE_COUNT_EXPRS:
            raise ValueError(f"unknown kind of test {self.kind}")
        if (self.kind == "relationships") != bool(self.parent):
            raise ValueError(
                "a parent belongs to every relationships test and to no other"
            )

    def suspects(self, df: DataFrame) -> Column:
        """Return a row-level predicate that selects the rows that could fail the test."""
        if self.kind == "accepted_values":
            data_type = df.schema[self.column].dataType
            accepted = [
                lit(value).cast("string").try_cast(data_type) for value in self.values
            ]
            return isnotnull(self.column) & ~col(self.column).isin(accepted).eqNullSafe(
                True
            )
        return (
            isnull(self.column) if self.kind == "not_null" else isnotnull(self.column)
        )


SCHEMA_TESTS = (
    SchemaTest(FACT, "shipment_id", "unique"),
    SchemaTest(FACT, "shipment_id", "not_null"),
    SchemaTest(FACT, "sales_order_id", "not_null"),
    SchemaTest(FACT, "carrier_id", "relationships", parent="dim_carrier"),
    SchemaTest(FACT, "warehouse_id", "relationships", parent="dim_warehouse"),
    SchemaTest(FACT, "shipment_status", "accepted_values", values=ACCEPTED_STATUSES),
    SchemaTest("dim_carrier", "carrier_id", "unique"),
    SchemaTest("dim_carrier", "carrier_id", "not_null"),
    SchemaTest("dim_warehouse", "warehouse_id", "unique"),
    SchemaTest("dim_warehouse", "warehouse_id", "not_null"),
)


class FaultyDeclaration(ValueError):
    """Raised when a test config file is invalid or empty. The message lists every error."""


def _find_unknown_references(
    test: SchemaTest, models: Mapping[str, DataFrame]
) -> Iterator[str]:
    parent_refs = [(test.parent, test.field or test.column)] if test.parent else []
    for model, column in [(test.model, test.column), *parent_refs]:
        if model not in (*LAYER_BY_MODEL, *LOOKUPS):
            yield f"unknown model {model}"
        elif column not in models[model].columns:
            yield f"{model} has no column {column}"


def read_tests(
    spark: SparkSession, models: Mapping[str, DataFrame], path: str | None = None
) -> list[SchemaTest]:
    """The tests in a TOML file like `declared_tests.toml`, which is also the default."""
    if path:
        text = "".join(
            row.value for row in spark.read.text(path, wholetext=True).collect()
        )
    else:
        text = (
            resources.files(__package__)
            .joinpath("declared_tests.toml")
            .read_text("utf-8")
        )
    tests, errors = [], []
    for model, columns in tomllib.loads(text).items():
        for column, declarations in columns.items():
            for declaration in (
                declarations if isinstance(declarations, list) else [declarations]
            ):
                options = (
                    declaration
                    if isinstance(declaration, dict)
                    else {"kind": declaration}
                )
                try:
                    test = SchemaTest(model, column, **options)
                except (TypeError, ValueError) as exc:
                    errors.append(f"{model}.{column}: {exc}")
                else:
                    errors += [
                        f"{model}.{column}: {message}"
                        for message in _find_unknown_references(test, models)
                    ]
                    tests.append(test)
    if errors or not tests:
        raise FaultyDeclaration("; ".join(errors) or f"{path} declares no tests")
    return tests


def get_tests_by_kind(kind: str) -> list[SchemaTest]:
    """Return the built-in tests of the given kind."""
    return [test for test in SCHEMA_TESTS if test.kind == kind]


def get_tested_columns(model: str) -> list[str]:
    """Return the columns of a model that have a built-in test."""
    return sorted({test.column for test in SCHEMA_TESTS if test.model == model})


def _build_failure_candidates(
    models: Mapping[str, DataFrame], tests: Sequence[SchemaTest]
) -> DataFrame:
    """Union each test's potentially failing values and parent keys, tagged with `test_no`."""

    def to_string_value(column: str) -> Column:
        return col(column).cast("string").alias("value")

    dfs = []
    for model in dict.fromkeys(test.model for test in tests):
        candidate_structs = [
            struct(
                when(test.suspects(models[model]), test_no).alias("test_no"),
                to_string_value(test.column),
            )
            for test_no, test in enumerate(tests)
            if test.model == model
        ]
        candidates = (
            models[model]
            .select(inline(array(*candidate_structs)))
            .filter(isnotnull("test_no"))
        )
        dfs.append(prepend_labels(candidates, is_parent=False))
    for test_no, test in enumerate(tests):
        if test.parent:
            parent_keys = models[test.parent].select(
                to_string_value(test.field or test.column)
            )
            dfs.append(prepend_labels(parent_keys, test_no=test_no, is_parent=True))
    return union_by_name(dfs)


def failing_values(
    models: Mapping[str, DataFrame], tests: Sequence[SchemaTest]
) -> DataFrame:
    """Return `rows` and `failures` per `test_no` and failing `value`, in one pass per model."""
    candidates = _build_failure_candidates(models, tests)
    value_counts = candidates.groupBy("test_no", "value").agg(
        count_if(~col("is_parent")).alias("rows"),
        bool_or("is_parent").alias("in_parent"),
    )
    failure_exprs = [
        when(col("test_no") == test_no, expr(_FAILURE_COUNT_EXPRS[test.kind]))
        for test_no, test in enumerate(tests)
    ]
    return value_counts.withColumn("failures", coalesce(*failure_exprs)).filter(
        "failures > 0"
    )


def materialize_failing_values(
    models: Mapping[str, DataFrame], tests: Sequence[SchemaTest]
) -> DataFrame:
    """Materialize `failing_values` with a partition size that does not grow with the models.

    Tests mostly read key columns. These compress so well that, at Spark's default partition size,
    each task would have to sort and count many millions of values.
    """
    failures = failing_values(models, tests)
    spark = failures.sparkSession
    shuffle_partitions = get_shuffle_partitions(failures)
    model_names = {name for test in tests for name in (test.model, test.parent) if name}
    max_source_bytes = max(get_source_bytes(models[name]) or 0 for name in model_names)
    partition_bytes = TEST_BYTES.of(spark)
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            shuffle_partitions, max_source_bytes // partition_bytes
        ),
    }
    with with_settings(spark, conf_overrides):
        return materialize(failures)


def _names(spark: SparkSession, tests: Sequence[SchemaTest]) -> DataFrame:
    test_metadata = [
        {
            "test_no": test_no,
            "model": test.model,
            "column_name": test.column,
            "test": test.kind,
        }
        for test_no, test in enumerate(tests)
    ]
    return create_literal_df(spark, test_metadata)


def list_failures(failures: DataFrame, tests: Sequence[SchemaTest]) -> DataFrame:
    """Label the output of `failing_values` with each test's model, column and kind."""
    joined = failures.join(broadcast(_names(failures.sparkSession, tests)), "test_no")
    failure_columns = ["value AS failing_value", "rows AS failing_rows"]
    return joined.selectExpr(
        "model", "column_name", "test", *failure_columns
    ).distinct()


def summarise_test_results(failures: DataFrame, tests: Sequence[SchemaTest]) -> Outcome:
    """Aggregate the output of `failing_values` into one row per test with its failure count."""
    counts = failures.groupBy("test_no").agg(total("failures").alias("failures"))
    report = (
        _names(failures.sparkSession, tests).join(counts, "test_no", "left").fillna(0)
    )
    return Outcome(report.drop("test_no").withColumn("passed", col("failures") == 0))


def run_tests(
    models: Mapping[str, DataFrame], tests: Sequence[SchemaTest] = SCHEMA_TESTS
) -> Outcome:
    """Run all tests as one query. A failed test does not stop the others."""
    return summarise_test_results(failing_values(models, tests), tests)
