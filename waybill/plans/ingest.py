"""Ingestion: validate deliveries, land the accepted files unmodified and load them as strings."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    map_from_arrays,
)

from waybill.functions.delimited import normalized_name
from waybill.functions.measures import total
from waybill.operators.reshape import create_literal_df, prepend_labels, union_by_name
from waybill.session import run_concurrently
from waybill.sources.folders import read_deliveries
from waybill.sources.scans import raw_rows
from waybill.sources.specs import SOURCES, Source
from waybill.sources.tables import LANDED_SCHEMA, read_table
from waybill.sources.validation import (
    OK,
    filter_accepted_files,
    aggregate_drop_results,
    validate_deliveries,
    filter_by_accepted_drops,
    string_array_literal,
)
from waybill.sources.whole_files import with_checksums, write_deliveries
from waybill.storage import Store, load_partition_name, materialize

log = logging.getLogger(__name__)


class DeliveryRejected(Exception):
    """Raised when a file fails validation in strict mode. No data is loaded."""


@dataclass(frozen=True)
class AcceptedFiles:
    """The `files` of accepted drops, with per-file validation metadata in `outlines`."""

    files: DataFrame
    outlines: DataFrame

    @classmethod
    def landed(cls, store: Store, load_id: str) -> AcceptedFiles:
        """Read the files and metadata that `land` wrote for this load ID."""
        path = store.path("landing", load_partition_name("files", load_id))
        files_df = store.spark.read.schema(LANDED_SCHEMA).parquet(path)
        return cls(
            files_df, store.read("landing", load_partition_name("outlines", load_id))
        )

    def land(self, store: Store, load_id: str | None = None) -> AcceptedFiles:
        """Write one load partition to the landing area, or overwrite it all if no ID is given."""

        def write_landing_table(name: str) -> DataFrame:
            df = getattr(self, name)
            partition_cols = ["file_name"] if name == "files" else []
            if load_id:
                return store.write(
                    "landing", load_partition_name(name, load_id), df, partition_cols
                )
            df = prepend_labels(df, load_id="all")
            return store.write("landing", name, df, ["load_id", *partition_cols]).drop(
                "load_id"
            )

        return AcceptedFiles(
            **run_concurrently(store.spark, write_landing_table, ["files", "outlines"])
        )

    @cached_property
    def _names(self) -> list[tuple[str, str]]:
        """Sorted, distinct (source, normalized column name) pairs from all file headers."""
        headers_df = self.outlines.select("source", explode("header").alias("header"))
        column_names_df = headers_df.select(
            "source", normalized_name(col("header")).alias("name")
        )
        return sorted(column_names_df.filter("name != ''").distinct().collect())

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return the raw records of each source, with undeclared columns appended in upper case."""

        def get_undeclared_columns(source: Source) -> list[str]:
            declared = {column.upper() for column in source.columns}
            return [
                name
                for source_name, name in self._names
                if source_name == source.name and name not in declared
            ]

        return {
            source.name: raw_rows(self.files, source, get_undeclared_columns(source))
            for source in SOURCES
        }


def validate(
    files_df: DataFrame, store: Store, strict: bool = False
) -> tuple[AcceptedFiles, DataFrame]:
    """Return the accepted files and all validation results. Results are written to
    `audit/validation` and failures to `audit/failed_files`. With `strict`, any failure raises.
    """
    file_results_df = materialize(validate_deliveries(files_df))
    validation_df = store.write(
        "audit", "validation", aggregate_drop_results(file_results_df)
    )
    failed_df = validation_df.filter(col("outcome") != OK).drop("drop_accepted")
    if failure_count := store.write("audit", "failed_files", failed_df).count():
        message = f"{failure_count} source files failed validation: {store.path('audit', 'failed_files')}"
        if strict:
            raise DeliveryRejected(message)
        log.warning(message)
    file_metadata_df = filter_by_accepted_drops(
        file_results_df.filter(isnotnull("source")), validation_df
    )
    return (
        AcceptedFiles(filter_accepted_files(files_df, validation_df), file_metadata_df),
        validation_df,
    )


def ingest(files_df: DataFrame, store: Store, strict: bool = False) -> DataFrame:
    """Overwrite the landing area and the raw tables with the drops whose four files are all valid.

    With `strict`, any validation failure leaves the landing area and raw tables unchanged. Returns
    a load report with one row per raw table.
    """
    accepted, validation_df = validate(files_df, store, strict)
    landed = accepted.land(store)
    tables = landed.raw_tables()
    raw_tables = run_concurrently(
        store.spark, lambda name: store.write("raw", name, tables[name]), tables
    )
    return _build_load_report(validation_df, landed.outlines, raw_tables)


def _build_load_report(
    validation_df: DataFrame,
    file_metadata_df: DataFrame,
    raw_tables: dict[str, DataFrame],
) -> DataFrame:
    rejected_df = validation_df.filter(
        "NOT drop_accepted AND outcome != 'missing_file'"
    )
    metric_dfs = [
        create_literal_df(
            validation_df.sparkSession, [{"source": name} for name in raw_tables]
        ),
        file_metadata_df.select("source", "size_bytes"),
        rejected_df.select("source", "outcome"),
    ]
    for source in SOURCES:
        null_count = sum(isnull(column).cast("int") for column in source.columns)
        metric_dfs.append(
            prepend_labels(
                raw_tables[source.name].select(null_count.alias("nulls")),
                source=source.name,
            )
        )
    return (
        union_by_name(metric_dfs, fill_missing=True)
        .groupBy(col("source").alias("raw_table"))
        .agg(
            count("size_bytes").alias("files_loaded"),
            total("size_bytes").alias("bytes_landed"),
            count("outcome").alias("files_rejected"),
            count("nulls").alias("rows_loaded"),
            total("nulls").alias("null_values"),
        )
    )


def get_undeclared_column_values(store: Store) -> DataFrame:
    """Return all non-null values in raw table columns that the source spec does not declare."""

    def unpivot_undeclared_columns(source: Source) -> DataFrame:
        raw_df = store.read("raw", source.name)
        value_by_column = map_from_arrays(
            string_array_literal(raw_df.columns), array("*")
        )
        record_id = col(source.columns[0]).alias("record_id")
        unpivoted_df = raw_df.select(
            record_id, explode(value_by_column).alias("column_name", "raw_value")
        )
        is_undeclared_value = ~col("column_name").isin(*source.columns) & isnotnull(
            "raw_value"
        )
        return prepend_labels(
            unpivoted_df.filter(is_undeclared_value), raw_table=source.name
        )

    return union_by_name(map(unpivot_undeclared_columns, SOURCES))


def restore_files(store: Store, output_dir: str) -> DataFrame:
    """Export the landed files to one directory per drop and read back their sizes and checksums."""
    write_deliveries(read_table(store.spark, store.root, "landing_files"), output_dir)
    restored_df = with_checksums(read_deliveries(store.spark, output_dir))
    return restored_df.select("drop_id", "file_name", "size_bytes", "sha256")
