"""Parquet tables with exactly-once incremental loads.

Rows are partitioned into blocks by `locality`, an integer that increases over time, such as an id
range or a day. This keeps new rows apart from historical data, so a load reads and rewrites only
the few blocks it affects. Any Parquet reader can read the result. Concurrent writers to a table
are not supported.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    regexp_extract,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from waybill.operators.skew import broadcast_if_small, filter_by_keys, is_broadcastable
from waybill.settings import BLOCK_RANGES
from waybill.storage import (
    LOAD,
    resolve_load_id,
    exists,
    list_matching_names,
    overwrite,
    touch,
)

BLOCK = "block"


def id_range(column: str, digits: int = 5) -> Column:
    """Return the locality of a sequential id: its numeric part without the last `digits` digits.

    Characters around the number are ignored, so malformed ids do not create thousands of tiny
    partitions. Ids without such a number map to range 0.
    """
    prefix = regexp_extract(col(column).cast("string"), rf"0*(\d*)\d{{{digits}}}", 1)
    return zeroifnull(prefix.try_cast("bigint"))


class _BlockTable:
    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, locality: Column
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.locality = locality
        self.journal = f"{path}.journal"

    @cached_property
    def _block(self) -> Column:
        markers = list_matching_names(self.spark, f"{self.journal}/ranges-*")
        if markers:
            ranges_per_block = int(markers[0].removeprefix("ranges-"))
        else:
            ranges_per_block = BLOCK_RANGES.of(self.spark)
            touch(self.spark, f"{self.journal}/ranges-{ranges_per_block}")
        return floor(self.locality / ranges_per_block)

    def _in_blocks(self, rows: DataFrame) -> DataFrame:
        # Rebalance to write few files per block and split large blocks across tasks.
        return rows.withColumn(BLOCK, self._block).hint("rebalance", BLOCK)

    def _blocks_of(self, rows: DataFrame) -> list[int]:
        """Collect the distinct block ids of `rows`: one value per block, regardless of row count."""
        return [row[0] for row in rows.select(self._block).distinct().collect()]

    def _scan(self, blocks: list[int] | None, schema: StructType) -> DataFrame:
        """Read the given blocks (all if None) without listing other partition directories."""
        block_glob = "*" if blocks is None else "{" + ",".join(map(str, blocks)) + "}"
        pattern = f"{self.path}/{BLOCK}={block_glob}"
        if not list_matching_names(self.spark, pattern):
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(pattern).select(*schema.names)

    def _replace_partitions(self, rows: DataFrame, *columns: str) -> None:
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*columns).parquet(self.path)


class MergeTable(_BlockTable):
    """A table that supports upserts by `key`, which also determines each row's block.

    Partition overwrites are not atomic, so a merge first stages the new blocks in a journal
    directory next to the table. If it is interrupted, the next merge recovers from the journal
    first. Load markers are stored inside the table, so overwriting it resets the load history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        locality: Callable[[str], Column] = id_range,
    ):
        super().__init__(spark, path, schema, locality(key))
        self.key, self._loads = key, f"{path}/_loads"

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._scan(None, self.schema)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the blocks that `rows` map to."""
        return self._scan(self._blocks_of(rows), self.schema)

    def is_new(self) -> bool:
        """Return True if no load has been committed yet."""
        return not exists(self.spark, f"{self._loads}/merged")

    def has_merged(self, load_id: object) -> bool:
        """Return True if the given load has been committed."""
        return exists(self.spark, f"{self._loads}/merged/{resolve_load_id(load_id)}")

    def create(
        self, rows: DataFrame, load_id: object = None, gathered: bool = False
    ) -> DataFrame:
        """Write the initial load as is, overwriting any existing data, and return the table.

        Set `gathered` to skip the shuffle when `rows` come from an identically partitioned table.
        """
        merged_marker = f"{self._loads}/merged/{resolve_load_id(load_id)}"
        partitioned_df = (
            rows.withColumn(BLOCK, self._block) if gathered else self._in_blocks(rows)
        )
        overwrite(partitioned_df, self.path, [BLOCK])
        touch(self.spark, merged_marker)
        return self.read()

    def replace(
        self, keys: DataFrame, rows: DataFrame, load_id: object = None
    ) -> DataFrame:
        """Replace all existing rows that match `keys` with `rows`.

        Every affected block must be non-empty afterwards. Returns the updated blocks.
        """
        if self.is_new():
            return self.create(rows, load_id)
        return self._merge(
            keys,
            lambda existing_df: self._with_others(existing_df, keys, rows),
            load_id,
        )

    def fold_in(
        self,
        changes: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
        load_id: object = None,
    ) -> DataFrame:
        """Upsert pre-reduced `changes`, combining existing and new rows by key with `reduce_fn`.

        A `load_id` that was already merged is skipped. Omit the id only if applying the changes is
        idempotent. Returns the updated blocks.
        """
        if self.is_new():
            return self.create(changes, load_id)
        changes = overwrite(changes, f"{self.journal}/changes")
        keys = changes.select(self.key)

        def apply_changes(existing_df: DataFrame) -> DataFrame:
            if not is_broadcastable(keys):
                return self._in_blocks(reduce_fn(existing_df.unionByName(changes)))
            affected_df = filter_by_keys(existing_df, keys, self.key).unionByName(
                changes
            )
            return self._with_others(existing_df, keys, reduce_fn(affected_df))

        return self._merge(keys, apply_changes, load_id)

    def finish_pending(self) -> None:
        """Commit any merge that was staged in the journal but not completed."""
        pending_path = f"{self.journal}/pending"
        for marker in list_matching_names(self.spark, f"{pending_path}/_ready-*"):
            load_id = marker.removeprefix("_ready-")
            has_begin_marker = exists(self.spark, f"{self._loads}/begun/{load_id}")
            if has_begin_marker and not self.has_merged(load_id):
                schema = StructType([*self.schema]).add(BLOCK, "long")
                self._replace_partitions(
                    self.spark.read.schema(schema).parquet(pending_path), BLOCK
                )
                touch(self.spark, f"{self._loads}/merged/{load_id}")

    def _with_others(
        self, existing_df: DataFrame, keys: DataFrame, rows: DataFrame
    ) -> DataFrame:
        """Union `rows` with existing rows not in `keys`, which skip the shuffle if `keys` is small."""
        unchanged_df = filter_by_keys(existing_df, keys, self.key, "anti")
        if is_broadcastable(keys):
            return unchanged_df.withColumn(BLOCK, self._block).unionByName(
                self._in_blocks(rows)
            )
        return self._in_blocks(unchanged_df.unionByName(rows))

    def _merge(
        self,
        keys: DataFrame,
        rewrite_fn: Callable[[DataFrame], DataFrame],
        load_id: object,
    ) -> DataFrame:
        load_id = resolve_load_id(load_id)
        blocks = self._blocks_of(keys)
        self.finish_pending()
        if not self.has_merged(load_id):
            rows = rewrite_fn(self._scan(blocks, self.schema)).select(
                *self.schema.names, BLOCK
            )
            overwrite(rows, f"{self.journal}/pending", [BLOCK])
            touch(self.spark, f"{self._loads}/begun/{load_id}")
            touch(self.spark, f"{self.journal}/pending/_ready-{load_id}")
            self.finish_pending()
        return self._scan(blocks, self.schema)


class AppendTable(_BlockTable):
    """An append-only table. Each load has its own partitions, which a rerun overwrites."""

    def _loads(self, blocks: list[int] | None) -> DataFrame:
        return self._scan(blocks, StructType([*self.schema]).add(LOAD, "string"))

    def _as_load(self, rows: DataFrame, load_id: object) -> DataFrame:
        return self._in_blocks(rows).withColumn(LOAD, lit(resolve_load_id(load_id)))

    def read(self) -> DataFrame:
        """Read the full table, including the `load_id` column."""
        return self._loads(None)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the blocks that `rows` map to, including the `load_id` column."""
        return self._loads(self._blocks_of(rows))

    def create(self, rows: DataFrame, load_id: object = None) -> DataFrame:
        """Write the initial load, overwriting any existing data, and return its rows."""
        return overwrite(self._as_load(rows, load_id), self.path, [BLOCK, LOAD]).drop(
            BLOCK, LOAD
        )

    def append(self, rows: DataFrame, load_id: object) -> None:
        """Append `rows` under the given `load_id`."""
        self._replace_partitions(self._as_load(rows, load_id), BLOCK, LOAD)

    def append_unseen(self, rows: DataFrame, load_id: object) -> DataFrame:
        """Append the distinct rows not present in any other load, and return the written rows.

        The scan is filtered by row hash, so only candidate duplicates are shuffled.
        """
        is_current_load = col(LOAD) == resolve_load_id(load_id)
        if not exists(self.spark, self.path):
            return self.create(rows.distinct(), load_id)
        rows = overwrite(rows, f"{self.journal}/changes")
        blocks = self._blocks_of(rows)
        digest = xxhash64(*rows.columns).alias("_digest")
        existing_df = (
            self._loads(blocks).filter(~is_current_load).select(*rows.columns, digest)
        )
        digests = rows.select(digest)
        if not is_broadcastable(digests):
            matched_digests = existing_df.select("_digest").join(
                digests.distinct(), "_digest", "semi"
            )
            digests = overwrite(matched_digests, f"{self.journal}/repeats")
        new_df = (
            existing_df.join(broadcast_if_small(digests), "_digest", "semi")
            .unionByName(rows, allowMissingColumns=True)
            .groupBy(*rows.columns)
            .agg(count("_digest").alias("_seen"))
            .filter("_seen = 0")
        )
        self.append(new_df.drop("_seen"), load_id)
        return self._loads(blocks).filter(is_current_load).drop(LOAD)
