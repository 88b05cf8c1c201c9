"""Exact top-k maximum inner product search.

Covering radii prune candidates at two levels: across tasks, to reduce shuffle, and within a task.

1. The data is clustered into cells. Each cell is hash-partitioned into blocks of bounded size, so
   clusters of identical vectors cannot cause skew.
2. Each query probes one block of its most promising cell. Its kth score there is a lower bound on
   its final kth score.
3. The query then probes only the cells whose radius allows a score that reaches this bound.

In both passes, each task runs a dual-tree search over the cover trees of one query block and one
data block, and emits only the top k rows per query for the final ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    desc,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from waybill.llm.batches import lengths_to_offsets
from waybill.llm.cells import (
    CellIndex,
    to_matrices,
    assign_nearest_cell,
    select_centroids,
)
from waybill.llm.columns import long_array, with_struct_fields
from waybill.llm.cover_tree import NO_SCORE, DualTreeSearch
from waybill.storage import materialize

# The inner product of two vectors fits in a long if both squared norms are below this limit.
_MAX_SQUARED_NORM = 9.2e18
_SAMPLE_PER_CELL = 16
_HITS_TYPE = pa.list_(pa.struct([("vec_id", pa.int64()), ("score", pa.int64())]))
_TILE_KEYS = ("cell", "query_block", "data_block")


def _squared_norm(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def to_fixed_point(vector: Column | str, scale: int) -> Column:
    """Quantize each x to floor(scale * x), or null if it is null, non-finite or overflows a long."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Wrap the vector in a generator so that Spark does not re-evaluate it for the filter.
    vector = explode(array(col("vector").cast("array<long>"))).alias("vector")
    return vectors.select(col("vec_id").cast("long"), vector).where(
        isnotnull("vec_id") & (_squared_norm(col("vector")) < _MAX_SQUARED_NORM)
    )


def _compute_centroids(data: DataFrame, block_rows: int, max_cells: int) -> np.ndarray:
    """Select one centroid per `block_rows` rows, up to `max_cells`, sampling rows by id hash."""
    num_rows = max(data.count(), 1)
    num_cells = min(math.ceil(num_rows / block_rows), max_cells)
    sample_size = _SAMPLE_PER_CELL * num_cells
    sample_key = pmod(xxhash64("vec_id"), lit(num_rows))
    sample = (
        _filter_valid_vectors(data.where(sample_key < 2 * sample_size))
        .orderBy(sample_key, "vector")
        .limit(sample_size)
        .toArrow()
    )
    return select_centroids(*to_matrices(sample["vector"].combine_chunks()), num_cells)


def _search_tile(query_table: pa.Table, data_table: pa.Table, k: int) -> pa.Array:
    """Return each query's top k hits in a tile that score at least its `floor`, best first."""
    if not len(query_table) or not len(data_table):
        return pa.array([[]] * len(query_table), _HITS_TYPE)
    queries, data = to_matrices(
        *[table["vector"].combine_chunks() for table in (query_table, data_table)]
    )
    query_ids = query_table["query_id"].to_numpy()
    data_ids = data_table["vec_id"].to_numpy()
    top_k = DualTreeSearch(
        query_ids, queries, data_ids, data, k, query_table["floor"].to_numpy()
    )
    hit_fields = [top_k.ids[top_k.found], top_k.scores[top_k.found]]
    hits = pa.StructArray.from_arrays(hit_fields, _HITS_TYPE.value_type.names)
    return pa.ListArray.from_arrays(lengths_to_offsets(top_k.found.sum(axis=1)), hits)


def _block_counts(row_counts: Iterable[float], block_rows: int) -> Column:
    """Return an array column with the number of blocks needed for each row count."""
    return long_array(math.ceil(count / block_rows) for count in row_counts)


@dataclass(frozen=True)
class VectorIndex:
    """Reusable index of materialized `vectors`, each assigned a `cell` and a `data_block`."""

    vectors: DataFrame
    cells: CellIndex
    block_rows: int

    @classmethod
    def build(cls, data: DataFrame, block_rows: int, max_cells: int) -> VectorIndex:
        """Build an index over the valid rows of `data`."""
        centroids = _compute_centroids(data, block_rows, max_cells)
        # Salt the hash with the input partition id to spread even exact duplicates across blocks.
        salted = _filter_valid_vectors(data).withColumn(
            "draw", F.hash("vec_id", spark_partition_id())
        )
        assigned = materialize(
            with_struct_fields(salted, assign_nearest_cell(centroids))
        )
        cells = CellIndex.measure(centroids, assigned)
        num_blocks = _block_counts(cells.rows, block_rows)[col("cell")]
        data_block = pmod("draw", num_blocks).alias("data_block")
        return cls(
            assigned.select("vec_id", "vector", "cell", data_block), cells, block_rows
        )

    def first_pass(self, queries: DataFrame, k: int) -> DataFrame:
        """Probe block 0 of each distinct query's `home` cell to get `hits`, `floor` and `cells`.

        `floor` is a lower bound on the final kth score, and `cells` lists the cells it does not
        prune. A query with fewer than `k` hits has no lower bound.
        """
        distinct_queries = (
            _filter_valid_vectors(queries)
            .distinct()
            .withColumnRenamed("vec_id", "query_id")
        )
        probes = materialize(
            distinct_queries.withColumn("cell", self.cells.most_promising(k))
        ).withColumns({"floor": lit(NO_SCORE), "data_block": lit(0).cast("long")})
        return materialize(
            self._visited(probes, k)
            .withColumn("floor", coalesce(get("hits", k - 1)["score"], "floor"))
            .withColumn("cells", self.cells.within_reach("floor"))
            .select(
                "query_id",
                "vector",
                "hits",
                "floor",
                "cells",
                col("cell").alias("home"),
            )
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top `k` matches. See `top_k_inner_product` for details."""
        initial_results = self.first_pass(queries, k)
        first_block = (col("cell") == col("home")).cast("long")
        num_blocks = _block_counts(self.cells.rows, self.block_rows)[col("cell")]
        probes = (
            initial_results.withColumn("cell", explode("cells"))
            .where(first_block < num_blocks)
            .withColumn("data_block", explode(sequence(first_block, num_blocks - 1)))
            .drop("hits", "cells", "home")
        )
        hit_cols = ["query_id", xxhash64("vector").alias("query"), "hits"]
        rank_window = Window.partitionBy("query_id", "query").orderBy(
            desc("score"), "vec_id"
        )
        return (
            initial_results.select(hit_cols)
            .union(self._visited(probes, k).select(hit_cols))
            .select("query_id", "query", inline("hits"))
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .where(col("rank") <= k)
        )

    def _visited(self, probes: DataFrame, k: int) -> DataFrame:
        """Search each probe's `cell` and `data_block`, and add the results as `hits`.

        Data vectors are shuffled once per query block that probes them, and not at all if unprobed.
        """
        # All blocks of a cell after the first get the same queries, so two counts per cell suffice.
        group_key = 2 * col("cell") + least("data_block", lit(1))
        probe_counts = dict(
            probes.where("data_block <= 1").groupBy(group_key).count().collect()
        )
        counts = (probe_counts.get(key, 0) for key in range(2 * len(self.cells.rows)))
        num_blocks = _block_counts(counts, self.block_rows)[group_key]
        queries = probes.withColumn(
            "query_block", pmod(xxhash64("query_id", "vector"), num_blocks)
        )
        query_blocks = explode(sequence(lit(0), num_blocks - 1))
        candidates = self.vectors.where(num_blocks > 0).withColumn(
            "query_block", query_blocks
        )

        def with_hits(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
            return query_table.append_column(
                "hits", _search_tile(query_table, data_table, k)
            )

        tiles = queries.groupBy(*_TILE_KEYS).cogroup(candidates.groupBy(*_TILE_KEYS))
        schema = StructType([*queries.schema]).add("hits", from_arrow_type(_HITS_TYPE))
        return tiles.applyInArrow(with_hits, schema)


def top_k_inner_product(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    block_rows: int = 16_384,
    max_cells: int = 1_024,
) -> DataFrame:
    """Return each query's top `k` rows of `data` as `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Ties are broken
    by ascending `vec_id`, and rows with the query's own id are excluded. A query with fewer than
    `k` candidates returns all of them, or no rows if `data` is empty.

    Each task holds about `block_rows` vectors from each input. At most `max_cells` centroids are
    fitted to a sample of 16 rows per cell. Neither parameter affects the result.

    A row is skipped if its id, its vector or any component is null, or if the vector's norm is so
    large (about 3e9) that a score could overflow a long. Vectors with fewer dimensions are treated
    as zero-padded. Duplicate data rows are each ranked. Duplicate queries are deduplicated, and
    different query vectors that share an id are ranked separately.
    """
    if min(k, block_rows, max_cells) < 1:
        raise ValueError("k, block_rows and max_cells must be at least 1")
    return VectorIndex.build(data, block_rows, max_cells).search(queries, k)
