"""The top level of the exact search tree: cells that partition the vectors, each with a known radius.

Only the centroids come from a sample. Cell sizes and radii are computed over all vectors, so a poor
sample slows the search but does not affect its results.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, struct
from pyspark.sql.pandas.types import from_arrow_type

from waybill.llm.batches import lengths_to_offsets
from waybill.llm.cover_tree import ROUNDING_TOLERANCE

# Each vector is compared with every centroid, so process batches in slices of this many vectors.
_VECTOR_BATCH_SIZE = 2_048
_CELL_ASSIGNMENT_TYPE = pa.struct(
    [("cell", pa.int32()), ("distance", pa.float64()), ("length", pa.float64())]
)


def to_matrices(*columns: pa.ListArray, width: int = 0) -> list[np.ndarray]:
    """Convert each column to a matrix of row vectors, zero-padded to a common width of at least `width`."""
    lengths = [column.value_lengths().to_numpy() for column in columns]
    dim_indices = np.arange(max(length.max(initial=width) for length in lengths))
    matrices = [
        np.zeros((len(column), len(dim_indices)), np.int64) for column in columns
    ]
    for matrix, column, length in zip(matrices, columns, lengths):
        matrix[dim_indices < length[:, None]] = column.flatten().to_numpy()
    return matrices


def _map_vectors(
    func: Callable[..., pa.Array],
    return_type: pa.DataType,
    width: int,
    *extra_cols: str,
) -> Column:
    """Apply `func` as an Arrow UDF, passing `vector` as a float matrix followed by `extra_cols`."""

    def process_slice(rows: pa.StructArray) -> pa.Array:
        vectors, *extra_arrays = rows.flatten()
        (points,) = to_matrices(vectors, width=width)
        return func(points.astype(np.float64), *map(np.asarray, extra_arrays)).cast(
            return_type
        )

    @arrow_udf(from_arrow_type(return_type))
    def process_batch(batch: pa.Array) -> pa.Array:
        starts = range(0, max(len(batch), 1), _VECTOR_BATCH_SIZE)
        return pa.concat_arrays(
            [process_slice(batch.slice(start, _VECTOR_BATCH_SIZE)) for start in starts]
        )

    return process_batch(struct("vector", *extra_cols))


def select_centroids(sample: np.ndarray, max_centroids: int) -> np.ndarray:
    """Return 1 to `max_centroids` centroids: the means of clusters seeded by farthest-first traversal."""
    if not len(sample):
        return np.zeros((1, 0))
    points = sample.astype(np.float64)
    min_distances = np.full(len(points), np.inf)
    assignments = np.zeros(len(points), int)
    for cell_id in range(max_centroids):
        seed_distances = np.linalg.norm(points - points[min_distances.argmax()], axis=1)
        assignments[seed_distances < min_distances] = cell_id
        min_distances = np.minimum(min_distances, seed_distances)
    return np.stack(
        [
            points[assignments == cell_id].mean(axis=0)
            for cell_id in np.unique(assignments)
        ]
    )


def assign_nearest_cell(centroids: np.ndarray) -> Column:
    """Return a struct of each vector's nearest `cell`, centroid `distance` and L2 norm (`length`)."""
    width = centroids.shape[1]
    squared_norms = np.square(centroids).sum(axis=1)

    def assign_cells(points: np.ndarray) -> pa.Array:
        cell_ids = (squared_norms - 2 * points[:, :width] @ centroids.T).argmin(axis=1)
        norms = np.linalg.norm(points, axis=1)
        points[:, :width] -= centroids[cell_ids]
        distances = np.linalg.norm(points, axis=1)
        return pa.StructArray.from_arrays(
            [cell_ids, distances, norms], _CELL_ASSIGNMENT_TYPE.names
        )

    return _map_vectors(assign_cells, _CELL_ASSIGNMENT_TYPE, width)


class CellIndex(NamedTuple):
    """Per-cell centroids (`centres`), row counts (`rows`), `radii` and maximum norms (`reaches`)."""

    centres: np.ndarray
    rows: np.ndarray
    radii: np.ndarray
    reaches: np.ndarray

    @classmethod
    def measure(cls, centroids: np.ndarray, assigned_df: DataFrame) -> CellIndex:
        """Build the index by aggregating rows that have the fields from `assign_nearest_cell`."""
        stats = np.zeros((3, len(centroids)))
        stats_df = assigned_df.groupBy("cell").agg(
            count("*"), F.max("distance"), F.max("length")
        )
        for cell_id, *cell_stats in stats_df.collect():
            stats[:, cell_id] = cell_stats
        return cls(centroids, *stats)

    def most_promising(self, k: int) -> Column:
        """Return the cell whose centroid scores highest for `vector`, preferring cells with over `k` rows."""

        def find_best_cell(queries: np.ndarray) -> pa.Array:
            scores = np.where(self.rows > k, self._centre_scores(queries), -np.inf)
            return pa.array(scores.argmax(axis=1))

        return _map_vectors(find_best_cell, pa.int32(), self.centres.shape[1])

    def within_reach(self, min_score_col: str) -> Column:
        """Return the non-empty cells whose score upper bound for `vector` is at least `min_score_col`."""
        tolerance = ROUNDING_TOLERANCE * (
            np.linalg.norm(self.centres, axis=1) + self.radii
        )

        def find_candidate_cells(
            queries: np.ndarray, min_scores: np.ndarray
        ) -> pa.Array:
            norms = np.linalg.norm(queries, axis=1, keepdims=True)
            radius_bounds = self._centre_scores(queries) + norms * self.radii
            upper_bounds = (
                np.minimum(radius_bounds, norms * self.reaches) + norms * tolerance
            )
            is_candidate = (upper_bounds >= min_scores[:, None]) & (self.rows > 0)
            return pa.ListArray.from_arrays(
                lengths_to_offsets(is_candidate.sum(axis=1)), is_candidate.nonzero()[1]
            )

        return _map_vectors(
            find_candidate_cells,
            pa.list_(pa.int32()),
            self.centres.shape[1],
            min_score_col,
        )

    def _centre_scores(self, queries: np.ndarray) -> np.ndarray:
        return queries[:, : self.centres.shape[1]] @ self.centres.T
