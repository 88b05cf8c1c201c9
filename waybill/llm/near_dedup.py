"""Group near-duplicate documents using MinHash LSH.

Candidates come from LSH buckets, are filtered by their b-bit similarity estimate, and are verified
by exact Jaccard similarity. Only the connected components are needed, not every edge, so the
algorithm avoids an all-pairs comparison within each bucket:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is compared with the most central node it shares a bucket with. This alone connects a
   cluster of copies of any size. Buckets whose members are all in one group are resolved.
3. Nodes that share too few shingles with other groups to match them are pruned from their buckets.
4. The remaining buckets are pooled by main group, and nodes outside that group are compared with
   the pool in bounded-size tiles. Tiles emit only edges that merge groups. No candidate is skipped.

Potentially hot keys are aggregated before the shuffle and joined so that Spark can split skewed
partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from waybill.llm.batches import lengths_to_offsets, concat_ranges
from waybill.llm.columns import (
    hint_shuffle_hash,
    document_key,
    unique_column_name,
    with_struct_fields,
)
from waybill.llm.minhash import BBitMinHash, ColumnOrArray
from waybill.operators.components import connected_components
from waybill.storage import keeping_last_scratch, materialize

# Target shingle count per side of a tile, and the fixed per-node overhead counted toward it.
TILE_SHINGLES = 1 << 20
_NODE_WEIGHT = 256


def _prefix_other_columns(rows: DataFrame, join_key: str | None = None) -> DataFrame:
    return rows.toDF(
        *[name if name == join_key else f"other_{name}" for name in rows.columns]
    )


def _aggregate_by_key(rows: DataFrame, key: str, /, **aggregates: Column) -> DataFrame:
    """Build a lookup table of aggregates by `key`.

    Spark splits a skewed join key only if both sides come directly from a shuffle. Emitting the
    key as an aggregate hides the existing partitioning from the planner, which forces that shuffle.
    """
    exprs = [expr.alias(name) for name, expr in {key: F.max(key), **aggregates}.items()]
    return hint_shuffle_hash(
        rows.groupBy(col(key).alias("_key")).agg(*exprs).drop("_key")
    )


def _spans_multiple_groups() -> Column:
    return F.min("group") != F.max("group")


@dataclass(frozen=True)
class _SimilarityThreshold:
    """Jaccard threshold checks. The predicates accept both Spark columns and NumPy arrays."""

    minhash: BBitMinHash
    threshold: Fraction

    @cached_property
    def _least_estimate(self) -> float:
        return self.minhash.least_estimate(float(self.threshold))

    def is_likely(
        self, signature: ColumnOrArray, other: ColumnOrArray
    ) -> ColumnOrArray:
        """Check whether the b-bit estimate is high enough that the pair may meet the threshold."""
        return self.minhash.estimate(signature, other) > self._least_estimate

    def suffices(
        self, overlap: ColumnOrArray, size: ColumnOrArray, other_size: ColumnOrArray
    ) -> ColumnOrArray:
        """Check whether sets of these sizes that share `overlap` shingles meet the threshold."""
        union_size = size + other_size - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def joining_links(self, tile: pa.Table) -> pa.Table:
        """Return a minimal set of edges connecting the groups that have matches within a tile."""
        nodes = tile.combine_chunks()
        is_query = tile["asks"].to_numpy()
        old_group, size, shared = (
            nodes[name].to_numpy() for name in ("group", "size", "shared")
        )
        signatures = (
            nodes["signature"].chunk(0).flatten().to_numpy().reshape(len(nodes), -1).T
        )
        encoded = nodes["shingles"].chunk(0).flatten().dictionary_encode()
        shingles = encoded.indices.to_numpy()
        offsets = lengths_to_offsets(size)
        in_query = np.zeros(len(encoded.dictionary), bool)
        group = old_group.copy()
        for query in np.flatnonzero(is_query):
            candidates = np.flatnonzero(~is_query & (group != group[query]))
            max_overlap = np.minimum(shared[query], shared[candidates])
            candidates = candidates[
                self.suffices(max_overlap, size[query], size[candidates])
            ]
            candidates = candidates[
                self.is_likely(signatures[:, query], signatures[:, candidates])
            ]
            query_shingles = shingles[offsets[query] : offsets[query + 1]]
            in_query[query_shingles] = True
            hits = in_query[
                shingles[concat_ranges(offsets[candidates], size[candidates])]
            ]
            in_query[query_shingles] = False
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(size[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[self.suffices(overlap, size[query], size[candidates])]
            group[np.isin(group, group[matches])] = group[query]
        edges = np.unique(np.stack([old_group, group])[:, old_group != group], axis=1)
        return pa.table(list(edges), ["node", "other_node"])


@dataclass(frozen=True)
class _EdgeFinder:
    """Finds similarity edges between the nodes in `sets`, the output of `_candidates`."""

    sets: DataFrame
    similarity: _SimilarityThreshold

    def components(self) -> DataFrame:
        """Return the connected components over all edges between nodes that share a bucket."""
        members = self.sets.withColumn("bucket", explode("buckets")).drop(
            "buckets", "shingles"
        )
        components = connected_components(
            self._confirmed(self._with_most_central(members))
        )
        # Use the set size as an upper bound on shingles shared with other groups until counted.
        members = members.drop("signature").withColumn("shared", col("size"))
        unresolved = materialize(self._unsettled(_assign_groups(members, components)))
        if unresolved.isEmpty():
            return components
        unresolved = self._unsettled(self._with_shared_counted(unresolved))
        return connected_components(
            components.union(self._links_of_outsiders(unresolved))
        )

    def _with_most_central(self, members: DataFrame) -> DataFrame:
        """Pair each `node` with `other_node`, its most central likely match among bucket leaders."""
        leader = F.max(struct("centrality", "node", "signature"))
        return (
            members.join(_aggregate_by_key(members, "bucket", leader=leader), "bucket")
            .filter("node != leader.node")
            .filter(
                self.similarity.is_likely(col("signature"), col("leader.signature"))
            )
            .groupBy("node")
            .agg(F.max("leader")["node"].alias("other_node"))
        )

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        """Keep (`node`, `other_node`) pairs whose exact Jaccard similarity meets the threshold."""
        sets = self.sets.select("node", "size", "shingles").hint("merge")
        overlap = F.size(array_intersect("shingles", "other_shingles")).cast("long")
        return (
            pairs.join(
                sets.toDF("other_node", "other_size", "other_shingles"), "other_node"
            )
            .join(sets, "node")
            .withColumn("common", explode(array(overlap)))
            .filter(
                self.similarity.suffices(col("common"), col("size"), col("other_size"))
            )
            .select("node", "other_node")
        )

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return members of multi-group buckets that could match their bucket's smallest set.

        Adds `main`, the group of the bucket's most central member.
        """
        bucket_stats = _aggregate_by_key(
            members,
            "bucket",
            mixed=_spans_multiple_groups(),
            smallest=F.min("size"),
            main=F.max(struct("centrality", "group"))["group"],
        )
        return (
            members.join(bucket_stats.filter("mixed"), "bucket")
            .filter(
                self.similarity.suffices(col("shared"), col("size"), col("smallest"))
            )
            .drop("mixed", "smallest")
        )

    def _with_shared_counted(self, members: DataFrame) -> DataFrame:
        """Set `shared` to the number of each member's shingles that also occur in other groups.

        Members with too few shared shingles to meet the threshold are dropped.
        """
        groups = hint_shuffle_hash(members.select("node", "group").distinct())
        shingles = self.sets.join(groups, "node").select(
            "node", "group", explode("shingles").alias("shingle")
        )
        shared = _aggregate_by_key(
            shingles, "shingle", mixed=_spans_multiple_groups()
        ).filter("mixed")
        counts = (
            shingles.join(shared, "shingle")
            .groupBy("node")
            .agg(count("*").alias("shared"))
        )
        can_match = self.similarity.suffices(col("shared"), col("size"), col("shared"))
        return materialize(
            members.drop("shared", "main").join(counts, "node").filter(can_match)
        )

    def _links_of_outsiders(self, members: DataFrame) -> DataFrame:
        """Find edges by comparing nodes outside the main group with their whole pool, in tiles."""
        pools = materialize(
            members.select("main", "node", "group", "size", "shared").distinct()
        )
        outside_main = col("group") != col("main")
        tile_fraction = (col("size") + _NODE_WEIGHT) / TILE_SHINGLES
        grid_sizes = _aggregate_by_key(
            pools,
            "main",
            rows=greatest(ceil(F.sum(when(outside_main, tile_fraction))), lit(1)),
            columns=ceil(F.sum(tile_fraction)),
        )
        sets = self.sets.select("node", "signature", "shingles").hint("merge")
        row, column = (
            pmod(xxhash64("node"), count_col) for count_col in ("rows", "columns")
        )

        def make_tile(row: Column, column: Column, is_query: bool) -> Column:
            return struct(
                row.alias("row"), column.alias("column"), lit(is_query).alias("asks")
            )

        def map_range(count_col: str, func: Callable[[Column], Column]) -> Column:
            return transform(sequence(lit(0), col(count_col) - 1), func)

        pool_tiles = map_range(
            "rows", lambda row_index: make_tile(row_index, column, False)
        )
        query_tiles = map_range(
            "columns", lambda column_index: make_tile(row, column_index, True)
        )
        tiles = when(outside_main, concat(pool_tiles, query_tiles)).otherwise(
            pool_tiles
        )
        find_tile_edges = self.similarity.joining_links
        return (
            pools.join(grid_sizes, "main")
            .join(sets, "node")
            .select(
                "main",
                inline(tiles),
                "group",
                "size",
                "shared",
                "signature",
                "shingles",
            )
            .groupBy("main", "row", "column")
            .applyInArrow(
                lambda nodes: find_tile_edges(nodes), "node long, other_node long"
            )
        )


def _assign_groups(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add `group`: the node's connected component, or its own id if it has none."""
    joined = rows.join(components, "node", "left")
    return joined.withColumn("group", coalesce("component", "node")).drop("component")


def _candidates(texts: DataFrame, nodes: DataFrame, minhash: BBitMinHash) -> DataFrame:
    """Return the nodes that share an LSH bucket with another node.

    Each has `buckets`, `size`, `signature`, `shingles` and `centrality`. Centrality is the total
    size of the node's shared buckets, which is highest for the original in a cluster of copies.
    """
    banded = nodes.select("node", explode("buckets").alias("bucket"))
    candidate_nodes = (
        banded.join(
            _aggregate_by_key(banded, "bucket", count=count("*")).filter("count > 1"),
            "bucket",
        )
        .groupBy("node")
        .agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
        )
        .join(nodes.select("node", "document", "size", "signature"), "node")
    )
    return materialize(
        texts.join(hint_shuffle_hash(candidate_nodes), "document")
        .dropDuplicates(["node"])
        .withColumn("shingles", minhash.shingles("text"))
        .drop("document", "text")
    )


def _with_group_representative(
    docs: DataFrame, threshold: float, minhash: BBitMinHash
) -> DataFrame:
    """Return `doc_id`, `document`, `n_shingles` and the group representative for each row.

    The representative, `first`, is the smallest (`document`, `doc_id`) struct in the group.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = docs.select("doc_id", document_key().alias("document"), "text")
    sketches = materialize(
        with_struct_fields(texts, minhash.sketch("text")).drop("text")
    )
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min(struct("document", "doc_id")).alias("first"),
            first("n_shingles").alias("size"),
            *[first(name).alias(name) for name in ("buckets", "signature")],
        )
        .withColumns(
            {"document": col("first.document"), "node": monotonically_increasing_id()}
        )
    )
    sets = _candidates(texts.drop("doc_id"), nodes, minhash)
    edge_finder = _EdgeFinder(
        sets,
        _SimilarityThreshold(minhash, Fraction(threshold).limit_denominator(10_000)),
    )
    grouped = _assign_groups(
        nodes.select("node", "fingerprint", "first"), edge_finder.components()
    )
    representatives = _aggregate_by_key(grouped, "group", first=F.min("first"))
    representative = coalesce("first", struct("document", "doc_id")).alias("first")
    return sketches.join(
        grouped.drop("first").join(representatives, "group"), "fingerprint", "left"
    ).select("doc_id", "document", "n_shingles", representative)


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, minhash: BBitMinHash = BBitMinHash()
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Two texts match if the Jaccard similarity of their full shingle sets is at least `threshold`.
    `component_id` is the smallest `doc_id` in the connected component, and `kept` flags the rows
    with that id. There are no false positives; see `BBitMinHash` for the false negative rate.

    Null, empty or blank text never matches. Rows with a null id are included, but are kept only if
    their group has no non-null id. Rows with duplicate ids are grouped by their text, and each gets
    its own result. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    component_id = col("first.doc_id")
    return _with_group_representative(docs, threshold, minhash).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, minhash: BBitMinHash = BBitMinHash()
) -> DataFrame:
    """Keep exactly one full row, with the smallest id, per group from `near_duplicate_groups`."""
    key = unique_column_name(docs, "document")
    with keeping_last_scratch():
        groups = _with_group_representative(docs, threshold, minhash)
        kept_keys = materialize(
            groups.filter("document = first.document").select("document")
        ).toDF(key)
    kept_docs = docs.withColumn(key, document_key()).join(
        hint_shuffle_hash(kept_keys), key, "semi"
    )
    return kept_docs.dropDuplicates([key]).drop(key)
