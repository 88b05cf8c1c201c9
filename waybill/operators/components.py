"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps
is logarithmic in the size of the largest component, and no step adds edges. Each node's minimum
neighbour is computed by partial aggregation and broadcast for high-degree nodes, so no single task
receives all of their edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    named_struct,
    when,
)

from waybill.operators.skew import HotKeys, detect_hot_keys, join_many_to_one
from waybill.storage import keeping_last_scratch, materialize


def _edge(node: Column | str, other: Column | str) -> Column:
    return named_struct(lit("node"), node, lit("other"), other)


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.select(inline(array(_edge("node", "other"), _edge("other", "node"))))


def _with_min_neighbour(
    edges: DataFrame, neighbours: DataFrame, hot: HotKeys
) -> DataFrame:
    min_neighbours = neighbours.groupBy("node").agg(
        F.min(least("node", "other")).alias("least")
    )
    return join_many_to_one(edges, min_neighbours, "node", "inner", hot)


def _large_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.toDF("other", "node")
    return _with_min_neighbour(reversed_edges, _symmetrise_edges(edges), hot).select(
        col("other").alias("node"), col("least").alias("other")
    )


def _small_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return _with_min_neighbour(edges, edges, hot).select(
        source.alias("node"), col("least").alias("other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    nodes = _symmetrise_edges(edges).groupBy("node")
    is_unconverged = bool_or(col("other") < col("node")) & (count("*") > 1)
    return nodes.agg(is_unconverged.alias("unsettled")).filter("unsettled").isEmpty()


@keeping_last_scratch()
def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` in an edge list with its `component`, the minimum node connected to it.

    The minimum node of each component is its own label and is omitted from the result.
    """
    src, dst = links.columns
    # Invariant: every edge points from the larger `node` to the smaller `other`.
    edges = materialize(
        links.filter(col(src) != col(dst))
        .select(greatest(src, dst).alias("node"), least(src, dst).alias("other"))
        .distinct()
    )
    while not _is_star_forest(edges):
        hot = detect_hot_keys(_symmetrise_edges(edges), "node")
        edges = materialize(_small_star(_large_star(edges, hot), hot).distinct())
    return edges.toDF("node", "component")
