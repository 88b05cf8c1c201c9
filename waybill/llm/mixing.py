"""Mix data sources to target weights using full epochs plus a quality-weighted sample.

Sampling follows Efraimidis and Spirakis (2006): each document gets an exponentially distributed key
divided by its quality, and each source's documents are selected in key order until its word budget
is met. Only keys and sizes are sorted. This yields one cutoff key per source, which is then applied
to the documents without sorting them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    nanvl,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from waybill.llm.columns import let, unique_column_name, split_words
from waybill.llm.ordering import with_row_index, with_exclusive_prefix_sum
from waybill.operators.reshape import with_column_evaluated_once
from waybill.operators.skew import broadcast_if_small
from waybill.storage import keeping_last_scratch, materialize

_MIN_QUALITY = 1e-9


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct so that null sources match in joins."""
    return struct("source").alias("source")


def lexical_diversity(words: Column) -> Column:
    """Compute Herdan's C (log type-token ratio), which is close to 1 for natural prose."""
    return try_divide(log1p(F.size(array_distinct(words))), log1p(F.size(words)))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each distinct `source` a `weight` from `cycle`, round-robin.

    Sources are ordered by code point, nulls last.
    """
    ranked = with_row_index(
        docs.select("source").distinct(), [asc_nulls_last("source")], "rank"
    )
    return ranked.select(
        "source", lit(list(cycle))[col("rank") % len(cycle)].alias("weight")
    )


def _draw(quality: Column | None, seed: int) -> Column:
    """Return a struct of the document's `size` in words and its sampling `key`."""
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52

    def build_draw(words: Column) -> Column:
        quality_score = (
            lexical_diversity(words) if quality is None else quality.cast("double")
        )
        weight = greatest(nanvl(quality_score, lit(0.0)), lit(_MIN_QUALITY))
        size = F.size(words).cast("long")
        return struct(size.alias("size"), (-log(uniform) / weight).alias("key"))

    return let(split_words("text"), build_draw)


def _allocate_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by weight, iteratively redistributing excess from capped sources."""
    cap = max_epochs * col("source_size")
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        total, allocated, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        new_scale = (
            (share * total - (allocated or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if new_scale <= scale:
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * scale)
            )
        scale = new_scale


def _plan(
    draws: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `source_size`, `target`, full `epochs` and sample cutoff `last_key`."""
    weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        draws.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.min("before").alias("source_start"))
        .join(weights, "source", "left")
        .withColumn("weight", greatest(nanvl("weight", lit(0.0)), lit(0.0)))
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    sources = _allocate_targets(sources, share, max_epochs).withColumn("epochs", epochs)
    sample_budget = col("target") - col("epochs") * col("source_size")
    cutoff_keys = (
        draws.join(broadcast_if_small(sources), "source")
        .filter(col("before") - col("source_start") + col("size") / 2 < sample_budget)
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
    return materialize(sources.join(cutoff_keys, "source", "left"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Adds `size`, `source_size`, `target`, `sample_key`, `copies` and `taken` (words selected).

    The word budget is `share` times the corpus word count. `weights` maps each `source` to a
    `weight`; null is a valid source, and sources without a positive weight get no budget. Each
    source is capped at `max_epochs` epochs. The sample ends at the last document whose midpoint is
    within the budget, so a source misses its target by at most half a document, of any length.

    `quality` defaults to `lexical_diversity`. Documents with null or non-positive quality are
    sampled last. Null or empty text has size 0. Randomness comes only from `seed`, `doc_id` and
    `text`, so results are deterministic, and rows with identical values are sampled as one long
    document. Empty input returns an empty DataFrame.
    """
    draw = _draw(quality, seed)
    sampling_units = (
        docs.select(_null_safe_source_key(), inline(array(draw)))
        .groupBy("source", "key")
        .agg(F.sum("size").alias("size"))
    )
    with keeping_last_scratch():
        indexed_units = with_row_index(
            sampling_units, ["source.source", "key"], "position"
        )
        draws = materialize(
            with_exclusive_prefix_sum(indexed_units, "position", "size", "before")
        )
        plans = _plan(draws, weights, share, max_epochs)

    draw_col = unique_column_name(docs, "draw")
    plan_col = unique_column_name(docs, "plan")
    doc_draw, plan = col(draw_col), col(plan_col)
    copies = plan["epochs"] + when(doc_draw["key"] <= plan["last_key"], 1).otherwise(0)
    output_cols = {
        "size": doc_draw["size"],
        "source_size": plan["source_size"],
        "target": plan["target"],
        "sample_key": doc_draw["key"],
        "copies": copies,
        "taken": copies * doc_draw["size"],
    }
    plan_lookup = broadcast_if_small(plans.select(struct("*").alias(plan_col)))
    return (
        with_column_evaluated_once(docs, draw_col, draw)
        .join(plan_lookup, struct("source") == plan["source"])
        .withColumns(output_cols)
        .drop(draw_col, plan_col)
    )


def explode_epochs(mix_plan: DataFrame) -> DataFrame:
    """Explode the output of `plan_mix` into one row per copy, with a 1-based `epoch` column."""
    selected_docs = mix_plan.filter(col("copies") > 0)
    return selected_docs.withColumn("epoch", explode(sequence(lit(1), "copies")))
