"""Sigma clipping: iteratively remove outliers from each group until convergence.

Only a group's extremes can be removed, so each Spark iteration reduces a group to its moments and
a bounded number of lowest and highest values. Python then runs as many clipping passes as that
summary allows, using arbitrary-precision integers so that values exactly on a limit are classified
correctly. A group that exhausts its extremes is summarised again with narrower bounds.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from math import isqrt

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    concat,
    element_at,
    isnotnull,
    isnull,
    lit,
    row_number,
    shiftright,
    transform,
    try_element_at,
    udf,
)

from waybill.operators.reshape import union_by_name
from waybill.operators.skew import broadcast_if_small
from waybill.storage import keeping_last_scratch, materialize

# Pickle these functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HALF_BITS = 32
_CLIP_STATE_SCHEMA = "limits array<struct<low: bigint, high: bigint>>, mean double"


def _run_clipping_passes(
    moments: Sequence, extremes: Sequence, ends: int, deviations: int
) -> dict:
    """Return the limits of each pass that removes values, and the final mean if converged."""
    count, value_sum, high_high, high_low, low_low = map(int, moments)
    square_sum = (high_high << 2 * _HALF_BITS) + (high_low << _HALF_BITS + 1) + low_low
    tails = sorted({(value, freq) for value, freq in extremes})
    # Any values not in the tails lie strictly between the two inner bounds.
    has_all_values = sum(freq for _, freq in tails) == count
    inner_bounds = None if has_all_values else (tails[ends - 1][0], tails[ends][0])
    low, high, limits = tails[0][0], tails[-1][0], []
    while True:
        scaled_margin = isqrt(deviations**2 * (count * square_sum - value_sum**2))
        low = max(low, -((scaled_margin - value_sum) // count))
        high = min(high, (value_sum + scaled_margin) // count)
        outliers = [(value, freq) for value, freq in tails if not low <= value <= high]
        if not outliers:
            return {"limits": limits, "mean": value_sum / count}
        limits.append({"low": low, "high": high})
        if inner_bounds and not (low <= inner_bounds[0] and inner_bounds[1] <= high):
            return {"limits": limits, "mean": None}
        tails = [(value, freq) for value, freq in tails if low <= value <= high]
        count -= sum(freq for _, freq in outliers)
        value_sum -= sum(value * freq for value, freq in outliers)
        square_sum -= sum(value * value * freq for value, freq in outliers)


def _summarise_histogram(
    histogram: DataFrame, keys: Sequence[str], ends: int
) -> DataFrame:
    """Return each group's exact moments and its `ends` lowest and highest values with counts."""
    value = col("value")
    freq = col("count").cast("decimal(18,0)")
    # Squared bigints overflow even a decimal, so multiply the high and low 32 bits separately.
    high = shiftright(value, _HALF_BITS).cast("decimal(10,0)")
    low = value.bitwiseAND((1 << _HALF_BITS) - 1).cast("decimal(10,0)")
    terms = (
        freq,
        freq * value,
        freq * high * high,
        freq * high * low,
        freq * low * low,
    )
    moments = histogram.groupBy(*keys).agg(array(*map(F.sum, terms)).alias("moments"))

    def collect_tail(order_by: Column, name: str) -> DataFrame:
        # Spark applies the rank limit before the shuffle as well.
        rank = row_number().over(Window.partitionBy(*keys).orderBy(order_by))
        tail = histogram.withColumn("rank", rank).filter(col("rank") <= ends)
        return tail.groupBy(*keys).agg(
            collect_list(array("value", "count")).alias(name)
        )

    return (
        moments.join(collect_tail(value.asc(), "lowest"), list(keys))
        .join(collect_tail(value.desc(), "highest"), list(keys))
        .withColumn("extremes", concat("lowest", "highest"))
    )


@keeping_last_scratch()
def clipping_limits(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    deviations: int = 3,
    ends: int = 1_000,
) -> DataFrame:
    """Compute each group's `limits` for every pass that removed values, and its clipped `mean`.

    Keys and the bigint `value` must not be null. A pass removes all values more than `deviations`
    population standard deviations from the mean. `ends`, the number of distinct values collected
    per tail, trades task size against Spark iterations and has no effect on the result.
    """

    @udf(returnType=_CLIP_STATE_SCHEMA, useArrow=True)
    def clip(moments: Sequence, extremes: Sequence) -> dict:
        return _run_clipping_passes(moments, extremes, ends, deviations)

    keys = list(keys)
    histogram = materialize(rows.groupBy(*keys, col(value).alias("value")).count())
    remaining = histogram
    unconverged = None
    converged = []
    while True:
        summary = _summarise_histogram(remaining, keys, ends).withColumn(
            "sweep", clip("moments", "extremes")
        )
        limits = col("sweep.limits")
        if unconverged is not None:
            summary = summary.join(unconverged, keys)
            limits = concat("limits", limits)
        state = materialize(summary.select(*keys, limits.alias("limits"), "sweep.mean"))
        converged.append(state.filter(isnotnull("mean")))
        unconverged = state.filter(isnull("mean")).drop("mean")
        if unconverged.isEmpty():
            return materialize(union_by_name(converged))
        last_limit = element_at("limits", -1)
        remaining = (
            histogram.join(broadcast_if_small(unconverged), keys)
            .filter(col("value").between(last_limit["low"], last_limit["high"]))
            .drop("limits")
        )


def get_clipped_rows(
    rows: DataFrame, limits: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return the rows removed by `clipping_limits`, with their `pass_no` and group `mean`."""
    in_bounds = transform(
        "limits", lambda limit: col(value).between(limit["low"], limit["high"])
    )
    last_limit = try_element_at("limits", lit(-1))
    return (
        rows.join(broadcast_if_small(limits), list(keys))
        .filter(~col(value).between(last_limit["low"], last_limit["high"]))
        .withColumn("pass_no", array_position(in_bounds, False).cast("int"))
        .drop("limits")
    )
