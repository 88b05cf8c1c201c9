"""Carrier comparisons by lane. A lane is a warehouse and destination city pair.

Both reports take fact rows that include the shipment's `destination_city`.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, try_divide

from waybill.functions.measures import decimal_sum
from waybill.operators.ordered import exact_quantiles
from waybill.operators.skew import join_lookup
from waybill.storage import keeping_last_scratch, materialize

LANE_KEYS = ("warehouse_id", "destination_city")


def _filter_valid_trips(shipments: DataFrame) -> DataFrame:
    return shipments.dropna(subset=[*LANE_KEYS, "carrier_id"]).filter(
        "transit_days >= 0"
    )


def rank_carriers(shipments: DataFrame) -> DataFrame:
    """Rank each lane's carriers by median and p90 transit days, and report their mean cost."""
    keys = [*LANE_KEYS, "carrier_id"]
    histogram = (
        _filter_valid_trips(shipments)
        .groupBy(*keys, "transit_days")
        .agg(
            count("*").alias("count"),
            decimal_sum("freight_cost_jpy").alias("freight"),
            count("freight_cost_jpy").alias("costed"),
        )
    )
    quantiles = {
        "median_transit_days": Fraction(1, 2),
        "p90_transit_days": Fraction(9, 10),
    }
    metrics = exact_quantiles(
        histogram,
        keys,
        "transit_days",
        quantiles,
        F.sum("count").alias("shipments"),
        try_divide(F.sum("freight").cast("double"), F.sum("costed")).alias(
            "avg_freight_jpy"
        ),
    )
    window = Window.partitionBy(*LANE_KEYS).orderBy(
        *quantiles, desc("shipments"), "carrier_id"
    )
    lane_rank = row_number().over(window).alias("lane_rank")
    return metrics.select(*keys, "shipments", *quantiles, "avg_freight_jpy", lane_rank)


def adjusted_transit(shipments: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Estimate each carrier's mean transit days, adjusted for lane mix.

    Models transit time as a lane effect plus a carrier effect, fitted by alternating means
    (backfitting). Each iteration runs on one row per lane and carrier, regardless of shipment volume.
    """
    lane_carrier_totals = materialize(
        _filter_valid_trips(shipments)
        .groupBy(*LANE_KEYS, "carrier_id")
        .agg(count("*").alias("trips"), F.sum("transit_days").alias("days"))
    )
    trips = col("trips")
    days = col("days")
    window = Window.partitionBy(*LANE_KEYS)
    lane_effect = F.sum(days - trips * col("effect")).over(window) / F.sum(trips).over(
        window
    )
    carrier_effect = (F.sum(days - trips * col("level")) / F.sum(trips)).alias("effect")
    fitted = lane_carrier_totals.withColumn("effect", lit(0.0))
    with keeping_last_scratch():
        for _ in range(num_iterations):
            effects = (
                fitted.withColumn("level", lane_effect)
                .groupBy("carrier_id")
                .agg(carrier_effect)
            )
            fitted = join_lookup(
                lane_carrier_totals, materialize(effects), "carrier_id"
            )
    global_mean = lane_carrier_totals.agg(F.sum(days) / F.sum(trips)).scalar()
    return (
        fitted.groupBy("carrier_id")
        .agg(
            F.sum(trips).alias("shipments"),
            count("*").alias("lanes"),
            (F.sum(days) / F.sum(trips)).alias("avg_transit_days"),
            F.max("effect").alias("effect"),
        )
        .withColumn("adjusted_transit_days", global_mean + col("effect"))
        .drop("effect")
    )
