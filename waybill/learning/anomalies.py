"""Rank invoice postings for audit by how anomalous they are for their vendor.

Each posting is described by a few discretized features. A vendor's profile holds the frequencies of
their values, smoothed towards the global frequencies when the vendor has few postings. The score is
the total surprisal of all features in bits, so postings that are anomalous in several features rank
above those anomalous in one. Fitting takes one count per vendor, feature and value, with no
pairwise comparisons.

A null feature contributes zero surprisal. Missingness is a separate feature, so a missing date or
reference counts only once and does not outweigh incorrect amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    desc,
    element_at,
    greatest,
    isnotnull,
    isnull,
    lit,
    log2,
    map_from_entries,
    posexplode,
    signum,
    struct,
    trim,
    try_divide,
    when,
    xxhash64,
)

from waybill.functions.parsing import lower_ascii
from waybill.models.staging import SHIPMENT_REF
from waybill.operators.skew import join_many_to_one, join_lookup
from waybill.storage import materialize

# Smoothing strength: at this many postings, vendor frequencies and the global prior weigh equally.
PRIOR_POSTINGS = 50


def _log_bucket(value: Column, buckets_per_doubling: float) -> Column:
    """Assign a signed logarithmic bucket; buckets widen with distance from zero."""
    return (signum(value) * ceil(log2(F.abs(value) + 1) * buckets_per_doubling)).cast(
        "int"
    )


def _feature_columns() -> dict[str, Column]:
    """Return feature expressions by name, null where unknown. The first is never null."""
    amount = col("invoice_amount_jpy").cast("double")
    # A credit is already anomalous by its sign, so compare only its magnitude with the freight.
    deviation_pct = 100 * (F.abs(try_divide(amount, "freight_jpy")) - 1)
    null_check_columns = ("invoice_amount_jpy", "postings", "days_to_posting")
    return {
        "missing details": array(*map(isnull, null_check_columns)),
        "amount": _log_bucket(amount, 0.5),
        "amount against freight": _log_bucket(deviation_pct, 0.5),
        "days from dispatch to invoice": _log_bucket(col("days_to_invoice") / 7, 1),
        "days from invoice to posting": _log_bucket(col("days_to_posting") / 7, 1),
        "carrier of the shipment": col("carrier_id"),
        "postings for the shipment": _log_bucket(col("postings") - 1, 1),
        "currency": lower_ascii(trim("currency_code")) == "jpy",
    }


def _join_shipments(invoices_df: DataFrame, references_df: DataFrame) -> DataFrame:
    """Enrich each posting with shipment attributes and its invoice and posting lags."""
    posting_counts_df = invoices_df.groupBy(SHIPMENT_REF).agg(
        count("*").alias("postings")
    )
    invoiced_shipments_df = references_df.join(posting_counts_df, SHIPMENT_REF)
    return join_many_to_one(
        invoices_df, invoiced_shipments_df, SHIPMENT_REF
    ).withColumns(
        {
            "days_to_invoice": datediff("invoice_date", "ship_date"),
            "days_to_posting": datediff("posting_date", "invoice_date"),
        }
    )


def _build_vendor_profiles(postings_df: DataFrame) -> DataFrame:
    """Compute each vendor's rarity and the surprisal of its observed feature values, in bits."""
    counts_df = materialize(
        postings_df.select("vendor", posexplode("traits").alias("trait", "value"))
        .filter(isnotnull("value"))
        .groupBy("vendor", "trait", "value")
        .count()
    )
    first_feature_df = counts_df.filter("trait = 0")
    total_postings = first_feature_df.agg(F.sum("count")).scalar()
    vendor_count = first_feature_df.agg(count_distinct("vendor")).scalar()
    global_counts_df = counts_df.groupBy("value").agg(F.sum("count").alias("overall"))
    vendor_feature_total = F.sum("count").over(Window.partitionBy("vendor", "trait"))
    smoothed_count = col("count") + PRIOR_POSTINGS * col("overall") / total_postings
    return (
        join_lookup(counts_df, global_counts_df, "value")
        .withColumn("own", vendor_feature_total)
        .withColumn("bits", -log2(smoothed_count / (col("own") + PRIOR_POSTINGS)))
        .withColumn(
            "rarity",
            greatest(log2(total_postings / vendor_count / col("own")), lit(0.0)),
        )
        .groupBy("vendor")
        .agg(
            # The list is bounded because buckets are logarithmic and carriers come from the lookup.
            collect_list(struct("value", "bits")).alias("bits"),
            F.min("rarity").alias("rarity"),
        )
    )


def score_invoices(invoices_df: DataFrame, references_df: DataFrame) -> DataFrame:
    """Return each posting with its `anomaly_score`, `main_reason` and 1-based `audit_rank`."""
    features = _feature_columns()
    feature_hashes = [
        when(value.isNotNull(), xxhash64(lit(name), value))
        for name, value in features.items()
    ]
    postings_df = materialize(
        _join_shipments(invoices_df, references_df).withColumns(
            {"vendor": coalesce("vendor_id", lit("")), "traits": array(*feature_hashes)}
        )
    )
    bits = [
        coalesce(col("bits")[col("traits")[i]], lit(0.0)) for i in range(len(features))
    ]
    surprisals = array(*bits, "rarity")
    reasons = lit([*features, "rare vendor"])
    main_reason_index = array_position("surprises", array_max("surprises")).cast("int")
    score = F.round(sum(col("surprises")[i] for i in range(len(features) + 1)), 2)
    scored_df = materialize(
        join_lookup(
            postings_df, materialize(_build_vendor_profiles(postings_df)), "vendor"
        )
        .withColumn("bits", map_from_entries("bits"))
        .withColumn("surprises", surprisals)
        .select(
            *invoices_df.columns,
            "carrier_id",
            "freight_jpy",
            "days_to_invoice",
            "days_to_posting",
            element_at(reasons, main_reason_index).alias("main_reason"),
            score.alias("anomaly_score"),
        )
    )
    # Scores have two decimals, so ranking sorts a few thousand distinct scores, not every posting.
    preceding_count = F.sum("count").over(Window.orderBy(desc("anomaly_score"))) - col(
        "count"
    )
    ranks_df = (
        scored_df.groupBy("anomaly_score")
        .count()
        .withColumn("audit_rank", preceding_count + 1)
    )
    return scored_df.join(broadcast(ranks_df), "anomaly_score").select(
        *scored_df.columns, "audit_rank"
    )
