"""Queries that run the corpus operators with production parameters on a data directory's tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sort_array,
    when,
)

from waybill.llm.classifier import classify, train_classifier
from waybill.llm.columns import document_key
from waybill.llm.license_templates import MENTION
from waybill.llm.licenses import scan_licenses
from waybill.llm.line_dedup import dedup_lines
from waybill.llm.mixing import assign_cyclic_weights, plan_mix
from waybill.llm.near_dedup import near_duplicate_groups
from waybill.llm.packing import pack_documents, explode_pieces
from waybill.llm.quality_rules import LikelihoodRatio, apply_quality_rules
from waybill.llm.search import to_fixed_point, top_k_inner_product
from waybill.llm.sharding import assign_shards
from waybill.llm.url_filter import (
    ALLOW,
    BLOCK,
    filter_urls,
    glob_rule,
    sort_by_specificity,
    site_rule,
)
from waybill.operators.skew import broadcast_if_small

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "pages": "page_id bigint, url string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
SITE_RULES = sort_by_specificity(
    [
        site_rule(ALLOW, "org", "/"),
        site_rule(BLOCK, "example.org", "/es/"),
        site_rule(BLOCK, "example.org", "/en/1"),
        site_rule(ALLOW, "com", "/fr/"),
        site_rule(BLOCK, "com", "/de/"),
    ]
)
# Block spam hosts, non-content pages and downloads. These apply only when no site rule matches.
WILDCARD_RULES = [
    glob_rule(BLOCK, glob)
    for glob in (
        "*casino**",
        "*pills**",
        "*porn**",
        "**/wp-admin/**",
        "**/login",
        "*/**.exe",
    )
]
SOURCE_WEIGHTS = (1, 2, 3)
MIN_QUALITY_SCORE = 0.3
PACKING_TOPIC = ("lang", "source")
TOKENIZER = "byte_bpe_50k.json"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table using its schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in `tokenizer_dir`, defaulting to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from classifier training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def with_quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score `docs` with a classifier trained on the `quality` labels outside the holdout set."""
    train_labels = labels.filter(~is_held_out()).select(
        "doc_id", col("quality").alias("label")
    )
    return classify(docs, train_classifier(docs, train_labels), MIN_QUALITY_SCORE)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site rule, falling back to wildcards."""
    verdicts = filter_urls(
        read_table(spark, data_dir, "pages"), SITE_RULES + WILDCARD_RULES
    )
    rule = col("rule")
    is_site_rule = rule.isin([site.name for site in SITE_RULES])
    site = when(is_site_rule, rule).alias("rule")
    wildcard = when(~is_site_rule, rule).alias("wildcard")
    return verdicts.select("page_id", "host", "path", site, "verdict", wildcard)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag as kept the documents that resemble those labelled good."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted_ids = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    trusted_docs = docs.join(broadcast_if_small(trusted_ids), "doc_id", "semi")
    return apply_quality_rules(docs, LikelihoodRatio.fit(trusted_docs, docs)).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        *["base_failed", "kept", "log_ratio"],
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words sampled per document for a corpus-sized mix with source weights 1, 2 and 3."""
    docs = read_table(spark, data_dir, "documents")
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line exactly or differ from it by one word."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence mentions and notices, with the positions of the mentions."""
    all_matches = col("licenses")
    mentions = F.filter(all_matches, lambda match: match["kind"] == MENTION)

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        coalesce(array_max(all_matches["score"]), lit(0.0)).alias("score"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 16 shards of equal row count, clustered jointly by source, language and length."""
    text = coalesce("text", lit("")).cast("binary")
    size = length(text).cast("long") + 1
    docs = read_table(spark, data_dir, "documents")
    return assign_shards(
        docs, ["source", "lang", size], 16, tie_break=[document_key()]
    ).select(
        "doc_id",
        size.alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th vector by exact fixed-point inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", to_fixed_point("embedding", 1024).alias("vector")
    )
    return top_k_inner_product(vectors.filter("vec_id % 100 = 0"), vectors, 10)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is labelled good, using only its text."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_docs = with_quality_scores(docs, labels)
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    sequences = pack_documents(docs, resolve_tokenizer_path(), topic=PACKING_TOPIC)
    checksum = crc32("token_ids").alias("ids_crc32")
    return explode_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at a Jaccard similarity of at least 0.85."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )
