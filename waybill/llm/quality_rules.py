"""Quality filters based on length and repetition thresholds and an n-gram likelihood ratio.

The ratio compares two multinomials over hashed unigrams and bigrams, one fitted on trusted
documents and one on the raw corpus (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). Everything is a Spark expression, and only the bucket counts are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from waybill.llm.columns import (
    WORD_PATTERN,
    array_sum,
    let,
    long_array,
    with_struct_fields,
    split_words,
)

# Punctuation runs are separate tokens and case is preserved, as both distinguish junk from prose.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_DOUBLINGS = 3
_WINDOW_WORDS = 1 << _WINDOW_DOUBLINGS
# Log ratios are stored as fixed-point integers at this scale, so their sums are exact.
_FIXED_POINT_SCALE = 10_000


def _combine_hashes(hashes: Column, distance: int) -> Column:
    """Combine each hash with the one `distance` positions later, dropping the unpaired tail."""
    num_pairs = greatest(size(hashes) - distance, lit(0))
    left = F.slice(hashes, 1, num_pairs)
    right = F.slice(hashes, distance + 1, num_pairs)
    return zip_with(left, right, lambda first, second: xxhash64(first, second))


def _hash_elements(items: Column) -> Column:
    return transform(items, lambda item: xxhash64(item))


def ngram_hashes(text: Column | str) -> Column:
    """Return the hashes of all unigrams and bigrams in the text."""
    tokens = regexp_extract_all(coalesce(text, lit("")), lit(_TOKEN_PATTERN), 0)
    return let(
        _hash_elements(tokens),
        lambda unigrams: concat(unigrams, _combine_hashes(unigrams, 1)),
    )


def _count_ngrams_by_bucket(docs: DataFrame, buckets: int) -> list[int]:
    ngrams = docs.select(explode(ngram_hashes("text")).alias("ngram"))
    counts = dict(ngrams.groupBy(pmod("ngram", lit(buckets))).count().collect())
    return [counts.get(bucket, 0) for bucket in range(buckets)]


@dataclass(frozen=True)
class LikelihoodRatio:
    """Log-likelihood ratios of trusted text to the raw corpus, one per n-gram hash bucket."""

    log_ratios: tuple[int, ...]

    @classmethod
    def fit(
        cls, trusted: DataFrame, corpus: DataFrame, buckets: int = 16_384
    ) -> LikelihoodRatio:
        """Fit the ratios from n-gram counts over the `text` column of both DataFrames.

        Corpus counts use add-one smoothing. Trusted counts get the same total pseudo-count,
        distributed in proportion to the corpus, so the ratio shrinks towards 1 when trusted text is
        scarce and equals 1 when there is none.
        """
        target_counts = _count_ngrams_by_bucket(trusted, buckets)
        raw_counts = [count + 1 for count in _count_ngrams_by_bucket(corpus, buckets)]
        target_total = sum(target_counts) + buckets
        raw_total = sum(raw_counts)
        ratios = (
            (target_count * raw_total / raw_count + buckets) / target_total
            for target_count, raw_count in zip(target_counts, raw_counts)
        )
        return cls(
            tuple(round(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios)
        )

    def per_ngram(self, text: Column | str) -> Column:
        """Return the text's mean log ratio per n-gram in nats, or 0 if it has no n-grams."""
        lookup = long_array(self.log_ratios)
        num_buckets = lit(len(self.log_ratios))

        def mean_log_ratio(ngrams: Column) -> Column:
            total = array_sum(ngrams, lambda ngram: lookup[pmod(ngram, num_buckets)])
            return total / greatest(size(ngrams), lit(1)) / _FIXED_POINT_SCALE

        return let(ngram_hashes(text), mean_log_ratio)


def _repeated_ngram_positions(hashes: Column) -> Column:
    """Return the ordered positions of duplicate n-grams, found by comparing adjacent sorted hashes."""

    def keep_duplicates(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda ngram, i: (get(sorted_ngrams, i - 1).hash == ngram.hash)
            | (get(sorted_ngrams, i + 1).hash == ngram.hash),
        )

    indexed = transform(
        hashes, lambda value, i: struct(value.alias("hash"), i.alias("at"))
    )
    return sort_array(let(sort_array(indexed), keep_duplicates)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted `starts`, counting overlaps once."""
    ngram_size = lit(_WINDOW_WORDS)
    return array_sum(
        transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, ngram_size)
        )
    )


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by any 8-gram that occurs more than once."""
    hashes = _hash_elements(words)
    for step in range(_WINDOW_DOUBLINGS):
        hashes = let(
            hashes, lambda prev_hashes: _combine_hashes(prev_hashes, 1 << step)
        )

    def count_covered(ngrams: Column) -> Column:
        num_covered = let(_repeated_ngram_positions(ngrams), _count_covered_words)
        return when(_count_duplicates(ngrams) > 0, num_covered).otherwise(0)

    return let(hashes, count_covered)


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`."""
    text = coalesce(text, lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": count_repeated_words(words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return let(split_words(text), build_metrics)


def apply_quality_rules(
    docs: DataFrame,
    ratio_model: LikelihoodRatio,
    min_log_ratio: float = -0.25,
    min_words: int = 20,
    max_repeated_percent: int = 30,
) -> DataFrame:
    """Add the `compute_text_metrics` fields, `log_ratio`, `base_failed` and `kept` to `docs`.

    `base_failed` flags documents with too few words or too many repeated words. Any other document
    is kept if its `log_ratio` is at least `min_log_ratio`. The default rejects documents whose
    average n-gram is more than about 22% less likely in trusted text than in the corpus.

    A null or empty text scores 0 on every metric and fails. Texts are never truncated and rows are
    evaluated independently, so duplicate rows are preserved and empty input produces empty output.
    """
    word_count = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > max_repeated_percent * word_count
    return (
        with_struct_fields(docs, compute_text_metrics("text"))
        .withColumn("log_ratio", ratio_model.per_ngram("text"))
        .withColumn("base_failed", (word_count < min_words) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("log_ratio") >= min_log_ratio))
    )
