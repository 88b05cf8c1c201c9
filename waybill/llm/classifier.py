"""A text quality classifier based on averaged subword embeddings.

Words, word bigrams and character n-grams are hashed into an embedding table. A document is
represented by the mean of its embeddings, which a softmax layer maps to class probabilities (Joulin
et al., "Bag of Tricks for Efficient Text Classification", 2016). Features are extracted in parallel
from a bounded sample, and a single task fits the model with stochastic gradient descent. Scoring
takes one pass over the documents and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, length, lit, xxhash64

from waybill.llm.batches import (
    WordBatch,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    rolling_hashes,
    hash_words,
)
from waybill.operators.reshape import with_column_evaluated_once
from waybill.storage import materialize

_CHARACTER_NGRAMS = (3, 4, 5)
_NUM_CLASSES = 2
# All bigrams of a repeated word share this bucket, so repetition is detected for unseen words too.
_REPEATED_WORD_FEATURE = 0
_FEATURE_BAG_TYPE = pa.struct([("buckets", pa.binary()), ("shares", pa.binary())])


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training a classifier.

    The sample holds at most `max_examples` labelled documents, selected by a hash of their ids.
    Sampling also stops once their distinct feature counts sum to `max_features`, at 8 bytes per
    feature. Small samples are trained for more than `epochs` epochs to reach `min_steps`.
    """

    max_examples: int = 4_000
    max_features: int = 25_000_000
    buckets: int = 1 << 18
    dimensions: int = 8
    epochs: int = 4
    min_steps: int = 6_000
    learning_rate: float = 2.0
    seed: int = 0


class TrainingExample(NamedTuple):
    """A document's label, its distinct feature buckets and their relative frequencies."""

    label: int
    buckets: np.ndarray
    shares: np.ndarray


class _Features:
    """Hashed features for a batch of texts. Subword features are computed once per distinct word."""

    def __init__(self, texts: list[bytes], buckets: int):
        self.words = WordBatch.of(texts)
        vocabulary, self.word_numbers = self.words.encoded()
        vocab_words = vocabulary.to_pylist()
        vocab_hashes = hash_words(vocab_words)
        delimited_words = [f"<{word.decode(errors='replace')}>" for word in vocab_words]
        code_points = np.frombuffer("".join(delimited_words).encode("utf-32-le"), "<u4")
        word_ids = np.arange(len(delimited_words))
        char_word_ids = np.repeat(
            word_ids, np.fromiter(map(len, delimited_words), np.int64)
        )
        feature_word_ids = [word_ids]
        feature_hashes = [vocab_hashes]
        for ngram_size in _CHARACTER_NGRAMS:
            ngrams = rolling_hashes(code_points, ngram_size)
            is_within_word = (
                char_word_ids[: len(ngrams)] == char_word_ids[ngram_size - 1 :]
            )
            feature_word_ids.append(char_word_ids[: len(ngrams)][is_within_word])
            feature_hashes.append(ngrams[is_within_word])
        self.subword_owners = np.concatenate(feature_word_ids)
        self.subwords = (np.concatenate(feature_hashes) % buckets).astype(np.int32)
        self.subword_counts = np.bincount(self.subword_owners)

        # Build word bigrams, pairing the last word of each text with an end-of-text marker.
        end_offsets = self.words.offsets[1:]
        token_hashes = np.insert(vocab_hashes[self.word_numbers], end_offsets, 0)
        bigrams = np.where(
            token_hashes[:-1] == token_hashes[1:],
            _REPEATED_WORD_FEATURE,
            rolling_hashes(token_hashes, 2) % buckets,
        )
        self.pairs = bigrams[np.arange(end_offsets[-1]) + self.words.owners()].astype(
            np.int32
        )

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average `bucket_values` over each text's features. Texts without features get 0."""
        text_ids = self.words.owners()
        num_texts = len(self.words.offsets) - 1
        word_totals = np.bincount(self.subword_owners, bucket_values[self.subwords])
        totals = np.bincount(
            text_ids,
            word_totals[self.word_numbers] + bucket_values[self.pairs],
            num_texts,
        )
        counts = np.bincount(
            text_ids, self.subword_counts[self.word_numbers] + 1, num_texts
        )
        return totals / np.maximum(counts, 1)

    def bags(self) -> list[tuple[bytes, bytes]]:
        """Return the serialized `buckets` and `shares` of a `TrainingExample` for each text."""
        subwords_by_word = self.subwords[np.argsort(self.subword_owners, kind="stable")]
        subword_offsets = lengths_to_offsets(self.subword_counts)
        bags = []
        for start, end in pairwise(self.words.offsets):
            word_ids = self.word_numbers[start:end]
            subwords = subwords_by_word[
                concat_ranges(subword_offsets[word_ids], self.subword_counts[word_ids])
            ]
            features = np.concatenate([subwords, self.pairs[start:end]])
            buckets, counts = np.unique(features, return_counts=True)
            bags.append(
                (
                    buckets.tobytes(),
                    (counts / len(features)).astype(np.float32).tobytes(),
                )
            )
        return bags


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


class SubwordClassifier(NamedTuple):
    """Model parameters: one embedding per bucket and the softmax layer weights."""

    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[TrainingExample], config: TrainingConfig
    ) -> SubwordClassifier:
        """Minimize cross-entropy with per-example SGD, decaying the learning rate linearly to 0."""
        rng = np.random.default_rng(config.seed)
        shape = (config.buckets, config.dimensions)
        embeddings = (rng.uniform(-1, 1, shape) / config.dimensions).astype(np.float32)
        output_weights = np.zeros((config.dimensions, _NUM_CLASSES), np.float32)
        epochs = max(config.epochs, -(-config.min_steps // max(len(examples), 1)))
        example_order = np.concatenate(
            [rng.permutation(len(examples)) for _ in range(epochs)]
        )
        for step, example_idx in enumerate(example_order):
            label, buckets, frequencies = examples[example_idx]
            vectors = embeddings.take(buckets, axis=0)
            doc_embedding = frequencies @ vectors
            gradient = _softmax(doc_embedding @ output_weights)
            gradient[label] -= 1
            gradient *= config.learning_rate * (1 - step / len(example_order))
            embeddings[buckets] = vectors - np.outer(
                frequencies, output_weights @ gradient
            )
            output_weights -= np.outer(doc_embedding, gradient)
        return cls(embeddings, output_weights)


def sample_training_data(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample labelled documents up to the limits in `config` and return their materialized features."""
    sample_key = xxhash64(lit(config.seed), "doc_id").alias("draw")
    sampled_labels_df = (
        labels_df.filter(isnotnull("doc_id") & col("label").isin(0, 1))
        .select(sample_key, "doc_id", col("label").cast("int"))
        .orderBy("draw", "label")
        .limit(config.max_examples)
        .distinct()
    )
    feature_bag = map_texts(
        "text", lambda texts: _Features(texts, config.buckets).bags(), _FEATURE_BAG_TYPE
    )
    labelled_df = docs_df.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    features_df = materialize(
        labelled_df.select("draw", "label", feature_bag.alias("bag")).distinct()
    )
    feature_counts_df = features_df.groupBy("draw").agg(
        F.sum(length("bag.buckets") / 4)
    )
    total_features, max_sample_key = 0, None
    for max_sample_key, feature_count in sorted(feature_counts_df.collect()):
        total_features += feature_count
        if total_features >= config.max_features:
            break
    return features_df.filter(col("draw") <= lit(max_sample_key)).select(
        "draw", "label", "bag.*"
    )


def load_examples(batches: Iterable[pa.RecordBatch]) -> list[TrainingExample]:
    """Deserialize rows from `sample_training_data` into examples, in a deterministic order."""
    rows = sorted(tuple(row.values()) for batch in batches for row in batch.to_pylist())
    return [
        TrainingExample(
            label,
            np.frombuffer(buckets, np.int32),
            np.frombuffer(frequencies, np.float32),
        )
        for _, label, buckets, frequencies in rows
    ]


def train_classifier(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordClassifier:
    """Train a classifier on the full texts in `docs_df`, using `doc_id` and `label` from `labels_df`.

    Labels other than 0 and 1, null ids and unmatched ids are ignored. Duplicate rows count once,
    and a document with both labels counts once per label. With no examples, every score is 0.5.
    The model does not depend on row order or partitioning.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SubwordClassifier.fit(load_examples(batches), config)
        release_memory()
        yield pa.record_batch(
            [[weights.tobytes()] for weights in model], list(model._fields)
        )

    sample_df = sample_training_data(docs_df, labels_df, config).repartition(1)
    model_rows = sample_df.mapInArrow(
        fit_partition, "embeddings binary, output binary"
    ).collect()
    if not model_rows:
        return SubwordClassifier.fit([], config)
    embeddings, output_weights = (
        np.frombuffer(weights, np.float32) for weights in model_rows[0]
    )
    return SubwordClassifier(
        embeddings.reshape(config.buckets, -1), output_weights.reshape(-1, _NUM_CLASSES)
    )


def classify(
    docs_df: DataFrame, model: SubwordClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add `score` (the probability of class 1) and `predicted` (1 if `score >= threshold`, else 0).

    Only `text` is read, and it is never truncated. Null, empty or blank texts score 0.5. Rows are
    scored independently, so duplicates are preserved and empty input produces empty output.
    """
    # The output layer is linear and commutes with the mean, so tasks only need per-bucket log odds.
    log_odds = model.embeddings @ (model.output[:, 1] - model.output[:, 0])

    def predict_proba(texts: list[bytes]) -> np.ndarray:
        margins = _Features(texts, len(log_odds)).means(log_odds)
        return _softmax(np.stack([np.zeros_like(margins), margins]))[1]

    scored_df = with_column_evaluated_once(
        docs_df, "score", map_texts("text", predict_proba, pa.float64())
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
