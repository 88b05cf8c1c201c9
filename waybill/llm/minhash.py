"""Shingle sets and b-bit MinHash sketches (Li and König, "b-Bit Minwise Hashing", 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, shiftright

from waybill.llm.batches import (
    LOWER_CASE,
    WordBatch,
    map_texts,
    rolling_hashes,
    splitmix64,
    hash_words,
)

ColumnOrArray = Column | np.ndarray

_SHINGLE_BATCH_SIZE = 512
_SKETCH_TYPE = pa.struct(
    [
        ("n_shingles", pa.int64()),
        ("fingerprint", pa.binary()),
        ("buckets", pa.list_(pa.int64())),
        ("signature", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class BBitMinHash:
    """MinHash with `bands * band_rows` values, keeping the low `bits` of each in the signature.

    Two sets with Jaccard similarity s share no LSH bucket with probability
    `(1 - s ** band_rows) ** bands`. With the defaults, this false negative rate is 6e-5 at s = 0.8,
    3e-7 at 0.85 and 3e-11 at 0.9.
    """

    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    bits: int = 2

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("a signature keeps 1, 2, 4, 8 or 16 bits of each minimum")

    @property
    def minima(self) -> int:
        return self.bands * self.band_rows

    def shingles(self, text: Column | str) -> Column:
        """Return the distinct 64-bit hashes of the text's word shingles, after lowercasing A-Z.

        Text shorter than `shingle_words` words yields one shingle; text without words yields none.
        """

        def compute_signed_shingles(texts: list[bytes]) -> list[np.ndarray]:
            return [shingles.view(np.int64) for shingles in self._sets(texts)]

        return map_texts(text, compute_signed_shingles, pa.list_(pa.int64()))

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of `n_shingles`, the set `fingerprint`, LSH `buckets` and `signature`."""
        return map_texts(text, self._sketches, _SKETCH_TYPE)

    def estimate(self, signature: ColumnOrArray, other: ColumnOrArray) -> ColumnOrArray:
        """Estimate Jaccard similarity from the MinHash match rate, corrected for random collisions.

        Signatures are array columns, or NumPy arrays whose first axis indexes the 64-bit words.
        """
        low_bit_mask = int((np.int64(1) << np.arange(0, 64, self.bits)).sum())
        shifts = [1 << power for power in range(self.bits.bit_length() - 1)]

        def count_mismatches(word_index: int) -> ColumnOrArray:
            if isinstance(signature, np.ndarray):
                diff_bits = signature[word_index] ^ other[word_index]
                for shift in shifts:
                    diff_bits = diff_bits | diff_bits >> shift
                return np.bitwise_count(
                    (diff_bits & low_bit_mask).view(np.uint64)
                ).astype(int)
            diff_bits = signature[word_index].bitwiseXOR(other[word_index])
            for shift in shifts:
                diff_bits = diff_bits.bitwiseOR(shiftright(diff_bits, shift))
            return bit_count(diff_bits.bitwiseAND(low_bit_mask))

        mismatch_rate = (
            sum(map(count_mismatches, range(self._signature_words))) / self.minima
        )
        return 1 - mismatch_rate / (1 - 0.5**self.bits)

    def least_estimate(
        self, similarity: float, false_negative_rate: float = 1e-9
    ) -> float:
        """Return a lower bound on `estimate` for sets with the given similarity.

        The estimate exceeds this bound with probability at least `1 - false_negative_rate`.
        """
        p_collision, trials = 0.5**self.bits, self.minima
        p_mismatch = (1 - similarity) * (1 - p_collision)
        if not p_mismatch:
            return 1 - 0.5 / trials

        def binomial_pmf(k: int) -> float:
            log_comb = math.log(math.comb(trials, k))
            return math.exp(
                log_comb
                + k * math.log(p_mismatch)
                + (trials - k) * math.log1p(-p_mismatch)
            )

        tail_probs = accumulate(map(binomial_pmf, range(trials, -1, -1)))
        max_mismatches = trials - sum(
            tail_prob <= false_negative_rate for tail_prob in tail_probs
        )
        return 1 - (max_mismatches + 0.5) / trials / (1 - p_collision)

    @property
    def _signature_words(self) -> int:
        return math.ceil(self.minima * self.bits / 64)

    def _sets(self, texts: list[bytes]) -> list[np.ndarray]:
        words = WordBatch.of(texts, LOWER_CASE)
        vocabulary, word_ids = words.encoded()
        word_hashes = hash_words(vocabulary.to_pylist())[word_ids]
        shingle_hashes = rolling_hashes(word_hashes, self.shingle_words)

        def get_shingle_set(start: int, end: int) -> np.ndarray:
            if end - start < self.shingle_words:
                return rolling_hashes(word_hashes[start:end], max(end - start, 1))
            sorted_hashes = np.sort(
                shingle_hashes[start : end - self.shingle_words + 1]
            )
            return sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]

        return [
            get_shingle_set(start, end)
            for start, end in pairwise(words.offsets.tolist())
        ]

    def _minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash values, with one row per set and one column per permutation.

        Each permutation multiplies by an odd constant modulo 2 ** 32.
        """
        seeds = np.arange(1, self.minima + 1, dtype=np.uint64)
        multipliers = splitmix64(seeds).astype(np.uint32) | 1
        minima = np.full(
            (len(shingle_sets), self.minima), np.iinfo(np.uint32).max, np.uint32
        )
        for set_minima, shingles in zip(minima, shingle_sets):
            hashes = shingles.astype(np.uint32)[:, None] | 1
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
                permuted = hashes[start : start + _SHINGLE_BATCH_SIZE] * multipliers
                np.minimum(set_minima, permuted.min(axis=0), out=set_minima)
        # A product's low bits depend only on its factors' low bits, so mix them before use.
        return splitmix64(minima.astype(np.uint64) << 32 | multipliers)

    def _sketches(self, texts: list[bytes]) -> list[tuple]:
        shingle_sets = self._sets(texts)
        minima = self._minima(shingle_sets)
        buckets = minima.reshape(len(shingle_sets), self.bands, self.band_rows).sum(
            axis=2
        )
        low_bits = np.zeros(
            (len(shingle_sets), self._signature_words * 64 // self.bits), np.uint64
        )
        low_bits[:, : self.minima] = minima & ((1 << self.bits) - 1)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        signatures = (
            low_bits.reshape(len(shingle_sets), -1, len(shifts)) << shifts
        ).sum(axis=2)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ]
        sizes = map(len, shingle_sets)
        return list(
            zip(sizes, fingerprints, buckets.view(np.int64), signatures.view(np.int64))
        )
