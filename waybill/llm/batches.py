"""Array helpers for processing batches of UTF-8 text on executors."""

from __future__ import annotations

import ctypes
import string
import sys
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import from_arrow_type

# Intermediate arrays are much larger than the input text, so process batches in slices of this size.
_SLICE_BYTES = 2 << 20
# Limit memory use. Spark buffers Arrow batches off-heap, where freed memory is rarely returned to
# the OS, and holds a full row group for each file it reads or writes.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 512 << 10,
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.max": 100,
}

# Byte translation tables applied before tokenizing. The second also maps ASCII punctuation to spaces.
LOWER_CASE = bytes(range(256)).lower()
LOWER_CASE_ALPHANUMERIC = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_lowercase + string.digits
        else ord(" ")
    )
    for byte in LOWER_CASE
)


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_texts(
    text: Column | str, func: Callable[[list[bytes]], object], return_type: pa.DataType
) -> Column:
    """Apply `func` as an Arrow UDF returning one value per text. Nulls are passed as empty bytes."""

    @arrow_udf(from_arrow_type(return_type))
    def process_batch(batch: pa.Array) -> pa.Array:
        slice_ids = (
            lengths_to_offsets(pc.binary_length(batch).to_numpy())[:-1] // _SLICE_BYTES
        )
        boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        slices = (batch[start:end].to_pylist() for start, end in pairwise(boundaries))
        results = pa.concat_arrays(
            [pa.array(func(texts), return_type) for texts in slices]
        )
        release_memory()
        return results

    return process_batch(coalesce(text, lit("")).cast("binary"))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one index array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers so that all bits are well mixed."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` unsigned integers."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = np.full(num_windows, window_size, np.uint64)
    for offset in range(window_size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += values[offset : offset + num_windows]
    return splitmix64(hashes)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class WordBatch(NamedTuple):
    """The flattened words of a batch of texts. Text i spans `offsets[i]` to `offsets[i + 1]`."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: list[bytes], translation_table: bytes | None = None
    ) -> WordBatch:
        """Apply `translation_table` to each text, then split on ASCII whitespace."""
        trimmed = [text.translate(translation_table).strip() or None for text in texts]
        word_lists = pc.ascii_split_whitespace(
            pa.array(trimmed, pa.binary()).view(pa.string())
        )
        word_counts = word_lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            word_lists.flatten().view(pa.binary()), lengths_to_offsets(word_counts)
        )

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()
