"""Exact BM25 search over a whole corpus, using its own documents as queries.

Postings are stored in text order, in blocks of bounded size. Document frequencies and the mean
length are corpus-wide, so scores are comparable across blocks. A search builds an inverted index of
its seed documents and scans all unused texts against it, so no terms or candidates are pruned.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    greatest,
    inline,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from waybill.llm.batches import (
    LOWER_CASE_ALPHANUMERIC,
    SMALL_BATCH_CONF,
    WordBatch,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    hash_words,
)
from waybill.llm.bm25 import inverse_document_frequency, term_frequency_saturation
from waybill.llm.columns import hint_shuffle_hash
from waybill.llm.ordering import row_index_in_partition
from waybill.operators.skew import get_source_bytes
from waybill.session import release_jvm_memory, with_settings
from waybill.storage import (
    PARQUET_COMPRESSION_CONF,
    ScratchTable,
    freeing_shuffles,
    keeping_last_scratch,
    materialize,
)

_BLOCK_BYTES = 8 << 20
_BLOCK_DOCUMENTS = 4_096
# Each block's vocabulary adds overhead to every search, so merge small blocks up to these sizes.
_JOINED_POSTINGS = 768 << 10
_JOINED_DOCUMENTS = 16_384
# Document frequencies are counted in vocabulary partitions, one per this many corpus words.
_WORDS_PER_PARTITION = 4 << 20
# Approximate limit on the bytes a search task reads from a stored table, one block at a time.
_TASK_BYTES = 128 << 20
# Terms shared by more than this fraction of query-document pairs are faster to score with a dense
# matrix product, which holds up to _DENSE_TERMS terms. The rest are scored from their postings.
_DENSE_SHARE, _DENSE_TERMS = 1 / 180, 1_536
# Texts scored per tile, and the approximate number of text-seed term matches gathered at a time.
_TILE_TEXTS, _GATHERED_MATCHES = 256, 48 << 10
# Per-task limits on buffered scores and documents, and the number of queries ranked per tile.
_HELD_SCORES = 8 << 20
_HELD_DOCUMENTS = 12_000
_TILE_QUERIES = 64
# A block is one row of several megabytes, and by default Spark buffers hundreds of rows or more.
_SINGLE_BLOCK_BATCH_CONF = {
    **SMALL_BATCH_CONF,
    "spark.sql.parquet.columnarReaderBatchSize": 1,
    "parquet.page.row.count.limit": 1,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": "false",
}
# The dtype of the array serialized in each binary column.
_ARRAY_DTYPES = {
    "numbers": np.int64,
    "copies": np.int32,
    "digests": np.int64,
    "n_words": np.int64,
    "n_terms": np.int32,
    "terms": np.int64,
    "holders": np.uint16,
    "in_corpus": np.uint32,
    "posted": np.int32,
    "frequency": np.uint32,
    "weights": np.float32,
}
# Each text in a block has `copies` entries in `numbers` (document numbers) and `n_terms` entries in
# `posted` (indices into the sorted `terms`).
_LAYOUT_FIELDS = ("numbers", "copies", "digests", "n_terms", "terms", "posted")
_LAYOUT_SCHEMA = ", ".join(f"{name} binary" for name in _LAYOUT_FIELDS)
_BLOCK_SCHEMA = (
    f"block long, {_LAYOUT_SCHEMA}, holders binary, frequency binary, n_words binary"
)
_WEIGHTED_BLOCK_SCHEMA = f"{_LAYOUT_SCHEMA}, weights binary"
_VOCABULARY_SCHEMA = "block long, part long, terms binary, holders binary"
_DOC_FREQUENCY_SCHEMA = "block long, part long, frequent array<struct<holders long, term long>>, in_corpus binary"
# Ranking keys are serialized as bytes. As an array, Spark would box and sort them one by one.
_RANKING_SCHEMA = "query long, keys binary"
_DISTANCE_MASK = (1 << 32) - 1
# Maximum number of rankings buffered per query before they are merged.
_MAX_UNSORTED_RANKINGS = 8


class NeighbourQuery(NamedTuple):
    """A query for the neighbours of `seed`, excluding documents with a `barred` digest.

    Ties are broken by document number, starting at `home` and wrapping around.
    """

    seed: int
    home: int
    barred: Sequence[int] = ()


def _build_postings(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Return sorted term hashes and the postings' text index, term index and frequency, by text."""
    words = WordBatch.of(texts, LOWER_CASE_ALPHANUMERIC)
    vocabulary, codes = words.encoded()
    hashes = hash_words(vocabulary.to_pylist()).view(np.int64)
    terms, term_idx = np.unique(hashes, return_inverse=True)
    keys, frequency = np.unique(
        words.owners() << 32 | term_idx[codes], return_counts=True
    )
    return terms, keys >> 32, keys.astype(np.int32), frequency


def _row(**values: object) -> pa.RecordBatch:
    """Build a single-row batch, serializing array columns as bytes."""
    return pa.record_batch(
        {
            name: [
                (
                    np.asarray(value, _ARRAY_DTYPES[name]).tobytes()
                    if name in _ARRAY_DTYPES
                    else value
                )
            ]
            for name, value in values.items()
        }
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict, deserializing array columns. The inverse of `_row`."""
    for batch in batches:
        for cells in zip(*batch.columns):
            yield {
                name: (
                    np.frombuffer(cell.as_buffer(), _ARRAY_DTYPES[name])
                    if name in _ARRAY_DTYPES
                    else cell.as_py()
                )
                for name, cell in zip(batch.column_names, cells)
            }


def _block(docs: pa.Table) -> pa.RecordBatch:
    rows = list(zip(docs["digest"].to_pylist(), docs["text"].to_pylist()))
    run_starts = np.flatnonzero(
        [row != prev_row for prev_row, row in pairwise([None, *rows])]
    )
    copies = np.diff(run_starts, append=len(rows))
    terms, text_idx, term_idx, frequency = _build_postings(
        [rows[start][1] for start in run_starts]
    )
    return _row(
        block=docs["number"][0].as_py(),
        numbers=docs["number"],
        copies=copies,
        digests=docs["digest"].take(run_starts),
        n_terms=np.bincount(text_idx, minlength=len(run_starts)),
        terms=terms,
        posted=term_idx,
        holders=np.bincount(term_idx, copies[text_idx], len(terms)),
        frequency=frequency,
        n_words=docs["n_words"].take(run_starts),
    )


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, remaining_bytes = [], _BLOCK_BYTES
    for batch in batches:
        while len(batch):
            offsets = lengths_to_offsets(batch["bytes"].to_numpy())
            n_rows = offsets[:-1].searchsorted(remaining_bytes)
            buffered.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - offsets[n_rows]
            if remaining_bytes <= 0:
                yield _block(pa.Table.from_batches(buffered))
                buffered, remaining_bytes = [], _BLOCK_BYTES
    if buffered:
        yield _block(pa.Table.from_batches(buffered))
    release_memory()


def _partition_vocabulary(
    blocks: Iterator[pa.RecordBatch], parts: int
) -> Iterator[pa.RecordBatch]:
    """Partition each block's terms by hash range, using the same ranges for all blocks."""
    range_starts = np.array(
        [(part << 64) // parts - (1 << 63) for part in range(parts)]
    )
    for block in _rows(blocks):
        offsets = np.append(
            block["terms"].searchsorted(range_starts), len(block["terms"])
        )
        columns = {name: _lists(block[name], offsets) for name in ("terms", "holders")}
        yield pa.record_batch(
            {"block": [block["block"]] * parts, "part": np.arange(parts), **columns}
        )


def _count_doc_frequencies(part: pa.Table) -> pa.Table:
    """Compute corpus-wide document frequencies for each block's terms in one hash range.

    The first row also lists the range's most frequent terms in `frequent`.
    """
    terms, offsets = _flatten_lists(
        part["terms"].combine_chunks(), _ARRAY_DTYPES["terms"]
    )
    block_doc_freqs, _ = _flatten_lists(
        part["holders"].combine_chunks(), _ARRAY_DTYPES["holders"]
    )
    encoded = pa.array(terms).dictionary_encode()
    term_idx = encoded.indices.to_numpy()
    doc_freqs = np.bincount(term_idx, block_doc_freqs).astype(
        _ARRAY_DTYPES["in_corpus"]
    )
    top_idx = np.lexsort([encoded.dictionary.to_numpy(), doc_freqs])[-_DENSE_TERMS:]
    frequent_terms = pa.StructArray.from_arrays(
        [doc_freqs[top_idx].astype(np.int64), encoded.dictionary.take(top_idx)],
        ["holders", "term"],
    )
    return pa.table(
        {
            "block": part["block"],
            "part": part["part"],
            "frequent": pa.ListArray.from_arrays(
                [0] + [len(top_idx)] * len(part), frequent_terms
            ),
            "in_corpus": _lists(doc_freqs[term_idx], offsets),
        }
    )


def _merge_small_blocks(blocks: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive weighted blocks up to the size limits, yielding one row per result."""

    def merge_blocks(group: list[dict]) -> pa.RecordBatch:
        merged = {
            name: np.concatenate([block[name] for block in group]) for name in group[0]
        }
        merged["terms"], term_idx = np.unique(merged["terms"], return_inverse=True)
        offsets = lengths_to_offsets([len(block["terms"]) for block in group])[:-1]
        postings = merged["posted"] + np.repeat(
            offsets, [len(block["posted"]) for block in group]
        )
        return _row(**{**merged, "posted": term_idx[postings]})

    group, n_postings, n_docs = [], 0, 0
    for block in blocks:
        n_postings = n_postings + len(block["posted"])
        n_docs = n_docs + len(block["numbers"])
        if group and (n_postings > _JOINED_POSTINGS or n_docs > _JOINED_DOCUMENTS):
            yield merge_blocks(group)
            group, n_postings, n_docs = [], len(block["posted"]), len(block["numbers"])
        group.append(block)
    if group:
        yield merge_blocks(group)


def _add_bm25_weights(
    blocks: Iterator[pa.RecordBatch], size: int, mean_length: float
) -> Iterator[pa.RecordBatch]:
    """Add each posting's BM25 weight to the blocks, then merge small blocks."""

    def add_weights(block: dict) -> dict:
        doc_lengths = np.repeat(block["n_words"], block["n_terms"])
        weights = term_frequency_saturation(
            block["frequency"], doc_lengths, mean_length
        )
        weights *= inverse_document_frequency(block["in_corpus"], size)[block["posted"]]
        return {**{name: block[name] for name in _LAYOUT_FIELDS}, "weights": weights}

    yield from _merge_small_blocks(map(add_weights, _rows(blocks)))
    release_memory()


def _filter_block(block: dict, mask: np.ndarray) -> dict:
    """Filter a block, or a subset of its columns, to the documents selected by `mask`."""
    copies = np.diff(lengths_to_offsets(mask)[lengths_to_offsets(block["copies"])])
    text_idx = np.flatnonzero(copies)
    offsets = lengths_to_offsets(block["n_terms"])
    filtered = {**block, "numbers": block["numbers"][mask], "copies": copies[text_idx]}
    for name in block.keys() & {"digests", "n_terms"}:
        filtered[name] = block[name][text_idx]
    for name in block.keys() & {"posted", "weights"}:
        filtered[name], _ = _flatten_lists(
            _lists(block[name], offsets).take(text_idx), _ARRAY_DTYPES[name]
        )
    return filtered


def _filter_blocks_by_bitmap(
    blocks: Iterator[pa.RecordBatch], bits: np.ndarray
) -> Iterator[dict]:
    """Filter each block to the documents set in the bitmap, skipping blocks with none."""
    is_selected = np.unpackbits(bits).view(bool)
    for block in _rows(blocks):
        if (mask := is_selected[block["numbers"]]).any():
            yield _filter_block(block, mask)


def _compact_blocks(
    blocks: Iterator[pa.RecordBatch], bits: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Keep the documents set in the bitmap, drop unreferenced terms and merge small blocks."""

    def prune_vocabulary(block: dict) -> dict:
        is_referenced = np.zeros(len(block["terms"]), bool)
        is_referenced[block["posted"]] = True
        postings = (np.cumsum(is_referenced, dtype=np.int32) - 1).take(block["posted"])
        return {**block, "terms": block["terms"][is_referenced], "posted": postings}

    yield from _merge_small_blocks(
        map(prune_vocabulary, _filter_blocks_by_bitmap(blocks, bits))
    )
    release_memory()


def _extract_doc_terms(
    blocks: Iterator[pa.RecordBatch], bits: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the `number` and sorted `terms` of each document set in the bitmap."""
    for block in _filter_blocks_by_bitmap(blocks, bits):
        terms = _lists(
            block["terms"].take(block["posted"]), lengths_to_offsets(block["n_terms"])
        )
        text_idx = np.repeat(np.arange(len(terms)), block["copies"])
        yield pa.record_batch(
            {"number": block["numbers"], "terms": terms.take(text_idx)}
        )


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `values` at `offsets` into a binary array, so Arrow can gather whole lists at once."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _flatten_lists(lists: pa.Array, dtype: DTypeLike) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary array. The inverse of `_lists`."""
    _, byte_offsets, data = lists.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int32, lists.offset + len(lists) + 1)[
        lists.offset :
    ]
    offsets = (byte_offsets - byte_offsets[0]) // np.dtype(dtype).itemsize
    return np.frombuffer(data, dtype, offsets[-1], byte_offsets[0]), offsets


def _lookup_term_indices(vocabulary: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return each term's index in the sorted `vocabulary`, or `len(vocabulary)` if missing."""
    idx = vocabulary.searchsorted(terms)
    return np.where(
        np.append(vocabulary, 0)[idx] == terms, idx, len(vocabulary)
    ).astype(np.int32)


def _invert_query_terms(
    query_terms: pa.Array, frequent_terms: np.ndarray, doc_fractions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build an inverted index of `query_terms`, returned as the arguments of `_SeedIndex`.

    Dense terms are chosen from `frequent_terms`, which occur in `doc_fractions` of the documents.
    All blocks use the same dense terms, so scores are summed in the same order in every block.
    """
    seeds = query_terms.dictionary_encode()
    seed_idx = seeds.indices.to_numpy()
    hashes, offsets = _flatten_lists(seeds.dictionary, _ARRAY_DTYPES["terms"])
    encoded = pa.array(hashes).dictionary_encode()
    terms, term_idx = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    posting_terms = term_idx[encoded.indices.to_numpy()]
    posting_seeds = np.repeat(np.arange(len(seeds.dictionary)), np.diff(offsets))
    query_freqs = np.bincount(
        posting_terms, np.bincount(seed_idx)[posting_seeds], len(terms) + 1
    )
    dense_terms = frequent_terms[
        query_freqs[_lookup_term_indices(terms, frequent_terms)] * doc_fractions
        > _DENSE_SHARE * len(query_terms)
    ]
    dtype = np.min_scalar_type(len(query_terms))
    postings = np.sort(posting_terms << 32 | posting_seeds).astype(dtype)
    return (
        seed_idx,
        terms,
        np.bincount(posting_terms).astype(dtype),
        postings,
        dense_terms,
    )


class _SeedIndex:
    """Inverted index of a search's distinct seeds. `seed_no` maps each query to its seed.

    For each of the sorted `terms`, `holders` gives the length of its posting list in `posted`.
    The `dense_terms` are scored with a matrix product.
    """

    def __init__(
        self,
        seed_no: np.ndarray,
        terms: np.ndarray,
        holders: np.ndarray,
        posted: np.ndarray,
        dense_terms: np.ndarray,
    ):
        self.seed_no = seed_no
        self.count = int(seed_no.max()) + 1
        self._terms = terms
        self._holders, self._kind = holders, posted.dtype
        self._lists = _lists(posted, lengths_to_offsets(holders))
        dense_idx = terms.searchsorted(dense_terms)
        posting_seeds, _ = _flatten_lists(self._lists.take(dense_idx), self._kind)
        self._dense = np.zeros((len(dense_terms), self.count), np.float32)
        self._dense[
            np.repeat(np.arange(len(dense_terms)), holders[dense_idx]), posting_seeds
        ] = 1
        self._places = np.arange(len(terms) + 1, dtype=np.int32)
        self._places[dense_idx] = ~np.arange(len(dense_terms))

    def places_of(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's index in the seed vocabulary, or `~row` for a dense matrix term."""
        return self._places.take(_lookup_term_indices(self._terms, terms))

    def scores(
        self, term_idx: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the (texts, seeds) score matrix. `offsets` delimits each text's postings."""
        dense_idx = np.flatnonzero(term_idx < 0)
        dense_weights = np.zeros((len(offsets) - 1, len(self._dense)), np.float32)
        row_starts = np.arange(len(dense_weights)) * len(self._dense)
        flat_idx = np.repeat(
            row_starts, np.diff(dense_idx.searchsorted(offsets))
        ) + ~term_idx.take(dense_idx)
        dense_weights.ravel()[flat_idx] = weights.take(dense_idx)
        scores = dense_weights @ self._dense

        sparse_idx = np.flatnonzero((term_idx >= 0) & (term_idx < len(self._terms)))
        term_idx = term_idx.take(sparse_idx)
        weights = weights.take(sparse_idx)
        seed_counts = self._holders.take(term_idx).astype(np.intp)
        offsets = sparse_idx.searchsorted(offsets)
        match_offsets = lengths_to_offsets(seed_counts)[offsets]
        term_idx = pa.array(term_idx)
        chunk_ids = match_offsets[:-1] // _GATHERED_MATCHES
        for first, last in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(scores)]
        ):
            chunk = slice(offsets[first], offsets[last])
            seeds = np.frombuffer(
                self._lists.take(term_idx[chunk]).buffers()[2], self._kind
            )
            seeds = seeds.astype(np.intp)
            match_weights = np.repeat(weights[chunk], seed_counts[chunk])
            local_offsets = (
                match_offsets[first : last + 1] - match_offsets[first]
            ).tolist()
            for text_scores, (start, end) in zip(
                scores[first:], pairwise(local_offsets)
            ):
                np.add.at(text_scores, seeds[start:end], match_weights[start:end])
        return scores


class _ScoredBatch(NamedTuple):
    """A (seeds, texts) score matrix. Each text has one digest and `copies` entries in `numbers`."""

    scores: np.ndarray
    digests: np.ndarray
    copies: np.ndarray
    numbers: np.ndarray


def _score_blocks(
    seed_index: _SeedIndex, blocks: Iterator[dict]
) -> Iterator[_ScoredBatch]:
    """Score all texts in batches of bounded size. Each batch overwrites the previous scores."""
    max_texts = min(_HELD_SCORES // seed_index.count, _HELD_DOCUMENTS)
    scores = np.empty((seed_index.count, max_texts + _TILE_TEXTS), np.float32)
    buffered, n_texts, n_docs = [], 0, 0
    for block in blocks:
        term_idx = seed_index.places_of(block["terms"])
        posting_offsets = lengths_to_offsets(block["n_terms"])
        doc_offsets = lengths_to_offsets(block["copies"])
        tile_bounds = np.linspace(
            0, len(doc_offsets) - 1, len(doc_offsets) // _TILE_TEXTS + 2
        ).astype(int)
        for start, end in pairwise(tile_bounds):
            tile = slice(posting_offsets[start], posting_offsets[end])
            offsets = posting_offsets[start : end + 1]
            scores[:, n_texts : n_texts + end - start] = seed_index.scores(
                term_idx.take(block["posted"][tile]),
                block["weights"][tile],
                offsets - offsets[0],
            ).T
            doc_numbers = block["numbers"][doc_offsets[start] : doc_offsets[end]]
            buffered.append(
                (block["digests"][start:end], block["copies"][start:end], doc_numbers)
            )
            n_texts = n_texts + end - start
            n_docs = n_docs + len(doc_numbers)
            if n_texts >= max_texts or n_docs >= _HELD_DOCUMENTS:
                yield _ScoredBatch(
                    scores[:, :n_texts], *map(np.concatenate, zip(*buffered))
                )
                buffered, n_texts, n_docs = [], 0, 0
    if buffered:
        yield _ScoredBatch(scores[:, :n_texts], *map(np.concatenate, zip(*buffered)))


def _merge_top_k(
    top_keys: np.ndarray, candidates: _ScoredBatch, homes: np.ndarray
) -> np.ndarray:
    """Merge `candidates` into each query's running `top_keys`, keeping the smallest keys.

    A key's high 32 bits are the inverted score bits, so higher scores sort first. Its low 32 bits
    are the document's distance from home modulo 2 ** 32. Keys are negative; 0 marks an empty slot.
    """
    scores, _, copies, doc_numbers = candidates
    depth = top_keys.shape[1]
    thresholds = (
        np.maximum(~(top_keys.max(axis=1) >> 32), 0).astype(np.int32).view(np.float32)
    )
    if len(copies) > depth and (is_unset := thresholds == 0).any():
        thresholds[is_unset] = np.partition(scores[is_unset], -depth)[:, -depth].clip(
            min=0
        )
    hits = np.flatnonzero(scores >= thresholds[:, None])
    query_idx = hits // len(copies)
    candidate_idx = hits - query_idx * len(copies)
    score_bits = ~scores.take(hits).view(np.int32)
    if len(doc_numbers) > len(copies):
        repeats = copies[candidate_idx]
        query_idx = np.repeat(query_idx, repeats)
        score_bits = np.repeat(score_bits, repeats)
        candidate_idx = concat_ranges(
            lengths_to_offsets(copies)[candidate_idx], repeats
        )
    counts = np.diff(query_idx.searchsorted(np.arange(len(top_keys) + 1)))
    keys = np.zeros((len(top_keys), depth + counts.max()), np.int64)
    keys[:, :depth] = top_keys
    flat_idx = concat_ranges(np.arange(len(top_keys)) * keys.shape[1] + depth, counts)
    distances = (doc_numbers[candidate_idx] - homes[query_idx]) & _DISTANCE_MASK
    keys.ravel()[flat_idx] = score_bits.astype(np.int64) << 32 | distances
    keys.partition(depth - 1)
    return keys[:, :depth]


def _rank_documents(
    blocks: Iterator[pa.RecordBatch],
    bits: np.ndarray,
    homes: np.ndarray,
    barred: np.ndarray,
    depth: int,
) -> Iterator[pa.RecordBatch]:
    """Rank the bitmap's documents for each query, excluding `barred` (query, digest) pairs."""
    if (first_batch := next(blocks, None)) is None:
        return
    seed_index = _SeedIndex(*pickle.loads(first_batch["question"][0].as_buffer()))
    top_keys = np.zeros((len(homes), depth), np.int64)
    blocks = (batch.drop_columns("question") for batch in chain([first_batch], blocks))
    for candidates in _score_blocks(seed_index, _filter_blocks_by_bitmap(blocks, bits)):
        excluded = barred[np.isin(barred[:, 1], candidates.digests)]
        for start in range(0, len(homes), _TILE_QUERIES):
            tile = slice(start, start + _TILE_QUERIES)
            scores = candidates.scores[seed_index.seed_no[tile]]
            for query_idx, digest in excluded[
                (excluded[:, 0] >= tile.start) & (excluded[:, 0] < tile.stop)
            ]:
                scores[query_idx - start, candidates.digests == digest] = -1
            top_keys[tile] = _merge_top_k(
                top_keys[tile], candidates._replace(scores=scores), homes[tile]
            )
    keys = _lists(
        top_keys[top_keys < 0], lengths_to_offsets((top_keys < 0).sum(axis=1))
    )
    yield pa.record_batch({"query": np.arange(len(keys)), "keys": keys})
    release_memory()


def _merged(rankings: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's partial rankings into its `depth` smallest keys, in ascending order."""

    def take_top_k(keys: bytes) -> bytes:
        return np.sort(np.frombuffer(keys, np.int64))[:depth].tobytes()

    keys_by_query = {}
    max_bytes = _MAX_UNSORTED_RANKINGS * depth * np.int64().itemsize
    for batch in rankings:
        for query, keys in zip(batch["query"].to_pylist(), batch["keys"].to_pylist()):
            combined = keys_by_query.get(query, b"") + keys
            keys_by_query[query] = (
                take_top_k(combined) if len(combined) > max_bytes else combined
            )
    if keys_by_query:
        yield pa.record_batch(
            {
                "query": list(keys_by_query),
                "keys": [*map(take_top_k, keys_by_query.values())],
            }
        )


def _coalesce_for_cores(df: DataFrame) -> DataFrame:
    """Coalesce to an equal number of tasks per core, since every task must reload the queries."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        cores * math.ceil((get_source_bytes(df) or 1) / (cores * _TASK_BYTES))
    )


class CorpusIndex:
    """BM25 index of stored documents with 0-based `number`, binary `text`, `digest` and `n_words`.

    Consecutive duplicates of a text share their postings and are scored once.
    """

    def __init__(self, docs: DataFrame):
        size, mean_length = docs.agg(count("*"), avg("n_words")).first()
        parts = int(size * (mean_length or 0)) // _WORDS_PER_PARTITION + 1
        doc_bytes = greatest(length("text"), lit(_BLOCK_BYTES // _BLOCK_DOCUMENTS))
        texts = docs.select(
            "number", "digest", "text", "n_words", doc_bytes.alias("bytes")
        )
        freqs_by_part = sort_array(collect_list(struct("part", "in_corpus")))[
            "in_corpus"
        ]
        merged_freqs = aggregate(freqs_by_part, lit(b""), lambda acc, x: concat(acc, x))
        add_weights = partial(_add_bm25_weights, size=size, mean_length=mean_length)

        def with_weights(blocks: DataFrame, doc_freqs: DataFrame) -> DataFrame:
            matched_freqs = doc_freqs.join(
                broadcast(blocks.select("block")), "block", "left_semi"
            )
            by_block = matched_freqs.repartition("block").groupBy("block")
            frequencies = by_block.agg(merged_freqs.alias("in_corpus"))
            return blocks.join(hint_shuffle_hash(frequencies), "block").mapInArrow(
                add_weights, _WEIGHTED_BLOCK_SCHEMA
            )

        with with_settings(
            docs.sparkSession, _SINGLE_BLOCK_BATCH_CONF
        ), keeping_last_scratch():
            with with_settings(docs.sparkSession, PARQUET_COMPRESSION_CONF):
                block_table = ScratchTable(texts.mapInArrow(_in_blocks, _BLOCK_SCHEMA))
            doc_freqs = materialize(
                block_table.rows.select("block", "terms", "holders")
                .mapInArrow(
                    partial(_partition_vocabulary, parts=parts), _VOCABULARY_SCHEMA
                )
                .groupBy("part")
                .applyInArrow(_count_doc_frequencies, _DOC_FREQUENCY_SCHEMA)
            )
            frequent_terms = (
                doc_freqs.select(inline("frequent"))
                .filter(col("holders") > _DENSE_SHARE * size)
                .orderBy(desc("holders"), desc("term"))
                .take(_DENSE_TERMS)
            )
            block_table.rewrite(partial(with_weights, doc_freqs=doc_freqs))
        self._stored = block_table
        self._blocks = _coalesce_for_cores(block_table.rows)
        self._size = size
        frequent_terms = np.array(
            sorted((row.term, row.holders) for row in frequent_terms), np.int64
        )
        self._frequent, self._holders = frequent_terms.reshape(-1, 2).T

    @property
    def _docs(self) -> DataFrame:
        """The block columns needed to look up each document's terms."""
        return self._blocks.drop("digests", "weights")

    def shrink(self, unused_mask: np.ndarray, seed_mask: np.ndarray) -> None:
        """Compact the index to unused documents and potential seeds. Scores are unaffected."""
        compact = partial(_compact_blocks, bits=np.packbits(unused_mask | seed_mask))
        with with_settings(self._blocks.sparkSession, _SINGLE_BLOCK_BATCH_CONF):
            self._stored.rewrite(
                lambda df: _coalesce_for_cores(df).mapInArrow(
                    compact, _WEIGHTED_BLOCK_SCHEMA
                )
            )
        self._blocks = _coalesce_for_cores(self._stored.rows)

    def free(self) -> None:
        """Drop the index and release its storage."""
        self._stored.free()

    def _asked(self, seeds: np.ndarray) -> DataFrame:
        """Return one row with the seeds' pickled `_invert_query_terms` result in `question`."""
        frequent_terms = self._frequent
        doc_fractions = self._holders / self._size

        def serialize_seed_index(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            seed_terms = pa.concat_batches([*batches])
            row_by_seed = {
                seed: row for row, seed in enumerate(seed_terms["number"].to_pylist())
            }
            seed_terms = seed_terms["terms"].take(
                [row_by_seed[seed] for seed in seeds.tolist()]
            )
            # Use plain arrays: pickle refers to classes by name, and executors may lack this package.
            yield _row(
                question=pickle.dumps(
                    _invert_query_terms(seed_terms, frequent_terms, doc_fractions)
                )
            )
            release_memory()

        is_seed = np.zeros(self._size, bool)
        is_seed[seeds] = True
        extract_seed_terms = partial(_extract_doc_terms, bits=np.packbits(is_seed))
        terms = self._docs.mapInArrow(extract_seed_terms, "number long, terms binary")
        # Without the second shuffle, every task that reads the row would recompute it.
        return (
            terms.repartition(1)
            .mapInArrow(serialize_seed_index, "question binary")
            .repartition(1)
        )

    def search(
        self, queries: Sequence[NeighbourQuery], unused_mask: np.ndarray, depth: int
    ) -> list[list[int]]:
        """Return the numbers of the top `depth` unused documents for each query, best first.

        Every task holds the terms of all queries in memory, so limit the total query text per call.
        """
        spark = self._blocks.sparkSession
        seed_index_df = self._asked(np.array([query.seed for query in queries]))
        excluded = [
            (idx, digest)
            for idx, query in enumerate(queries)
            for digest in query.barred
        ]
        rank_partition = partial(
            _rank_documents,
            bits=np.packbits(unused_mask),
            homes=np.array([query.home for query in queries]),
            barred=np.array(excluded, np.int64).reshape(-1, 2),
            depth=depth,
        )
        with with_settings(spark, _SINGLE_BLOCK_BATCH_CONF), freeing_shuffles(spark):
            # Each task reads the seed index from a shuffle and attaches it to its first block only.
            rankings = (
                self._blocks.crossJoin(seed_index_df.hint("shuffle_replicate_nl"))
                .withColumn(
                    "question", when(row_index_in_partition() == 0, col("question"))
                )
                .mapInArrow(rank_partition, _RANKING_SCHEMA)
                .repartition("query")
                .coalesce(spark.sparkContext.defaultParallelism)
                .mapInArrow(partial(_merged, depth=depth), _RANKING_SCHEMA)
                .toArrow()
                .sort_by("query")
            )
        release_jvm_memory(spark)
        return [
            ((np.frombuffer(keys, np.int64) + query.home) & _DISTANCE_MASK).tolist()
            for query, keys in zip(queries, rankings["keys"].to_pylist(), strict=True)
        ]
