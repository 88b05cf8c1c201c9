"""Pack related documents into fixed-length training sequences.

Each context window starts with a seed document and is filled with the seed's top unused BM25
neighbours from the whole corpus. The neighbour that overflows is split, and its remainder starts
and seeds the next window. Only the last window of such a chain can be partial. This follows Zhao et
al., "Analysing the Impact of Sequence Composition on Language Model Pre-Training" (2024).

A corpus that fits in one shard is packed as a single chain by one task. A larger corpus is packed
as many interleaved chains, so that their seed queries can be batched into one index scan.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Generator, Iterator, Sequence
from contextlib import suppress
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    xxhash64,
)

from waybill.llm.batches import (
    LOWER_CASE_ALPHANUMERIC,
    SMALL_BATCH_CONF,
    WordBatch,
    map_texts,
    lengths_to_offsets,
    release_memory,
)
from waybill.llm.bm25 import Bm25Index
from waybill.llm.columns import hint_shuffle_hash, long_array
from waybill.llm.corpus_index import CorpusIndex, NeighbourQuery
from waybill.llm.ordering import row_index_in_partition
from waybill.llm.token_ids import BatchTokenizer
from waybill.session import with_settings
from waybill.storage import (
    PARQUET_COMPRESSION_CONF,
    ScratchTable,
    keeping_last_scratch,
    materialize,
)

_ID_BYTES = 4
# Per-document overhead used when sizing shards, so that tiny documents cannot overload a shard.
_DOCUMENT_BYTES = 256
# Number of Arrow batches per shard returned to Spark, which buffers each batch off-heap.
_SHARD_BATCHES = 32
# Duplicate rows are indexed together within ranges of this many documents, to bound group size.
_REPEAT_SPAN = 1 << 18
# Topics are hashed into this many buckets, which bounds the lookup table of topic sizes.
_TOPIC_BUCKETS = 4_096
# Consecutive multiples modulo 1 are evenly distributed (a low-discrepancy sequence).
_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2
# Bytes of text per chain. Longer chains leave fewer partial windows but need more searches.
_CHAIN_BYTES = 256 << 10
# Maximum seeds per search and neighbours per seed. A seed that needs more is queried again.
_SEARCH_SEEDS, _SEARCH_DEPTH = 8_192, 512
# Limits on total seed tokens and total neighbours per search, to bound memory usage.
_SEARCH_TOKENS = 8 << 20
_SEARCH_NEIGHBOURS = 512 << 10
# Every search scans the whole index, so compact it once less than this fraction is still needed.
_COMPACTION_THRESHOLD = 0.6
_SEQUENCE_SCHEMA = (
    "sequence_id long, token_ids binary, "
    "pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)


def compute_packing_order(
    index: Bm25Index, lengths: np.ndarray, digests: np.ndarray, window: int
) -> list[int]:
    """Return the order in which to concatenate the documents when packing a single chain."""
    score_mask = np.zeros(len(lengths))
    order, window_tokens = [], 0
    while len(order) < len(lengths):
        # Seed an empty window with the first unused document.
        scores = score_mask + (index.scores(order[-1]) if window_tokens else 0)
        target_tokens = window if window_tokens else 1
        while window_tokens < target_tokens and len(order) < len(lengths):
            if window_tokens:
                # Rank duplicates of the window's texts last, as they would teach a model to repeat.
                np.minimum(scores, -1, out=scores, where=digests == digests[order[-1]])
            best_doc = int(scores.argmax())
            scores[best_doc] = score_mask[best_doc] = -np.inf
            order.append(best_doc)
            window_tokens += lengths[best_doc]
        window_tokens %= window
    return order


class _ChainPacker:
    """Pack multiple chains from a shared document pool, following `compute_packing_order`."""

    def __init__(self, lengths: np.ndarray, digests: np.ndarray, window: int):
        self._lengths, self._window = lengths, window
        self._digests, self._text_no, self._copies_left = np.unique(
            digests, return_inverse=True, return_counts=True
        )
        self._unused = np.ones(len(lengths), bool)
        self._left = len(lengths)
        self._order = np.empty(len(lengths), np.int64)

    def _first_unused(self, home: int) -> int:
        candidate = home + self._unused[home:].argmax()
        return int(candidate if self._unused[candidate] else self._unused.argmax())

    def _chain(self, home: int, end: int) -> Generator[NeighbourQuery, list[int], None]:
        """Fill the order from `home` to `end`, yielding a query when more neighbours are needed."""
        window_tokens, seed, seen, neighbours = 0, None, set(), iter(())
        for position in range(home, end):
            best_doc = None if window_tokens else self._first_unused(home)
            while best_doc is None:
                eligible = (
                    n
                    for n in neighbours
                    if self._unused[n] and self._text_no[n] not in seen
                )
                if (best_doc := next(eligible, None)) is not None:
                    break
                duplicates = [text_id for text_id in seen if self._copies_left[text_id]]
                if self._copies_left[duplicates].sum() == self._left:
                    best_doc = self._first_unused(home)
                else:
                    neighbours = iter(
                        (yield NeighbourQuery(seed, home, self._digests[duplicates]))
                    )
            self._order[position], self._unused[best_doc] = best_doc, False
            self._copies_left[self._text_no[best_doc]] -= 1
            self._left -= 1
            if (
                not window_tokens
                or window_tokens + self._lengths[best_doc] >= self._window
            ):
                seed, seen, neighbours = best_doc, set(), iter(())
            seen.add(self._text_no[best_doc])
            window_tokens = (window_tokens + self._lengths[best_doc]) % self._window

    def fill(self, index: CorpusIndex, bounds: np.ndarray) -> np.ndarray:
        """Return the document numbers in packing order. Consecutive `bounds` delimit each chain."""
        new_chains = (
            self._chain(start, end) for start, end in pairwise(bounds.tolist())
        )
        pending = deque()
        indexed_tokens = self._lengths.sum()

        def advance_chain(chain: Generator, neighbours: list[int] | None) -> None:
            with suppress(StopIteration):
                pending.append((chain, chain.send(neighbours)))

        while True:
            batch, batch_tokens = {}, 0
            while len(batch) < _SEARCH_SEEDS and batch_tokens < _SEARCH_TOKENS:
                while not pending and (chain := next(new_chains, None)):
                    advance_chain(chain, None)
                if not pending:
                    break
                chain, query = pending.popleft()
                batch[chain] = query
                batch_tokens += self._lengths[query.seed]
            if not batch:
                return self._order
            seed_mask = self._unused.copy()
            seed_mask[[query.seed for _, query in (*batch.items(), *pending)]] = True
            if (
                live_tokens := self._lengths[seed_mask].sum()
            ) < _COMPACTION_THRESHOLD * indexed_tokens:
                index.shrink(self._unused, seed_mask)
                indexed_tokens = live_tokens
            depth = min(_SEARCH_DEPTH, _SEARCH_NEIGHBOURS // len(batch))
            for result in zip(
                batch, index.search([*batch.values()], self._unused, depth)
            ):
                advance_chain(*result)
            release_memory()


def _build_sequences(
    shard: int, doc_ids: pa.Array, tokens: list[np.ndarray], window: int
) -> pa.Table:
    """Concatenate the documents' tokens and split them into sequences of up to `window` tokens."""
    doc_starts = lengths_to_offsets([len(doc_tokens) for doc_tokens in tokens])
    window_starts = np.append(np.arange(0, doc_starts[-1], window), doc_starts[-1])
    boundaries = np.union1d(doc_starts, window_starts)
    doc_indices = doc_starts.searchsorted(boundaries[:-1], "right") - 1
    piece_fields = {
        "doc_id": doc_ids.take(doc_indices),
        "start": boundaries[:-1] - doc_starts[doc_indices],
        "length": np.diff(boundaries),
        "doc_tokens": np.diff(doc_starts)[doc_indices],
        "offset": boundaries[:-1] % window,
    }
    pieces = pa.StructArray.from_arrays(piece_fields.values(), list(piece_fields))
    windows = np.split(np.concatenate(tokens), window_starts[1:-1])
    return pa.table(
        {
            "sequence_id": (shard << 32) + np.arange(len(windows)),
            "token_ids": pa.array([ids.tobytes() for ids in windows], pa.binary()),
            "pieces": pa.ListArray.from_arrays(
                boundaries.searchsorted(window_starts), pieces
            ),
        }
    )


def _assign_shards(
    docs: DataFrame, topic: Sequence[Column | str], shard_bytes: int
) -> tuple[DataFrame, int]:
    """Range-partition by topic into shards of equal byte size. Return the rows and shard count.

    Rows are spread over their topic's byte range by row index, which separates even exact
    duplicates. Each partition is sorted first, so the assignment is stable across task retries.
    """
    text = make_valid_utf8(coalesce("text", lit(""))).cast("binary")
    bucket = pmod(F.hash(lit(0), *topic), lit(_TOPIC_BUCKETS))
    texts = docs.select(
        col("doc_id").cast("long"), text.alias("text"), bucket.alias("bucket")
    )
    bucket_bytes = dict(
        texts.groupBy("bucket").agg(F.sum(F.length("text") + _DOCUMENT_BYTES)).collect()
    )
    sizes = [bucket_bytes.get(bucket_id, 0) for bucket_id in range(_TOPIC_BUCKETS)]
    bucket_start = long_array(accumulate(sizes, initial=0))[col("bucket")]
    salt = (
        row_index_in_partition() * _GOLDEN_RATIO + F.hash(spark_partition_id()) / 2**32
    )
    byte_offset = bucket_start + pmod(salt, lit(1)) * long_array(sizes)[col("bucket")]
    total_bytes = sum(sizes) or 1
    num_shards = math.ceil(total_bytes / shard_bytes)
    sharded_docs = (
        texts.withColumn("digest", xxhash64("text"))
        .sortWithinPartitions("bucket", "digest", "doc_id")
        .withColumn("shard", floor(byte_offset / total_bytes * num_shards))
        .drop("bucket")
    )
    return sharded_docs, num_shards


def _token_id_dtype(tokenizer: BatchTokenizer, end_id: int) -> np.dtype:
    """Return the smallest dtype that fits all token ids, used to store and shuffle them."""
    return np.min_scalar_type(max(tokenizer.largest_id, end_id))


def _with_packing_metadata(sharded_docs: DataFrame, chains_per_shard: int) -> DataFrame:
    """Add each document's `row` index within its shard, initial `chain` and `n_words`."""

    def add_metadata(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("digest", "ascending")])
        texts = shard["text"].to_pylist()
        rows = np.arange(len(shard))
        metadata = {
            "row": rows,
            "chain": (shard["shard"].to_numpy() * len(rows) + rows)
            * chains_per_shard
            // len(rows),
            "n_words": np.diff(WordBatch.of(texts, LOWER_CASE_ALPHANUMERIC).offsets),
        }
        release_memory()
        result = pa.table({**dict(zip(shard.column_names, shard.columns)), **metadata})
        return pa.Table.from_batches(
            result.to_batches(math.ceil(len(rows) / _SHARD_BATCHES))
        )

    schema = "doc_id long, text binary, digest long, shard long, row long, chain long, n_words long"
    return sharded_docs.groupBy("shard").applyInArrow(add_metadata, schema)


def _global_doc_index(measured: DataFrame) -> Column:
    """Return a zero-based index over the materialized documents, ordered by shard and row."""
    sizes = dict(measured.groupBy("shard").count().collect())
    offsets = long_array(
        accumulate((sizes.get(shard, 0) for shard in range(max(sizes))), initial=0)
    )
    return offsets[col("shard").cast("int")] + col("row")


def _iter_shard_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table for each group of consecutive rows from the same shard."""

    def split_by_shard(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.diff(batch["shard"].to_numpy(), prepend=-1))
        return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))

    chunks = (chunk for batch in batches for chunk in split_by_shard(batch))
    for _, shard_chunks in groupby(chunks, lambda chunk: chunk["shard"][0].as_py()):
        yield pa.Table.from_batches(shard_chunks)


def _tokenize_documents(
    docs: DataFrame, tokenizer: BatchTokenizer, end_id: int
) -> DataFrame:
    """Replace each numbered document's text with `doc_tokens` and `ids`, including `end_id`."""
    id_dtype = _token_id_dtype(tokenizer, end_id)
    metadata_cols = ["number", "doc_id", "digest", "chain"]

    def encode_shard(shard: pa.Table) -> pa.Table:
        ids, offsets = tokenizer.encode(shard["text"].to_pylist())
        eos = id_dtype.type(end_id).tobytes()
        token_cols = {
            "doc_tokens": np.diff(offsets).astype(np.int64) + 1,
            "ids": [
                doc.tobytes() + eos
                for doc in np.split(ids.astype(id_dtype), offsets[1:-1])
            ],
        }
        return pa.table({**{name: shard[name] for name in metadata_cols}, **token_cols})

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in map(encode_shard, _iter_shard_tables(batches)):
            release_memory()
            yield from shard.to_batches(math.ceil(len(shard) / _SHARD_BATCHES))

    schema = (
        "number long, doc_id long, digest long, chain long, doc_tokens long, ids binary"
    )
    return docs.select(*metadata_cols, "shard", "text").mapInArrow(
        encode_partition, schema
    )


def _build_corpus_index(docs: DataFrame) -> CorpusIndex:
    """Index the numbered documents, co-locating duplicate rows so that they share postings."""
    colocated_docs = docs.repartition(
        "doc_id", "digest", floor(col("number") / _REPEAT_SPAN)
    )
    return CorpusIndex(colocated_docs.sortWithinPartitions("digest", "number"))


def _places(docs: DataFrame, index: CorpusIndex, window: int) -> DataFrame:
    """Map each document `number` to its `chain` and its token offset in that chain (`before`)."""
    metadata = (
        docs.select("number", "chain", "doc_tokens", "digest")
        .toArrow()
        .sort_by("number")
    )
    _, chain_ids, lengths, digests = (column.to_numpy() for column in metadata.columns)
    bounds = lengths_to_offsets(np.unique(chain_ids, return_counts=True)[1])
    order = _ChainPacker(lengths, digests, window).fill(index, bounds)
    starts = lengths_to_offsets(lengths[order])[:-1]
    chain_offsets = starts - np.repeat(starts[bounds[:-1]], np.diff(bounds))
    placements = pa.table(
        {"number": order, "chain": chain_ids, "before": chain_offsets}
    )
    release_memory()
    # Below this threshold, Spark would inline the table in the query plan as one object per row.
    with with_settings(
        docs.sparkSession, {"spark.sql.execution.arrow.localRelationThreshold": 0}
    ):
        return materialize(docs.sparkSession.createDataFrame(placements))


def _split_at_window_boundaries(
    docs: DataFrame, placements: DataFrame, id_dtype: np.dtype, window: int
) -> DataFrame:
    """Split each document at its chain's window boundaries into one `part` per `sequence_id`."""
    doc_start = col("before")
    doc_tokens = col("doc_tokens")
    window_idx = col("window_no")
    windows = sequence(
        floor(doc_start / window), floor((doc_start + doc_tokens - 1) / window)
    )
    start = greatest(window_idx * window - doc_start, lit(0))
    length = least((window_idx + 1) * window - doc_start, doc_tokens) - start
    offset = ((doc_start + start) % window).alias("offset")
    piece = struct(
        "doc_id", start.alias("start"), length.alias("length"), doc_tokens, offset
    )
    ids = substring("ids", id_dtype.itemsize * start + 1, id_dtype.itemsize * length)
    part = struct(offset, piece.alias("piece"), ids.alias("ids"))
    return (
        docs.drop("chain")
        .join(hint_shuffle_hash(placements), "number")
        .withColumn("window_no", explode(windows))
        .select(
            (shiftleft("chain", 32) + window_idx).alias("sequence_id"),
            part.alias("part"),
        )
    )


@keeping_last_scratch()
def _build_sequence_parts(
    measured: DataFrame, tokenizer: BatchTokenizer, window: int, end_id: int
) -> DataFrame:
    """Build and materialize the parts of all sequences.

    Only one representation of the documents is on disk at a time: text until they are indexed,
    token ids until their placements are computed, and then sequence parts.
    """
    spark = measured.sparkSession
    id_dtype = _token_id_dtype(tokenizer, end_id)
    with with_settings(spark, SMALL_BATCH_CONF | PARQUET_COMPRESSION_CONF):
        docs = ScratchTable(measured)
    doc_number = _global_doc_index(docs.rows)
    index = _build_corpus_index(docs.rows.withColumn("number", doc_number))
    with with_settings(spark, SMALL_BATCH_CONF | PARQUET_COMPRESSION_CONF):
        docs.rewrite(
            lambda df: _tokenize_documents(
                df.withColumn("number", doc_number), tokenizer, end_id
            )
        )
    placements = _places(docs.rows, index, window)
    index.free()
    with with_settings(spark, SMALL_BATCH_CONF):
        docs.rewrite(
            lambda df: _split_at_window_boundaries(df, placements, id_dtype, window)
        )
    return docs.rows


def _assemble_sequences(parts: DataFrame, id_dtype: np.dtype) -> DataFrame:
    """Concatenate each sequence's parts in offset order and upcast the token ids to uint32."""

    def to_uint32(sequences: list[bytes]) -> list[bytes]:
        return [
            np.frombuffer(ids, id_dtype).astype("<u4").tobytes() for ids in sequences
        ]

    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    token_ids = map_texts(concatenated_ids, to_uint32, pa.binary())
    return (
        parts.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(sort_array(collect_list("part")).alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("parts.piece").alias("pieces"),
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    end_id: int = 0,
    shard_bytes: int = 8 << 20,
    topic: Sequence[Column | str] = (),
) -> DataFrame:
    """Pack documents into sequences of up to `window` tokens.

    Returns one row per sequence with `sequence_id`, `token_ids` and `pieces`. Each document is
    encoded as the token ids of its `text` followed by `end_id`. `token_ids` holds little-endian
    uint32 values without padding. Each piece records its `doc_id`, its `start` in that document,
    its `length`, the document's `doc_tokens` and its `offset` in the sequence. The upper 32 bits of
    `sequence_id` hold the chain id.

    Every seed is scored against all unused documents, so the cost is quadratic in corpus size.
    Shards hold about `shard_bytes` of text and co-locate documents with the same `topic` columns,
    such as language and source. Sharding only affects where chains start and how ties are broken.
    Null is treated as a regular topic. A window contains duplicate texts only if no other
    documents remain.

    Every token belongs to exactly one piece, and a long document spans consecutive sequences. A
    null or empty text is encoded as just `end_id`. Null ids are preserved, and duplicate rows are
    each packed. Ties between neighbours are broken in shard and `doc_id` order, counting from the
    chain's start. Other columns are ignored, and empty input produces empty output. The result is
    deterministic for the same input partitions.
    """
    tokenizer = BatchTokenizer.load(tokenizer_path)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("digest", "ascending")])
        texts = shard["text"].to_pylist()
        ids, offsets = tokenizer.encode(texts)
        lengths = np.diff(offsets) + 1
        tokens = np.split(
            np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)[1:-1]
        )
        order = compute_packing_order(
            Bm25Index(texts), lengths, shard["digest"].to_numpy(), window
        )
        doc_ids = shard["doc_id"].combine_chunks().take(order)
        return _build_sequences(
            shard["shard"][0].as_py(), doc_ids, [tokens[n] for n in order], window
        )

    sharded_docs, num_shards = _assign_shards(docs, topic, shard_bytes)
    if num_shards == 1:
        return sharded_docs.groupBy("shard").applyInArrow(pack_shard, _SEQUENCE_SCHEMA)
    annotated_docs = _with_packing_metadata(
        sharded_docs, math.ceil(shard_bytes / _CHAIN_BYTES)
    )
    return _assemble_sequences(
        _build_sequence_parts(annotated_docs, tokenizer, window, end_id),
        _token_id_dtype(tokenizer, end_id),
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences to one row per piece: `sequence_id`, its fields and `token_ids`."""
    piece_tokens = substring(
        "token_ids", _ID_BYTES * col("offset") + 1, _ID_BYTES * col("length")
    )
    pieces = sequences.select("sequence_id", inline("pieces"), "token_ids")
    return pieces.withColumn("token_ids", piece_tokens)
