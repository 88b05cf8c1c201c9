"""Test lossless packing, and check the tokenizer and index against reference implementations."""

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows
from waybill.llm import packing, queries
from waybill.llm.bm25 import K1, B, Bm25Index
from waybill.llm.corpus_index import CorpusIndex, NeighbourQuery
from waybill.llm.packing import pack_documents
from waybill.llm.token_ids import BatchTokenizer

TOKENIZER_PATH = queries.resolve_tokenizer_path()
PLAIN = Tokenizer.from_file(TOKENIZER_PATH)
BATCHED = BatchTokenizer.load(TOKENIZER_PATH)
TEXT_FRAGMENTS = [
    *"   \n\t\x1c\x85\u00a0\u2003\u3000'sa1é<漢🙂.,!",
    " the",
    "'ll",
    "<|endoftext|>",
]


def encode_text(text, tokenizer=PLAIN):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_batched(texts, tokenizer=BATCHED):
    ids, offsets = tokenizer.encode([text.encode() for text in texts])
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def unpack_sequences(sequences, window):
    """Reassemble packed pieces into a (doc_id, tokens) pair for each document."""
    unpacked = []
    for _, token_ids, pieces in sorted(sequences):
        tokens = np.frombuffer(token_ids, "<u4").tolist()
        offset = 0
        for piece in pieces:
            if piece.start == 0:
                unpacked.append((piece.doc_id, []))
            assert (piece.offset, piece.start) == (offset, len(unpacked[-1][1]))
            unpacked[-1][1].extend(tokens[offset : offset + piece.length])
            offset += piece.length
        assert offset == len(tokens) <= window
    return unpacked


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
def test_chunked_encoding_matches_full_text_encoding(texts):
    assert encode_batched(texts) == [encode_text(text) for text in texts]


def test_normalising_tokenizer_falls_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["A  b É", ""]
    reference = Tokenizer.from_file(path)
    assert encode_batched(texts, BatchTokenizer.load(path)) == [
        encode_text(text, reference) for text in texts
    ]


def test_scores_match_bm25_formula():
    texts = [generate_text(n, 3 * n) for n in range(60)]
    term_counts = [Counter(text.split()) for text in texts]
    mean_length = sum(counts.total() for counts in term_counts) / len(term_counts)

    def term_weight(term, counts):
        doc_freq = sum(term in other for other in term_counts)
        idf = math.log(1 + (len(term_counts) - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (1 - B + B * counts.total() / mean_length)
        return idf * counts[term] * (K1 + 1) / (counts[term] + length_norm)

    index = Bm25Index([text.encode() for text in texts])
    for seed in (0, 1, 59):
        expected = [
            sum(term_weight(term, counts) for term in term_counts[seed])
            for counts in term_counts
        ]
        assert index.scores(seed) == pytest.approx(expected, rel=1e-5)


def test_window_is_filled_with_documents_on_seed_topic(spark):
    topics = [" cat dog bird", " red green blue", " one two three"]
    rows = [(n, f"{topics[n % 3]} {n}") for n in range(12)]
    sequences = sorted(
        pack_documents(documents(spark, rows), TOKENIZER_PATH, window=20).collect()
    )
    ids = [[piece.doc_id for piece in row.pieces] for row in sequences]
    assert ids == [[0, 3, 6, 9], [1, 4, 7, 10], [2, 5, 8, 11]]


def test_finds_nearest_neighbour_across_shards(spark):
    words = [" cat", " dog", " red", " one", " two", " sun"]
    texts = [f"{word}." for word in words] + [f"{word}!" for word in reversed(words)]
    rows = [(n, text, "en", f"s{n // 6}") for n, text in enumerate(texts)]
    packed = pack_documents(
        documents(spark, rows), TOKENIZER_PATH, 6, shard_bytes=1_600, topic=["source"]
    )
    pairs = [sorted(piece.doc_id for piece in row.pieces) for row in packed.collect()]
    assert sorted(pairs) == [[n, 11 - n] for n in range(6)]


def test_partitioned_index_ranking_matches_single_index(spark):
    texts = [generate_text(n, 3 * n).encode() for n in range(120)]
    rows = [(n, text, n % 50, len(text.split())) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(
        rows, "number long, text binary, digest long, n_words long"
    )
    unused = np.arange(120) % 7 > 0
    reference_index = Bm25Index(texts)
    neighbour_queries = [
        NeighbourQuery(seed, home=119 - seed, barred=[seed % 50]) for seed in range(120)
    ]
    results = CorpusIndex(docs.repartitionByRange(12, "number")).search(
        neighbour_queries, unused, 10
    )
    for (seed, tie_break_start, excluded_digests), neighbours in zip(
        neighbour_queries, results, strict=True
    ):
        scores = reference_index.scores(seed)
        candidates = [
            n for n in range(120) if unused[n] and n % 50 not in excluded_digests
        ]
        assert (
            neighbours
            == sorted(
                candidates, key=lambda n: (-scores[n], (n - tie_break_start) % 120)
            )[:10]
        )


def test_fetches_next_best_neighbours_when_candidates_are_exhausted(spark, monkeypatch):
    monkeypatch.setattr(packing, "_SEARCH_SEEDS", 1)
    monkeypatch.setattr(packing, "_SEARCH_DEPTH", 2)
    texts = [generate_text(n, 30 + n) for n in range(18)]
    packed = pack_documents(
        documents(spark, enumerate(texts)), TOKENIZER_PATH, 500, shard_bytes=5_000
    )
    reference_index = Bm25Index([text.encode() for text in texts])
    unused = set(range(18))
    sequences = sorted(packed.collect())
    for row in sequences:
        seed, *neighbours = [piece.doc_id for piece in row.pieces]
        scores = reference_index.scores(seed)
        unused.discard(seed)
        for doc_id in neighbours:
            assert scores[doc_id] == pytest.approx(scores[list(unused)].max())
            unused.remove(doc_id)
    assert not unused and max(len(row.pieces) for row in sequences) > 3


def test_packs_multiple_shards_with_empty_vocabulary(spark):
    rows = [(n, [None, "", "?!"][n % 3]) for n in range(12)]
    sequences = pack_documents(
        documents(spark, rows), TOKENIZER_PATH, shard_bytes=1_000
    ).collect()
    assert_same_rows(
        unpack_sequences(sequences, 1024),
        [(n, [*encode_text(text), 0]) for n, text in rows],
    )


def test_seed_duplicates_are_excluded_from_neighbours(spark):
    docs = documents(spark, [(1, " cat dog"), (1, " cat dog"), (2, " cat bird")])
    first = min(pack_documents(docs, TOKENIZER_PATH, window=6).collect())
    assert [piece.doc_id for piece in first.pieces] == [1, 2]


def test_duplicate_neighbours_are_packed_into_different_windows(spark):
    rows = [(1, " cat dog"), (2, " cat bird"), (3, " red green")] * 3
    sequences = pack_documents(
        documents(spark, rows), TOKENIZER_PATH, window=9
    ).collect()
    assert [[piece.doc_id for piece in row.pieces] for row in sequences] == [
        [1, 2, 3]
    ] * 3


def test_colocates_topics_and_splits_skewed_topic_into_balanced_shards(spark):
    sources = [None] * 400 + [f"s{n % 40}" for n in range(800)]
    rows = [(n, f"word {n:04}", "en", source) for n, source in enumerate(sources)]
    docs = documents(spark, rows, clashing=["bucket"]).repartition(3)
    shards = defaultdict(list)
    for row in pack_documents(
        docs, TOKENIZER_PATH, shard_bytes=27_000, topic=["source"]
    ).collect():
        shards[row.sequence_id >> 32] += [
            sources[p.doc_id] for p in row.pieces if not p.start
        ]
    assert len(shards) == 12 and all(
        90 <= len(shard) <= 110 for shard in shards.values()
    )
    shards_per_source = Counter(
        source for shard in shards.values() for source in set(shard)
    )
    assert (
        shards_per_source.pop(None) in (4, 5) and max(shards_per_source.values()) <= 2
    )


def test_edge_cases_and_duplicates_round_trip_in_balanced_shards(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(n, generate_text(n, n)) for n in range(200)],
        *[(-1, "one row")] * 400,
    ]
    docs = documents(spark, rows, clashing=["shard", "digest", "pieces"])
    sequences = pack_documents(
        docs, TOKENIZER_PATH, window=64, end_id=7, shard_bytes=100_000
    ).collect()
    assert_same_rows(
        unpack_sequences(sequences, 64),
        [(row[0], [*encode_text(row[1]), 7]) for row in rows],
    )
    duplicates_per_shard = Counter(
        s.sequence_id >> 32 for s in sequences for p in s.pieces if p[:2] == (-1, 0)
    )
    assert len(duplicates_per_shard) > 4 and max(
        duplicates_per_shard.values()
    ) < 2 * min(duplicates_per_shard.values())
    assert sum(len(row.token_ids) < 4 * 64 for row in sequences) <= len(
        duplicates_per_shard
    )


def test_handles_empty_table_and_null_text(spark):
    assert pack_documents(documents(spark, []), TOKENIZER_PATH).isEmpty()
    sequences = pack_documents(
        documents(spark, [(None, None)]), TOKENIZER_PATH
    ).collect()
    assert unpack_sequences(sequences, 1024) == [(None, [0])]


def test_packed_pieces_query_covers_every_token(spark, small_dir):
    tokens_by_doc = {
        row[0]: np.array([*encode_text(row[1]), 0], "<u4")
        for row in read_sample_rows(small_dir)
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    token_counts = defaultdict(int)
    for piece in sorted(pieces):
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(tokens),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.start : piece.start + piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert len({piece.sequence_id for piece in pieces}) == math.ceil(
        sum(token_counts.values()) / 1024
    )
