"""Test that packing tokenizes each text once and indexes duplicates once, with unchanged output."""

from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.compare import assert_same_rows
from tests.llm.corpus import documents, generate_text
from tests.llm.test_packing import TOKENIZER_PATH, encode_text, unpack_sequences
from waybill.llm import packing
from waybill.llm.bm25 import Bm25Index
from waybill.llm.corpus_index import CorpusIndex, NeighbourQuery
from waybill.llm.packing import pack_documents
from waybill.llm.token_ids import BatchTokenizer


def build_index_with_duplicates(spark, texts, text_ids):
    rows = [
        (n, texts[text_id], text_id, len(texts[text_id].split()))
        for n, text_id in enumerate(text_ids)
    ]
    docs = spark.createDataFrame(
        rows, "number long, text binary, digest long, n_words long"
    )
    return CorpusIndex(
        docs.repartition(2, "digest").sortWithinPartitions("digest", "number")
    )


def test_encodes_each_text_once_and_preserves_large_end_id(spark, monkeypatch):
    encoded_count = spark.sparkContext.accumulator(0)
    tokenizer = BatchTokenizer.load(TOKENIZER_PATH)
    tokenizer_spy = BatchTokenizer.load(TOKENIZER_PATH)

    def encode(texts):
        encoded_count.add(len(texts))
        return tokenizer.encode(texts)

    tokenizer_spy.encode = encode
    monkeypatch.setattr(
        packing, "BatchTokenizer", SimpleNamespace(load=lambda file: tokenizer_spy)
    )
    rows = [(n, generate_text(n, 20)) for n in range(12)]
    end_id = 1 << 16
    packed = pack_documents(
        documents(spark, rows), TOKENIZER_PATH, end_id=end_id, shard_bytes=2_000
    ).collect()
    assert_same_rows(
        unpack_sequences(packed, 1024),
        [(n, [*encode_text(text), end_id]) for n, text in rows],
    )
    assert encoded_count.value == len(rows)


def test_duplicates_share_postings(spark):
    texts = [generate_text(n, 40).encode() for n in range(10)]
    index = build_index_with_duplicates(spark, texts, [*range(10)] * 3)
    weight_bytes = index._blocks.agg(F.sum(length("weights"))).first()[0]
    assert weight_bytes == 4 * sum(len(set(text.split())) for text in texts)


def test_deduplicated_index_ranking_matches_full_index(spark):
    texts = [generate_text(n, 5 + n % 60).encode() for n in range(9_000)]
    text_ids = np.array([*range(9_000)] * 3 + [7] * 5_000)
    unused = np.arange(len(text_ids)) % 7 > 0
    reference_index = Bm25Index([texts[text_id] for text_id in text_ids])
    seeds = [*range(70), *range(9_000, 9_070)]
    neighbour_queries = [
        NeighbourQuery(seed, 211 * i, [seed % 9_000] * (i % 3 > 0))
        for i, seed in enumerate(seeds)
    ]
    results = build_index_with_duplicates(spark, texts, text_ids.tolist()).search(
        neighbour_queries, unused, 20
    )
    for (seed, tie_break_start, excluded_digests), neighbours in zip(
        neighbour_queries, results, strict=True
    ):
        scores = np.where(
            unused & ~np.isin(text_ids, excluded_digests),
            reference_index.scores(seed),
            -1,
        )
        assert np.allclose(scores[neighbours], np.sort(scores)[::-1][:20], rtol=1e-5)
        for text_id in set(text_ids[neighbours]):
            selected = [n for n in neighbours if text_ids[n] == text_id]
            duplicate_mask = unused & (text_ids == text_id)
            expected_order = sorted(
                np.flatnonzero(duplicate_mask),
                key=lambda n: (n - tie_break_start) % len(text_ids),
            )
            assert selected == expected_order[: len(selected)]
