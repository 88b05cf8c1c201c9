"""Tests for merging per-block rankings and for the scan size and memory use of index searches."""

import numpy as np
import pyarrow as pa

from tests.llm.corpus import documents, generate_text
from waybill.llm import packing, queries
from waybill.llm.corpus_index import CorpusIndex, NeighbourQuery, _merged
from waybill.operators.skew import get_source_bytes


def build_index(spark, texts, n_partitions):
    rows = [(n, text.encode(), n, len(text.split())) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(
        rows, "number long, text binary, digest long, n_words long"
    )
    return CorpusIndex(docs.repartitionByRange(n_partitions, "number"))


class StubIndex:
    """Index stub that scores all documents equally and records the seeds of each search."""

    def __init__(self):
        self.seeds = []

    def search(self, neighbour_queries, unused_mask, depth):
        self.seeds.append([query.seed for query in neighbour_queries])
        candidates = np.flatnonzero(unused_mask)
        return [
            np.roll(candidates, -candidates.searchsorted(query.home))[:depth].tolist()
            for query in neighbour_queries
        ]

    def shrink(self, unused_mask, seed_mask):
        pass


def count_seeds_per_search(chains, tokens):
    index = StubIndex()
    doc_numbers = np.arange(2 * chains)
    packer = packing._ChainPacker(
        np.full(len(doc_numbers), tokens), doc_numbers, 2 * tokens
    )
    assert (
        packer.fill(index, 2 * np.arange(chains + 1)).tolist() == doc_numbers.tolist()
    )
    return [len(seeds) for seeds in index.seeds]


def test_rankings_are_merged_incrementally_and_truncated_to_depth():
    def make_batch(rankings):
        keys = [np.array(ranking, np.int64).tobytes() for ranking in rankings.values()]
        return pa.record_batch({"query": list(rankings), "keys": keys})

    rankings = [{0: [-1, -7, -3], 1: []}, {0: [-2, -9], 2: [-4]}, {1: [], 0: [-8]}]
    (merged,) = _merged(map(make_batch, rankings), depth=3)
    keys = [
        np.frombuffer(key_bytes, np.int64).tolist()
        for key_bytes in merged["keys"].to_pylist()
    ]
    assert dict(zip(merged["query"].to_pylist(), keys)) == {
        0: [-9, -8, -7],
        1: [],
        2: [-4],
    }
    assert not list(_merged(iter(()), depth=3))


def test_short_seeds_are_batched_into_one_search():
    assert count_seeds_per_search(chains=3_000, tokens=500) == [3_000]


def test_shrinking_index_preserves_neighbours(spark):
    index = build_index(spark, [generate_text(n, 20 + n) for n in range(90)], 3)
    unused_mask = np.arange(90) % 3 == 0
    seed_mask = np.arange(90) % 3 < 2
    neighbour_queries = [NeighbourQuery(seed, home=seed) for seed in range(1, 90, 3)]
    expected = index.search(neighbour_queries, unused_mask, 8)
    index.shrink(unused_mask, seed_mask)
    assert index.search(neighbour_queries, unused_mask, 8) == expected


def test_duplicates_in_different_blocks_score_equally(spark):
    index = build_index(
        spark, [generate_text(n if n % 4 else 0, 150) for n in range(80)], 5
    )
    (neighbours,) = index.search([NeighbourQuery(0, home=42)], np.arange(80) > 0, 19)
    assert neighbours == [*range(44, 80, 4), *range(4, 44, 4)]


def test_later_searches_do_not_scan_packed_documents(spark, monkeypatch):
    bytes_scanned = []

    class InstrumentedIndex(CorpusIndex):
        def search(self, *args):
            bytes_scanned.append(
                get_source_bytes(self._blocks) + get_source_bytes(self._docs)
            )
            return super().search(*args)

    monkeypatch.setattr(packing, "CorpusIndex", InstrumentedIndex)
    docs = documents(spark, [(n, generate_text(n, 2_000)) for n in range(320)])
    packing.pack_documents(docs, queries.resolve_tokenizer_path(), shard_bytes=60_000)
    assert bytes_scanned[-1] < 0.7 * bytes_scanned[0]
