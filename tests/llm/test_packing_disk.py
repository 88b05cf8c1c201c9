"""Test that packing stores one corpus representation on disk at a time, with unchanged output."""

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_packing import TOKENIZER_PATH, encode_text, unpack_sequences
from waybill import storage
from waybill.llm import packing
from waybill.llm.corpus_index import CorpusIndex
from waybill.llm.packing import pack_documents
from waybill.session import with_settings


@pytest.fixture
def scratch(spark, tmp_path, monkeypatch):
    """A scratch space of the test's own, in which even small tables have several files."""
    folder = tmp_path / "scratch space"
    monkeypatch.setattr(storage, "_shared_folder", lambda spark: str(folder))
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield folder


def read_stored_columns(folder):
    return {
        name
        for file in folder.rglob("*.parquet")
        for name in pq.read_schema(file).names
    }


def count_stored_rows(folder):
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def test_text_is_deleted_before_search_and_only_sequence_parts_remain(
    spark, scratch, monkeypatch
):
    columns_during_search = set()

    class CorpusIndexSpy(CorpusIndex):
        def search(self, *args):
            columns_during_search.update(read_stored_columns(scratch))
            return super().search(*args)

    monkeypatch.setattr(packing, "CorpusIndex", CorpusIndexSpy)
    docs = documents(spark, [(n, generate_text(n, 20)) for n in range(12)])
    pack_documents(docs, TOKENIZER_PATH, shard_bytes=2_000)
    assert "weights" in columns_during_search and "text" not in columns_during_search
    assert read_stored_columns(scratch) == {"sequence_id", "part"}


def test_batched_rewrite_matches_single_pass(spark, scratch, monkeypatch):
    rows = [
        *EDGE_CASE_ROWS,
        *[(n, generate_text(n % 30, 40 + n % 30)) for n in range(40)],
    ]
    docs = documents(spark, rows)
    single_pass = sorted(
        pack_documents(docs, TOKENIZER_PATH, shard_bytes=40_000).collect()
    )
    monkeypatch.setattr(storage, "_TURN_BYTES", 1)
    monkeypatch.setattr(storage, "_MOST_TURNS", 3)
    batched = sorted(pack_documents(docs, TOKENIZER_PATH, shard_bytes=40_000).collect())
    assert batched == single_pass
    assert_same_rows(
        unpack_sequences(batched, 1024),
        [(row[0], [*encode_text(row[1]), 0]) for row in rows],
    )


def test_rewrite_avoids_duplicate_storage_and_preserves_source(
    spark, scratch, monkeypatch
):
    monkeypatch.setattr(storage, "_TURN_BYTES", 1)
    source = storage.overwrite(spark.range(800), str(scratch.parent / "source"))
    table = storage.ScratchTable(source.repartition(4))
    stored_row_counts = []

    def negate_ids(batch_df):
        stored_row_counts.append(count_stored_rows(scratch))
        return batch_df.selectExpr("-id AS negative")

    table.rewrite(negate_ids)
    assert stored_row_counts == [800] * 4 and count_stored_rows(scratch) == 800
    assert_same_rows(table.rows, [(-n,) for n in range(800)])
    table.free()
    assert count_stored_rows(scratch) == 0 and source.count() == 800
