"""Test that packing's peak memory use in Spark and its workers does not grow with input size."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import arrow_udf

from tests.llm.test_corpus_index import count_seeds_per_search
from waybill.llm.corpus_index import CorpusIndex
from waybill.storage import RollingCheckpoint, exists, create_scratch_folder


def test_long_seeds_are_batched_across_multiple_searches():
    assert max(count_seeds_per_search(chains=400, tokens=100_000)) < 100


def test_index_uses_small_batches_and_disables_dictionary_encoding(spark):
    @arrow_udf("long")
    def digest_with_batch_limit(texts: pa.Array) -> pa.Array:
        if texts.nbytes > 1 << 20:
            raise MemoryError(f"a batch of {texts.nbytes} bytes")
        return pa.array(np.zeros(len(texts), np.int64))

    text_expr = "binary(repeat(concat('w', id, ' '), 2000)) AS text"
    docs = spark.range(0, 400, 1, 1).selectExpr(
        "id AS number", text_expr, "2000L AS n_words"
    )
    index = CorpusIndex(docs.withColumn("digest", digest_with_batch_limit("text")))
    for file in index._blocks.inputFiles():
        metadata = pq.read_metadata(file)
        for group in map(metadata.row_group, range(metadata.num_row_groups)):
            assert not any(
                group.column(n).has_dictionary_page for n in range(group.num_columns)
            )


def test_rolling_checkpoint_deletes_only_its_previous_folders(spark):
    checkpoint = RollingCheckpoint()
    folders = [create_scratch_folder(spark)]
    for _ in range(2):
        with checkpoint.renewed():
            folders.append(create_scratch_folder(spark))
            assert all(exists(spark, folder) for folder in folders)
    assert [exists(spark, folder) for folder in folders] == [True, False, True]
