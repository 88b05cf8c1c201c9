"""Tests for Python worker memory usage when processing batches of texts."""

import mmap
from pathlib import Path

import pyarrow as pa
from pyspark.sql.functions import col

from tests.tables import settings
from waybill.llm.batches import map_texts


def test_worker_releases_memory_between_batches(spark):
    retained_buffers = []

    def measure_rss_then_allocate(texts):
        resident_pages = int(Path("/proc/self/statm").read_text().split()[1])
        buffers = [b"x" * (50_000 + n) for n in range(4_000)]
        # Keep a live object at the top of the heap so the allocator cannot trim it automatically.
        retained_buffers.append(buffers[-1])
        return [resident_pages * mmap.PAGESIZE] * len(texts)

    rss_col = map_texts(col("id").cast("string"), measure_rss_then_allocate, pa.int64())
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        (first_rss,), (second_rss,) = spark.range(0, 2, 1, 1).select(rss_col).collect()
    assert second_rss - first_rss < 50 << 20
