"""Checksum and write files, the two operations that need a file's bytes in order.

A split file is streamed through a single task part by part and is never fully loaded into memory.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, octet_length, sha2

from waybill.sources.large_csv import FILE_COLUMNS
from waybill.storage import qualify_path, touch

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]


def _sort_file_parts(files: DataFrame) -> DataFrame:
    if "part" in files.columns:
        files = files.repartition("file_id").sortWithinPartitions(
            "file_id", "part.number"
        )
    return files.select(*FILE_COLUMNS, "content")


def _iter_files(batches: Batches) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    """Yield each file's `FILE_COLUMNS` values and an iterator over its content chunks."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for metadata, parts in groupby(rows, itemgetter(*FILE_COLUMNS)):
        yield metadata, (part["content"] for part in parts)


def _compute_checksums(batches: Batches) -> Batches:
    for metadata, chunks in _iter_files(batches):
        digest, size = hashlib.sha256(), 0
        for chunk in chunks:
            digest.update(chunk)
            size += len(chunk)
        values = [[value] for value in (*metadata, size, digest.hexdigest())]
        yield pa.record_batch(values, [*FILE_COLUMNS, "size_bytes", "sha256"])


def with_checksums(files: DataFrame) -> DataFrame:
    """Return one row per file with its `FILE_COLUMNS`, `size_bytes` and `sha256`."""
    size = octet_length("content").cast("bigint").alias("size_bytes")
    columns = [*FILE_COLUMNS, size, sha2("content", 256).alias("sha256")]
    if "part" not in files.columns:
        return files.select(columns)
    unsplit_df = files.filter(isnull("part")).select(columns)
    parts_df = _sort_file_parts(files.filter(isnotnull("part")))
    return unsplit_df.unionByName(
        parts_df.mapInArrow(_compute_checksums, unsplit_df.schema)
    )


def write_deliveries(files: DataFrame, folder: str) -> None:
    """Write each file to `<folder>/<drop_id>/<file_name>`, overwriting any existing copy.

    Writes run on the executors, so the folder must be on a shared file system that PyArrow can
    open.
    """
    uri = quote(qualify_path(files.sparkSession, folder), safe=":/@")

    def write_partition(batches: Batches) -> Batches:
        file_system, root = FileSystem.from_uri(uri)
        for (_, drop_id, file_name, _), chunks in _iter_files(batches):
            file_system.create_dir(f"{root}/{drop_id}")
            with file_system.open_output_stream(
                f"{root}/{drop_id}/{file_name}", None
            ) as file:
                file.writelines(chunks)
        yield from ()

    _sort_file_parts(files).mapInArrow(write_partition, "nothing int").write.save(
        format="noop", mode="append"
    )
    touch(files.sparkSession, f"{folder}/_SUCCESS")
