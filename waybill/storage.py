"""Where tables are kept: the layered store, and shared scratch space for cutting lineage.

All paths go through the Hadoop file system, so they may be local, HDFS or object store URIs.
"""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64, zeroifnull

LOAD = "load_id"
CHECKPOINT_SETTING = "spark.checkpoint.dir"
# For large tables that are read only once or twice, where size matters more than speed.
PARQUET_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Scratch folders created within the innermost `keeping_last_scratch` context.
_CREATED_SCRATCH_FOLDERS: ContextVar[list | None] = ContextVar(
    "scratch folders", default=None
)
# Target bytes per batch and maximum number of batches when rewriting a table.
_TURN_BYTES, _MOST_TURNS = 96 << 20, 8


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in any session."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the file's modification time in epoch milliseconds."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def fingerprint_files(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash the path, size and mtime of all files at or under `paths` without opening them."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files.select(F.hex(zeroifnull(digest))).first()[0]


def resolve_load_id(load_id: object) -> str:
    """Return `load_id` validated as a file name, or generate a unique id if it is None."""
    if load_id is None:
        return uuid.uuid4().hex
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", str(load_id), re.ASCII):
        raise ValueError(f"a load id must be usable as a file name, unlike {load_id!r}")
    return str(load_id)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.create(hadoop_path, True).close()


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files and folders that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise ValueError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under the shared checkpoint folder that is deleted on application exit."""
    path = f"{_shared_folder(spark).rstrip('/')}/waybill-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    if (created_folders := _CREATED_SCRATCH_FOLDERS.get()) is not None:
        created_folders.append((file_system, hadoop_path))
    return path


@contextmanager
def keeping_last_scratch() -> Iterator[None]:
    """On success, delete all scratch folders created in this context except the last.

    Use this for steps that end by materializing their result.
    """
    outer_folders = _CREATED_SCRATCH_FOLDERS.get()
    created_folders = []
    token = _CREATED_SCRATCH_FOLDERS.set(created_folders)
    try:
        yield
    finally:
        _CREATED_SCRATCH_FOLDERS.reset(token)
    for file_system, hadoop_path in created_folders[:-1]:
        file_system.delete(hadoop_path, True)
    if outer_folders is not None:
        outer_folders += created_folders[-1:]


class RollingCheckpoint:
    """Scratch space for an iterative result, where each checkpoint derives from the previous."""

    def __init__(self):
        self._made = []

    @contextmanager
    def renewed(self) -> Iterator[None]:
        """Delete the previous checkpoint once the enclosed block has written the new one."""
        outer_folders = _CREATED_SCRATCH_FOLDERS.get()
        created_folders = []
        token = _CREATED_SCRATCH_FOLDERS.set(created_folders)
        try:
            yield
        finally:
            _CREATED_SCRATCH_FOLDERS.reset(token)
        self.free()
        self._made = created_folders
        if outer_folders is not None:
            outer_folders += created_folders

    def free(self) -> None:
        """Delete the latest checkpoint's folders."""
        for file_system, hadoop_path in self._made:
            file_system.delete(hadoop_path, True)
        self._made = []


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup at the end of each job, unless the user has configured it.

    The files are never reused and would otherwise stay on disk until the next garbage collection.
    """
    is_configured = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None
    if not is_configured:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if not is_configured:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def overwrite(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> DataFrame:
    """Create or replace the Parquet table at `path` and return a DataFrame that reads it."""
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with freeing_shuffles(frame.sparkSession):
        writer.parquet(path, partitionBy=list(partition_by) or None, compression=codec)
    if partition_by and not list_matching_names(frame.sparkSession, f"{path}/*=*"):
        # An empty partitioned write creates no data files, so add one to preserve the schema.
        null_partition = "/".join(
            f"{column}=__HIVE_DEFAULT_PARTITION__" for column in partition_by
        )
        frame.drop(*partition_by).limit(0).write.parquet(f"{path}/{null_partition}")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Compute `frame` once into shared scratch space and return the stored copy.

    Unlike a cache, the copy survives lost executors, can be read column by column and has a known
    size, which later joins use to choose their strategy.
    """
    return overwrite(frame, f"{create_scratch_folder(frame.sparkSession)}/rows")


class ScratchTable:
    """A copy of `frame` in scratch space, as `rows`, that can be rewritten without room for two."""

    def __init__(self, frame: DataFrame):
        self._spark = frame.sparkSession
        self._scratch = RollingCheckpoint()
        self._store([frame])

    def _store(self, batches: Iterable[DataFrame]) -> None:
        with self._scratch.renewed():
            folder = create_scratch_folder(self._spark)
            written_paths = []
            for batch_index, batch in enumerate(batches):
                written_paths.append(f"{folder}/{batch_index}")
                overwrite(batch, written_paths[-1])
        self._written = written_paths
        self.rows = self._spark.read.schema(batch.schema).parquet(*written_paths)

    def _drained(self) -> Iterator[DataFrame]:
        """Yield the rows in batches of files, deleting each batch when the next is requested."""
        file_sizes = {}
        for folder in self._written:
            file_system, hadoop_path = _get_fs_and_path(self._spark, folder)
            for file in file_system.listStatus(hadoop_path):
                if (name := file.getPath().getName()).endswith(".parquet"):
                    file_sizes[f"{folder}/{name}"] = file.getLen()
        num_batches = min(
            math.ceil(sum(file_sizes.values()) / _TURN_BYTES),
            _MOST_TURNS,
            len(file_sizes),
        )
        if num_batches < 2:
            yield self.rows
            return
        for batch_index in range(num_batches):
            files = sorted(file_sizes)[batch_index::num_batches]
            yield self._spark.read.schema(self.rows.schema).parquet(*files)
            for file in files:
                file_system, hadoop_path = _get_fs_and_path(self._spark, file)
                file_system.delete(hadoop_path, False)

    def rewrite(self, step: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the rows with the output of `step`, invalidating earlier references to `rows`.

        Large tables are processed in batches, so `step` must not depend on how rows are batched.
        Each batch's input and shuffle files are deleted once its output is written.
        """
        self._store(map(step, self._drained()))

    def free(self) -> None:
        """Delete the table and release its scratch space."""
        self._scratch.free()


@dataclass(frozen=True)
class Store:
    """Parquet tables under one root, addressed by layer and name: `<root>/<layer>/<name>`."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Store:
        """The store at `root`, or a throw-away one in scratch space if there is no root."""
        return cls(spark, root.rstrip("/") if root else create_scratch_folder(spark))

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def has(self, layer: str, name: str) -> bool:
        """Return whether the table has a `_SUCCESS` marker. Interrupted writes do not count."""
        is_committed = exists(self.spark, f"{self.path(layer, name)}/_SUCCESS")
        return is_committed or bool(
            list_matching_names(self.spark, self.path(layer, f"{name}/*/_SUCCESS"))
        )

    def read(self, layer: str, name: str) -> DataFrame:
        """Read the table without its partition columns, allowing schema evolution in raw tables."""
        return self.spark.read.parquet(
            self.path(layer, name), recursiveFileLookup=True, mergeSchema=layer == "raw"
        )

    def write(
        self,
        layer: str,
        name: str,
        frame: DataFrame,
        partition_by: Sequence[str] = (),
        codec: str | None = None,
    ) -> DataFrame:
        """Create or replace the table and return a DataFrame that reads it."""
        return overwrite(frame, self.path(layer, name), partition_by, codec)


def load_partition_name(name: str, load_id: object) -> str:
    """Return the name that addresses a single load's partition of a table in a store."""
    return f"{name}/{LOAD}={resolve_load_id(load_id)}"
