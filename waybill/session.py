"""SparkSession configuration and concurrent execution of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Job results do not depend on these settings.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Spark can severely underestimate the size of a narrow projection of a wide table, so only
    # allow automatic broadcast joins based on runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Wide rows compress well but are costly to write, so even a small load should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Exports are small files that are slow to parse. By default, Spark reads up to 4 MB in one
    # task even when cores are idle, but packs only 32 tiny files into each task.
    "spark.sql.files.openCostInBytes": "256k",
    # Spark 4.1 can infer the wrong partitioning for a union whose branches share a shuffle. The
    # jobs avoid such plans; this setting protects downstream user queries.
    "spark.sql.unionOutputPartitioning": "false",
}
# Settings applied at session startup.
STARTUP_SETTINGS = {
    # Models, checks and micro-batches generate the same parsing code. These settings let them
    # reuse it from the codegen cache instead of recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Parameter types of MBeanServer.invoke.
_MBEAN_CALL = (
    "javax.management.ObjectName",
    "java.lang.String",
    "[Ljava.lang.Object;",
    "[Ljava.lang.String;",
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit.

    `settings` override the spark-submit configuration, which overrides `DEFAULT_SETTINGS`.
    """
    builder = SparkSession.builder.appName("waybill")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name in DEFAULT_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(name, DEFAULT_SETTINGS[name])
    return spark


@contextmanager
def with_settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def release_jvm_memory(spark: SparkSession) -> None:
    """Trim the driver JVM's native heap, if supported, to return freed memory to the OS.

    Compiling code for many jobs leaves unused native memory that garbage collection cannot release.
    """
    jvm = spark._jvm
    new_array = spark.sparkContext._gateway.new_array
    server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    args = new_array(jvm.java.lang.Object, 4)
    arg_types = new_array(jvm.java.lang.Class, 4)
    args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    args[1] = "systemTrimNativeHeap"
    for index, class_name in enumerate(_MBEAN_CALL):
        arg_types[index] = jvm.java.lang.Class.forName(class_name)
    # The server's implementation class is not public, so call it through its interface.
    invoke = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethod(
        "invoke", arg_types
    )
    with suppress(Py4JJavaError):
        invoke.invoke(server, args)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `job(item)` concurrently for all items so straggler tasks do not leave executors idle.

    Jobs inherit the caller's job group and tags. All jobs finish before any error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
