"""Task count scales with input size while partition size stays bounded."""

from pyspark.sql.functions import asc, input_file_name, spark_partition_id

from tests.compare import assert_same_rows
from tests.tables import LARGE_INPUT_CONF, settings, write_tables
from waybill.models.catalog import Models
from waybill.operators.ordered import sequence_rows
from waybill.quality import schema_tests
from waybill.storage import materialize


def test_sequence_rows_partition_size_stays_bounded_as_input_grows(spark):
    def get_max_rows_per_task(size):
        df = materialize(
            spark.range(0, size, 1, 1).selectExpr("id div 2 AS key", "id AS time")
        )
        with settings(spark, {"spark.waybill.sequence.bytesPerTask": "4096"}):
            sequenced_df = sequence_rows(df, "key", [asc("time")], ["time"])
        counts = (
            sequenced_df.groupBy(spark_partition_id(), "position").count().collect()
        )
        totals = [
            (n, sum(row[2] for row in counts if row.position == n)) for n in (1, 2)
        ]
        assert_same_rows(totals, [(1, size // 2), (2, size // 2)])
        return max(row[2] for row in counts)

    size = 2_000 * spark.sparkContext.defaultParallelism
    assert get_max_rows_per_task(4 * size) < 1.5 * get_max_rows_per_task(size)


def test_schema_tests_use_small_partitions_and_preserve_session_conf(spark):
    ids_df = materialize(
        spark.range(600_000).selectExpr("string(xxhash64(id % 300000)) AS id")
    )
    tests = [schema_tests.SchemaTest("ids", "id", "unique")]
    with settings(spark, {"spark.waybill.tests.bytesPerTask": str(128 << 10)}):
        original_conf = spark.conf.getAll
        failures_df = schema_tests.materialize_failing_values({"ids": ids_df}, tests)
        assert spark.conf.getAll == original_conf
    counts = failures_df.filter("rows = 2").groupBy(input_file_name()).count().collect()
    rows_per_task = [count for _, count in counts]
    assert sum(rows_per_task) == 300_000 and max(rows_per_task) < 15_000


def test_order_shipment_join_partition_size_stays_bounded_as_input_grows(
    spark, tmp_path
):
    def get_max_rows_per_task(size):
        tables = {
            "sap_sales_orders": [{"vbeln": f"{n:010}"} for n in range(size)],
            "transportation_tracking": [{"order_ref": f"{n:010}"} for n in range(size)],
            "carrier_mapping": [],
            "warehouse_mapping": [],
        }
        conf = {
            "spark.waybill.join.bytesPerTask": "8192",
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        }
        with settings(spark, conf):
            df = Models.open(
                spark, write_tables(tmp_path / str(size), tables)
            ).deliveries
            counts = [
                count for _, count in df.groupBy(spark_partition_id()).count().collect()
            ]
        assert sum(counts) == size
        return max(counts)

    size = 1_000 * spark.sparkContext.defaultParallelism
    assert get_max_rows_per_task(4 * size) < 1.5 * get_max_rows_per_task(size)


def test_small_partitions_preserve_trips_with_skewed_or_null_order_keys(
    spark, awkward_dir
):
    expected = Models.open(spark, awkward_dir).trips.collect()
    conf = {
        "spark.waybill.join.bytesPerTask": "1024",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, {**LARGE_INPUT_CONF, **conf}):
        assert_same_rows(Models.open(spark, awkward_dir).trips, expected)
