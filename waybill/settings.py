"""Session-level tuning settings. They affect physical execution only, never results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer setting read from the Spark configuration key `name`."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum on-disk size of a table to broadcast.
BROADCAST_BYTES = Setting("spark.waybill.broadcast.maxBytes", 16 << 20)
# Skip hot key detection for inputs up to this size on disk, since they fit in a single task.
HOT_KEY_BYTES = Setting("spark.waybill.hotKeys.minBytes", 8 << 20)
# Minimum row count for a key to be considered hot.
HOT_KEY_ROWS = Setting("spark.waybill.hotKeys.minRows", 50_000)
# On-disk input bytes per task when sequencing rows. The in-memory size is much larger.
SEQUENCE_BYTES = Setting("spark.waybill.sequence.bytesPerTask", 4 << 20)
# On-disk input bytes per task when joining orders to shipments.
JOIN_BYTES = Setting("spark.waybill.join.bytesPerTask", 8 << 20)
# Compressed input or shuffle bytes per task when running the data tests declared in a file.
TEST_BYTES = Setting("spark.waybill.tests.bytesPerTask", 8 << 20)
# Maximum size of a CSV file parsed by a single task. Records of larger files are repartitioned.
PARSE_BYTES = Setting("spark.waybill.files.maxParseBytes", 8 << 20)
# Maximum size of an inbox CSV file to read whole. Larger files are read in parts.
WHOLE_FILE_BYTES = Setting("spark.waybill.files.maxWholeBytes", 128 << 20)
# ID ranges (or days) per block in a new merged table. Existing tables keep their block size.
BLOCK_RANGES = Setting("spark.waybill.merge.rangesPerBlock", 1)
# Maximum input bytes per micro-batch.
BATCH_BYTES = Setting("spark.waybill.stream.maxBytesPerTrigger", 64 << 30)
