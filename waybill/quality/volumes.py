"""Daily row count monitoring per source. Detects missing or duplicated exports, which row-level
checks cannot catch."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    isnotnull,
    lit,
    sort_array,
    sqrt,
    when,
)

from waybill.functions.measures import total
from waybill.operators.reshape import prepend_labels, union_by_name
from waybill.sources.specs import EVENTS, INVOICES, ORDERS, TRACKING
from waybill.storage import materialize

# Maps each raw table to the model that retains all of its rows and its business date column.
BUSINESS_DATE_COLUMNS = {
    ORDERS.name: ("order_exports", "order_created_date"),
    EVENTS.name: ("stg_warehouse_events", "confirmed_at"),
    TRACKING.name: ("stg_shipments", "ship_date"),
    INVOICES.name: ("stg_carrier_invoices", "posting_date"),
}
# A day's baseline is the median row count for the same weekday over this many preceding weeks.
BASELINE_WEEKS = 7
# Alert threshold in standard deviations, assuming Poisson noise of about sqrt(baseline).
MIN_DEVIATIONS = 4


def daily_volumes(models: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per raw table and business date. Dates with no rows are omitted."""
    business_dates = union_by_name(
        prepend_labels(
            models[model].select(col(column).cast("date").alias("day")), raw_table=table
        )
        for table, (model, column) in BUSINESS_DATE_COLUMNS.items()
    )
    return materialize(business_dates.groupBy("raw_table", "day").count()).dropna()


def detect_volume_anomalies(volumes: DataFrame) -> DataFrame:
    """Flag days up to the latest order date whose `daily_volumes` are over 50% off the baseline.

    A missing export drops the count to zero and a duplicate doubles it, so the thresholds sit
    halfway to each. Counts are exploded into the following weeks, which detects days with no rows
    without a date spine, regardless of the date range.
    """
    max_date = (
        volumes.filter(col("raw_table") == ORDERS.name).agg(F.max("day")).scalar()
    )
    offsets = range(BASELINE_WEEKS + 1)
    current, *history = (
        total(when(col("weeks_ago") == n, col("count"))) for n in offsets
    )
    median = sort_array(array(*history))[BASELINE_WEEKS // 2]
    row_count = col("row_count")
    baseline = col("usual_rows")
    is_low = 2 * row_count < baseline
    is_high = 2 * row_count > 3 * baseline
    finding = when(row_count == 0, "no rows").when(is_low, "low").when(is_high, "high")
    return (
        volumes.withColumn("weeks_ago", explode(lit(list(offsets))))
        .withColumn("day", date_add("day", 7 * col("weeks_ago")))
        .filter(col("day") <= max_date)
        .groupBy("raw_table", "day")
        .agg(current.alias("row_count"), median.alias("usual_rows"))
        .withColumn("finding", finding)
        .filter(isnotnull("finding") & (baseline > 0))
        .filter(F.abs(row_count - baseline) > MIN_DEVIATIONS * sqrt(baseline))
    )
