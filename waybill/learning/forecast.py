"""Daily goods issue forecasts per warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    floor,
    get,
    isnotnull,
    sequence,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from waybill.storage import materialize

HORIZON_DAYS = 28
# Total volume is seasonal, so its level uses a short half-life. Each warehouse's share is stable
# but noisy, so it uses a long half-life.
LEVEL_HALF_LIFE_WEEKS = 1
SHARE_HALF_LIFE_WEEKS = 26


def _recency_weight(half_life_weeks: int) -> Column:
    return F.pow(0.5, floor((col("age") - 1) / 7) / half_life_weeks)


def forecast_goods_issues(throughput_df: DataFrame, backtest: bool = True) -> DataFrame:
    """Forecast four weeks per warehouse as weekly level x weekday share x warehouse share.

    A backtest holds out the last four weeks of `throughput_df` and returns their actual counts with
    the forecast. Otherwise the forecast starts after the last input date, and the actuals are null.
    """
    daily_df = materialize(throughput_df.filter(isnotnull("warehouse_id")))
    forecast_start = F.max("issue_date") + (1 - HORIZON_DAYS if backtest else 1)
    history_df = (
        daily_df.withColumn("first_day", daily_df.agg(forecast_start).scalar())
        .withColumn("age", datediff("first_day", "issue_date"))
        .filter("age > 0")
    )
    issued = col("orders_issued")

    # Missing days count as zero, so the weights are summed over the calendar instead of over rows.
    decay = 0.5 ** (1 / LEVEL_HALF_LIFE_WEEKS)
    history_weeks = F.max("age") / 7
    weighted_total = F.sum(issued * _recency_weight(LEVEL_HALF_LIFE_WEEKS))
    level = weighted_total * (1 - decay) / (1 - F.pow(decay, history_weeks))
    weekday_levels = [
        level
        * F.sum(when(weekday("issue_date") == day, issued).otherwise(0))
        / F.sum(issued)
        for day in range(7)
    ]
    share_weight = F.sum(issued * _recency_weight(SHARE_HALF_LIFE_WEEKS))
    share = zeroifnull(try_divide("weight", history_df.agg(share_weight).scalar()))
    mean = share * get(
        history_df.agg(array(*weekday_levels)).scalar(), weekday("issue_date")
    )
    # Overstaffing and understaffing cost the same, so the median is the optimal point forecast.
    # The median of a Poisson count is approximately floor(mean + 1/3).
    median = floor(mean + 1 / 3).cast("double")

    forecast_dates = sequence("first_day", date_add("first_day", HORIZON_DAYS - 1))
    return (
        history_df.groupBy("warehouse_id", "first_day")
        .agg(share_weight.alias("weight"))
        .withColumn("issue_date", explode(forecast_dates))
        .join(daily_df, ["warehouse_id", "issue_date"], "left")
        .select(
            "warehouse_id",
            "issue_date",
            (zeroifnull(issued) if backtest else issued).alias("orders_issued"),
            median.alias("forecast_orders"),
        )
    )
