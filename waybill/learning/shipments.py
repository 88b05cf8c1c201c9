"""Late delivery, transit time and freight cost models, trained before a cutoff and applied after it.

Each job takes `Models.trips` and saves its model and predictions. Error metrics on the holdout set
are written to `<name>_error`.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, expm1, isnotnull, when

from waybill.learning.estimator import LAYER, Estimator
from waybill.storage import Store, materialize

log = logging.getLogger(__name__)

_ORDER_INPUT_COLUMNS = (
    "order_date",
    "requested_delivery_date",
    "plant_code",
    "shipping_condition_code",
    "delivery_priority_code",
)
_SHIPMENT_COLUMNS = ("shipment_id", "sales_order_id", "carrier_id", "ship_date")
_TRIP_INPUT_COLUMNS = (
    "planned_delivery_date",
    "service_level_raw",
    "shipping_condition_code",
    "warehouse_id",
    "destination_city",
)
_TRIP_FEATURES = {
    "planned_days": "datediff(planned_delivery_date, ship_date)",
    "carrier": "carrier_id",
    "service": "service_level_raw",
    "condition": "shipping_condition_code",
    "warehouse": "warehouse_id",
}
_LANE = "concat_ws(' to ', warehouse_id, destination_city)"

LATENESS_ESTIMATOR = Estimator(
    "late_delivery_risk",
    "was_late",
    {
        "days_allowed": "datediff(requested_delivery_date, order_date)",
        "plant": "plant_code",
        "condition": "shipping_condition_code",
        "priority": "delivery_priority_code",
    },
    is_probability=True,
)
# Log-transformed labels make effects multiplicative and limit the impact of 10x data entry errors.
TRANSIT_ESTIMATOR = Estimator(
    "transit_days", "log1p(transit_days)", _TRIP_FEATURES, group=_LANE
)
FREIGHT_ESTIMATOR = Estimator(
    "freight_cost",
    "ln(freight_cost_jpy)",
    {**_TRIP_FEATURES, "size": "round(3 * log2(order_quantity))"},
    group=_LANE,
)


def _record_error_metrics(
    estimator: Estimator,
    holdout_df: DataFrame,
    actual: Column,
    prediction_col: str,
    baseline: Column,
    store: Store,
) -> None:
    """Write and log holdout error metrics for the predictions and for a constant `baseline`."""
    metrics_df = holdout_df.select(
        (col(prediction_col) - actual).alias("error"),
        (baseline - actual).alias("baseline_error"),
    ).agg(
        count("*").alias("held_out_rows"),
        avg("error").alias("bias"),
        avg(F.abs("error")).alias("mean_absolute_error"),
        avg(F.abs("baseline_error")).alias("baseline_mean_absolute_error"),
        avg(F.pow("error", 2)).alias("mean_squared_error"),
        avg(F.pow("baseline_error", 2)).alias("baseline_mean_squared_error"),
    )
    stored_df = store.write(LAYER, f"{estimator.name}_error", metrics_df)
    log.info("%s on held-out rows: %s", estimator.name, stored_df.first().asDict())


def score_lateness(trips: DataFrame, cutoff: date, store: Store) -> DataFrame:
    """Predict the probability that a shipment misses the requested date, per order from `cutoff` on."""
    orders_df = materialize(
        trips.dropna(subset=["sales_order_id", "order_date"])
        .groupBy("sales_order_id", *_ORDER_INPUT_COLUMNS)
        .agg((F.max("delay_days") > 0).alias("was_late"))
    )
    is_before_cutoff = col("order_date") < cutoff
    actual = col("was_late").cast("int")
    train_df = orders_df.filter(is_before_cutoff & actual.isNotNull())
    model = LATENESS_ESTIMATOR.train(train_df, store)
    scored_df = LATENESS_ESTIMATOR.predict(
        orders_df.filter(~is_before_cutoff), model, store
    ).select(
        "sales_order_id",
        "order_date",
        "was_late",
        col("prediction").alias("late_probability"),
    )
    scored_df = store.write("estimates", LATENESS_ESTIMATOR.name, scored_df)
    holdout_df = scored_df.filter(actual.isNotNull())
    late_rate = train_df.agg(avg(actual)).scalar()
    _record_error_metrics(
        LATENESS_ESTIMATOR, holdout_df, actual, "late_probability", late_rate, store
    )
    return scored_df


def estimate_transit(trips: DataFrame, cutoff: date, store: Store) -> DataFrame:
    """Predict the transit time in whole days for each shipment on or after `cutoff`."""
    actual = col("transit_days")
    trips = materialize(trips.select(*_SHIPMENT_COLUMNS, actual, *_TRIP_INPUT_COLUMNS))
    is_before_cutoff = col("ship_date") < cutoff
    has_valid_label = actual >= 0
    train_df = trips.filter(is_before_cutoff & has_valid_label)
    predicted_days = when(col("prediction") < 0, 0.0).otherwise(
        F.round(expm1("prediction"))
    )
    model = TRANSIT_ESTIMATOR.train(train_df, store)
    scored_df = TRANSIT_ESTIMATOR.predict(
        trips.filter(~is_before_cutoff), model, store
    ).select(*_SHIPMENT_COLUMNS, actual, predicted_days.alias("estimated_transit_days"))
    scored_df = store.write("estimates", TRANSIT_ESTIMATOR.name, scored_df)
    mean_days = train_df.agg(avg(actual)).scalar()
    _record_error_metrics(
        TRANSIT_ESTIMATOR,
        scored_df.filter(has_valid_label),
        actual,
        "estimated_transit_days",
        mean_days,
        store,
    )
    return scored_df


def estimate_freight(trips: DataFrame, cutoff: date, store: Store) -> DataFrame:
    """Predict freight costs for shipments from `cutoff` on, and earlier ones without a valid cost."""
    actual = col("freight_cost_jpy")
    trips = materialize(
        trips.select(*_SHIPMENT_COLUMNS, actual, *_TRIP_INPUT_COLUMNS, "order_quantity")
    )
    trips = trips.filter(isnotnull("ship_date"))
    is_training_row = ((col("ship_date") < cutoff) & (actual > 0)).eqNullSafe(True)
    train_df = trips.filter(is_training_row)
    model = FREIGHT_ESTIMATOR.train(train_df, store)
    scored_df = FREIGHT_ESTIMATOR.predict(
        trips.filter(~is_training_row), model, store
    ).select(
        *_SHIPMENT_COLUMNS, actual, exp("prediction").alias("estimated_freight_jpy")
    )
    scored_df = store.write("estimates", FREIGHT_ESTIMATOR.name, scored_df)
    mean_cost = train_df.agg(avg(actual)).scalar()
    _record_error_metrics(
        FREIGHT_ESTIMATOR,
        scored_df.filter(actual > 0),
        actual,
        "estimated_freight_jpy",
        mean_cost,
        store,
    )
    return scored_df
