"""Delivery duration prediction at pickup time.

Regresses log duration on the courier's average pace, the weekday and the order size. The log
transform makes effects multiplicative and the prediction a median, which suits absolute error.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, log, log1p, when, zeroifnull

from tillhouse.functions.dates import to_day, seconds_between, start_of_day
from tillhouse.model import Tables
from tillhouse.operators.regression import fit_weights, linear_predictor, log_scale
from tillhouse.operators.skew import skew_join
from tillhouse.plans.fulfilment.timeline import courier_trips
from tillhouse.plans.models.saved import saved_model
from tillhouse.plans.relations import with_order_sizes
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import Draft, Snapshot, read_snapshot

MODEL_TABLE = "delivery_time_model"
# Smoothing strength: a courier's own pace outweighs the global mean above this many trips.
_PRIOR_TRIPS = 2


def build_trip_dataset(tables: Tables) -> DataFrame:
    """Return trips with order sizes and ``actual_hours`` (null unless the duration is positive)."""
    start = col("picked_up_at")
    end = col("completed_at")
    hours = when(end > start, seconds_between(start, end).cast("double") / 3600)
    return with_order_sizes(courier_trips(tables), tables).withColumn(
        "actual_hours", hours
    )


def _features(mean_log_hours: float) -> dict[str, Column]:
    weekday = F.weekday(to_day("picked_up_at"))
    pace = (zeroifnull("log_hours") + _PRIOR_TRIPS * mean_log_hours) / (
        zeroifnull("trips") + _PRIOR_TRIPS
    )
    return {
        "courier_pace": pace,
        **{name: log_scale(name) for name in ("amount", "lines", "units")},
        # Additional units have a diminishing effect on trip duration.
        "first_units": log1p(log_scale("units")),
        **{f"weekday_{day}": weekday == day for day in range(1, 7)},
    }


def train_delivery_model(draft: Draft, trips: DataFrame) -> None:
    """Train on completed trips and save per-courier statistics and model weights to the draft."""
    trips = trips.dropna(subset="actual_hours")
    log_hours = log("actual_hours")
    mean_log_hours = trips.agg(zeroifnull(avg(log_hours))).first()[0]
    draft.write(
        courier_records=trips.groupBy("courier_account").agg(
            count("*").alias("trips"), F.sum(log_hours).alias("log_hours")
        )
    )
    # Treat pace as an offset with a fixed weight of 1 and fit the regression on the residual.
    examples = skew_join(trips, draft["courier_records"], "courier_account")
    features = _features(mean_log_hours)
    pace = features.pop("courier_pace")
    weights = fit_weights(examples, features, log_hours - pace) | {"courier_pace": 1.0}
    draft.notes[MODEL_TABLE] = {"usual_log_hours": mean_log_hours, "weights": weights}


def predict_hours(model: Snapshot, trips: DataFrame) -> DataFrame:
    """Add ``predicted_hours`` to trips. Unseen couriers fall back to the global mean pace."""
    params = model.notes[MODEL_TABLE]
    log_hours = linear_predictor(
        params["weights"], _features(params["usual_log_hours"])
    )
    with_stats = skew_join(trips, model["courier_records"], "courier_account", "left")
    return with_stats.select(*trips.columns, exp(log_hours).alias("predicted_hours"))


def delivery_time_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = date(2025, 9, 1),
    model: str | None = None,
) -> DataFrame:
    """Train on trips completed before ``cutoff``; predict hours for those started on or after it.

    Set ``model`` to the target of an earlier run to reuse its model and skip training.
    """
    trips = materialize(build_trip_dataset(read_snapshot(spark, source)))
    train_trips = trips.filter(col("completed_at") < start_of_day(cutoff))
    fitted_model = saved_model(
        spark, model, target, lambda draft: train_delivery_model(draft, train_trips)
    )
    scoring_trips = trips.filter(col("picked_up_at") >= start_of_day(cutoff))
    return predict_hours(fitted_model, scoring_trips).select(
        "order_id", "actual_hours", "predicted_hours"
    )
