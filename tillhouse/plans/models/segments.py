"""Customer segmentation using k-means on standardized recency, frequency and spend (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    datediff,
    lit,
    stddev_pop,
    when,
)

from tillhouse.functions.dates import to_day
from tillhouse.operators.regression import log_scale
from tillhouse.plans.customers.value import purchase_totals
from tillhouse.plans.models.saved import saved_model
from tillhouse.scratch import materialize
from tillhouse.session import map_concurrently
from tillhouse.sources.snapshots import Draft, Snapshot, read_snapshot

MODEL_TABLE = "customer_segments"
# k-means can converge to a poor local optimum, so keep the best of several initializations.
_NUM_INITIALIZATIONS = 3


def build_customer_profiles(orders: DataFrame) -> DataFrame:
    """Return ``email, recency_days, order_count, spend`` for customers with a completed order."""
    totals = materialize(purchase_totals(orders))
    last_order_date = to_day("last_order_at")
    as_of_date = lit(totals.agg(F.max(last_order_date)).first()[0]).cast("date")
    recency = datediff(as_of_date, last_order_date).alias("recency_days")
    return totals.select("email", recency, "order_count", "spend")


def _features() -> list[Column]:
    return [
        col("recency_days").cast("double"),
        log_scale("order_count"),
        log_scale("spend"),
    ]


def _standardize_features(scaling: list[list[float]]) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(_features(), scaling)
    ]


def train_segments(draft: Draft, profiles: DataFrame, segments: int) -> None:
    """Fit k-means and save the feature scaling and centroids (by ascending spend) to the draft."""
    scaling_exprs = (
        array(avg(feature), when(F.min(feature) < F.max(feature), stddev_pop(feature)))
        for feature in _features()
    )
    scaling = list(profiles.agg(*scaling_exprs).first())
    centroids = [[0.0] * len(scaling)]
    if any(stddev for _, stddev in scaling):
        vectors = profiles.select(
            array_to_vector(array(*_standardize_features(scaling))).alias("features")
        )
        models = map_concurrently(
            draft.spark,
            lambda seed: KMeans(k=segments, seed=seed, maxIter=50, tol=0.005).fit(
                vectors
            ),
            range(_NUM_INITIALIZATIONS),
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids = sorted(
            (centroid.tolist() for centroid in best_model.clusterCenters()),
            key=lambda c: c[-1],
        )
    draft.notes[MODEL_TABLE] = {"scaling": scaling, "centres": centroids}


def assign_segments(model: Snapshot, profiles: DataFrame) -> DataFrame:
    """Assign each profile to the ``segment`` with the nearest centroid."""
    params = model.notes[MODEL_TABLE]
    features = _standardize_features(params["scaling"])
    distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in params["centres"]
        )
    )
    nearest_index = array_position(distances, array_min(distances)) - 1
    return profiles.withColumn("segment", nearest_index.cast("int"))


def customer_segments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    segments: int = 5,
    model: str | None = None,
) -> DataFrame:
    """Segment customers with a completed order by recency, frequency and spend.

    Set ``model`` to the target of an earlier run to reuse its scaling and centroids unchanged.
    """
    profiles = build_customer_profiles(read_snapshot(spark, source)["shop_orders"])
    fitted_model = saved_model(
        spark, model, target, lambda draft: train_segments(draft, profiles, segments)
    )
    return assign_segments(fitted_model, profiles)
