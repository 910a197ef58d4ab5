"""Linear models fitted with MLlib and scored with plain column expressions."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, least, lit, log1p

INTERCEPT = "intercept"

# Just enough regularization to give a solution when features are constant or collinear.
_L2_PENALTY = 1e-3
# The linear predictor is clipped to this magnitude so that its exponential is finite and nonzero.
_MAX_LOGIT = 30.0


def fit_weights(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    *,
    logistic: bool = False
) -> dict[str, float]:
    """Fit and return each feature's weight and the :data:`INTERCEPT`. All are 0 for empty input."""
    values = array(*(feature.cast("double") for feature in features.values()))
    training_data = df.select(
        array_to_vector(values).alias("features"), label.cast("double").alias("label")
    )
    if df.isEmpty():
        return dict.fromkeys([*features, INTERCEPT], 0.0)
    estimator = LogisticRegression if logistic else LinearRegression
    model = estimator(regParam=_L2_PENALTY).fit(training_data)
    intercept = max(-_MAX_LOGIT, min(_MAX_LOGIT, model.intercept))
    return {
        **dict(zip(features, model.coefficients.toArray().tolist())),
        INTERCEPT: intercept,
    }


def linear_predictor(
    weights: Mapping[str, float], features: Mapping[str, Column]
) -> Column:
    """Return the weighted sum of the features plus the intercept, clipped to +/- ``_MAX_LOGIT``."""
    terms = (
        feature.cast("double") * weights[name] for name, feature in features.items()
    )
    return greatest(
        least(sum(terms, lit(weights[INTERCEPT])), lit(_MAX_LOGIT)), lit(-_MAX_LOGIT)
    )


def log_scale(column: str) -> Column:
    """Apply ``log1p`` to a count or amount, treating null and negative values as 0."""
    return log1p(greatest(col(column).cast("double"), lit(0.0)))
