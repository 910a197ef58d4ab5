"""Daily order count forecasts per category.

A single category's daily counts are too noisy to estimate trend or weekly seasonality, so both are
fitted on the total across categories. The total forecast is then allocated by each category's
recent share of demand.
"""

from datetime import date, timedelta
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, lit, posexplode, zeroifnull

from tillhouse.functions.aggregates import safe_divide
from tillhouse.functions.dates import to_day
from tillhouse.model import Tables
from tillhouse.plans.relations import (
    select_categories,
    get_order_lines,
    get_category_memberships,
)
from tillhouse.plans.sales.coverage import count_orders
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import read_snapshot

TREND_HALF_LIFE_WEEKS = 8
SHARE_HALF_LIFE_DAYS = 42


def daily_demand(tables: Tables) -> DataFrame:
    """Count orders per category and day as ``category_id, day, actual``, omitting zero counts."""
    lines = get_order_lines(
        tables, tables["shop_orders"], to_day("created_at").alias("day")
    )
    demand = count_orders(lines, "day", get_category_memberships(tables), tables)
    return demand.withColumnRenamed("order_count", "actual")


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.quantile(values, 0.5, axis=0, weights=weights, method="inverted_cdf")


def forecast_series(daily_totals: list[int], days: int) -> list[float]:
    """Forecast from whole weeks of daily totals using a linear trend times weekday seasonality.

    Weekly weights decay exponentially with age. Weighted medians make both components robust to
    outliers such as sale days and outages.
    """
    weeks = np.array(daily_totals, dtype=float).reshape(-1, 7)
    week_indices = np.flatnonzero(weeks.any(axis=1))
    if not week_indices.size:
        return [0.0] * days
    weights = 0.5 ** ((week_indices[-1] - week_indices) / TREND_HALF_LIFE_WEEKS)
    levels = weeks[week_indices].mean(axis=1)
    seasonality = _weighted_median(weeks[week_indices] / levels[:, None], weights)
    earlier, later = np.triu_indices(week_indices.size, 1)
    slopes = (levels[later] - levels[earlier]) / (
        week_indices[later] - week_indices[earlier]
    )
    pair_weights = weights[earlier] * weights[later]
    slope = _weighted_median(slopes, pair_weights) if pair_weights.any() else 0.0
    day_offsets = np.arange(days)
    trend = _weighted_median(levels - slope * week_indices, weights) + slope * (
        len(weeks) + day_offsets // 7
    )
    return np.maximum(trend * seasonality[day_offsets % 7], 0).tolist()


def forecast_demand(tables: Tables, start: date, days: int) -> DataFrame:
    """Return each category's daily ``forecast`` from ``start``, with ``actual`` demand so far."""
    demand = materialize(daily_demand(tables))
    history = demand.filter(col("day") < lit(start))

    totals_by_day = dict(history.groupBy("day").sum("actual").collect())
    num_weeks = ceil((start - min(totals_by_day, default=start)).days / 7)
    series = [
        totals_by_day.get(start - timedelta(lag), 0)
        for lag in range(7 * num_weeks, 0, -1)
    ]
    total_forecast = forecast_series(series, days)

    # Use integer weights so that the sums don't depend on row order.
    recency_weight = F.ceil(
        2**20 * 0.5 ** (datediff(lit(start), "day") / SHARE_HALF_LIFE_DAYS)
    )
    weighted_demand = F.sum(col("actual") * recency_weight).alias("weight")
    share = zeroifnull(
        safe_divide(col("weight"), history.agg(weighted_demand).scalar())
    )
    return (
        select_categories(tables)
        .join(
            history.groupBy("category_id").agg(weighted_demand), "category_id", "left"
        )
        .select("category_id", share.alias("share"))
        .select("*", posexplode(lit(total_forecast)).alias("ahead", "overall"))
        .withColumn("day", date_add(lit(start), col("ahead")))
        .join(demand, ["category_id", "day"], "left")
        .select(
            "category_id",
            "day",
            zeroifnull("actual").alias("actual"),
            (col("share") * col("overall")).alias("forecast"),
        )
    )


def category_demand_forecast(
    spark: SparkSession, source: str, start: date = date(2025, 11, 3), days: int = 28
) -> DataFrame:
    """Forecast each category's daily orders from ``start`` onward, using only earlier orders."""
    return forecast_demand(read_snapshot(spark, source), start, days)
