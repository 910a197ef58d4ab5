"""Gap filling for daily and monthly time series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    lead,
    sequence,
    when,
)


def explode_months(start: Column, end: Column) -> Column:
    """Generate one row per month from ``start`` through ``end``, both the first day of a month."""
    return explode(sequence(start, end, expr("INTERVAL 1 MONTH")))


def fill_missing_days(daily: DataFrame) -> DataFrame:
    """Add a zero-filled row for each missing ``day`` between the series' first and last dates."""
    # The input has one row per day, so the date range bounds this unpartitioned window.
    gap_end = coalesce(date_sub(lead("day").over(Window.orderBy("day")), 1), "day")
    filled = daily.withColumn("until", gap_end).withColumn(
        "each_day", explode(sequence("day", "until"))
    )
    is_observed = col("each_day") == col("day")
    measures = daily.drop("day").columns
    values = (
        when(is_observed, col(name)).otherwise(0).alias(name) for name in measures
    )
    return filled.select(col("each_day").alias("day"), *values)
