"""RFM scores, cohort retention and repurchase metrics. Customers are keyed by lowercased email."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    get,
    lit,
    median,
    months_between,
    posexplode,
    sort_array,
)

from tillhouse.functions.aggregates import sum_money, safe_divide
from tillhouse.functions.dates import to_day, epoch_seconds, month_start
from tillhouse.functions.statuses import is_complete
from tillhouse.model import Tables
from tillhouse.operators.calendar import explode_months
from tillhouse.operators.merging import explode_rows
from tillhouse.operators.ordering import exact_quantiles
from tillhouse.plans.relations import customer_key, get_order_lines
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import read_snapshot

MAX_SCORE = 5


def purchase_totals(orders: DataFrame) -> DataFrame:
    """Return ``email, last_order_at, order_count, spend`` over each customer's completed orders."""
    return (
        orders.filter(is_complete())
        .groupBy(customer_key())
        .agg(
            F.max("created_at").alias("last_order_at"),
            count("*").alias("order_count"),
            sum_money("price").alias("spend"),
        )
    )


def score_customers(orders: DataFrame) -> DataFrame:
    """Score each customer's recency, frequency and spend (RFM) by quintile.

    A score is one plus the number of exact quintile thresholds the value exceeds. These twelve
    thresholds determine all scores, which avoids a global sort of the customers.
    """
    totals = materialize(purchase_totals(orders))
    metrics = {
        "recency_score": epoch_seconds("last_order_at"),
        "frequency_score": col("order_count"),
        "spend_score": col("spend"),
    }
    metrics = {name: value.cast("decimal(38,6)") for name, value in metrics.items()}
    metric_values = totals.select(
        explode_rows(
            *({"score": lit(name), "value": value} for name, value in metrics.items())
        )
    )
    probabilities = {
        f"cut_{step}": Fraction(step, MAX_SCORE) for step in range(1, MAX_SCORE)
    }
    quintiles = exact_quantiles(metric_values, ["score"], "value", probabilities)
    thresholds = dict(quintiles.select("score", array(*probabilities)).collect())

    def compute_score(name: str) -> Column:
        exceeded = (
            (metrics[name] > lit(threshold)).cast("int")
            for threshold in thresholds.get(name, ())
        )
        return sum(exceeded, lit(1))

    return totals.withColumns({name: compute_score(name) for name in metrics})


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for cohorts defined by first-order month."""
    customer_months = orders.select(
        customer_key(), month_start("created_at").alias("month")
    ).distinct()
    # Each customer has at most one row per month, so the date range bounds the window partitions.
    cohort = F.min("month").over(Window.partitionBy("email"))
    active_counts = materialize(
        customer_months.withColumn("cohort", cohort)
        .groupBy("cohort", "month")
        .agg(count("*").alias("active"))
    )
    last_month = lit(active_counts.agg(F.max("month")).first()[0]).cast("date")
    month_spine = active_counts.filter(col("month") == col("cohort")).select(
        "cohort",
        col("active").alias("cohort_size"),
        explode_months(col("cohort"), last_month).alias("month"),
    )
    return (
        month_spine.join(active_counts, ["cohort", "month"], "left")
        .fillna(0)
        .select(
            "cohort",
            months_between("month", "cohort").cast("int").alias("months_since"),
            "cohort_size",
            "active",
            safe_divide(col("active"), col("cohort_size")).alias("retention"),
        )
    )


def measure_repurchases(shop: Tables) -> DataFrame:
    """Compute buyers, repeat buyers and median days between purchases for each product.

    A repeat buyer ordered the product on at least two distinct days.
    """
    lines = get_order_lines(
        shop, shop["shop_orders"], customer_key(), to_day("created_at").alias("day")
    )
    # The date range bounds both each buyer's set of days and the distinct gaps the median tracks.
    purchase_days = lines.groupBy("product_id", "email").agg(
        sort_array(collect_set("day")).alias("days")
    )
    gap_days = datediff("day", get("days", col("earlier_days") - 1))
    return (
        purchase_days.select(
            "product_id", "days", posexplode("days").alias("earlier_days", "day")
        )
        .groupBy("product_id")
        .agg(
            count_if(col("earlier_days") == 0).alias("buyers"),
            count_if(col("earlier_days") == 1).alias("repeat_buyers"),
            median(gap_days).alias("median_gap_days"),
        )
    )


def customer_value_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each customer with a completed order from 1 to 5 on recency, frequency and spend."""
    return score_customers(read_snapshot(spark, source)["shop_orders"])


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly customer retention for cohorts defined by first-order month."""
    return cohort_retention(read_snapshot(spark, source)["shop_orders"])


def product_repurchase(spark: SparkSession, source: str) -> DataFrame:
    """Report each product's repeat buyers and median days between purchases."""
    return measure_repurchases(read_snapshot(spark, source))
