"""Approximate sales metrics from fixed-size sketches, for when exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    when,
    xxhash64,
)

from tillhouse.functions.dates import ALL_TIME, format_month, month_start
from tillhouse.functions.statuses import is_complete
from tillhouse.model import Tables
from tillhouse.operators.merging import union_all
from tillhouse.operators.skew import skew_join
from tillhouse.plans.relations import get_order_lines, get_category_memberships
from tillhouse.plans.sales.coverage import split_by_fanout
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import publish, read_snapshot

# 2^14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
BUYER_SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's relative rank error is at most about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Counters per month. This keeps the count error below 0.025% of the month's lines, so a threshold
# of 0.45% keeps every product with at least 0.5% of them and none with less than 0.4%.
TRACKED_PRODUCTS = 12_000
HEAVY_HITTER_SHARE = 0.0045


def sketch_buyers(tables: Tables) -> DataFrame:
    """Build monthly HyperLogLog sketches of buyers, returning ``category_id, period, sketch``."""
    lines = get_order_lines(
        tables,
        tables["shop_orders"].filter(is_complete()),
        # Hashing first reduces the shuffle size and ensures an empty email is counted too.
        xxhash64(lower("email")).alias("buyer"),
        month_start("created_at").alias("month"),
    )
    low_fanout, high_fanout = split_by_fanout(get_category_memberships(tables), tables)
    sketch = hll_sketch_agg("buyer", BUYER_SKETCH_BITS).alias("sketch")
    category_lines = skew_join(
        lines, low_fanout, "product_id", probe=tables["order_product"]
    )
    sketches = category_lines.groupBy("category_id", "month").agg(sketch)
    if high_fanout is not None:
        high_fanout_products = high_fanout.select("product_id").distinct()
        high_fanout_lines = skew_join(
            lines,
            high_fanout_products,
            "product_id",
            "left_semi",
            probe=tables["order_product"],
        )
        high_fanout_sketches = skew_join(
            high_fanout,
            high_fanout_lines.groupBy("product_id", "month").agg(sketch),
            "product_id",
        )
        merged_sketch = hll_union_agg("sketch").alias("sketch")
        sketches = (
            union_all(sketches, high_fanout_sketches)
            .groupBy("category_id", "month")
            .agg(merged_sketch)
        )
    return sketches.select(
        "category_id", format_month("month").alias("period"), "sketch"
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category, for each monthly sketch and for their union."""
    overall_sketches = sketches.groupBy("category_id").agg(
        lit(ALL_TIME).alias("period"), hll_union_agg("sketch").alias("sketch")
    )
    return union_all(sketches, overall_sketches).select(
        "category_id", "period", hll_sketch_estimate("sketch").alias("buyers")
    )


def estimate_order_values(orders: DataFrame) -> DataFrame:
    """Compute the exact min and max price and approximate percentiles per status and period."""
    # The sketch stores doubles, which are exact for cents below 2^53. Each estimate is therefore
    # mapped back to an actual order price.
    prices = orders.select(
        "status",
        explode(array(format_month("created_at"), lit(ALL_TIME))).alias("period"),
        "price",
        col("price").cast("double").alias("value"),
    )
    probabilities = list(QUANTILES.values())
    estimates = prices.groupBy("status", "period").agg(
        approx_percentile("value", probabilities, QUANTILE_ACCURACY).alias("estimates")
    )
    quantile_prices = (
        F.min(when(col("value") == col("estimates")[index], col("price"))).alias(name)
        for index, name in enumerate(QUANTILES)
    )
    return (
        skew_join(prices, materialize(estimates), ["status", "period"])
        .groupBy("status", "period")
        .agg(
            count("*").alias("order_count"),
            F.min("price").alias("min_price"),
            *quantile_prices,
            F.max("price").alias("max_price"),
        )
    )


def estimate_heavy_hitters(tables: Tables) -> DataFrame:
    """Find products on about 0.5% or more of a month's lines, using a top-k sketch per month."""
    lines = get_order_lines(
        tables, tables["shop_orders"], month_start("created_at").alias("month")
    )
    # Upper bound on the number of products that can reach the threshold.
    max_candidates = int(2 / HEAVY_HITTER_SHARE)
    top_products = expr(
        f"approx_top_k(product_id, {max_candidates}, {TRACKED_PRODUCTS})"
    )
    return (
        lines.groupBy("month")
        .agg(top_products.alias("leaders"), count("*").alias("month_lines"))
        .select(
            "month",
            inline("leaders").alias("product_id", "estimated_lines"),
            "month_lines",
        )
        .filter(col("estimated_lines") >= col("month_lines") * HEAVY_HITTER_SHARE)
    )


def category_buyers_approx(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate each category's distinct buyers per month and overall, from stored sketches.

    The published ``buyer_sketches`` can be merged later for any other range of months.
    """
    sketches = publish(
        target, buyer_sketches=sketch_buyers(read_snapshot(spark, source))
    )
    return estimate_buyers(sketches)


def order_value_quantiles_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per status, by month and overall."""
    return estimate_order_values(read_snapshot(spark, source)["shop_orders"])


def heavy_products_approx(spark: SparkSession, source: str) -> DataFrame:
    """Find the products that account for 0.5% or more of each month's order lines."""
    return estimate_heavy_hitters(read_snapshot(spark, source))
