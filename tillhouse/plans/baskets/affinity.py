"""Product affinity analysis. A basket is the set of product ids on one order's lines."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, sort_array

from tillhouse.operators.baskets import MAX_REGULAR_BASKET_SIZE, Baskets
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.similarity import find_similar_baskets
from tillhouse.operators.skew import skew_join
from tillhouse.sources.snapshots import read_snapshot


def build_order_baskets(
    order_lines: DataFrame, max_regular_size: int = MAX_REGULAR_BASKET_SIZE
) -> Baskets:
    """Build one basket per order from the given order lines."""
    return Baskets(order_lines.select("order_id", "product_id"), max_regular_size)


def rank_partners(baskets: Baskets, count: int = 5, min_together: int = 2) -> DataFrame:
    """Rank each product's top co-purchased products, with the confidence and lift of each pair."""
    top_pairs = baskets.top_partners(count, min_together).join(
        baskets.frequencies, "item"
    )
    partner_frequencies = baskets.frequencies.toDF("partner", "partner_frequency")
    skew_probe = baskets.members.select(col("item").alias("partner"))
    confidence = col("together") / col("frequency")
    # Multiply the two frequencies first so both directions of a pair get exactly the same lift.
    expected_count = (
        col("frequency").cast("double") * col("partner_frequency") / baskets.count
    )
    return skew_join(
        top_pairs, partner_frequencies, "partner", probe=skew_probe
    ).select(
        col("item").alias("product_id"),
        "position",
        col("partner").alias("partner_id"),
        "together",
        confidence.alias("confidence"),
        (col("together") / expected_count).alias("lift"),
    )


def list_frequent_sets(
    baskets: Baskets, min_baskets: int = 5, max_size: int = 4
) -> DataFrame:
    """Return the itemsets that occur in at least ``min_baskets`` baskets, with their support."""
    return find_frequent_itemsets(baskets, min_baskets, max_size).select(
        sort_array("item_set").alias("product_ids"),
        size("item_set").alias("set_size"),
        "baskets",
        (col("baskets") / baskets.count).alias("support"),
    )


def products_bought_together(
    spark: SparkSession, source: str, count: int = 5
) -> DataFrame:
    """Return each product's top co-purchased products, requiring at least two shared orders."""
    return rank_partners(
        build_order_baskets(read_snapshot(spark, source)["order_product"]), count
    )


def frequent_product_sets(
    spark: SparkSession, source: str, min_baskets: int = 5, max_size: int = 4
) -> DataFrame:
    """Find all sets of two or more products that are often ordered together."""
    baskets = build_order_baskets(read_snapshot(spark, source)["order_product"])
    return list_frequent_sets(baskets, min_baskets, max_size)


def similar_orders_approx(
    spark: SparkSession,
    source: str,
    threshold: Fraction = Fraction(3, 5),
    min_size: int = 4,
) -> DataFrame:
    """Find pairs of orders with nearly the same products: likely bundles or duplicate orders."""
    baskets = build_order_baskets(read_snapshot(spark, source)["order_product"])
    pairs = find_similar_baskets(baskets, threshold, min_size)
    return pairs.withColumnsRenamed({"a": "order_a", "b": "order_b"})
