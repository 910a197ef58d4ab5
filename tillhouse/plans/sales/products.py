"""Product sales reports: best sellers, ABC revenue classification and unsold products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, zeroifnull

from tillhouse.functions.aggregates import sum_money, total
from tillhouse.functions.checks import first_matching_rule, null_as_false
from tillhouse.functions.money import line_amount
from tillhouse.functions.statuses import is_complete, is_open
from tillhouse.model import Tables
from tillhouse.operators.ordering import top_per_group, with_position
from tillhouse.operators.skew import skew_join
from tillhouse.plans.relations import (
    get_order_lines,
    get_category_memberships,
    select_products,
)
from tillhouse.plans.sales.statistics import units_sold
from tillhouse.sources.snapshots import read_snapshot

# Cumulative revenue limits (%). A product gets the first class not filled by higher-ranked ones.
REVENUE_CLASSES = {"A": 80, "B": 95}
LAST_REVENUE_CLASS = "C"


def find_unsold(shop: Tables) -> DataFrame:
    """Return products with no completed orders, along with their units in open orders."""
    lines = get_order_lines(shop, shop["shop_orders"], "status", "created_at")
    demand = lines.groupBy("product_id").agg(
        bool_or(is_complete()).alias("sold"),
        total("quantity", is_open()).alias("waiting"),
        F.max("created_at").alias("last_ordered_at"),
    )
    return (
        select_products(shop, "name", "price")
        .join(demand, "product_id", "left")
        .filter(~null_as_false(col("sold")))
        .select(
            "product_id",
            "name",
            "price",
            col("last_ordered_at").isNotNull().alias("ever_ordered"),
            zeroifnull("waiting").alias("waiting"),
            "last_ordered_at",
        )
    )


def best_sellers(shop: Tables, count: int) -> DataFrame:
    """Return the top ``count`` products per category by units sold; ties go to the lower id."""
    sales = units_sold(shop).filter(col("sold") > 0)
    sold_products = sales.join(
        select_products(shop, col("name").alias("product_name")), "product_id"
    )
    candidates = skew_join(
        get_category_memberships(shop),
        sold_products,
        "product_id",
        probe=shop["category_product"],
    )
    top_products = top_per_group(
        candidates, ["category_id"], [desc("sold"), "product_id"], count
    )
    return top_products.select(
        "category_id", "position", "category_name", "product_id", "product_name", "sold"
    )


def classify_by_revenue(shop: Tables) -> DataFrame:
    """Rank all products by descending revenue, adding the running total and ABC class."""
    revenues = (
        select_products(shop, "price")
        .join(units_sold(shop), "product_id", "left")
        .select(
            "product_id", line_amount(zeroifnull("sold"), col("price")).alias("revenue")
        )
    )
    order_by = [desc("revenue"), "product_id"]
    ranked = with_position(
        revenues, order_by, "position", running={"running_revenue": "revenue"}
    )
    total_revenue = ranked.agg(sum_money("revenue")).scalar()
    preceding_revenue = col("running_revenue") - col("revenue")
    class_rules = [
        (preceding_revenue * 100 < total_revenue * limit, name)
        for name, limit in REVENUE_CLASSES.items()
    ]
    return ranked.withColumn(
        "revenue_class", first_matching_rule(*class_rules).otherwise(LAST_REVENUE_CLASS)
    )


def unsold_products(spark: SparkSession, source: str) -> DataFrame:
    """List the products without a completed sale, including those that were never ordered."""
    return find_unsold(read_snapshot(spark, source))


def top_products_per_category(
    spark: SparkSession, source: str, count: int = 5
) -> DataFrame:
    """List the best-selling products of each category."""
    return best_sellers(read_snapshot(spark, source), count)


def product_revenue_classes(spark: SparkSession, source: str) -> DataFrame:
    """Classify products as A (first 80% of completed revenue), B (next 15%) or C (the rest)."""
    return classify_by_revenue(read_snapshot(spark, source))
