"""Catalog data quality: link deduplication, near-duplicate products and price outliers."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    struct,
    zeroifnull,
)

from tillhouse.functions.checks import first_matching_rule
from tillhouse.model import Tables
from tillhouse.operators.merging import union_all
from tillhouse.operators.ordering import exact_quantiles
from tillhouse.operators.skew import flag_matches, skew_join, tiled_join
from tillhouse.operators.typos import find_fuzzy_pairs
from tillhouse.plans.relations import (
    select_categories,
    get_category_memberships,
    select_products,
)
from tillhouse.plans.sales.statistics import units_sold
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import open_draft, read_snapshot

_LINK_KEY = ["product_id", "category_id"]


def check_link_integrity(shop: Tables) -> DataFrame:
    """Add the referential integrity flags ``has_product`` and ``has_category`` to every link.

    The first link of each product-category pair also gets the pair's row count in ``copies``.
    """
    links = shop["category_product"]
    first_links = links.groupBy(*_LINK_KEY).agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    flagged = flag_matches(links, select_products(shop), "product_id", "has_product")
    flagged = flag_matches(
        flagged, select_categories(shop), "category_id", "has_category", probe=links
    )
    return flagged.join(first_links.select("id", "copies"), "id", "left")


def find_near_duplicates(products: DataFrame) -> DataFrame:
    """Return product pairs whose lowercased names are within an edit distance of two."""
    product_names = products.select("id", "name", lower("name").alias("text"))
    # Compare each distinct name once, keyed by its lowest product ID.
    name_counts = materialize(
        product_names.groupBy("text").agg(
            F.min("id").alias("id"), count("*").alias("products")
        )
    )
    distinct_names = name_counts.select("id", "text")
    exact_matches = name_counts.filter(col("products") > 1).select(
        col("text").alias("text_a"),
        col("text").alias("text_b"),
        lit(0).alias("distance"),
    )
    pairs = materialize(union_all(find_fuzzy_pairs(distinct_names), exact_matches))
    # Most products have no match, so filter them out before joining to each side of the pairs.
    matched_names = pairs.select(
        explode(array("text_a", "text_b")).alias("text")
    ).distinct()
    matched_products = materialize(
        skew_join(product_names, materialize(matched_names), "text", "left_semi")
    )
    for side in ("a", "b"):
        side_products = matched_products.select(
            col("text").alias(f"text_{side}"), struct("id", "name").alias(side)
        )
        pairs = tiled_join(side_products, pairs, f"text_{side}")
    low = least("a", "b")
    high = greatest("a", "b")
    return pairs.filter((col("distance") > 0) | (col("a.id") < col("b.id"))).select(
        low["id"].alias("id_a"),
        high["id"].alias("id_b"),
        low["name"].alias("name_a"),
        high["name"].alias("name_b"),
        "distance",
    )


def find_price_outliers(shop: Tables, factor: int) -> DataFrame:
    """Return products priced more than ``factor`` times above or below all their category medians.

    Each category uses the lower median of the prices of its distinct products.
    """
    links = shop["category_product"]
    category_prices = skew_join(
        get_category_memberships(shop),
        select_products(shop, "price"),
        "product_id",
        probe=links,
    )
    category_prices = materialize(category_prices.drop("category_name"))
    medians = exact_quantiles(
        category_prices, ["category_id"], "price", {"median": Fraction(1, 2)}
    )
    price = col("price")
    finding = first_matching_rule(
        (price > col("highest_median") * factor, "too_high"),
        (price * factor < col("lowest_median"), "too_low"),
    )
    median_bounds = (
        skew_join(category_prices, medians, "category_id")
        .groupBy("product_id")
        .agg(
            F.min("median").alias("lowest_median"),
            F.max("median").alias("highest_median"),
        )
    )
    products_with_bounds = select_products(shop, "name", "price").join(
        median_bounds, "product_id"
    )
    return products_with_bounds.withColumn("finding", finding).dropna(subset="finding")


def category_link_cleanup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Remove duplicate and orphaned links, and report how duplicates inflate the category report.

    Write the cleaned snapshot to the target, along with ``removed_links`` and their reasons.
    """
    shop = read_snapshot(spark, source)
    reason = first_matching_rule(
        (~col("has_product"), "missing_product"),
        (~col("has_category"), "missing_category"),
        (col("copies").isNull(), "repeated_link"),
    )
    links = materialize(check_link_integrity(shop).withColumn("reason", reason))
    valid_links = links.filter(col("reason").isNull())
    report = skew_join(valid_links, units_sold(shop), "product_id", "left").select(
        *_LINK_KEY,
        col("id").alias("link_id"),
        "copies",
        ((col("copies") - 1) * zeroifnull("sold")).alias("excess_units"),
    )
    draft = open_draft(spark, target, base=shop)
    draft.write(
        category_link_cleanup=report,
        category_product=valid_links.select("id", *_LINK_KEY),
        removed_links=links.select("id", *_LINK_KEY, "reason").dropna(),
    )
    return draft.commit()["category_link_cleanup"]


def near_duplicate_products(spark: SparkSession, source: str) -> DataFrame:
    """Find products that passed the name uniqueness check but differ only by a typo."""
    return find_near_duplicates(read_snapshot(spark, source)["products"])


def price_outliers(spark: SparkSession, source: str, factor: int = 5) -> DataFrame:
    """Find prices that are outliers in all of a product's categories, e.g. a misplaced decimal."""
    return find_price_outliers(read_snapshot(spark, source), factor)
