"""Centrality and community detection on the product co-purchase network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, desc, zeroifnull

from tillhouse.functions.aggregates import safe_divide
from tillhouse.model import Tables
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.communities import find_communities
from tillhouse.operators.network import build_basket_edges, page_rank
from tillhouse.operators.ordering import top_per_group
from tillhouse.operators.skew import skew_join
from tillhouse.plans.baskets.affinity import build_order_baskets
from tillhouse.plans.relations import select_products
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.snapshots import read_snapshot

DAMPING = 0.85


def score_centrality(baskets: Baskets, iterations: int = 20) -> DataFrame:
    """Return ``product_id, neighbours, score`` with the PageRank of each non-isolated product."""
    degrees, scores = run_concurrently(
        baskets.members.sparkSession,
        lambda: materialize(baskets.partner_counts()),
        lambda: page_rank(baskets, iterations, DAMPING),
    )
    return degrees.join(scores, "item").toDF("product_id", "neighbours", "score")


def propose_categories(tables: Tables) -> DataFrame:
    """Return each ordered product with its community and that community's closest category.

    ``community_id`` is the community's lowest product id. ``category_share`` is the fraction of the
    community in ``closest_category_id``; the lower it is, the more the proposal differs from the
    existing categories.
    """
    order_lines = skew_join(
        tables["order_product"], select_products(tables), "product_id", "left_semi"
    )
    baskets = build_order_baskets(order_lines)
    assignments = find_communities(build_basket_edges(baskets)).toDF(
        "product_id", "community"
    )
    members = materialize(
        select_products(tables, "name")
        .join(baskets.frequencies.select(col("item").alias("product_id")), "product_id")
        .join(assignments, "product_id", "left")
        .withColumn("community", coalesce("community", "product_id"))
    )
    category_counts = (
        skew_join(tables["category_product"], members, "product_id")
        .groupBy("community", "category_id")
        .agg(count_distinct("product_id").alias("filed"))
    )
    top_category = top_per_group(
        category_counts, ["community"], [desc("filed"), "category_id"], 1
    )
    communities = (
        members.groupBy("community")
        .agg(
            F.min("product_id").alias("community_id"),
            count("*").alias("community_size"),
        )
        .join(top_category, "community", "left")
    )
    return skew_join(members, communities, "community").select(
        "product_id",
        "name",
        "community_id",
        "community_size",
        col("category_id").alias("closest_category_id"),
        safe_divide(zeroifnull("filed"), col("community_size")).alias("category_share"),
    )


def product_centrality(
    spark: SparkSession, source: str, iterations: int = 20
) -> DataFrame:
    """Score each product's centrality in the co-purchase network."""
    baskets = build_order_baskets(read_snapshot(spark, source)["order_product"])
    return score_centrality(baskets, iterations)


def product_communities(spark: SparkSession, source: str) -> DataFrame:
    """Group co-purchased products into communities that serve as proposed categories."""
    return propose_categories(read_snapshot(spark, source))
