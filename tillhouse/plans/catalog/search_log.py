"""Evaluate all logged searches against the catalog in one batch.

Each distinct term is matched once. Products are grouped by category set, whose fingerprint is the
``shelf`` column. A category term matches all or none of a group's products, so hits are aggregated
per category set instead of being enumerated for each search.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    sequence,
    struct,
)

from tillhouse.functions.aggregates import set_fingerprint
from tillhouse.functions.search_terms import min_match_length
from tillhouse.model import SEARCH, Tables
from tillhouse.operators.matching import match_terms
from tillhouse.operators.merging import union_all
from tillhouse.operators.skew import skew_join
from tillhouse.plans.relations import (
    deduplicate_entries,
    get_category_memberships,
    select_products,
)
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.snapshots import read_snapshot


def _count_matches_by_category_set(
    searches: DataFrame, shop: Tables, category_sets: DataFrame
) -> DataFrame:
    """Count matching products per name term and category set (null for uncategorized products)."""
    terms = searches.select(col("name_term").alias("term")).distinct()
    terms = terms.withColumn("least", min_match_length(col("term")))
    matches = match_terms(terms.filter(col("least").isNull()), shop["products"])
    agg_exprs = F.sum("products").alias("products"), F.min("product_id").alias(
        "product_id"
    )

    def count_products(df: DataFrame, key: str) -> DataFrame:
        joined = skew_join(df, category_sets, "product_id", "left").withColumn(
            "products", lit(1)
        )
        return joined.groupBy(key, "shelf").agg(*agg_exprs)

    # Resolve wildcard-only terms from counts per name length to avoid matching each product.
    wildcard_counts = (
        count_products(
            select_products(shop, length(lower("name")).alias("length")), "length"
        )
        .withColumn("least", explode(sequence(lit(0), "length")))
        .join(terms, "least")
        .groupBy("term", "shelf")
        .agg(*agg_exprs)
    )
    text_counts = count_products(
        materialize(matches.toDF("term", "product_id")), "term"
    )
    return text_counts.union(wildcard_counts).withColumnRenamed("term", "name_term")


def _match_categories(searches: DataFrame, shop: Tables) -> DataFrame:
    terms = searches.select(col("category_term").alias("term")).distinct()
    return match_terms(terms, shop["categories"]).toDF("category_term", "category_id")


def _find_product_hits(
    searches: DataFrame,
    match_counts: DataFrame,
    category_matches: DataFrame,
    set_members: DataFrame,
) -> DataFrame:
    """Return one row per search and category set that contains matching products."""
    no_category_term = col("search.category").isNull()
    matches_any_name = col("name_term") == ""
    matched_sets = skew_join(set_members, category_matches, "category_id").select(
        "category_term", "shelf"
    )
    matched_sets = matched_sets.distinct()
    # Join each search on its more selective term first, then filter by the other.
    by_category = skew_join(
        matched_sets,
        searches.filter(~no_category_term & matches_any_name),
        "category_term",
    )
    by_name = skew_join(
        match_counts,
        searches.filter(~no_category_term & ~matches_any_name),
        "name_term",
    )
    return union_all(
        skew_join(match_counts, searches.filter(no_category_term), "name_term"),
        by_category.join(match_counts, ["name_term", "shelf"]),
        by_name.join(matched_sets, ["category_term", "shelf"], "left_semi"),
    )


def _find_category_hits(
    searches: DataFrame,
    match_counts: DataFrame,
    category_matches: DataFrame,
    set_members: DataFrame,
) -> DataFrame:
    """Return one row per search and matching category."""
    no_name_term = col("search.name").isNull()
    name_term_categories = skew_join(match_counts, set_members, "shelf").select(
        "name_term", "category_id"
    )
    by_name = skew_join(
        name_term_categories.distinct(),
        searches.filter(~no_name_term),
        "name_term",
        probe=match_counts,
    )
    return union_all(
        skew_join(category_matches, searches.filter(no_name_term), "category_term"),
        by_name.join(category_matches, ["category_term", "category_id"], "left_semi"),
    )


def count_hits(terms: DataFrame, shop: Tables) -> DataFrame:
    """Count hits per distinct ``search``, a struct of the lowercased ``name`` and ``category``.

    Searches with no hits are omitted.
    """
    # A missing term matches the same names as an empty term, but does not require a link.
    searches = materialize(
        terms.select(
            "search",
            coalesce("search.name", lit("")).alias("name_term"),
            coalesce("search.category", lit("")).alias("category_term"),
        ).distinct()
    )
    links = materialize(get_category_memberships(shop).drop("category_name"))
    category_sets = links.groupBy("product_id").agg(
        set_fingerprint("category_id").alias("shelf")
    )
    set_links = skew_join(links, category_sets, "product_id").select(
        "shelf", "category_id"
    )
    match_counts, category_matches, set_members = run_concurrently(
        terms.sparkSession,
        lambda: materialize(
            _count_matches_by_category_set(searches, shop, category_sets)
        ),
        lambda: materialize(_match_categories(searches, shop)),
        lambda: materialize(set_links.distinct()),
    )
    product_hits = _find_product_hits(
        searches, match_counts, category_matches, set_members
    )
    category_hits = _find_category_hits(
        searches, match_counts, category_matches, set_members
    )
    return (
        union_all(product_hits, category_hits)
        .groupBy("search")
        .agg(
            F.sum("products").alias("product_hits"),
            count("category_id").alias("category_hits"),
            F.min("product_id").alias("first_product_id"),
        )
    )


def summarize_search_results(requests: DataFrame, shop: Tables) -> DataFrame:
    """Return one row per logged search with its hit counts and lowest matching product ID."""
    search = struct(
        *(lower(f"args.{term}").alias(term) for term in ("name", "category"))
    )
    logged_searches = deduplicate_entries(
        requests.filter(col("route") == SEARCH), search.alias("search")
    )
    hits = materialize(count_hits(logged_searches, shop))
    results = skew_join(logged_searches, hits, "search", "left").drop("search")
    return results.fillna(0, ["product_hits", "category_hits"])


def search_request_hits(spark: SparkSession, source: str) -> DataFrame:
    """Count hits for every logged search to help identify zero-result searches."""
    shop = read_snapshot(spark, source)
    return summarize_search_results(shop["customer_requests"], shop)
