"""Search the catalog by a product name term and a category term.

A missing term applies no filter. An empty term matches every name, but still requires a
product-category link.
"""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower

from tillhouse.functions.search_terms import SPECIAL_CHARACTER, term_regex
from tillhouse.model import Tables
from tillhouse.operators.merging import union_all
from tillhouse.operators.skew import skew_join
from tillhouse.plans.relations import with_categories
from tillhouse.sources.snapshots import read_snapshot


class Search(NamedTuple):
    """The product name and category terms of a search."""

    name: str | None = None
    category: str | None = None


# One search of each kind, used by the search jobs when the caller provides no terms.
DEFAULT_SEARCHES = (
    Search(),
    Search(name="LAMP"),
    Search(category="garden"),
    Search("o_k%e", "kitchen"),
    Search("", ""),
)


def _filter_by_name(df: DataFrame, term: str | None) -> DataFrame:
    """Return rows whose ``name`` matches the term."""
    if not term:
        return df
    if not re.search(SPECIAL_CHARACTER, term):
        return df.filter(lower("name").contains(lower(lit(term))))
    # Pass the pattern as a literal so it is compiled once per task instead of once per row.
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    return df.filter(
        lower("name").rlike(single_row_df.select(term_regex(lit(term))).first()[0])
    )


def _filter_linked(
    left: DataFrame, left_key: str, links: DataFrame, right_key: str, right: DataFrame
) -> DataFrame:
    """Semi-join ``left`` to ``right`` through the ``links`` bridge table.

    ``left_key`` and ``right_key`` are the foreign keys in ``links`` to each side's ``id``.
    """
    matching_links = skew_join(
        links, right.select(col("id").alias(right_key)), right_key, "left_semi"
    )
    return left.join(
        matching_links.select(col(left_key).alias("id")).distinct(), "id", "left_semi"
    )


def _find_product_hits(shop: Tables, search: Search) -> DataFrame:
    products = _filter_by_name(shop["products"], search.name)
    if search.category is None:
        return products
    categories = _filter_by_name(shop["categories"], search.category)
    return _filter_linked(
        products, "product_id", shop["category_product"], "category_id", categories
    )


def _build_product_listing(products: DataFrame, shop: Tables) -> DataFrame:
    listing = with_categories(products.withColumn("product_id", col("id")), shop)
    return listing.drop("product_id")


def find_products(shop: Tables, search: Search) -> DataFrame:
    """Return ``id, name, price, categories`` for matching products, with all their categories."""
    return _build_product_listing(_find_product_hits(shop, search), shop)


def find_categories(shop: Tables, search: Search) -> DataFrame:
    """Return ``id, name`` for matching categories.

    If a name term is given, a category must also contain a matching product.
    """
    categories = _filter_by_name(shop["categories"], search.category)
    if search.name is None:
        return categories
    products = _filter_by_name(shop["products"], search.name)
    return _filter_linked(
        categories, "category_id", shop["category_product"], "product_id", products
    )


def _run_searches(
    search_fn: Callable[[Tables, Search], DataFrame], shop: Tables, requested: Search
) -> DataFrame:
    searches = DEFAULT_SEARCHES if requested == Search() else (requested,)
    return union_all(
        *(
            search_fn(shop, search).select(lit(search_no).alias("search_no"), "*")
            for search_no, search in enumerate(searches, 1)
        )
    )


def search_products(
    spark: SparkSession,
    source: str,
    name: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Find products by name and category, or run ``DEFAULT_SEARCHES`` if no terms are given."""
    shop = read_snapshot(spark, source)
    return _build_product_listing(
        _run_searches(_find_product_hits, shop, Search(name, category)), shop
    )


def search_categories(
    spark: SparkSession,
    source: str,
    name: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Find categories by category and product name, or run ``DEFAULT_SEARCHES`` if both are None."""
    return _run_searches(
        find_categories, read_snapshot(spark, source), Search(name, category)
    )
