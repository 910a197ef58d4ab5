"""Spelling suggestions ("did you mean ...?") for zero-result searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    lower,
    regexp_extract_all,
    trim,
)

from tillhouse.functions.checks import null_as_false
from tillhouse.functions.search_terms import min_match_length
from tillhouse.model import SEARCH
from tillhouse.operators.matching import match_terms
from tillhouse.operators.ordering import top_per_group
from tillhouse.operators.typos import fuzzy_match_words
from tillhouse.plans.relations import deduplicate_entries
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.snapshots import read_snapshot

_WORD_PATTERN = r"\p{L}+"


def find_zero_result_terms(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``term, searches`` for the lower-cased search terms that match no product name."""
    name_searches = requests.filter(
        (col("route") == SEARCH) & col("args.name").isNotNull()
    )
    searches = deduplicate_entries(name_searches, lower("args.name").alias("term"))
    terms = materialize(searches.groupBy("term").agg(count("*").alias("searches")))
    min_length = min_match_length(col("term"))
    matched = (
        match_terms(terms.filter(min_length.isNull()), products)
        .select("term")
        .distinct()
    )
    max_name_length = products.agg(F.max(length(lower("name")))).scalar()
    return terms.filter(~null_as_false(min_length <= max_name_length)).join(
        matched, "term", "left_anti"
    )


def build_catalog_vocabulary(products: DataFrame) -> DataFrame:
    """Return ``known, products``: each lower-cased word and how many product names contain it."""
    words = array_distinct(regexp_extract_all(lower("name"), lit(_WORD_PATTERN), 0))
    tokens = products.select(explode(words).alias("known"))
    return tokens.groupBy("known").agg(count("*").alias("products"))


def suggest_terms(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return each zero-result term with its closest catalog word, ignoring surrounding spaces.

    Ties in edit distance go to the most frequent word. A term with no word within two edits has a
    null ``suggestion``, and most likely refers to something the shop doesn't sell.
    """
    terms, vocabulary = run_concurrently(
        products.sparkSession,
        lambda: materialize(find_zero_result_terms(requests, products)),
        lambda: materialize(build_catalog_vocabulary(products)),
    )
    terms = terms.withColumn("typed", trim("term"))
    candidates = fuzzy_match_words(
        terms.select("typed").distinct(), vocabulary.select("known")
    ).join(vocabulary, "known")
    best_matches = top_per_group(
        candidates, ["typed"], ["distance", desc("products"), "known"], 1
    )
    return terms.join(best_matches, "typed", "left").select(
        "term", "searches", col("known").alias("suggestion"), "distance", "products"
    )


def search_corrections(spark: SparkSession, source: str) -> DataFrame:
    """Suggest the closest catalog word for each logged search term that matches no product name."""
    snapshot = read_snapshot(spark, source)
    return suggest_terms(snapshot["customer_requests"], snapshot["products"])
