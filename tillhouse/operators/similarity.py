"""Set similarity join over baskets, using prefix filtering.

With items sorted by ascending frequency, two similar baskets must share items in their prefixes,
because the suffixes alone cannot reach the required overlap. Baskets are therefore joined only on
their rarest items, and an item found in a third of all baskets generates no candidate pairs. There
are no false negatives.

See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.operators.baskets import Baskets, explode_pairs
from tillhouse.operators.merging import union_all
from tillhouse.operators.ordering import with_preceding_aggregates, preceding_sum
from tillhouse.operators.skew import skew_join, repartition_evenly, tiled_join
from tillhouse.scratch import materialize
from tillhouse.session import map_concurrently

# Baskets up to this size are numerous and overlap heavily, so their join key uses two items.
_MAX_SHORT_BASKET_SIZE = 32


def find_similar_baskets(
    baskets: Baskets, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return ``a, b, shared, similarity`` for baskets ``a < b`` that meet the Jaccard threshold.

    Identical baskets are deduplicated first, so only one representative is compared.
    """
    if min_size * threshold <= 1:
        raise ValueError(
            "The threshold and least size must call for two shared items or more."
        )
    eligible = baskets.sizes.filter(col("size") >= min_size)
    representatives = materialize(
        eligible.groupBy("content", "size").agg(
            F.min("basket").alias("basket"), count("*").alias("copies")
        )
    )
    members = skew_join(
        baskets.members, representatives.select("basket", "content"), "basket"
    )
    members = materialize(baskets.with_frequency(members))
    near_matches = map_concurrently(
        members.sparkSession,
        lambda find_pairs: materialize(find_pairs(members, threshold)),
        [_find_short_basket_pairs, _find_long_basket_pairs],
    )
    exact_matches = representatives.filter(col("copies") > 1).select(
        *(
            col(name).alias(f"{name}_{side}")
            for name in ("content", "size")
            for side in "ab"
        ),
        col("size").alias("shared"),
    )

    pairs = union_all(*near_matches, exact_matches)
    for side in "ab":
        key = f"content_{side}"
        pairs = tiled_join(
            eligible.select("content", "basket").toDF(key, side), pairs, key
        )
    union_size = col("size_a") + col("size_b") - col("shared")
    dedup_filter = (col("content_a") != col("content_b")) | (col("a") < col("b"))
    return pairs.filter(dedup_filter).select(
        least("a", "b").alias("a"),
        greatest("a", "b").alias("b"),
        "shared",
        (col("shared") / union_size).alias("similarity"),
    )


def _meets_jaccard_threshold(
    overlap: Column, size_a: Column, size_b: Column, threshold: Fraction
) -> Column:
    return (
        overlap * threshold.denominator
        >= (size_a + size_b - overlap) * threshold.numerator
    )


def _suffix_columns(df: DataFrame, suffix: str, join_key: str) -> DataFrame:
    return df.toDF(
        *(name if name == join_key else f"{name}_{suffix}" for name in df.columns)
    )


def _is_canonical_pair() -> Column:
    """Return a filter that keeps one ordering of each pair, with the smaller basket as ``a``."""
    return struct("size_a", "basket_a") < struct("size_b", "basket_b")


def _filter_similar_pairs(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    is_similar = _meets_jaccard_threshold(
        col("shared"), col("size_a"), col("size_b"), threshold
    )
    return pairs.filter(is_similar).select(
        "content_a", "content_b", "size_a", "size_b", "shared"
    )


def _find_short_basket_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Find similar pairs of short baskets by joining on their sizes and first two common items."""
    size = col("size")
    other_size = col("other_size")
    prefix_end = size - floor(size * threshold.numerator / threshold.denominator) + 1
    short_baskets = (
        repartition_evenly(members.filter(size <= _MAX_SHORT_BASKET_SIZE), "basket")
        .groupBy("basket", "content", "size")
        .agg(
            sort_array(collect_list(struct("frequency", "item")))["item"].alias("items")
        )
        .withColumn("places", sequence(lit(0), least(prefix_end, size - 1).cast("int")))
    )
    prefix_pair = array(get("items", col("first")), get("items", col("second")))
    key = xxhash64("opening", least(size, other_size), greatest(size, other_size))
    max_overlap = least(size - col("second") + 1, other_size)
    prefix_index = materialize(
        explode_pairs(short_baskets, "places")
        .withColumn(
            "other_size", explode(sequence(lit(2), lit(_MAX_SHORT_BASKET_SIZE)))
        )
        .filter(_meets_jaccard_threshold(max_overlap, size, other_size, threshold))
        .withColumn("opening", prefix_pair)
        .select(
            key.alias("key"),
            "opening",
            "basket",
            "content",
            "size",
            "other_size",
            "items",
        )
    )
    smaller = _suffix_columns(prefix_index.filter(size <= other_size), "a", "key")
    larger = _suffix_columns(prefix_index.filter(size >= other_size), "b", "key")
    candidates = (
        tiled_join(smaller, larger, "key")
        .filter(_is_canonical_pair())
        .withColumn("common", array_intersect("items_a", "items_b"))
        .filter(F.slice("common", 1, 2) == col("opening_a"))
    )
    return _filter_similar_pairs(
        candidates.withColumn("shared", F.size("common").cast("bigint")), threshold
    )


def _find_long_basket_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Find similar pairs involving a long basket, keeping one row per item so any size is safe."""
    size = col("size")
    members = members.filter(
        size * threshold.denominator > _MAX_SHORT_BASKET_SIZE * threshold.numerator
    )
    ranked = with_preceding_aggregates(
        members,
        ["basket"],
        ["frequency", "item"],
        {"place": preceding_sum(lit(1))},
        stored=True,
    ).select("item", "basket", "content", "size", (size - col("place")).alias("left"))
    prefixes = materialize(
        ranked.filter(
            _meets_jaccard_threshold(col("left"), size, col("left"), threshold)
        )
    )
    positional_filter = _meets_jaccard_threshold(
        least("left_a", "left_b"), col("size_a"), col("size_b"), threshold
    )
    long_prefixes = prefixes.filter(size > _MAX_SHORT_BASKET_SIZE)
    candidates = materialize(
        tiled_join(
            _suffix_columns(prefixes, "a", "item"),
            _suffix_columns(long_prefixes, "b", "item"),
            "item",
        )
        .filter(_is_canonical_pair() & positional_filter)
        .drop("item", "left_a", "left_b")
        .distinct()
    )
    items = members.select("basket", "item")
    items_a = skew_join(_suffix_columns(items, "a", "item"), candidates, "basket_a")
    shared_items = items_a.join(
        _suffix_columns(items, "b", "item"), ["basket_b", "item"], "left_semi"
    )
    return _filter_similar_pairs(
        shared_items.groupBy(*candidates.columns).agg(count("*").alias("shared")),
        threshold,
    )
