"""Level-wise frequent itemset mining, up to a maximum itemset size.

Two frequent itemsets that differ only in their last item and occur in the same basket generate a
candidate one item larger. Items are sorted by ascending frequency, so popular items come last and
don't multiply the candidates. The size limit is enforced during mining, which keeps a few copies of
a large basket from generating all of its subsets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from tillhouse.operators.baskets import Baskets, explode_pairs
from tillhouse.operators.merging import union_all
from tillhouse.operators.skew import skew_join, repartition_evenly, tiled_join
from tillhouse.scratch import materialize


def find_frequent_itemsets(
    baskets: Baskets, min_support: int, max_size: int
) -> DataFrame:
    """Return ``item_set, baskets`` for itemsets of size 2 to ``max_size`` meeting ``min_support``."""
    if min_support < 2:
        raise ValueError("A frequent set must lie in two baskets or more.")
    empty_prefix = array().cast("array<bigint>")
    occurrences = _extend_prefixes(
        baskets.ordinary(min_support).withColumn("prefix", empty_prefix)
    )
    if baskets.bulk_count >= min_support:
        occurrences = union_all(
            occurrences, _find_bulk_candidates(baskets, min_support)
        )

    levels = []
    for size in range(2, max_size + 1):
        support = occurrences.groupBy("item_set").agg(F.sum("copies").alias("baskets"))
        support = materialize(
            support.filter(col("baskets") + baskets.bulk_count >= min_support)
        )
        if baskets.bulk_count:
            support = _add_bulk_support(support, baskets, size)
            support = materialize(support.filter(col("baskets") >= min_support))
        levels.append(support)
        if size < max_size:
            prefix = F.slice("item_set", 1, size - 1).alias("prefix")
            occurrences = _extend_prefixes(
                skew_join(occurrences, support, "item_set", "left_semi")
                .groupBy("basket", "copies", prefix)
                .agg(sort_array(collect_list("last")).alias("items"))
                .filter(F.size("items") > 1)
            )
    return union_all(*levels)


def _extend_prefixes(prefix_groups: DataFrame) -> DataFrame:
    """Extend each ``prefix`` with every pair of the ``items`` that can follow it in a basket."""
    item_set = concat("prefix", array("first.item", "second.item"))
    return explode_pairs(
        repartition_evenly(materialize(prefix_groups), "basket", "prefix"), "items"
    ).select(
        "basket", "copies", item_set.alias("item_set"), col("second").alias("last")
    )


def _match_bulk_baskets(itemsets: DataFrame, baskets: Baskets, size: int) -> DataFrame:
    """Return one row per itemset and bulk ``basket`` that contains all of its items."""
    matches = skew_join(
        itemsets.withColumn("item", col("item_set")[0]), baskets.bulk_members, "item"
    )
    for index in range(1, size):
        matches = matches.withColumn("item", col("item_set")[index])
        matches = skew_join(
            matches, baskets.bulk_members, ["basket", "item"], "left_semi"
        )
    return matches.drop("item")


def _add_bulk_support(support: DataFrame, baskets: Baskets, size: int) -> DataFrame:
    bulk_support = _match_bulk_baskets(support, baskets, size).select(
        "item_set", lit(1).alias("baskets")
    )
    return (
        union_all(support, bulk_support)
        .groupBy("item_set")
        .agg(F.sum("baskets").alias("baskets"))
    )


def _find_bulk_candidates(baskets: Baskets, min_support: int) -> DataFrame:
    """Return occurrences of the pairs that are frequent in bulk baskets alone.

    These rows only add candidates that might be missing from ordinary baskets, so ``copies`` is 0.
    """
    ranked = baskets.kinds.join(baskets.frequencies, "item").select(
        "kind", struct("frequency", "item")
    )
    frequent_overlaps = materialize(
        baskets.overlaps().filter(col("in_bulk") >= min_support)
    )
    pairs = tiled_join(ranked.toDF("kind", "first"), frequent_overlaps, "kind")
    pairs = tiled_join(ranked.toDF("other_kind", "last"), pairs, "other_kind")
    itemsets = pairs.filter(col("first") < col("last")).select(
        array("first.item", "last.item").alias("item_set"),
        "last",
        lit(0).alias("copies"),
    )
    return materialize(_match_bulk_baskets(materialize(itemsets), baskets, 2))
