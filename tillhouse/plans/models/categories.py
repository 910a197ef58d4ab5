"""Product category suggestions based on name tokens and price band.

Each feature's weight for a category is the squared, smoothed share of training products with that
feature that belong to the category. Squaring lets a highly predictive token outweigh many
ambiguous ones.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    lower,
    regexp_extract_all,
    struct,
)

from tillhouse.model import Tables
from tillhouse.operators.ordering import top_per_group
from tillhouse.operators.regression import log_scale
from tillhouse.operators.sizes import estimate_task_count, choose_partition_count
from tillhouse.operators.skew import skew_join
from tillhouse.plans.models.saved import saved_model
from tillhouse.plans.relations import get_category_memberships, select_products
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import Draft, Snapshot, read_snapshot

NUM_SUGGESTIONS = 3
# Products whose id is a multiple of this value are held out of training for evaluation.
HOLDOUT_MODULUS = 5

_PRIOR_PRODUCTS = 3
# Weights are fixed-point integers so that sums and ties are deterministic across runs.
_FIXED_POINT_SCALE = 10**9
# Feature shared by all products. It acts as a prior based on category size.
_BIAS_FEATURE = "#any"


def _explode_features() -> Column:
    tokens = regexp_extract_all(lower("name"), lit(r"[\p{L}\p{M}\p{N}]+|\p{So}"), 0)
    price_band = concat(lit("#price "), floor(log_scale("price") * 2).cast("string"))
    features = array_union(tokens, array(price_band, lit(_BIAS_FEATURE)))
    return explode(features).alias("clue")


def train_category_model(draft: Draft, products: DataFrame, labels: DataFrame) -> None:
    """Fit feature weights on products and their distinct ``labels``; save as ``category_votes``."""
    features = materialize(products.select("product_id", _explode_features()))
    feature_counts = features.groupBy("clue").agg(count("*").alias("bearers"))
    cooccurrences = (
        skew_join(labels, features, "product_id").groupBy("clue", "category_id").count()
    )
    share = col("count") / (col("bearers") + _PRIOR_PRODUCTS)
    weight = (share**2 * _FIXED_POINT_SCALE).cast("bigint").alias("weight")
    feature_stats = skew_join(cooccurrences, feature_counts, "clue", probe=features)
    draft.write(category_votes=feature_stats.select("clue", "category_id", weight))


def suggest_categories(model: Snapshot, products: DataFrame) -> DataFrame:
    """Return the top three categories for each ``product_id, name, price`` row.

    Every product is scored against every category, so the number of product-category pairs
    determines the partition count for the aggregation.
    """
    weights = model["category_votes"]
    num_pairs = products.count() * weights.filter(col("clue") == _BIAS_FEATURE).count()
    num_partitions = max(
        choose_partition_count(products),
        estimate_task_count(products.sparkSession, num_pairs),
    )
    weights_by_feature = materialize(
        weights.groupBy("clue").agg(
            collect_list(struct("category_id", "weight")).alias("votes")
        )
    )
    scores = (
        skew_join(
            products.select("product_id", _explode_features()),
            weights_by_feature,
            "clue",
        )
        .repartition(num_partitions, "product_id")
        .select("product_id", inline("votes"))
        .groupBy("product_id", "category_id")
        .agg((F.sum("weight") / _FIXED_POINT_SCALE).alias("score"))
    )
    top_categories = top_per_group(
        scores, ["product_id"], [desc("score"), "category_id"], NUM_SUGGESTIONS
    )
    return top_categories.select("product_id", "position", "category_id", "score")


def _training_labels(tables: Tables) -> DataFrame:
    labels = get_category_memberships(tables).drop("category_name")
    return materialize(labels.filter(col("product_id") % HOLDOUT_MODULUS != 0))


def category_suggestion(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Suggest three categories for each product that is uncategorized or in the 20% holdout set.

    Set ``model`` to the target of an earlier run to reuse its model and skip training.
    """
    tables = read_snapshot(spark, source)
    products = select_products(tables, "name", "price")
    labels = _training_labels(tables)
    train_ids = labels.select("product_id").distinct()
    train_products = products.join(train_ids, "product_id", "left_semi")
    fitted_model = saved_model(
        spark,
        model,
        target,
        lambda draft: train_category_model(draft, train_products, labels),
    )
    return suggest_categories(
        fitted_model, products.join(train_ids, "product_id", "left_anti")
    )
