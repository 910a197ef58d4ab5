"""Count distinct orders per category.

Distinct counts aren't additive across products, so each line must fan out to every category of its
product. For a best seller linked to every category, that would multiply the largest table by the
number of categories. Such *high-fanout* products are therefore aggregated before the category join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.aggregates import set_fingerprint
from tillhouse.model import Tables
from tillhouse.operators.merging import union_all
from tillhouse.operators.skew import skew_join
from tillhouse.scratch import materialize

# Products with more category links than this are treated as high-fanout.
HIGH_FANOUT_THRESHOLD = 16


def split_by_fanout(
    memberships: DataFrame, tables: Tables
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``product_id, category_id`` pairs into those of low-fanout and high-fanout products.

    The second result is ``None`` if there are no high-fanout products.
    """
    links = tables["category_product"]
    high_fanout_products = (
        links.groupBy("product_id").count().filter(col("count") > HIGH_FANOUT_THRESHOLD)
    )
    if high_fanout_products.isEmpty():
        return memberships, None
    high_fanout_products = materialize(high_fanout_products)
    low_fanout = skew_join(
        memberships, high_fanout_products, "product_id", "left_anti", probe=links
    )
    return low_fanout, materialize(
        skew_join(
            memberships, high_fanout_products, "product_id", "left_semi", probe=links
        )
    )


def count_orders(
    lines: DataFrame, period_col: str, memberships: DataFrame, tables: Tables
) -> DataFrame:
    """Count distinct orders, returning ``category_id, <period_col>, order_count``.

    ``memberships`` must hold distinct product-category pairs. Orders with the same set of
    high-fanout products (``mix``) are counted as a group in all categories of that set, and
    individually in any additional categories of their other products.
    """
    low_fanout, high_fanout = split_by_fanout(memberships, tables)
    stored_lines = tables["order_product"]
    partial_counts = (
        skew_join(lines, low_fanout, "product_id", probe=stored_lines)
        .select("order_id", period_col, "category_id", lit(1).alias("count"))
        .distinct()
    )
    if high_fanout is not None:
        high_fanout_products = high_fanout.select("product_id").distinct()
        high_fanout_lines = skew_join(
            lines, high_fanout_products, "product_id", "left_semi", probe=stored_lines
        )
        high_fanout_lines = materialize(
            high_fanout_lines.select("order_id", period_col, "product_id").distinct()
        )
        mix_fingerprint = set_fingerprint("product_id").alias("mix")
        order_mixes = materialize(
            high_fanout_lines.groupBy("order_id", period_col).agg(mix_fingerprint)
        )
        mix_products = skew_join(
            high_fanout_lines, order_mixes.drop(period_col), "order_id"
        ).select("mix", "product_id")
        mix_categories = skew_join(
            mix_products.distinct(), high_fanout, "product_id"
        ).select("mix", "category_id")
        mix_categories = materialize(mix_categories.distinct())
        counts_with_mix = skew_join(
            partial_counts,
            order_mixes.drop(period_col),
            "order_id",
            "left",
            probe=stored_lines,
        )
        partial_counts = union_all(
            skew_join(
                order_mixes.groupBy("mix", period_col).count(), mix_categories, "mix"
            ),
            skew_join(
                counts_with_mix, mix_categories, ["mix", "category_id"], "left_anti"
            ),
        )
    return partial_counts.groupBy("category_id", period_col).agg(
        F.sum("count").alias("order_count")
    )
