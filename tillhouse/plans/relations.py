"""Common joins and projections over the shop's tables.

Tables are exported independently, so any foreign key may reference a missing row. Such keys have
no match in a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    lower,
    sort_array,
)

from tillhouse.model import LOG_KEYS, Tables
from tillhouse.operators.pruning import prune_by_key_ranges
from tillhouse.operators.skew import skew_join


def customer_key() -> Column:
    """Return ``email`` normalized as the customer key: lowercased but not trimmed."""
    return lower("email").alias("email")


def select_products(tables: Tables, *columns: str | Column) -> DataFrame:
    """Select ``product_id`` and the given columns from the products table."""
    return tables["products"].select(col("id").alias("product_id"), *columns)


def select_categories(tables: Tables, name_alias: str = "name") -> DataFrame:
    """Select ``category_id`` and the category name, aliased as ``name_alias``."""
    return tables["categories"].select(
        col("id").alias("category_id"), col("name").alias(name_alias)
    )


def select_orders(orders: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``order_id`` and the given columns from ``orders``."""
    return orders.select(col("id").alias("order_id"), *columns)


def join_order_lines(tables: Tables, orders: DataFrame) -> DataFrame:
    """Join ``orders`` to their lines on ``order_id``, adding ``line_id, product_id, quantity``.

    ``line_id`` lets a downstream join salt otherwise identical lines. If it is unused, column
    pruning drops it from the scan.
    """
    return skew_join(tables["order_product"], orders, "order_id").withColumnRenamed(
        "id", "line_id"
    )


def get_batch_lines(tables: Tables, batch: DataFrame) -> DataFrame:
    """Like :func:`join_order_lines` for a stored batch of recent orders; older lines aren't read."""
    recent_lines = prune_by_key_ranges(tables["order_product"], batch, "order_id")
    return skew_join(recent_lines, batch, "order_id").withColumnRenamed("id", "line_id")


def get_order_lines(
    tables: Tables, orders: DataFrame, *columns: str | Column
) -> DataFrame:
    """Return the lines of the given ``shop_orders`` rows, with the given order columns."""
    return join_order_lines(tables, select_orders(orders, *columns))


def with_order_sizes(orders: DataFrame, tables: Tables) -> DataFrame:
    """Add ``lines`` and ``units`` counts to each order. Both are null for orders without lines."""
    sizes = (
        tables["order_product"]
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            F.sum(col("quantity").cast("double")).alias("units"),
        )
    )
    return orders.join(sizes, "order_id", "left")


def get_existing_product_links(tables: Tables) -> DataFrame:
    """Return the ``category_product`` rows whose product exists, including duplicate pairs."""
    return skew_join(
        tables["category_product"], select_products(tables), "product_id", "left_semi"
    )


def get_category_memberships(tables: Tables) -> DataFrame:
    """Return distinct ``product_id, category_id, category_name`` rows for existing categories."""
    links = tables["category_product"]
    memberships = links.select("product_id", "category_id").distinct()
    return skew_join(
        memberships,
        select_categories(tables, "category_name"),
        "category_id",
        probe=links,
    )


def with_categories(products: DataFrame, tables: Tables) -> DataFrame:
    """Add ``categories``, a sorted and possibly empty array of names, for each ``product_id``."""
    category_names = (
        get_category_memberships(tables)
        .groupBy("product_id")
        .agg(sort_array(collect_set("category_name")).alias("categories"))
    )
    categories_or_empty = coalesce("categories", array().cast("array<string>"))
    return products.join(category_names, "product_id", "left").withColumn(
        "categories", categories_or_empty
    )


def deduplicate_entries(log: DataFrame, *columns: str | Column) -> DataFrame:
    """Select a log's key and the given columns, dropping duplicates caused by redelivery."""
    key = next(name for name in log.columns if name in LOG_KEYS.values())
    return log.select(key, *columns).distinct()
