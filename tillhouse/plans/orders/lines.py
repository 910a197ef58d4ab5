"""Order line fact table and line-level data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by

from tillhouse.functions.checks import first_matching_rule
from tillhouse.functions.dates import in_month, format_month, month_start
from tillhouse.functions.money import line_amount
from tillhouse.model import Tables
from tillhouse.operators.ordering import with_preceding_aggregates, preceding_sum
from tillhouse.operators.skew import flag_matches, skew_join
from tillhouse.plans.relations import (
    select_orders,
    customer_key,
    select_products,
    with_categories,
)
from tillhouse.sources.snapshots import open_draft, read_snapshot

FACT_TABLE = "order_line_facts"


def check_line_integrity(tables: Tables) -> DataFrame:
    """Add the referential integrity flags ``has_order`` and ``has_product`` to every order line."""
    lines = tables["order_product"]
    flagged_lines = flag_matches(
        lines, select_orders(tables["shop_orders"]), "order_id", "has_order"
    )
    return flag_matches(
        flagged_lines, select_products(tables), "product_id", "has_product", probe=lines
    )


def find_orphans(tables: Tables) -> DataFrame:
    """Return the lines whose order or product is missing, with a ``reason`` column."""
    reason = first_matching_rule(
        (~col("has_order"), "missing_order"), (~col("has_product"), "missing_product")
    )
    columns = tables["order_product"].columns
    return (
        check_line_integrity(tables)
        .select(*columns, reason.alias("reason"))
        .dropna(subset="reason")
    )


def denormalize_lines(tables: Tables, month: str | None = None) -> DataFrame:
    """Number the lines within each order and join them to their order and product.

    If ``month`` is given, only orders created in that month are included.
    """
    orders = tables["shop_orders"]
    lines = tables["order_product"]
    if month:
        orders = orders.filter(in_month("created_at", month))
        lines = skew_join(lines, select_orders(orders), "order_id", "left_semi")
    numbered_lines = with_preceding_aggregates(
        lines,
        ["order_id"],
        ["id"],
        {"line_no": preceding_sum(lit(1))},
        stored=not month,
    )
    headers = select_orders(
        orders, "status", customer_key(), month_start("created_at").alias("month")
    )
    product_details = with_categories(select_products(tables, "name", "price"), tables)
    lines_with_headers = skew_join(
        numbered_lines, headers, "order_id", probe=tables["order_product"]
    )
    return skew_join(
        lines_with_headers, product_details, "product_id", probe=tables["order_product"]
    ).select(
        col("id").alias("line_id"),
        "order_id",
        "line_no",
        "product_id",
        "name",
        "quantity",
        line_amount(col("quantity"), col("price")).alias("amount"),
        "status",
        "email",
        "month",
        "categories",
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Find products listed more than once in an order, with the units its history omits."""
    return (
        lines.groupBy("order_id", "product_id")
        .agg(
            count("*").alias("line_count"),
            min_by("quantity", "id").alias("shown_quantity"),
            F.sum("quantity").alias("total_quantity"),
        )
        .filter(col("line_count") > 1)
        .withColumn("hidden_quantity", col("total_quantity") - col("shown_quantity"))
    )


def order_line_facts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Publish the denormalized order lines, partitioned by month, and quarantine orphans.

    If ``month`` is given (e.g. ``2025-03``), only that partition is overwritten.
    """
    tables = read_snapshot(spark, source)
    draft = open_draft(spark, target)
    months_to_overwrite = [month] if month else None
    draft.write_periods(
        FACT_TABLE,
        denormalize_lines(tables, month),
        format_month("month"),
        months_to_overwrite,
    )
    draft.write(orphan_lines=find_orphans(tables))
    return draft.commit()[FACT_TABLE]


def repeated_order_lines(spark: SparkSession, source: str) -> DataFrame:
    """Find orders with duplicate products, whose history shows fewer units than were charged."""
    return find_duplicate_lines(read_snapshot(spark, source)["order_product"])
