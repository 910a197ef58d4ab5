"""Standard sales reports: units per product and the category ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct

from tillhouse.functions.aggregates import total
from tillhouse.functions.statuses import is_complete, is_open
from tillhouse.model import Tables
from tillhouse.operators.merging import union_all
from tillhouse.operators.ordering import with_position
from tillhouse.operators.skew import skew_join
from tillhouse.plans.relations import (
    select_categories,
    get_order_lines,
    get_existing_product_links,
    select_products,
)
from tillhouse.scratch import materialize
from tillhouse.session import map_concurrently
from tillhouse.sources.documents import read_list_document, write_list_document
from tillhouse.sources.snapshots import open_draft, publish, read_snapshot

REPORTS = ("products", "categories")
_DOCUMENT_KEY = "statistics"
_REPORT_COLUMNS = {
    "name": "string",
    "position": "bigint",
    "sold": "bigint",
    "waiting": "bigint",
}


def units_by_name(units: DataFrame, shop: Tables, *group_cols: str) -> DataFrame:
    """Sum ``sold`` and ``waiting`` by ``group_cols`` and product name, for existing products."""
    named_units = units.join(select_products(shop, "name"), "product_id")
    return named_units.groupBy(*group_cols, "name").agg(
        total("sold").alias("sold"), total("waiting").alias("waiting")
    )


def units_ordered(shop: Tables) -> DataFrame:
    """Return units in completed (``sold``) and open (``waiting``) orders per ``product_id``."""
    lines = get_order_lines(shop, shop["shop_orders"], "status")
    return lines.groupBy("product_id").agg(
        total("quantity", is_complete()).alias("sold"),
        total("quantity", is_open()).alias("waiting"),
    )


def product_report(shop: Tables) -> DataFrame:
    """Return ``name, sold, waiting`` for every product that has been ordered."""
    return units_by_name(units_ordered(shop), shop)


def units_sold(shop: Tables) -> DataFrame:
    """Return ``product_id, sold`` for each product id that appears in a completed order."""
    lines = get_order_lines(shop, shop["shop_orders"].filter(is_complete()))
    return lines.groupBy("product_id").agg(total("quantity").alias("sold"))


def units_by_category(sales: DataFrame, shop: Tables, *group_cols: str) -> DataFrame:
    """Sum ``sold`` by ``group_cols`` and ``category_id``, once per product-category link."""
    category_sales = skew_join(
        get_existing_product_links(shop),
        sales,
        "product_id",
        probe=shop["category_product"],
    )
    return category_sales.groupBy(*group_cols, "category_id").agg(
        total("sold").alias("sold")
    )


def units_by_category_name(sales: DataFrame, shop: Tables) -> DataFrame:
    """Return ``name, sold`` for every category name, with 0 for those without sales."""
    category_sales = select_categories(shop).join(
        units_by_category(sales, shop), "category_id", "left"
    )
    return category_sales.groupBy("name").agg(total("sold").alias("sold"))


def rank_categories(units: DataFrame) -> DataFrame:
    """Return ``position, name, sold``, ranked by descending units sold, then by name."""
    ranked = with_position(units, [desc("sold"), "name"], "position")
    return ranked.select("position", "name", "sold")


def category_report(shop: Tables) -> DataFrame:
    """Rank all categories by units sold. A product counts in full in each of its categories."""
    return rank_categories(units_by_category_name(units_sold(shop), shop))


def union_reports(**reports: DataFrame) -> DataFrame:
    """Union reports into one DataFrame, filling missing columns with null."""

    def align_schema(report_name: str, df: DataFrame) -> DataFrame:
        columns = (
            name if name in df.columns else lit(None).cast(data_type).alias(name)
            for name, data_type in _REPORT_COLUMNS.items()
        )
        return df.select(lit(report_name).alias("report"), *columns)

    return union_all(
        *(align_schema(report_name, df) for report_name, df in reports.items())
    )


def product_statistics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the units in completed and open orders for every product that has been ordered."""
    return publish(
        target, product_statistics=product_report(read_snapshot(spark, source))
    )


def category_statistics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish all categories, ranked by their units in completed orders."""
    return publish(
        target, category_statistics=category_report(read_snapshot(spark, source))
    )


def _product_document(units: DataFrame, shop: Tables, path: str) -> DataFrame:
    report = units_by_name(units, shop)
    write_list_document(
        report, struct(*report.columns), col("name"), _DOCUMENT_KEY, path
    )
    element_type = "struct<name: string, sold: bigint, waiting: bigint>"
    return read_list_document(report.sparkSession, path, element_type).select(
        "element.*"
    )


def _category_document(units: DataFrame, shop: Tables, path: str) -> DataFrame:
    report = units_by_category_name(units, shop)
    sort_key = struct((-col("sold")).alias("most_first"), "name")
    write_list_document(report, col("name"), sort_key, _DOCUMENT_KEY, path)
    names = read_list_document(report.sparkSession, path, "string", numbered=True)
    return names.withColumnRenamed("element", "name")


def statistics_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    reports: Sequence[str] = REPORTS,
) -> DataFrame:
    """Publish the sales reports as JSON documents and return the contents read back from them.

    Each document is ``{"statistics": [...]}``. The ``products`` document lists objects with name,
    sold and waiting; the ``categories`` document lists the names in ranking order. Their paths are
    recorded in the target's ``files`` under those two keys.
    """
    writers = {"products": _product_document, "categories": _category_document}
    if not reports or not set(reports) <= writers.keys():
        raise ValueError(
            f"Choose one or both of the reports {REPORTS}, not {reports!r}."
        )
    shop = read_snapshot(spark, source)
    draft = open_draft(spark, target)
    paths = {name: draft.new_file(name, ".json") for name in reports}
    units = materialize(units_ordered(shop))
    contents = map_concurrently(
        spark, lambda name: writers[name](units, shop, paths[name]), paths
    )
    draft.commit()
    return union_reports(**dict(zip(paths, contents)))
