"""Import catalog feeds. Each feed loads atomically, and existing rows are never modified."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, posexplode, size, struct

from tillhouse.operators.merging import union_all
from tillhouse.operators.ordering import with_position
from tillhouse.operators.skew import skew_join
from tillhouse.plans.bookkeeping import get_max_ids, filter_unprocessed
from tillhouse.plans.catalog.feeds import (
    validate_feeds_sequentially,
    read_lines,
    rejected_feeds,
)
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.snapshots import Draft, open_draft, read_snapshot
from tillhouse.sources.uploads import Uploads, read_folder_uploads, parse_logged_uploads

OUTCOMES_TABLE = "feed_outcomes"

_LINE_KEY = ["feed_id", "line_no"]
_CATEGORY_REF_KEY = ["feed_id", "line_no", "position"]


@dataclass(frozen=True)
class CatalogImport:
    """Per-feed validation results and the rows added by accepted feeds, with lineage columns."""

    verdicts: DataFrame
    products: DataFrame
    categories: DataFrame
    links: DataFrame

    def outcomes(self) -> DataFrame:
        """Return each feed's validation result and the number of rows it adds to each table."""
        product_counts = self.products.groupBy("feed_id").agg(
            count("*").alias("products_added"), F.sum("link_count").alias("links_added")
        )
        category_counts = self.categories.groupBy("feed_id").agg(
            count("*").alias("categories_added")
        )
        return (
            self.verdicts.select("feed_id", "accepted", "message")
            .join(product_counts, "feed_id", "left")
            .join(category_counts, "feed_id", "left")
            .fillna(0)
        )


def plan_import(uploads: Uploads, draft: Draft) -> CatalogImport:
    """Compute the rows the feeds add to the catalog. New IDs continue from each table's maximum."""
    lines, (max_product_id, max_category_id, max_link_id) = run_concurrently(
        draft.spark,
        lambda: read_lines(uploads),
        lambda: get_max_ids(draft, "products", "categories", "category_product"),
    )
    validation_results = materialize(
        validate_feeds_sequentially(uploads.feeds, lines, draft["products"])
    )
    accepted_feeds = validation_results.filter("accepted").select("feed_id")
    accepted_lines = skew_join(
        lines.select(*_LINE_KEY, "name", "price", "categories"),
        accepted_feeds,
        "feed_id",
    )

    lines_with_counts = accepted_lines.withColumn("link_count", size("categories"))
    running_totals = {"links_so_far": "link_count"}
    products = with_position(
        lines_with_counts, _LINE_KEY, "id", after=max_product_id, running=running_totals
    )

    # Assigning IDs materialized the accepted lines, so reusing them avoids another validation join.
    existing_categories = _deduplicate_by_name(
        draft["categories"].withColumn("name_key", lower("name")), "id"
    )
    missing_categories = _deduplicate_by_name(
        _explode_categories(products), *_CATEGORY_REF_KEY
    ).join(existing_categories, "name_key", "left_anti")
    new_categories = with_position(
        missing_categories, _CATEGORY_REF_KEY, "id", after=max_category_id
    )

    category_lookup = union_all(existing_categories, new_categories).select(
        "name_key",
        col("id").alias("category_id"),
        col("name").alias("category_name"),
        col("feed_id").isNotNull().alias("new_category"),
    )
    link_id = (
        max_link_id + col("links_so_far") - col("link_count") + col("position") + 1
    )
    category_refs = _explode_categories(products).select(
        *_CATEGORY_REF_KEY,
        "name_key",
        col("id").alias("product_id"),
        link_id.alias("id")
    )
    return CatalogImport(
        validation_results,
        products,
        new_categories,
        skew_join(category_refs, category_lookup, "name_key"),
    )


def _explode_categories(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per category, with its ``name`` and ``position``."""
    return (
        lines.drop("name")
        .select("*", posexplode("categories").alias("position", "name"))
        .withColumns(
            {"position": col("position").cast("bigint"), "name_key": lower("name")}
        )
    )


def _deduplicate_by_name(df: DataFrame, *order_cols: str) -> DataFrame:
    """Keep the first row per ``name_key``, which determines the canonical spelling of ``name``."""
    first_row = F.min(struct(*order_cols, "name")).alias("first")
    return df.groupBy("name_key").agg(first_row).select("name_key", "first.*")


def _select_new_rows(import_plan: CatalogImport) -> dict[str, DataFrame]:
    return {
        "products": import_plan.products.select("id", "name", "price"),
        "categories": import_plan.categories.select("id", "name"),
        "category_product": import_plan.links.select("id", "product_id", "category_id"),
    }


def apply_feeds(
    draft: Draft, feeds: DataFrame, allow_final_newline: bool = False
) -> CatalogImport:
    """Import unprocessed feeds from the upload log into the draft and quarantine failures."""
    feeds = filter_unprocessed(feeds, "feed_id", draft, OUTCOMES_TABLE)
    import_plan = plan_import(parse_logged_uploads(feeds, allow_final_newline), draft)
    rejected = rejected_feeds(feeds, import_plan.verdicts)
    draft.append(
        **_select_new_rows(import_plan),
        rejected_feeds=rejected,
        feed_outcomes=import_plan.outcomes()
    )
    return import_plan


def apply_feed_files(
    draft: Draft, folder: str, allow_final_newline: bool = False
) -> CatalogImport:
    """Import a folder's files in filename order and record failures in ``rejected_files``.

    A previously imported file is rejected because its product names already exist.
    """
    uploads = read_folder_uploads(draft.spark, folder, allow_final_newline)
    import_plan = plan_import(uploads, draft)
    draft.append(
        **_select_new_rows(import_plan),
        rejected_files=rejected_feeds(uploads.feeds, import_plan.verdicts)
    )
    return import_plan


def catalog_import(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feed_folder: str | None = None,
    allow_final_newline: bool = False,
) -> DataFrame:
    """Import the uploads, publish the updated snapshot and return its product table.

    New products include their source ``feed_id`` and ``line_no``. If ``feed_folder`` is set,
    read its files instead of the source's upload log.
    """
    shop = read_snapshot(spark, source)
    draft = open_draft(spark, target, base=shop)
    if feed_folder:
        import_plan = apply_feed_files(draft, feed_folder, allow_final_newline)
    else:
        import_plan = apply_feeds(draft, shop["catalog_feeds"], allow_final_newline)
    draft.commit()
    return union_all(
        shop["products"], import_plan.products.select("id", "name", "price", *_LINE_KEY)
    )


def catalog_import_links(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    allow_final_newline: bool = False,
) -> DataFrame:
    """Import the uploads, publish the updated snapshot and return the resolved category links."""
    shop = read_snapshot(spark, source)
    draft = open_draft(spark, target, base=shop)
    import_plan = apply_feeds(draft, shop["catalog_feeds"], allow_final_newline)
    draft.commit()
    return import_plan.links.select(
        *_CATEGORY_REF_KEY, "product_id", "category_id", "category_name", "new_category"
    )
