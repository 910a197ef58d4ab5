"""Sales metrics derived from the status change feed rather than the stored order statuses."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit

from tillhouse.functions.aggregates import total
from tillhouse.functions.checks import null_as_false
from tillhouse.functions.dates import to_day, in_month, format_month
from tillhouse.functions.statuses import is_complete
from tillhouse.model import Tables
from tillhouse.operators.merging import add_up, explode_rows, union_all
from tillhouse.operators.pruning import prune_by_keys
from tillhouse.plans.bookkeeping import read_new_entries
from tillhouse.plans.fulfilment.timeline import compute_milestones
from tillhouse.plans.relations import get_batch_lines, join_order_lines
from tillhouse.plans.sales.statistics import units_by_name
from tillhouse.scratch import new_scratch_path
from tillhouse.sources.snapshots import (
    Draft,
    open_draft,
    list_periods,
    read_published,
    read_snapshot,
)

QUARTER_STARTS = (
    date(2025, 1, 1),
    date(2025, 4, 1),
    date(2025, 7, 1),
    date(2025, 10, 1),
)

SALES_TABLE = "product_sales"
DELIVERIES_TABLE = "delivery_days"
MERGED_LOADS_TABLE = "merged_loads"
MERGED_FILES_TABLE = "sales_feed_files"
_SALES_SCHEMA = "product_id bigint, day date, units bigint, order_count bigint"


def product_report_as_of(tables: Tables, dates: Sequence[date]) -> DataFrame:
    """Build the point-in-time product report as of the start of each date."""
    milestones = compute_milestones(tables["status_changes"]).select(
        "order_id",
        least("created_at", "picked_up_at", "completed_at").alias("known_at"),
        "completed_at",
    )
    was_complete = null_as_false(to_day("completed_at") < col("as_of"))
    units = (
        join_order_lines(tables, milestones)
        .withColumn("as_of", explode(lit(sorted(set(dates)))))
        .filter(to_day("known_at") < col("as_of"))
        .groupBy("as_of", "product_id")
        .agg(
            total("quantity", was_complete).alias("sold"),
            total("quantity", ~was_complete).alias("waiting"),
        )
    )
    return units_by_name(units, tables, "as_of")


def _find_delivery_updates(load: DataFrame, draft: Draft) -> DataFrame:
    """Find orders whose delivery ``day`` in this load is new or earlier than the stored one."""
    completions = load.filter(is_complete("new_status"))
    null_previous_day = lit(None).cast("date").alias("day_before")
    deliveries = completions.select(
        "order_id", to_day("changed_at").alias("day"), null_previous_day
    )
    if DELIVERIES_TABLE in draft:
        existing = prune_by_keys(draft[DELIVERIES_TABLE], completions, "order_id")
        deliveries = union_all(
            deliveries, existing.select("order_id", col("day").alias("day_before"))
        )
    return (
        deliveries.groupBy("order_id")
        .agg(F.min("day").alias("day"), F.min("day_before").alias("day_before"))
        .filter(col("day_before").isNull() | (col("day") < col("day_before")))
    )


def merge_load(draft: Draft, tables: Tables, load: DataFrame) -> None:
    """Merge any batch of status changes into the draft's units delivered per product and day.

    The merge is idempotent: an order that is already counted is reapplied only if its delivery day
    changes. Only the affected month partitions are rewritten.
    """
    delivery_updates = draft.append(delivery_days=_find_delivery_updates(load, draft))[
        DELIVERIES_TABLE
    ]
    signed_days = explode_rows(
        {"day": col("day"), "sign": lit(1)}, {"day": col("day_before"), "sign": lit(-1)}
    )
    adjustments = delivery_updates.select("order_id", signed_days).dropna()
    sales_deltas = (
        get_batch_lines(tables, adjustments)
        .groupBy("product_id", "day", "order_id", "sign")
        .agg(F.sum(col("quantity") * col("sign")).alias("units"))
        .select(
            "product_id",
            "day",
            "units",
            col("sign").cast("bigint").alias("order_count"),
        )
    )

    def apply_deltas(existing: DataFrame, deltas: DataFrame) -> DataFrame:
        return add_up(existing, deltas, ["product_id", "day"]).filter(
            col("order_count") > 0
        )

    month = format_month("day")
    draft.merge_periods(
        SALES_TABLE,
        sales_deltas,
        apply_deltas,
        month,
        touched=list_periods(adjustments, month),
    )


def product_statistics_as_of(
    spark: SparkSession, source: str, dates: Sequence[date] = QUARTER_STARTS
) -> DataFrame:
    """Rebuild the product report as of past dates from the status change feed."""
    return product_report_as_of(read_snapshot(spark, source), dates)


def product_sales_incremental(
    spark: SparkSession, source: str, target: str | None = None, load: str | None = None
) -> DataFrame:
    """Incrementally update the units delivered per product and day, one load at a time.

    A load is the changes logged in one calendar month. Each is committed together with its row
    count. Later runs look for loads only in the feed's new files, and process those that are new
    or have grown, oldest first. Pass ``load`` (e.g. ``2025-03``) to read and merge only that month.
    """
    tables = read_snapshot(spark, source)
    published = read_published(spark, target or new_scratch_path(spark))
    months, new_files = [load], None
    if not load:
        new_entries, new_files = read_new_entries(
            tables, "status_changes", published, MERGED_FILES_TABLE
        )
        months = list_periods(new_entries, format_month("logged_at"))
    month_filter = reduce(
        or_, (in_month("logged_at", month) for month in months), lit(False)
    )
    feed = tables["status_changes"]
    row_counts = dict(
        feed.filter(month_filter).groupBy(format_month("logged_at")).count().collect()
    )
    merged_counts = published.notes.get(MERGED_LOADS_TABLE, {})
    pending_months = [
        month
        for month in months
        if load or merged_counts.get(month) != row_counts[month]
    ]

    for month in pending_months:
        draft = open_draft(spark, published.folder)
        merge_load(draft, tables, feed.filter(in_month("logged_at", month)))
        merged_counts = draft.notes[MERGED_LOADS_TABLE] = {
            **merged_counts,
            month: row_counts.get(month, 0),
        }
        if new_files is not None and month == pending_months[-1]:
            draft.append(**{MERGED_FILES_TABLE: new_files})
        published = draft.commit()
    if SALES_TABLE not in published:
        return spark.createDataFrame([], _SALES_SCHEMA)
    return published[SALES_TABLE]
