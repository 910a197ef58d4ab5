"""Incrementally update the sales reports and the payout ledger from the status change feed.

Changes can be late, duplicated or out of order. Each job first deduplicates them to the status
transitions not yet seen for an order, and only those update its aggregates.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    min_by,
    when,
)

from tillhouse.functions.aggregates import total
from tillhouse.functions.dates import to_day
from tillhouse.functions.money import split_escrow
from tillhouse.functions.statuses import is_complete
from tillhouse.model import COMPLETE, CREATED
from tillhouse.operators.merging import add_up
from tillhouse.operators.pruning import prune_by_keys
from tillhouse.plans.bookkeeping import ensure_bucketed, insert_missing_rows
from tillhouse.plans.fulfilment.timeline import filter_known_statuses
from tillhouse.plans.relations import get_batch_lines
from tillhouse.plans.sales.statistics import (
    rank_categories,
    units_by_category_name,
    units_by_name,
)
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.snapshots import Draft, list_periods
from tillhouse.streaming.runner import StreamJob

PRODUCT_REPORT_TABLE = "live_product_statistics"
CATEGORY_REPORT_TABLE = "live_category_statistics"
LEDGER_TABLE = "payout_ledger"
DAILY_PAYOUTS_TABLE = "daily_payouts"


def completions(changes: DataFrame) -> DataFrame:
    """Return the status changes that complete an order."""
    return changes.filter(is_complete("new_status")).select(
        "order_id", "change_id", "changed_at"
    )


def _merge_totals(draft: Draft, table: str, changes: DataFrame, key: str) -> DataFrame:
    if table not in draft:
        return changes
    return add_up(draft[table].select(*changes.columns), changes, [key])


def update_product_report(draft: Draft, changes: DataFrame) -> None:
    """Count an order's units as waiting when first seen, and move them to sold on completion."""
    implied_statuses = array_compact(
        array(lit(CREATED), when(is_complete("new_status"), COMPLETE))
    )
    transitions = changes.select(
        "order_id", explode(implied_statuses).alias("status")
    ).distinct()
    new_transitions = insert_missing_rows(
        draft, "counted_steps", transitions, "order_id", "status", batch=changes
    )
    units_ordered = total("quantity", ~is_complete())
    units_sold = total("quantity", is_complete())
    units = (
        get_batch_lines(draft, new_transitions)
        .groupBy("product_id")
        .agg(units_sold.alias("sold"), (units_ordered - units_sold).alias("waiting"))
    )
    deltas = units_by_name(units, draft)
    bucket = ensure_bucketed(draft, PRODUCT_REPORT_TABLE, col("name"))
    if PRODUCT_REPORT_TABLE not in draft:
        draft.write_periods(PRODUCT_REPORT_TABLE, deltas, bucket)
        return
    deltas = materialize(deltas)
    merge = partial(add_up, keys=["name"])
    draft.merge_periods(
        PRODUCT_REPORT_TABLE, deltas, merge, bucket, list_periods(deltas, bucket)
    )


def update_category_report(draft: Draft, completed: DataFrame) -> None:
    """Add units from newly completed orders to the category totals, and re-rank all categories."""
    order_ids = completed.select("order_id").distinct()
    new_completions = insert_missing_rows(
        draft, "counted_completions", order_ids, "order_id", batch=completed
    )
    units_sold = (
        get_batch_lines(draft, new_completions)
        .groupBy("product_id")
        .agg(total("quantity").alias("sold"))
    )
    category_totals = _merge_totals(
        draft, CATEGORY_REPORT_TABLE, units_by_category_name(units_sold, draft), "name"
    )
    draft.write(live_category_statistics=rank_categories(category_totals))


def settle_completions(draft: Draft, completed: DataFrame) -> None:
    """Pay out orders on their first completion, and quarantine those without an escrow."""
    first_completions = completed.groupBy("order_id").agg(
        min_by("changed_at", "change_id").alias("settled_at")
    )
    new_completions = insert_missing_rows(
        draft, "handled_completions", first_completions, "order_id", batch=completed
    )
    escrow_amounts = prune_by_keys(
        draft["escrows"].select("order_id", "amount"), new_completions, "order_id"
    )
    new_completions = materialize(
        new_completions.join(escrow_amounts, "order_id", "left")
    )
    payouts = new_completions.filter(col("amount").isNotNull()).withColumns(
        split_escrow(col("amount"))
    )
    daily_totals = payouts.groupBy(to_day("settled_at").alias("day")).agg(
        count("*").alias("order_count"),
        *(
            F.sum(name).alias(name)
            for name in payouts.drop("order_id", "settled_at").columns
        ),
    )
    missing_escrow = new_completions.filter(col("amount").isNull()).drop("amount")
    run_concurrently(
        draft.spark,
        lambda: draft.append(
            payout_ledger=payouts, completions_without_escrow=missing_escrow
        ),
        lambda: draft.write(
            daily_payouts=_merge_totals(draft, DAILY_PAYOUTS_TABLE, daily_totals, "day")
        ),
    )


PRODUCT_STATISTICS = StreamJob(
    "status_changes",
    PRODUCT_REPORT_TABLE,
    update_product_report,
    lambda changes: filter_known_statuses(changes).select(
        "change_id", "order_id", "new_status"
    ),
)
CATEGORY_STATISTICS = StreamJob(
    "status_changes", CATEGORY_REPORT_TABLE, update_category_report, completions
)
SETTLEMENT = StreamJob("status_changes", LEDGER_TABLE, settle_completions, completions)


def product_statistics_stream(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update the units sold and waiting per product as orders change status."""
    return PRODUCT_STATISTICS.replay(spark, source, target)


def category_statistics_stream(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update the ranking of all categories as orders complete."""
    return CATEGORY_STATISTICS.replay(spark, source, target)


def settlement_stream(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Pay out each order exactly once when its completion arrives, and maintain daily totals."""
    return SETTLEMENT.replay(spark, source, target)
