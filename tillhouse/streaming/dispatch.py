"""Streaming dispatch jobs on the status change feed: backlog, alerts and hourly counts."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, window

from tillhouse.functions.checks import null_as_false
from tillhouse.functions.dates import format_month, is_within_interval
from tillhouse.model import COMPLETE, CREATED, PENDING
from tillhouse.operators.merging import add_up, union_all
from tillhouse.operators.pruning import prune_by_keys
from tillhouse.plans.bookkeeping import deduplicate_and_record, replace_rows
from tillhouse.plans.fulfilment.timeline import first_change_to
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.snapshots import Draft, list_periods
from tillhouse.streaming.runner import StreamJob

PICKUP_TIMEOUT = timedelta(hours=72)
ON_TIME_THRESHOLD = timedelta(minutes=60)

BACKLOG_TABLE = "delivery_backlog"
ALERTS_TABLE = "overdue_pickups"
NOT_YET_DUE_TABLE = "pickups_not_yet_due"
HOURLY_COUNTS_TABLE = "status_windows"
_LATEST_CHANGE = "latest_change"


def track_orders(changes: DataFrame) -> DataFrame:
    """Aggregate streaming state per order: creation, first transition and last change times.

    Min and max aggregates are unaffected by out-of-order or duplicate events.
    """
    return changes.groupBy("order_id").agg(
        first_change_to(CREATED).alias("created_at"),
        first_change_to(PENDING, COMPLETE).alias("moved_at"),
        F.max("changed_at").alias("changed_at"),
    )


def update_backlog(draft: Draft, tracked: DataFrame) -> None:
    """Upsert changed orders into the backlog if they await pickup; otherwise delete them."""
    changed_orders = tracked.withColumnRenamed("order_id", "id")
    emails = prune_by_keys(
        draft["shop_orders"].select("id", "email"), changed_orders, "id"
    )
    awaiting_pickup = materialize(
        changed_orders.filter(col("created_at").isNotNull() & col("moved_at").isNull())
        .join(emails, "id", "left")
        .select("id", "email", col("created_at").alias("waiting_since"))
    )
    replace_rows(
        draft,
        BACKLOG_TABLE,
        changed_orders.select("id"),
        awaiting_pickup,
        format_month("waiting_since"),
    )


def update_alerts(draft: Draft, tracked: DataFrame) -> None:
    """Upsert or delete overdue pickup alerts, using the maximum event time as the current time."""
    previous_max_ts = lit(draft.notes.get(_LATEST_CHANGE)).cast("timestamp_ntz")
    max_ts = greatest(F.max("changed_at"), previous_max_ts).cast("string")
    draft.notes[_LATEST_CHANGE] = tracked.agg(max_ts).first()[0]
    is_overdue = null_as_false(
        col("deadline") < lit(draft.notes[_LATEST_CHANGE]).cast("timestamp_ntz")
    )

    changed_ids = tracked.select("order_id")
    deadline = col("created_at") + lit(PICKUP_TIMEOUT)
    at_risk = tracked.filter(
        deadline.isNotNull() & ~null_as_false(col("moved_at") <= deadline)
    ).select("order_id", "created_at", deadline.alias("deadline"), "moved_at")
    if NOT_YET_DUE_TABLE in draft:
        at_risk = union_all(
            at_risk, draft[NOT_YET_DUE_TABLE].join(changed_ids, "order_id", "left_anti")
        )
    month = format_month("created_at")
    run_concurrently(
        draft.spark,
        lambda: replace_rows(
            draft, ALERTS_TABLE, changed_ids, at_risk.filter(is_overdue), month
        ),
        lambda: draft.write(pickups_not_yet_due=at_risk.filter(~is_overdue)),
    )


def update_hourly_counts(draft: Draft, batch: DataFrame) -> None:
    """Add new changes to the hourly counts, and append late arrivals to a side table."""
    changes = deduplicate_and_record(draft, "counted_changes", batch, "change_id")
    is_on_time = is_within_interval(
        col("changed_at"), col("logged_at"), ON_TIME_THRESHOLD
    )
    counts = (
        changes.groupBy(window("changed_at", "1 hour"), "new_status")
        .agg(count_if(is_on_time).alias("on_time"), count_if(~is_on_time).alias("late"))
        .select(
            col("window.start").alias("window_start"), "new_status", "on_time", "late"
        )
    )
    merge = partial(add_up, keys=["window_start", "new_status"])
    months = list_periods(changes, format_month("changed_at"))
    run_concurrently(
        draft.spark,
        lambda: draft.merge_periods(
            HOURLY_COUNTS_TABLE, counts, merge, format_month("window_start"), months
        ),
        lambda: draft.append(late_changes=changes.filter(~is_on_time)),
    )


DELIVERY_BACKLOG = StreamJob(
    "status_changes", BACKLOG_TABLE, update_backlog, track=track_orders
)
OVERDUE_PICKUPS = StreamJob(
    "status_changes", ALERTS_TABLE, update_alerts, track=track_orders
)
STATUS_WINDOWS = StreamJob("status_changes", HOURLY_COUNTS_TABLE, update_hourly_counts)


def delivery_backlog_stream(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain the delivery backlog, adding orders on creation and removing them on pickup."""
    return DELIVERY_BACKLOG.replay(spark, source, target)


def overdue_pickups_stream(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Raise an alert for every order that no courier picks up within 72 hours."""
    return OVERDUE_PICKUPS.replay(spark, source, target)


def status_windows_stream(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count status changes per event-time hour, counting those over an hour late separately."""
    return STATUS_WINDOWS.replay(spark, source, target)
