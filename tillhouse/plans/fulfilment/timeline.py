"""Status history and time-based metrics derived from the status change feed.

Changes may be late, duplicated or missing. To tolerate this, all calculations are based on the
earliest timestamp for each order and status.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lead,
    least,
    lit,
    lower,
    min_by,
    row_number,
    struct,
    when,
)

from tillhouse.functions.checks import null_as_false
from tillhouse.functions.dates import to_day, format_month, month_start, seconds_between
from tillhouse.functions.statuses import status_rank
from tillhouse.model import COMPLETE, CREATED, PENDING, STATUSES, Tables
from tillhouse.operators.calendar import fill_missing_days
from tillhouse.operators.merging import explode_rows, union_all
from tillhouse.operators.ordering import (
    exact_quantiles,
    with_preceding_aggregates,
    preceding_sum,
)
from tillhouse.operators.pruning import prune_by_key_ranges
from tillhouse.plans.bookkeeping import replace_rows, read_new_entries
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import open_draft, read_snapshot

HISTORY_TABLE = "order_status_history"
MERGED_FILES_TABLE = "history_feed_files"

STAGES = {
    "to_pick_up": ("created_at", "picked_up_at"),
    "to_deliver": ("picked_up_at", "completed_at"),
    "total": ("created_at", "completed_at"),
}
PERCENTILES = {
    f"p{percent}_seconds": Fraction(percent, 100) for percent in (50, 90, 99)
}


def filter_known_statuses(changes: DataFrame) -> DataFrame:
    """Keep only changes to one of the three known statuses."""
    return changes.filter(col("new_status").isin(*STATUSES))


def first_change_to(*statuses: str) -> Column:
    """Return an aggregate expression for the earliest change time to any of ``statuses``."""
    return F.min(when(col("new_status").isin(*statuses), col("changed_at")))


def compute_milestones(changes: DataFrame) -> DataFrame:
    """Compute when each order first reached each status (null if never) and last changed."""
    return (
        filter_known_statuses(changes)
        .groupBy("order_id")
        .agg(
            first_change_to(CREATED).alias("created_at"),
            first_change_to(PENDING).alias("picked_up_at"),
            first_change_to(COMPLETE).alias("completed_at"),
            F.max("changed_at").alias("last_changed_at"),
        )
    )


def build_status_intervals(changes: DataFrame) -> DataFrame:
    """Build one SCD Type 2 validity interval per order and status."""
    interval_starts = (
        filter_known_statuses(changes)
        .groupBy("order_id", col("new_status").alias("status"))
        .agg(F.min("changed_at").alias("valid_from"))
    )
    # After the aggregation, each window partition has at most three rows.
    order_window = Window.partitionBy("order_id").orderBy(
        "valid_from", status_rank("status")
    )
    return interval_starts.select(
        "order_id",
        "status",
        row_number().over(order_window).alias("version"),
        "valid_from",
        lead("valid_from").over(order_window).alias("valid_to"),
    ).withColumn("is_current", col("valid_to").isNull())


def compute_interval_upserts(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the intervals to insert or update in ``history`` for a stored batch of changes.

    Handles late and duplicate changes.
    """
    changed_ids = changes.select("order_id").distinct()
    existing = prune_by_key_ranges(history, changes, "order_id").join(
        changed_ids, "order_id", "left_semi"
    )
    existing_changes = existing.select(
        "order_id",
        col("status").alias("new_status"),
        col("valid_from").alias("changed_at"),
    )
    return build_status_intervals(union_all(existing_changes, changes)).subtract(
        existing
    )


def lead_times(changes: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of each stage's duration, by stage start month."""
    stages = explode_rows(
        *(
            {"stage": lit(stage), "start": col(start), "end": col(end)}
            for stage, (start, end) in STAGES.items()
        )
    )
    seconds = floor(seconds_between(col("start"), col("end"))).cast("bigint")
    durations = (
        compute_milestones(changes)
        .select(stages)
        .filter(col("end") >= col("start"))
        .select(month_start("start").alias("month"), "stage", seconds.alias("seconds"))
    )
    summary = exact_quantiles(durations, ["month", "stage"], "seconds", PERCENTILES)
    return summary.withColumnsRenamed({"rows": "order_count", "mean": "mean_seconds"})


def daily_backlog(changes: DataFrame) -> DataFrame:
    """Count the orders in each status at the end of every day."""
    # When an order first reached this step or a later one. last_changed only extends the date range.
    steps = {
        "known": least("created_at", "picked_up_at", "completed_at"),
        "picked_up": least("picked_up_at", "completed_at"),
        "completed": col("completed_at"),
        "last_changed": col("last_changed_at"),
    }
    daily_counts = (
        compute_milestones(changes)
        .select(
            explode_rows(*({"step": lit(step), "at": ts} for step, ts in steps.items()))
        )
        .dropna()
        .groupBy(to_day("at").alias("day"))
        .agg(*(count_if(col("step") == step).alias(step) for step in steps))
    )
    # The unpartitioned window is safe because there is only one row per day.
    cumulative = {step: F.sum(step).over(Window.orderBy("day")) for step in steps}
    return fill_missing_days(daily_counts).select(
        "day",
        (cumulative["known"] - cumulative["picked_up"]).alias("awaiting_courier"),
        (cumulative["picked_up"] - cumulative["completed"]).alias("in_delivery"),
        cumulative["completed"].alias("completed"),
    )


def courier_trips(tables: Tables) -> DataFrame:
    """Return orders picked up by a known courier, with trip start, trip end and escrow amount."""
    escrows = tables["escrows"].select(
        "order_id", lower("courier_account").alias("courier_account"), "amount"
    )
    milestones = compute_milestones(tables["status_changes"]).select(
        "order_id", "picked_up_at", "completed_at"
    )
    return milestones.join(escrows, "order_id").dropna(
        subset=["courier_account", "picked_up_at"]
    )


def peak_loads(tables: Tables) -> DataFrame:
    """Compute each courier's trip counts, peak concurrent trips and when the peak first occurred."""
    start = col("picked_up_at")
    end = col("completed_at")
    load_deltas = (
        courier_trips(tables)
        .filter(~null_as_false(end <= start))
        .select(
            "courier_account",
            explode_rows(
                {"at": start, "change": lit(1)}, {"at": end, "change": lit(-1)}
            ),
        )
        .dropna()
        .groupBy("courier_account", "at")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("started"),
        )
    )
    loads = with_preceding_aggregates(
        load_deltas,
        ["courier_account"],
        ["at"],
        {"before": preceding_sum(col("change"))},
    )
    load = col("before") + col("change")
    peak = struct(load.alias("peak_load"), col("at").alias("peak_at"))
    return (
        loads.groupBy("courier_account")
        .agg(
            F.sum("started").alias("trips"),
            F.sum("change").alias("open_trips"),
            min_by(peak, struct(-load, "at")).alias("peak"),
        )
        .select("courier_account", "trips", "open_trips", "peak.*")
    )


def order_status_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the order status history, merging the change feed into any existing history.

    A merge reads only new feed files and rewrites only the months with changed intervals.
    """
    draft = open_draft(spark, target)
    month = format_month("valid_from")
    tables = read_snapshot(spark, source)
    changes, new_files = read_new_entries(
        tables, "status_changes", draft, MERGED_FILES_TABLE
    )
    if HISTORY_TABLE in draft:
        upserts = materialize(compute_interval_upserts(draft[HISTORY_TABLE], changes))
        replace_rows(
            draft, HISTORY_TABLE, upserts.select("order_id", "status"), upserts, month
        )
    else:
        draft.write_periods(HISTORY_TABLE, build_status_intervals(changes), month)
    draft.append(**{MERGED_FILES_TABLE: new_files})
    return draft.commit()[HISTORY_TABLE]


def fulfilment_lead_times(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly pickup and delivery lead times."""
    return lead_times(read_snapshot(spark, source)["status_changes"])


def backlog_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Report end-of-day counts of orders awaiting a courier, in delivery and completed."""
    return daily_backlog(read_snapshot(spark, source)["status_changes"])


def courier_peak_load(spark: SparkSession, source: str) -> DataFrame:
    """Report the maximum number of concurrent deliveries for each courier."""
    return peak_loads(read_snapshot(spark, source))
