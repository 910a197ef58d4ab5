"""Streaming brute-force detection: flag login attempts after repeated failures for an email."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, explode, floor, lit, lower, when

from tillhouse.functions.dates import format_day, epoch_seconds
from tillhouse.operators.merging import union_all
from tillhouse.operators.ordering import with_preceding_aggregates, preceding_sum
from tillhouse.operators.pruning import prune_by_key_ranges
from tillhouse.operators.skew import skew_join
from tillhouse.plans.bookkeeping import get_max_ids, insert_missing_rows, replace_rows
from tillhouse.plans.relations import customer_key
from tillhouse.plans.users.logins import (
    INVALID_CREDENTIALS,
    build_account_history,
    validate_logins,
)
from tillhouse.plans.users.registry import screen_requests
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import Draft
from tillhouse.streaming.runner import StreamJob

FAILURE_WINDOW = timedelta(minutes=10)
FAILURE_ALERT_THRESHOLD = 5

ALERTS_TABLE = "guessing_alerts"
ATTEMPTS_TABLE = "password_tries"


def with_recent_failures(attempts: DataFrame) -> DataFrame:
    """Add each attempt's count of preceding failures for its email within ``FAILURE_WINDOW``.

    Expects materialized input. A failure adds +1 to a running total when it occurs and -1 when it
    expires, so a burst of any size costs two rows per failure.
    """
    is_failure = ~col("accepted")
    is_expiry = col("lapses")
    ts = col("ts")
    expiry_flags = when(is_failure, lit([False, True])).otherwise(lit([False]))
    events = attempts.withColumn("lapses", explode(expiry_flags)).withColumn(
        "ts", when(is_expiry, ts + lit(FAILURE_WINDOW)).otherwise(ts)
    )
    aggregates = {
        "recent_failures": preceding_sum(
            when(is_expiry, -1).otherwise(is_failure.cast("int"))
        )
    }
    with_counts = with_preceding_aggregates(
        events, ["email"], ["ts", "lapses", "seq"], aggregates, stored=True
    )
    return with_counts.filter(~is_expiry).drop("lapses")


def _get_password_attempts(draft: Draft, batch: DataFrame) -> DataFrame:
    """Return the batch's well-formed attempts with their outcome and ten-minute ``slot``."""
    emails = materialize(batch.select(lower("email").alias("key")).distinct())

    def filter_by_batch_emails(df: DataFrame) -> DataFrame:
        return skew_join(
            df.withColumn("key", lower("email")), emails, "key", "left_semi"
        )

    screened_requests = screen_requests(draft["user_requests"])
    # The account history reads both inputs several times, so materialize to avoid repeated joins.
    requests = materialize(filter_by_batch_emails(screened_requests).drop("key"))
    users = materialize(
        filter_by_batch_emails(draft["shop_users"]).select("id", "email", "role")
    )
    accounts = build_account_history(requests, users)
    slot = floor(epoch_seconds("ts") / FAILURE_WINDOW.seconds).cast("bigint")
    return (
        validate_logins(batch, accounts)
        .filter(col("accepted") | (col("message") == INVALID_CREDENTIALS))
        .select("seq", customer_key(), "ts", "accepted", slot.alias("slot"))
    )


def _find_nearby_attempts(
    new_attempts: DataFrame, stored_attempts: DataFrame, max_slot: int
) -> DataFrame:
    """Return stored attempts within one slot of a new attempt for the same email.

    The ``affected`` column flags those whose failure count may have changed.
    """
    # Stored attempts end at max_slot, so only the start of an in-order batch can match them.
    candidates = new_attempts.filter(col("slot") <= max_slot + 1)
    # An attempt affects its own slot and the next; recounting those also needs the previous slot.
    shifted = candidates.withColumn("shift", explode(lit([-1, 0, 1])))
    slots = materialize(
        shifted.groupBy("email", (col("slot") + col("shift")).alias("slot")).agg(
            bool_or(col("shift") >= 0).alias("affected")
        )
    )
    return materialize(
        skew_join(
            prune_by_key_ranges(stored_attempts, slots, "slot"),
            slots,
            ["email", "slot"],
        )
    )


def update_guessing_alerts(draft: Draft, batch: DataFrame) -> None:
    """Recompute failure counts around each new attempt, however late, and upsert alerts.

    Counts only increase, so alerts never need to be retracted.
    """
    stored_attempts = max_slot = None
    if ATTEMPTS_TABLE in draft:
        stored_attempts, (max_slot,) = draft[ATTEMPTS_TABLE], get_max_ids(
            draft, f"{ATTEMPTS_TABLE}.slot"
        )
    new_attempts = insert_missing_rows(
        draft, ATTEMPTS_TABLE, _get_password_attempts(draft, batch), "seq", batch=batch
    )
    attempts = new_attempts.dropna(subset="slot").withColumn("affected", lit(True))
    if stored_attempts is not None:
        attempts = union_all(
            attempts, _find_nearby_attempts(new_attempts, stored_attempts, max_slot)
        )
    alerts = materialize(
        with_recent_failures(attempts)
        .filter(col("affected") & (col("recent_failures") >= FAILURE_ALERT_THRESHOLD))
        .select("seq", "email", "ts", "recent_failures", "accepted")
    )
    replace_rows(draft, ALERTS_TABLE, alerts.select("seq"), alerts, format_day("ts"))


PASSWORD_GUESSING = StreamJob(
    "login_attempts", ALERTS_TABLE, update_guessing_alerts, shuffles_large_batches=True
)


def password_guessing_stream(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Alert on each login attempt after five failures in ten minutes, and report its outcome."""
    return PASSWORD_GUESSING.replay(spark, source, target)
