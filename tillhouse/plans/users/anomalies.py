"""Anomaly scoring for callers, based on their request patterns.

Each signal counts one kind of suspicious request and compares it with an expected count: the
shop-wide baseline rate times the caller's number of eligible requests. High volume alone, such as a
reseller's, therefore doesn't raise the score. ``targeted`` doesn't measure the caller's own
activity: it counts repeated attempts, by anyone, to register the email address.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    floor,
    greatest,
    lit,
    log,
    lower,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.functions.accounts import normalize_account
from tillhouse.functions.aggregates import total
from tillhouse.functions.checks import null_as_false
from tillhouse.functions.dates import epoch_seconds
from tillhouse.model import DELIVER, ORDER, PAY, Tables
from tillhouse.operators.merging import union_all
from tillhouse.operators.skew import skew_join
from tillhouse.plans.fulfilment.events import parse_order_id
from tillhouse.plans.relations import select_orders, customer_key, deduplicate_entries
from tillhouse.plans.users.registry import is_registration
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import read_snapshot

_EVENT_SIGNALS = ("unknown_orders", "foreign_orders", "wrong_accounts")
SIGNALS = ("retries", "bursts", *_EVENT_SIGNALS, "targeted")

# Allow for normal variation: only counts above this multiple of the baseline rate are scored.
_RATE_TOLERANCE = 1.5
# Smooth the baselines with this many extra zero-rate callers, so one abuser can't dominate them.
_PRIOR_CALLER_COUNT = 10
# Per-minute burst threshold: a fixed allowance plus a multiple of the caller's average rate.
_FREE_PER_MINUTE, _PEAK_FACTOR = 10, 10
_MIN_SPAN_MINUTES = 24 * 60


def _flag_event_signals(shop: Tables) -> DataFrame:
    """Return order events with a boolean flag per signal, null where the signal doesn't apply."""
    event_log = shop["order_events"]
    parsed_order_id = parse_order_id(col("order_id")).alias("order_id")
    retry_key = xxhash64("action", "order_id").alias("aim")
    events = deduplicate_entries(
        event_log, customer_key(), "ts", "action", "account", parsed_order_id, retry_key
    )
    orders = select_orders(shop["shop_orders"], lower("email").alias("owner")).join(
        shop["escrows"].select("order_id", "customer_account"), "order_id", "left"
    )
    is_customer_action = col("action").isin(PAY, DELIVER)
    payer_account = normalize_account(col("customer_account"))
    is_wrong_account = ~null_as_false(
        normalize_account(col("account")) == payer_account
    )
    return skew_join(
        events, orders, "order_id", "left", probe=event_log.select(parsed_order_id)
    ).select(
        "email",
        "ts",
        "aim",
        col("owner").isNull().alias("unknown_orders"),
        when(is_customer_action, col("owner") != col("email")).alias("foreign_orders"),
        when(is_customer_action & payer_account.isNotNull(), is_wrong_account).alias(
            "wrong_accounts"
        ),
    )


def _count_bursts(calls: DataFrame) -> DataFrame:
    """Count ``bursts`` per email and minute: the requests above the caller's burst threshold."""
    minute = floor(epoch_seconds("ts") / 60).cast("bigint").alias("minute")
    minute_counts = materialize(calls.groupBy("email", minute).count())
    first_minute, last_minute = (
        minute_counts.agg(F.min("minute"), F.max("minute")).fillna(0).first()
    )
    avg_rate = F.sum("count") / max(last_minute - first_minute, _MIN_SPAN_MINUTES)
    threshold = ceil(_FREE_PER_MINUTE + _PEAK_FACTOR * avg_rate).alias("allowed")
    busy_minutes = minute_counts.filter(col("count") > _FREE_PER_MINUTE)
    excess = greatest(col("count") - col("allowed"), lit(0)).alias("bursts")
    return skew_join(
        busy_minutes, minute_counts.groupBy("email").agg(threshold), "email"
    ).select("email", excess)


def profile_callers(shop: Tables) -> DataFrame:
    """Count ``requests``, signals and eligible requests (``<signal>_occasions``) per email."""
    # Requests that share a retry key (``aim``) are retries. Searches and status checks have no key.
    order_retry_key = when(col("route") == ORDER, xxhash64("route", "body"))
    account_requests = deduplicate_entries(
        shop["user_requests"], customer_key(), "ts", "action"
    )
    calls = materialize(
        union_all(
            _flag_event_signals(shop),
            deduplicate_entries(
                shop["customer_requests"],
                customer_key(),
                "ts",
                order_retry_key.alias("aim"),
            ),
            account_requests.filter(~is_registration()).withColumn(
                "aim", xxhash64("action")
            ),
        ).select("email", "ts", "aim", *_EVENT_SIGNALS)
    )
    counts = {
        "requests": F.count("*"),
        "bursts_occasions": F.count("*"),
        "retries": greatest(F.count("aim") - 1, lit(0)),
        "retries_occasions": F.count("aim"),
    }
    for signal in _EVENT_SIGNALS:
        counts |= {signal: count_if(signal), f"{signal}_occasions": F.count(signal)}
    registration_counts = (F.count("*") - 1).alias("targeted"), F.count("*").alias(
        "targeted_occasions"
    )
    partial_counts = union_all(
        calls.groupBy("email", "aim").agg(
            *(count.alias(name) for name, count in counts.items())
        ),
        account_requests.filter(is_registration())
        .groupBy("email")
        .agg(*registration_counts),
        _count_bursts(calls),
    )
    totals = (
        total(name).alias(name) for name in partial_counts.drop("email", "aim").columns
    )
    return partial_counts.filter(col("email") != "").groupBy("email").agg(*totals)


def _excess_poisson_deviance(observed: Column, expected: Column) -> Column:
    """Return the Poisson deviance if ``observed`` exceeds ``expected``, otherwise 0."""
    deviance = 2 * (
        observed * log(try_divide(observed, expected)) - (observed - expected)
    )
    return when(observed > expected, greatest(deviance, lit(0.0))).otherwise(0.0)


def _baseline_rate(signal: str) -> Column:
    """Return the smoothed mean of caller rates, unweighted so a heavy abuser can't mask others."""
    rate = try_divide(signal, f"{signal}_occasions").cast("decimal(10,9)")
    return F.sum(rate).cast("double") / (F.count(rate) + _PRIOR_CALLER_COUNT)


def score_callers(profiles: DataFrame) -> DataFrame:
    """Return each caller's counts, anomaly ``score`` in standard deviations and main ``reason``."""
    profiles = materialize(profiles)
    baseline_rates = profiles.agg(
        *(_baseline_rate(name).alias(name) for name in SIGNALS)
    ).first()
    deviances = {
        name: _excess_poisson_deviance(
            col(name),
            col(f"{name}_occasions") * (baseline_rates[name] or 0) * _RATE_TOLERANCE,
        )
        for name in SIGNALS
    }
    scored_signals = (
        struct(deviances[name].alias("by"), lit(name).alias("name")) for name in SIGNALS
    )
    return profiles.select(
        "email",
        "requests",
        *SIGNALS,
        sqrt(sum(deviances.values())).alias("score"),
        when(sum(deviances.values()) > 0, greatest(*scored_signals)["name"]).alias(
            "reason"
        ),
    )


def unusual_callers(spark: SparkSession, source: str) -> DataFrame:
    """Score every caller to detect retry storms, probing and access to other users' orders."""
    return score_callers(profile_callers(read_snapshot(spark, source)))
