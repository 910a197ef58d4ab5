"""Streaming jobs for customer activity: sessionization and trending searches."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    lower,
    trim,
    when,
    window,
)

from tillhouse.functions.dates import format_day, is_within_interval
from tillhouse.model import ORDER, SEARCH
from tillhouse.operators.merging import add_up
from tillhouse.operators.ordering import top_per_group
from tillhouse.plans.bookkeeping import deduplicate_and_record
from tillhouse.plans.relations import customer_key
from tillhouse.sources.snapshots import Draft, list_periods
from tillhouse.streaming.runner import StreamJob

SESSION_GAP = timedelta(minutes=30)
TREND_WINDOW = "24 hours"
TREND_SLIDE = "6 hours"
TREND_LENGTH = 10

SESSIONS_TABLE = "customer_sessions"
TERM_COUNTS_TABLE = "search_counts"
TRENDS_TABLE = "trending_searches"

_COUNT_COLUMNS = ("requests", "searches", "order_requests")


def aggregate_partial_sessions(requests: DataFrame) -> DataFrame:
    """Pre-aggregate each customer's requests into 30-minute tumbling windows.

    The window length equals the session gap, so requests in one window share a session.
    """
    tumbling_window = window("ts", f"{SESSION_GAP.total_seconds():.0f} seconds")
    return (
        requests.groupBy("email", tumbling_window)
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            count("*").alias("requests"),
            count_if(col("route") == SEARCH).alias("searches"),
            count_if(col("route") == ORDER).alias("order_requests"),
        )
        .drop("window")
    )


def join_sessions(stored: DataFrame, pieces: DataFrame) -> DataFrame:
    """Merge stored and partial sessions that overlap or are at most ``SESSION_GAP`` apart."""
    # Each customer has at most two rows per half hour, which bounds the window partition size.
    customer_window = Window.partitionBy("email").orderBy("started_at", "ended_at")
    previous_max_end = F.max("ended_at").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = is_within_interval(
        col("busy_until"), col("started_at"), SESSION_GAP
    )
    return (
        stored.unionByName(pieces)
        .withColumn("busy_until", previous_max_end)
        .withColumn(
            "started_at",
            F.max(when(~is_same_session, col("started_at"))).over(customer_window),
        )
        .groupBy("email", "started_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
    )


def update_sessions(draft: Draft, batch: DataFrame) -> None:
    """Merge new requests into the stored sessions, which are partitioned by end date.

    A session that ended more than ``SESSION_GAP`` before the earliest new request can't change.
    """
    requests = deduplicate_and_record(draft, "session_requests", batch, "request_id")
    lookback_bounds = explode(array("ts", col("ts") - lit(SESSION_GAP))).alias("reach")
    days = list_periods(requests.select(lookback_bounds), format_day("reach"))
    days += [day for day in draft.periods(SESSIONS_TABLE) if days and day > days[0]]
    draft.merge_periods(
        SESSIONS_TABLE,
        aggregate_partial_sessions(requests),
        join_sessions,
        format_day("ended_at"),
        touched=days,
    )


def searched_terms(requests: DataFrame) -> DataFrame:
    """Return non-empty product name searches, with the term lowercased and trimmed."""
    return (
        requests.filter(col("route") == SEARCH)
        .select("request_id", "ts", trim(lower("args.name")).alias("term"))
        .filter(col("term") != "")
    )


def rank_terms(counts: DataFrame) -> DataFrame:
    """Return the top terms per window, ranked by search count descending, then by term."""
    top_terms = top_per_group(
        counts, ["window_start"], [desc("searches"), "term"], TREND_LENGTH
    )
    return top_terms.select("window_start", "position", "term", "searches")


def update_trends(draft: Draft, batch: DataFrame) -> None:
    """Add new searches to the sliding window counts, and re-rank terms in the affected windows."""
    windowed_searches = (
        deduplicate_and_record(draft, "counted_searches", batch, "request_id")
        .select(window("ts", TREND_WINDOW, TREND_SLIDE), "term")
        .select(
            col("window.start").alias("window_start"), "term", lit(1).alias("searches")
        )
    )
    day = format_day("window_start")
    days = list_periods(windowed_searches, day)
    merge = partial(add_up, keys=["window_start", "term"])
    draft.merge_periods(TERM_COUNTS_TABLE, windowed_searches, merge, day, days)
    draft.write_periods(
        TRENDS_TABLE, rank_terms(draft.read_periods(TERM_COUNTS_TABLE, days)), day, days
    )


CUSTOMER_SESSIONS = StreamJob(
    "customer_requests",
    SESSIONS_TABLE,
    update_sessions,
    lambda requests: requests.select("request_id", customer_key(), "ts", "route"),
)
TRENDING_SEARCHES = StreamJob(
    "customer_requests", TRENDS_TABLE, update_trends, searched_terms
)


def customer_sessions_stream(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Sessionize each customer's requests, splitting on inactivity gaps of over 30 minutes."""
    return CUSTOMER_SESSIONS.replay(spark, source, target)


def trending_searches_stream(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain the top ten product search terms per 24-hour window, sliding every six hours."""
    return TRENDING_SEARCHES.replay(spark, source, target)
