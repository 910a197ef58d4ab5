"""Daily validation outcomes for uploads, orders, events and account requests."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_replace

from tillhouse.functions.aggregates import safe_divide
from tillhouse.functions.checks import first_matching_rule
from tillhouse.functions.dates import to_day
from tillhouse.model import Tables
from tillhouse.operators.merging import union_all
from tillhouse.plans.catalog.feeds import (
    NAME_TAKEN,
    validate_feeds_independently,
    read_lines,
)
from tillhouse.plans.fulfilment.events import validate_events
from tillhouse.plans.orders.requests import validate_orders
from tillhouse.plans.users.registry import (
    is_deletion,
    validate_account_requests,
    is_registration,
    screen_requests,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.snapshots import read_snapshot
from tillhouse.sources.uploads import parse_logged_uploads


def normalize_outcome_message(message: Column) -> Column:
    """Replace product names and numbers with placeholders so that errors can be grouped."""
    is_name_conflict = message.rlike(r"(?s)\A" + re.escape(NAME_TAKEN) % ".*" + r"\z")
    return first_matching_rule(
        (message.isNull(), "accepted"), (is_name_conflict, NAME_TAKEN % "NAME")
    ).otherwise(regexp_replace(message, "[0-9]+", "N"))


def summarize_outcomes(shop: Tables) -> DataFrame:
    """Validate each kind of entry independently against the store; count by day, kind, outcome."""
    account_requests = screen_requests(shop["user_requests"])
    users = shop["shop_users"]
    feeds = shop["catalog_feeds"]
    uploads, orders, events, registrations, deletions = run_concurrently(
        feeds.sparkSession,
        lambda: validate_feeds_independently(
            feeds, read_lines(parse_logged_uploads(feeds)), shop["products"]
        ),
        lambda: validate_orders(shop["customer_requests"], shop["products"]),
        lambda: validate_events(shop["order_events"].drop("email"), shop),
        lambda: validate_account_requests(
            account_requests.filter(is_registration()), users
        ),
        lambda: validate_account_requests(
            account_requests.filter(is_deletion()), users
        ),
    )
    results_by_kind = [
        (
            lit("upload"),
            uploads.join(feeds.withColumnRenamed("uploaded_at", "ts"), "feed_id"),
        ),
        (lit("order"), orders),
        (col("action"), events),
        (lit("register"), registrations),
        (lit("delete"), deletions),
    ]
    outcomes = union_all(
        *(
            results.select("ts", kind.alias("kind"), "message")
            for kind, results in results_by_kind
        )
    )
    counts = outcomes.groupBy(
        to_day("ts").alias("day"),
        "kind",
        normalize_outcome_message(col("message")).alias("outcome"),
    ).agg(count("*").alias("entries"))
    daily_kind_total = F.sum("entries").over(Window.partitionBy("day", "kind"))
    return counts.withColumn("share", safe_divide(col("entries"), daily_kind_total))


def rejection_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count rejected uploads, orders, events and account requests by day and reason."""
    return summarize_outcomes(read_snapshot(spark, source))
