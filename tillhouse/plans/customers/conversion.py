"""Search-to-order conversion using last-touch attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lower, struct, when

from tillhouse.functions.aggregates import safe_divide
from tillhouse.functions.dates import is_within_interval
from tillhouse.model import ORDER, SEARCH
from tillhouse.operators.ordering import with_preceding_aggregates, preceding_max
from tillhouse.plans.relations import customer_key, deduplicate_entries
from tillhouse.sources.snapshots import read_snapshot

ATTRIBUTION_WINDOW = timedelta(minutes=30)


def attribute_orders_to_searches(
    requests: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Compute search counts, attributed orders and conversion rate per name term.

    Each order is attributed to the customer's latest preceding name search within ``window``.
    """
    term = when(col("route") == SEARCH, lower("args.name"))
    searches_and_orders = requests.filter(term.isNotNull() | (col("route") == ORDER))
    entries = deduplicate_entries(
        searches_and_orders,
        "ts",
        customer_key(),
        term.alias("term"),
        term.isNull().alias("is_order"),
    )
    is_order = col("is_order")
    search = when(~is_order, struct("ts", "request_id", "term"))
    timeline = with_preceding_aggregates(
        entries,
        ["email"],
        ["ts", "is_order", "request_id"],
        {"last_search": preceding_max(search)},
    )
    # Group each search by its own request ID, and each order by that of the preceding search.
    orders_per_search = (
        timeline.filter(
            ~is_order | is_within_interval(col("last_search.ts"), col("ts"), window)
        )
        .withColumn("search", coalesce(search, "last_search"))
        .groupBy("search.request_id", "search.term")
        .agg(count_if(is_order).alias("orders"))
    )
    return (
        orders_per_search.groupBy("term")
        .agg(
            count("*").alias("searches"),
            F.sum("orders").alias("credited_orders"),
            count_if(col("orders") > 0).alias("converted_searches"),
        )
        .withColumn(
            "conversion", safe_divide(col("converted_searches"), col("searches"))
        )
    )


def search_to_order(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each order to the customer's preceding search and report conversion by term."""
    return attribute_orders_to_searches(
        read_snapshot(spark, source)["customer_requests"]
    )
