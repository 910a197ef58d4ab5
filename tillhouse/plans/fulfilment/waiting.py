"""Open order reports: the courier pickup queue, blockers and aging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, when

from tillhouse.functions.accounts import is_zero_account
from tillhouse.functions.checks import first_matching_rule, null_as_false
from tillhouse.functions.dates import to_day
from tillhouse.functions.statuses import is_open
from tillhouse.model import CREATED, PENDING, Tables
from tillhouse.plans.relations import select_orders
from tillhouse.sources.snapshots import publish, read_snapshot


def find_orders_awaiting_courier(orders: DataFrame) -> DataFrame:
    """Return ``id, email`` for orders not yet picked up, regardless of payment status."""
    return orders.filter(col("status") == CREATED).select("id", "email")


def age_open_orders(tables: Tables) -> DataFrame:
    """Return each open order with its ``blocker`` under the escrow rules and its age in days.

    Orders in delivery are aged from their pickup time, if it is in the change feed. All others are
    aged from creation. The as-of date is the creation date of the latest order.
    """
    orders = tables["shop_orders"]
    pickups = (
        tables["status_changes"]
        .filter(col("new_status") == PENDING)
        .groupBy("order_id")
        .agg(F.min("changed_at").alias("picked_up_at"))
    )
    in_delivery = col("status") == PENDING
    blocker = first_matching_rule(
        (col("amount").isNull(), "no_escrow"),
        (
            in_delivery & null_as_false(~is_zero_account(col("courier_account"))),
            "confirmation",
        ),
        (in_delivery, "undeliverable"),
        (~col("paid") & (col("amount") > 0), "payment"),
    ).otherwise("pick_up")
    as_of_date = orders.agg(F.max(to_day("created_at"))).scalar()
    return (
        select_orders(
            orders.filter(is_open()), "email", "price", "status", "created_at"
        )
        .join(tables["escrows"], "order_id", "left")
        .join(pickups, "order_id", "left")
        .select(
            "order_id",
            "email",
            "price",
            blocker.alias("blocker"),
            coalesce(when(in_delivery, col("picked_up_at")), "created_at").alias(
                "since"
            ),
        )
        .withColumn("days", datediff(as_of_date, to_day("since")))
    )


def orders_to_deliver(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the list of orders awaiting a courier."""
    orders = read_snapshot(spark, source)["shop_orders"]
    return publish(target, orders_to_deliver=find_orders_awaiting_courier(orders))


def open_order_aging(spark: SparkSession, source: str) -> DataFrame:
    """Report the blocker and age of each open order, including those that can never complete."""
    return age_open_orders(read_snapshot(spark, source))
