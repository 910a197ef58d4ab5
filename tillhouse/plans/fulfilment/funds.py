"""Escrow balances, payouts, courier earnings and the order funnel."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, lower

from tillhouse.functions.accounts import is_zero_account
from tillhouse.functions.aggregates import sum_money, safe_divide
from tillhouse.functions.checks import first_matching_rule, null_as_false
from tillhouse.functions.dates import format_month, month_start, week_start
from tillhouse.functions.money import split_escrow
from tillhouse.functions.statuses import is_complete
from tillhouse.model import COMPLETE, PENDING, Tables
from tillhouse.operators.ordering import with_preceding_aggregates, preceding_sum
from tillhouse.operators.skew import skew_join
from tillhouse.plans.relations import select_orders
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import publish, read_snapshot


def compute_payouts(tables: Tables, *order_columns: Column) -> DataFrame:
    """Compute the payouts for every completed order that has an escrow."""
    completed = select_orders(
        tables["shop_orders"].filter(is_complete()), *order_columns
    )
    escrows = tables["escrows"].select("order_id", "courier_account", "amount")
    return completed.join(escrows, "order_id").withColumns(split_escrow(col("amount")))


def summarize_escrow_balances(tables: Tables) -> DataFrame:
    """Aggregate escrow count, total amount and ``held`` balance by order month and stage."""
    courier = col("courier_account")
    amount = col("amount")
    closed, unpaid = col("closed"), ~col("paid")
    stage = first_matching_rule(
        (closed, "settled"),
        (unpaid, "unpaid"),
        (courier.isNull(), "awaiting_courier"),
        (is_zero_account(courier), "locked"),
    ).otherwise("in_delivery")
    balance = first_matching_rule(
        (closed, split_escrow(amount)["residual"]), (unpaid, lit(0))
    )
    order_months = select_orders(
        tables["shop_orders"], format_month("created_at").alias("month")
    )
    return (
        tables["escrows"]
        .join(order_months, "order_id", "left")
        .fillna("unknown", ["month"])
        .groupBy("month", stage.alias("stage"))
        .agg(
            count("*").alias("escrow_count"),
            F.sum(amount).alias("amount"),
            F.sum(balance.otherwise(amount)).alias("held"),
        )
    )


def courier_statements(tables: Tables) -> DataFrame:
    """Compute each courier's monthly deliveries and earnings, with a running total and rank."""
    monthly = materialize(
        compute_payouts(tables, month_start("created_at").alias("month"))
        .filter(col("courier_account").isNotNull())
        .groupBy(lower("courier_account").alias("courier_account"), "month")
        .agg(count("*").alias("deliveries"), F.sum("courier_payout").alias("earnings"))
    )
    # Rank the distinct earnings values so that tied couriers share a position.
    earnings_counts = (
        monthly.groupBy("month", "earnings")
        .count()
        .withColumn("less", -col("earnings"))
    )
    earnings_counts = with_preceding_aggregates(
        earnings_counts, ["month"], ["less"], {"ahead": preceding_sum(col("count"))}
    )
    running_total = F.sum("earnings").over(
        Window.partitionBy("courier_account").orderBy("month")
    )
    return skew_join(monthly, earnings_counts, ["month", "earnings"]).select(
        *monthly.columns,
        running_total.alias("earnings_to_date"),
        (col("ahead") + 1).alias("position")
    )


def weekly_funnel(tables: Tables) -> DataFrame:
    """Count funded, picked-up and delivered orders by creation week."""
    picked_up = col("status").isin(PENDING, COMPLETE)
    funded = picked_up | null_as_false(col("paid") | (col("amount") == 0))
    return (
        select_orders(
            tables["shop_orders"],
            "status",
            "price",
            week_start("created_at").alias("week"),
        )
        .join(tables["escrows"], "order_id", "left")
        .groupBy("week")
        .agg(
            count("*").alias("created"),
            count_if(funded).alias("funded"),
            count_if(picked_up).alias("picked_up"),
            count_if(is_complete()).alias("completed"),
            sum_money("price", ~funded).alias("unfunded_value"),
        )
        .withColumn("completion_rate", safe_divide(col("completed"), col("created")))
    )


def escrow_settlement(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the ledger of courier payout, owner payout and escrow residual per completed order.

    The ledger has one row per order and overwrites the previous one, so reruns never pay twice.
    """
    return publish(
        target, escrow_settlement=compute_payouts(read_snapshot(spark, source))
    )


def escrow_funds_by_stage(spark: SparkSession, source: str) -> DataFrame:
    """Report escrow balances by stage: unpaid, awaiting courier, in delivery, locked or settled."""
    return summarize_escrow_balances(read_snapshot(spark, source))


def courier_earnings(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly deliveries and earnings for each courier."""
    return courier_statements(read_snapshot(spark, source))


def order_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Report the weekly order funnel and the value of unpaid orders."""
    return weekly_funnel(read_snapshot(spark, source))
