"""Customer identity resolution based on shared payment accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tillhouse.functions.accounts import normalize_account
from tillhouse.functions.aggregates import total
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import skew_join
from tillhouse.plans.relations import select_orders, customer_key
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import read_snapshot


def group_by_shared_accounts(orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """Group customers into connected components over shared accounts, labeled by minimum email."""
    order_accounts = escrows.select(
        "order_id", normalize_account(col("customer_account")).alias("account")
    )
    customer_accounts = materialize(
        select_orders(orders, customer_key())
        .join(order_accounts, "order_id", "left")
        .select("email", "account")
        .distinct()
    )
    # Link an account's users to the one with the minimum email, so n users need only n - 1 edges.
    account_holders = (
        customer_accounts.dropna()
        .groupBy("account")
        .agg(F.min("email").alias("holder"))
    )
    edges = (
        skew_join(customer_accounts, account_holders, "account")
        .filter(col("email") != col("holder"))
        .select(col("email").alias("a"), col("holder").alias("b"))
    )
    account_counts = account_holders.groupBy(col("holder").alias("email")).agg(
        count("*").alias("accounts")
    )
    members = materialize(
        customer_accounts.select("email")
        .distinct()
        .join(account_counts, "email", "left")
        .join(
            connected_components(edges).withColumnRenamed("node", "email"),
            "email",
            "left",
        )
        .withColumn("component", coalesce("component", "email"))
    )
    groups = members.groupBy("component").agg(
        F.min("email").alias("group_email"),
        count("*").alias("group_size"),
        total("accounts").alias("group_accounts"),
    )
    return skew_join(members.drop("accounts"), groups, "component").drop("component")


def linked_customers(spark: SparkSession, source: str) -> DataFrame:
    """Group customers linked directly or transitively by shared payment accounts."""
    shop = read_snapshot(spark, source)
    return group_by_shared_accounts(shop["shop_orders"], shop["escrows"])
