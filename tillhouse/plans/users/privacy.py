"""Pseudonymize the emails on deleted users' orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit

from tillhouse.functions.statuses import is_open
from tillhouse.operators.pruning import cluster_by_first_column
from tillhouse.operators.skew import skew_join
from tillhouse.plans.relations import select_orders, customer_key
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import open_draft, read_snapshot

# Derived from the customer's first order id, so it reveals nothing about the original email.
PSEUDONYM_FORMAT = "customer-%d@erased.invalid"
_PSEUDONYM_PATTERN = r"\Acustomer--?[0-9]+@erased\.invalid\z"
# Pseudonyms reserved for open orders. The table is keyed by order id and contains no emails.
RESERVED_PSEUDONYMS_TABLE = "reserved_pseudonyms"


def assign_pseudonyms(
    orders: DataFrame, users: DataFrame, reserved: DataFrame | None = None
) -> DataFrame:
    """Return ``order_id, status, pseudonym`` for orders whose email has no matching account.

    All orders of a customer share one pseudonym. If any of them has a ``reserved`` pseudonym, it is
    reused; otherwise a new one is generated.
    """
    identifiable = select_orders(orders, customer_key(), "status").filter(
        ~col("email").rlike(_PSEUDONYM_PATTERN)
    )
    with_reserved = identifiable.withColumn("pseudonym", lit(None).cast("string"))
    if reserved is not None:
        with_reserved = identifiable.join(reserved, "order_id", "left")
    pseudonym = coalesce(
        F.min("pseudonym"), format_string(PSEUDONYM_FORMAT, F.min("order_id"))
    )
    deleted_customers = (
        with_reserved.groupBy("email")
        .agg(pseudonym.alias("pseudonym"))
        .join(users.select(customer_key()).distinct(), "email", "left_anti")
    )
    return skew_join(identifiable, deleted_customers, "email").select(
        "order_id", "status", "pseudonym"
    )


def order_anonymization(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish a snapshot in which the finished orders of deleted users are pseudonymized.

    An open order keeps its email until the first run after it finishes, then gets the same
    pseudonym as the customer's other orders. Request logs and earlier versions retain the emails.
    """
    shop = read_snapshot(spark, source)
    orders = shop["shop_orders"]
    reserved = (
        shop[RESERVED_PSEUDONYMS_TABLE] if RESERVED_PSEUDONYMS_TABLE in shop else None
    )
    pseudonyms = materialize(assign_pseudonyms(orders, shop["shop_users"], reserved))
    finished = pseudonyms.filter(~is_open()).drop("status")
    joined = orders.join(finished.toDF("id", "pseudonym"), "id", "left")
    pseudonymized = joined.withColumn("email", coalesce("pseudonym", "email")).drop(
        "pseudonym"
    )
    draft = open_draft(spark, target, base=shop)
    draft.write(
        anonymized_orders=finished,
        reserved_pseudonyms=pseudonyms.filter(is_open()).drop("status"),
        shop_orders=cluster_by_first_column(pseudonymized),
    )
    return draft.commit()["anonymized_orders"]
