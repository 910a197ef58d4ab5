"""Access audits: orphaned orders and requests from deleted or unauthorized users."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from tillhouse.functions.aggregates import sum_money
from tillhouse.functions.checks import first_matching_rule
from tillhouse.functions.dates import is_within_interval
from tillhouse.functions.statuses import is_open
from tillhouse.model import (
    COURIER,
    CUSTOMER,
    DELIVER,
    LOG_KEYS,
    PAY,
    PICK_UP,
    ROUTES,
    Tables,
)
from tillhouse.operators.merging import union_all
from tillhouse.operators.ordering import with_preceding_aggregates, preceding_max
from tillhouse.operators.skew import skew_join
from tillhouse.plans.relations import customer_key
from tillhouse.plans.users.registry import (
    is_deletion,
    validate_account_requests,
    screen_requests,
)
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import read_snapshot

# Actions permitted for each role, and the lifetime of a login token.
ALLOWED_ACTIONS = {CUSTOMER: (PAY, DELIVER, *ROUTES), COURIER: (PICK_UP,)}
TOKEN_TTL = timedelta(minutes=60)


def get_shop_calls(shop: Tables) -> DataFrame:
    """Union both request logs as ``source, entry_id, ts, email, action``, keeping duplicates."""
    return union_all(
        *(
            shop[log_name].select(
                lit(log_name).alias("source"),
                col(LOG_KEYS[log_name]).alias("entry_id"),
                "ts",
                customer_key(),
                col(action_col).alias("action"),
            )
            for log_name, action_col in (
                ("customer_requests", "route"),
                ("order_events", "action"),
            )
        )
    )


def find_orphaned_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Summarize total and open orders for each email with no matching user."""
    return (
        orders.groupBy(customer_key())
        .agg(
            count("*").alias("order_count"),
            count_if(is_open()).alias("open_orders"),
            sum_money("price", is_open()).alias("open_value"),
            F.max("created_at").alias("last_order_at"),
        )
        .join(users.select(customer_key()).distinct(), "email", "left_anti")
    )


def find_calls_after_erasure(shop: Tables) -> DataFrame:
    """Return calls made while the caller's latest accepted account change was a deletion."""
    validated_requests = validate_account_requests(
        screen_requests(shop["user_requests"]), shop["shop_users"]
    )
    account_changes = materialize(
        validated_requests.filter("accepted").select(
            customer_key(),
            "ts",
            col("seq").alias("entry_id"),
            is_deletion().alias("deletes"),
        )
    )
    deleted_emails = account_changes.filter("deletes").select("email").distinct()
    calls = skew_join(
        get_shop_calls(shop).drop("action"), deleted_emails, "email", "left_semi"
    ).distinct()
    # Account changes have a null source, so they sort before calls with the same timestamp.
    change = when(col("source").isNull(), struct("ts", "entry_id", "deletes"))
    timeline = with_preceding_aggregates(
        union_all(account_changes, calls),
        ["email"],
        ["ts", "source", "entry_id"],
        {"last": preceding_max(change)},
    )
    return timeline.filter(col("source").isNotNull() & col("last.deletes")).select(
        "source",
        "entry_id",
        "email",
        col("last.ts").alias("deleted_at"),
        is_within_interval(col("last.ts"), col("ts"), TOKEN_TTL).alias(
            "within_token_life"
        ),
    )


def find_unauthorized_callers(shop: Tables) -> DataFrame:
    """Return one row per caller and action where no user with that email has the required role."""
    role_rules = [
        (col("action").isin(*actions), role)
        for role, actions in ALLOWED_ACTIONS.items()
    ]
    usage = (
        get_shop_calls(shop)
        .withColumn("role", first_matching_rule(*role_rules))
        .dropna(subset="role")
        .groupBy("email", "action", "role")
        .agg(
            count_distinct("source", "entry_id").alias("entries"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    relevant_role = when(col("role").isin(*ALLOWED_ACTIONS), col("role"))
    user_roles = (
        shop["shop_users"]
        .groupBy(customer_key())
        .agg(collect_set(relevant_role).alias("roles"))
    )
    finding = first_matching_rule(
        (col("roles").isNull(), "unknown_user"),
        (~array_contains("roles", col("role")), "wrong_role"),
    )
    return (
        usage.join(user_roles, "email", "left")
        .select(
            "email",
            "action",
            finding.alias("finding"),
            "entries",
            "first_ts",
            "last_ts",
        )
        .dropna(subset="finding")
    )


def orders_without_user(spark: SparkSession, source: str) -> DataFrame:
    """Summarize orders with no customer account, including the count and value still open."""
    shop = read_snapshot(spark, source)
    return find_orphaned_orders(shop["shop_orders"], shop["shop_users"])


def requests_after_erasure(spark: SparkSession, source: str) -> DataFrame:
    """Find requests made with an email whose account had already been deleted."""
    return find_calls_after_erasure(read_snapshot(spark, source))


def caller_role_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find callers who lack the role required for their action."""
    return find_unauthorized_callers(read_snapshot(spark, source))
