"""Escrow validation rules for order payment, pickup and delivery events.

Order state only moves forward: funded, picked up, delivered. Each transition is triggered by the
first qualifying event after the previous transition. Three successive aggregations over an order's
preceding events therefore give the state before each event, without a sequential replay.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, struct, when

from tillhouse.functions.accounts import (
    normalize_account,
    canonical_account,
    is_account,
    is_zero_account,
)
from tillhouse.functions.checks import (
    first_matching_rule,
    null_as_false,
    is_null_or_empty,
)
from tillhouse.model import (
    COMPLETE,
    CREATED,
    DELIVER,
    ORDER_ACTIONS,
    PAY,
    PENDING,
    PICK_UP,
    Tables,
)
from tillhouse.operators.ordering import (
    with_preceding_aggregates,
    preceding_max,
    preceding_min,
)
from tillhouse.operators.pruning import cluster_by_first_column, prune_by_semi_join
from tillhouse.operators.skew import skew_join
from tillhouse.plans.bookkeeping import filter_unprocessed
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import Draft, open_draft, publish, read_snapshot

# Rejection messages, returned to the caller verbatim.
NO_ORDER_ID = "Missing order id."
BAD_ORDER_ID = "Invalid order id."
NO_FUNDS = "Insufficient funds."
ALREADY_PAID = "Transfer already complete."
NO_ADDRESS = "Missing address."
BAD_ADDRESS = "Invalid address."
NOT_PAID = "Transfer not complete."
NOT_THE_CUSTOMER = "Invalid customer account."
NO_COURIER = "Delivery not complete."

OUTCOMES = "event_outcomes"
# Transitions accepted by the streaming job but not yet applied to the orders and escrows tables.
PROGRESS_TABLE = "order_progress"
AUDIT_COLUMNS = ("seq", "order_id", "action", "accepted", "message")


def parse_order_id(raw_id: Column) -> Column:
    """Parse an order id, returning null unless it is all ASCII digits and fits in a bigint."""
    return when(raw_id.rlike(r"\A[0-9]+\z"), raw_id.try_cast("bigint"))


def _with_stored_state(events: DataFrame, tables: Tables) -> DataFrame:
    """Deduplicate order events and add each order's ``id``, stored ``status`` and escrow state."""
    events = events.filter(col("action").isin(*ORDER_ACTIONS))
    events = events.withColumn("id", parse_order_id(col("order_id")))
    order_ids = events.select("id")
    escrows = prune_by_semi_join(
        tables["escrows"].withColumnRenamed("order_id", "id"), order_ids, "id"
    ).select(
        "id",
        "customer_account",
        "paid",
        null_as_false(col("amount") <= 0).alias("free"),
        null_as_false(~is_zero_account(col("courier_account"))).alias("had_courier"),
    )
    orders = prune_by_semi_join(
        tables["shop_orders"].select("id", "status"), order_ids, "id"
    )
    account = col("account")
    account_flags = {
        "by_customer": null_as_false(
            normalize_account(account) == normalize_account(col("customer_account"))
        ),
        "well_formed": null_as_false(is_account(account)),
        "is_nobody": is_zero_account(account),
    }
    with_state = skew_join(
        events.distinct(), orders.join(escrows, "id"), "id", "left", probe=events
    )
    return with_state.withColumns(account_flags).drop("customer_account")


def validate_events(events: DataFrame, tables: Tables) -> DataFrame:
    """Deduplicate and validate events, adding the order's ``id``, ``accepted`` and ``message``.

    ``message`` comes from the first failing rule and is null for accepted events.
    """
    is_payment, is_pickup, is_delivery = (
        col("action") == action for action in ORDER_ACTIONS
    )
    by_customer = col("by_customer")
    well_formed = col("well_formed")
    is_free = col("free")
    stored_status = col("status")

    # Order state before each event, derived from the three aggregations below.
    paid = col("paid") | null_as_false(col("paid_earlier"))
    picked_up = (stored_status == PENDING) | col("pick_up").isNotNull()
    has_courier = coalesce(~col("pick_up.is_nobody"), "had_courier")
    complete = (stored_status == COMPLETE) | null_as_false(col("delivered_earlier"))

    is_eligible_pickup = (
        is_pickup & (stored_status == CREATED) & well_formed & (paid | is_free)
    )
    with_prior_state = with_preceding_aggregates(
        _with_stored_state(events, tables),
        ["id"],
        ["seq"],
        {"paid_earlier": preceding_max(is_payment & by_customer)},
        {
            "pick_up": preceding_min(
                when(is_eligible_pickup, struct("seq", "is_nobody"))
            )
        },
        {
            "delivered_earlier": preceding_max(
                is_delivery & picked_up & by_customer & has_courier
            )
        },
    )
    message = first_matching_rule(
        (col("order_id").isNull(), NO_ORDER_ID),
        (stored_status.isNull(), BAD_ORDER_ID),
        (is_payment & (complete | ~by_customer), NO_FUNDS),
        (is_payment & paid & ~is_free, ALREADY_PAID),
        (is_pickup & ((stored_status != CREATED) | picked_up), BAD_ORDER_ID),
        (is_pickup & is_null_or_empty(col("account")), NO_ADDRESS),
        (is_pickup & ~well_formed, BAD_ADDRESS),
        (is_pickup & ~paid & ~is_free, NOT_PAID),
        (is_delivery & (~picked_up | complete), BAD_ORDER_ID),
        (is_delivery & ~by_customer, NOT_THE_CUSTOMER),
        (is_delivery & ~has_courier, NO_COURIER),
    )
    return with_prior_state.select(
        *events.columns, "id", message.alias("message")
    ).withColumn("accepted", col("message").isNull())


def summarize_progress(validated_events: DataFrame) -> DataFrame:
    """Aggregate accepted events into one row of state changes per affected order."""
    action = col("action")
    # An order has at most one accepted pickup.
    courier = F.max(when(action == PICK_UP, canonical_account(col("account"))))
    return (
        validated_events.filter("accepted")
        .groupBy(col("id").alias("order_id"))
        .agg(
            bool_or(action == PAY).alias("now_paid"),
            courier.alias("new_courier"),
            bool_or(action == DELIVER).alias("now_delivered"),
            count("*").alias("accepted_events"),
            F.max("seq").alias("last_seq"),
        )
    )


def apply_progress(tables: Tables, progress: DataFrame) -> dict[str, DataFrame]:
    """Return ``shop_orders`` and ``escrows`` with ``progress`` applied.

    ``progress`` may contain any number of rows per order.
    """
    progress_cols = ("now_paid", "new_courier", "now_delivered")
    updates = progress.groupBy("order_id").agg(
        *(F.max(name).alias(name) for name in progress_cols)
    )
    status = first_matching_rule(
        (col("now_delivered"), COMPLETE), (col("new_courier").isNotNull(), PENDING)
    ).otherwise(col("status"))

    def apply_updates(table_name: str, join_key: str, **columns: Column) -> DataFrame:
        joined = tables[table_name].join(
            updates.toDF(join_key, *progress_cols), join_key, "left"
        )
        return joined.withColumns(columns).select(*tables[table_name].columns)

    return {
        "shop_orders": apply_updates("shop_orders", "id", status=status),
        "escrows": apply_updates(
            "escrows",
            "order_id",
            paid=col("paid") | null_as_false(col("now_paid")),
            courier_account=coalesce("new_courier", "courier_account"),
            closed=col("closed") | null_as_false(col("now_delivered")),
        ),
    }


def apply_events(draft: Draft, events: DataFrame) -> DataFrame:
    """Apply unprocessed events to the draft and return the progress of the affected orders.

    Any pending progress from the streaming job is also merged into the tables.
    """
    current_tables: Tables = draft
    if PROGRESS_TABLE in draft:
        current_tables = apply_progress(draft, draft[PROGRESS_TABLE])
        del draft.tables[PROGRESS_TABLE]
    validated_events = materialize(
        validate_events(
            filter_unprocessed(events, "seq", draft, OUTCOMES), current_tables
        )
    )
    progress = materialize(summarize_progress(validated_events))
    draft.write(
        **{
            name: cluster_by_first_column(df)
            for name, df in apply_progress(current_tables, progress).items()
        }
    )
    draft.append(
        event_outcomes=validated_events.select(*AUDIT_COLUMNS),
        rejected_events=validated_events.filter(~col("accepted")).drop(
            "id", "accepted"
        ),
    )
    return progress


def order_event_audit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate payment, pickup and delivery events in sequence order and publish the outcomes."""
    tables = read_snapshot(spark, source)
    validated_events = validate_events(
        tables["order_events"].drop("ts", "email"), tables
    )
    return publish(target, order_event_audit=validated_events.select(*AUDIT_COLUMNS))


def order_state(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish a snapshot with the accepted events applied and return the state of every order."""
    tables = read_snapshot(spark, source)
    draft = open_draft(spark, target, base=tables)
    progress = apply_events(draft, tables["order_events"])
    published = draft.commit()
    return (
        published["shop_orders"]
        .select(col("id").alias("order_id"), "status")
        .join(published["escrows"], "order_id", "left")
        .join(progress, "order_id", "left")
        .fillna(0, ["accepted_events"])
        .select(
            "order_id",
            "status",
            "paid",
            "courier_account",
            "closed",
            "accepted_events",
            "last_seq",
        )
    )
