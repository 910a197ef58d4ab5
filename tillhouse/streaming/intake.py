"""Streaming ingestion of catalog uploads, orders, fulfilment events and account requests.

These logs arrive in order. Each micro-batch is validated by the same code as in the batch jobs,
against the state from previous batches. That state is stored in the target's tables, so other jobs
can read it and a skewed key with a third of all records is still distributed across many tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators.pruning import prune_by_keys
from tillhouse.operators.sizes import is_small
from tillhouse.plans.bookkeeping import filter_unprocessed
from tillhouse.plans.catalog import importing
from tillhouse.plans.fulfilment import events
from tillhouse.plans.orders import intake
from tillhouse.plans.orders.requests import order_entries
from tillhouse.plans.users import registry
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import Draft
from tillhouse.streaming.runner import StreamJob


def _get_current_orders(draft: Draft, batch: DataFrame) -> dict[str, DataFrame]:
    """Return the orders and escrows the batch may reference, with all previous batches applied."""
    order_ids = batch.select(events.parse_order_id(col("order_id")).alias("order_id"))

    def read_pruned(table: str, key: str) -> DataFrame:
        if is_small(draft[table]):
            return draft[table]
        # Materialize, or Spark would also apply the range filters to every event, reparsing its id.
        return materialize(
            prune_by_keys(draft[table], materialize(order_ids.toDF(key)), key)
        )

    tables = {
        "shop_orders": read_pruned("shop_orders", "id"),
        "escrows": read_pruned("escrows", "order_id"),
    }
    if events.PROGRESS_TABLE not in draft:
        return tables
    return events.apply_progress(
        tables, prune_by_keys(draft[events.PROGRESS_TABLE], order_ids, "order_id")
    )


def answer_events(draft: Draft, batch: DataFrame) -> None:
    """Validate new events and append their outcomes and order progress without rewriting orders."""
    new_events = filter_unprocessed(batch, "seq", draft, events.OUTCOMES)
    outcomes = materialize(
        events.validate_events(new_events, _get_current_orders(draft, batch))
    )
    draft.append(
        event_outcomes=outcomes.select(*events.AUDIT_COLUMNS),
        order_progress=events.summarize_progress(outcomes),
    )


CATALOG_FEEDS = StreamJob(
    "catalog_feeds", importing.OUTCOMES_TABLE, importing.apply_feeds
)
ORDER_INTAKE = StreamJob(
    "customer_requests", intake.OUTCOMES, intake.apply_requests, order_entries
)
ORDER_EVENTS = StreamJob(
    "order_events", events.OUTCOMES, answer_events, lambda log: log.drop("ts", "email")
)
USER_REGISTRY = StreamJob(
    "user_requests",
    registry.OUTCOMES,
    registry.merge_account_requests,
    registry.screen_requests,
)


def catalog_feed_stream(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Import catalog files as they arrive, applying each on top of the previous imports."""
    return CATALOG_FEEDS.replay(spark, source, target)


def order_intake_stream(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate and price order requests as they arrive, assigning consecutive order ids."""
    return ORDER_INTAKE.replay(spark, source, target)


def order_event_stream(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Accept or reject payments, pickups and deliveries as they arrive.

    Accepted transitions are appended to ``order_progress``. Running ``order_state`` or
    ``store_refresh`` on the target merges them into the orders and escrows.
    """
    return ORDER_EVENTS.replay(spark, source, target)


def user_registry_stream(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Process registrations and deletions as they arrive, keeping the user table up to date."""
    outcomes = USER_REGISTRY.replay(spark, source, target)
    return outcomes.select("seq", "action", "email", "accepted", "message")
