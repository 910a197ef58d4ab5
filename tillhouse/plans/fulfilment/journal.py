"""Journal of escrow inflows and outflows caused by fulfilment events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.functions.accounts import canonical_account
from tillhouse.functions.money import split_escrow
from tillhouse.model import DELIVER, PAY, Tables
from tillhouse.operators.merging import explode_rows
from tillhouse.operators.skew import skew_join
from tillhouse.plans.fulfilment.events import validate_events, summarize_progress
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import publish, read_snapshot


def list_transfers(events: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per transfer caused by an accepted event.

    ``amount`` is the signed change in the escrow balance. ``account`` is the counterparty, or null
    for the shop owner. Free orders and payouts truncated to 0 produce no transfers.
    """
    accepted_events = materialize(
        validate_events(events.drop("email"), tables).filter("accepted")
    )
    escrows = (
        summarize_progress(accepted_events)
        .join(tables["escrows"].filter(col("amount") > 0), "order_id")
        .select(
            "order_id",
            col("amount").alias("due"),
            canonical_account(col("customer_account")).alias("customer"),
            canonical_account(coalesce("new_courier", "courier_account")).alias(
                "courier"
            ),
        )
    )
    shares = split_escrow(col("due"))
    transfer_rules = (
        (PAY, "payment", col("customer"), col("due")),
        (DELIVER, "courier_payout", col("courier"), -shares["courier_payout"]),
        (DELIVER, "owner_payout", lit(None), -shares["owner_payout"]),
    )
    candidate_transfers = explode_rows(
        *(
            {
                "cause": lit(action),
                "transfer": lit(name),
                "account": account,
                "amount": amount,
            }
            for action, name, account, amount in transfer_rules
        )
    )
    trigger_events = accepted_events.select(
        "seq", "ts", col("id").alias("order_id"), "action"
    )
    return (
        skew_join(trigger_events, escrows, "order_id")
        .select(*trigger_events.columns, candidate_transfers)
        .filter((col("cause") == col("action")) & (col("amount") != 0))
        .drop("cause", "action")
    )


def escrow_journal(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish an accounting journal of every payment and payout derived from the event log."""
    tables = read_snapshot(spark, source)
    return publish(
        target, escrow_journal=list_transfers(tables["order_events"], tables)
    )
