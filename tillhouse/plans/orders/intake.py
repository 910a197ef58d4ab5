"""Convert valid order requests into orders, order lines and escrows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, size, struct, transform

from tillhouse.functions.money import escrow_amount
from tillhouse.model import CREATED
from tillhouse.operators.merging import union_all
from tillhouse.operators.ordering import with_position
from tillhouse.plans.bookkeeping import get_max_ids, filter_unprocessed
from tillhouse.plans.orders.requests import validate_orders, get_rejected_requests
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.snapshots import Draft, open_draft, read_snapshot

OUTCOMES = "request_outcomes"
# Quarantine for stored rows that reference an order before it exists, and so can't belong to it.
QUARANTINE_TABLES = {"escrows": "displaced_escrows", "order_product": "displaced_lines"}

# A new order's escrow is looked up by order id, so it needs no contract address.
_NO_CONTRACT = ""


def _numbered_line(item: Column, index: Column) -> Column:
    return struct(
        index.cast("bigint").alias("line_no"),
        item["product_id"].alias("product_id"),
        item["quantity"].alias("quantity"),
    )


def assign_order_ids(
    validated_requests: DataFrame, max_order_id: int, max_line_id: int
) -> DataFrame:
    """Create one order per accepted request. Order and line ids start after the given maximums."""
    numbered_orders = with_position(
        validated_requests.filter("accepted").withColumn("line_count", size("items")),
        ["request_id"],
        "order_id",
        after=max_order_id,
        running={"lines_so_far": "line_count"},
    )
    return numbered_orders.select(
        "request_id",
        "order_id",
        "email",
        col("ts").alias("created_at"),
        lit(CREATED).alias("status"),
        "price",
        escrow_amount(col("price")).alias("escrow_amount"),
        "customer_account",
        transform("items", _numbered_line).alias("lines"),
        (col("lines_so_far") - col("line_count") + max_line_id + 1).alias(
            "first_line_id"
        ),
    )


def _build_order_rows(orders: DataFrame) -> DataFrame:
    return orders.select(
        col("order_id").alias("id"),
        "status",
        "price",
        "created_at",
        "email",
        lit(_NO_CONTRACT).alias("contract"),
    )


def _build_line_rows(orders: DataFrame) -> DataFrame:
    line_id = col("first_line_id") + col("line_no")
    lines = orders.select("order_id", "first_line_id", inline("lines"))
    return lines.select(line_id.alias("id"), "order_id", "product_id", "quantity")


def _build_escrow_rows(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        "customer_account",
        lit(None).cast("string").alias("courier_account"),
        col("escrow_amount").alias("amount"),
        lit(False).alias("paid"),
        lit(False).alias("closed"),
    )


def _find_tables_with_future_order_ids(draft: Draft, max_order_id: int) -> list[str]:
    """Return the names of the tables that reference an order id above ``max_order_id``.

    Parquet statistics let the scans skip row groups that have no matching rows.
    """
    is_future_id = col("order_id") > max_order_id
    matches = (
        draft[table].filter(is_future_id).select(lit(table).alias("table"))
        for table in QUARANTINE_TABLES
    )
    return sorted(row.table for row in union_all(*matches).distinct().collect())


def _quarantine_conflicting_orphans(
    draft: Draft, table: str, first_id: int, last_id: int
) -> None:
    """Quarantine orphan rows whose ``order_id`` collides with the id range of the new orders."""
    df = draft[table]
    is_conflicting = col("order_id").between(first_id, last_id)
    if not df.filter(is_conflicting).isEmpty():
        draft.append(**{QUARANTINE_TABLES[table]: df.filter(is_conflicting)})
        draft.write(**{table: df.filter(~is_conflicting)})


def apply_requests(draft: Draft, requests: DataFrame) -> DataFrame:
    """Apply unprocessed order requests to the draft and return the new orders."""
    requests = filter_unprocessed(requests, "request_id", draft, OUTCOMES)
    validated_requests, (max_order_id, max_line_id) = run_concurrently(
        draft.spark,
        lambda: materialize(validate_orders(requests, draft["products"])),
        lambda: get_max_ids(draft, "shop_orders", "order_product"),
    )
    orders = assign_order_ids(validated_requests, max_order_id, max_line_id)
    for table in _find_tables_with_future_order_ids(draft, max_order_id):
        _quarantine_conflicting_orphans(
            draft, table, max_order_id + 1, max_order_id + orders.count()
        )
    draft.append(
        shop_orders=_build_order_rows(orders),
        order_product=_build_line_rows(orders),
        escrows=_build_escrow_rows(orders),
        rejected_requests=get_rejected_requests(requests, validated_requests),
        request_outcomes=union_all(
            validated_requests.filter(~col("accepted")).select("request_id", "message"),
            orders.select("request_id", "order_id", "price", "escrow_amount"),
        ),
    )
    return orders.drop("first_line_id")


def order_intake(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish a snapshot with valid requests added as priced orders, and return the new orders.

    Each order gets an unpaid escrow for its total, rounded up. Rejected requests are quarantined,
    as are existing escrows and lines that already reference a new order's id.
    """
    tables = read_snapshot(spark, source)
    draft = open_draft(spark, target, base=tables)
    orders = apply_requests(draft, tables["customer_requests"])
    draft.commit()
    return orders
