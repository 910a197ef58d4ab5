"""Customer-facing order histories: each order with its products and their categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    lower,
    min_by,
    regexp_replace,
    sort_array,
    struct,
    to_json,
)

from tillhouse.functions.dates import format_iso_seconds
from tillhouse.model import STATUS, Tables
from tillhouse.operators.skew import skew_join
from tillhouse.plans.relations import (
    select_orders,
    customer_key,
    select_products,
    with_categories,
)
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import open_draft, publish, read_snapshot

_PRODUCT_FIELDS = ("categories", "name", "price", "quantity")


def _nest_products(orders: DataFrame, lines: DataFrame, tables: Tables) -> DataFrame:
    """Add a ``products`` array to each order, sorted by product id.

    A product on several lines of an order appears once, with the quantity of its first line.
    """
    first_lines = lines.groupBy("order_id", "product_id").agg(
        min_by("quantity", "id").alias("quantity")
    )
    product_details = with_categories(select_products(tables, "name", "price"), tables)
    product_struct = struct("product_id", struct(*_PRODUCT_FIELDS).alias("shown"))
    products_by_order = (
        skew_join(
            first_lines, product_details, "product_id", probe=tables["order_product"]
        )
        .groupBy("order_id")
        .agg(sort_array(collect_list(product_struct))["shown"].alias("products"))
    )
    return orders.join(products_by_order, "order_id", "left").withColumn(
        "products", coalesce("products", array())
    )


def _select_order_headers(orders: DataFrame) -> DataFrame:
    return select_orders(
        orders,
        "email",
        "price",
        "status",
        format_iso_seconds("created_at").alias("timestamp"),
    )


def _build_history_for_orders(headers: DataFrame, tables: Tables) -> DataFrame:
    """Build the history of the given orders, filtering out other orders' lines before nesting."""
    lines = skew_join(
        tables["order_product"], headers.select("order_id"), "order_id", "left_semi"
    )
    return _nest_products(headers, lines, tables)


def build_history(tables: Tables, email: str | None = None) -> DataFrame:
    """Return one row per order with nested products, optionally filtered by customer ``email``."""
    headers = _select_order_headers(tables["shop_orders"])
    if email is None:
        return _nest_products(headers, tables["order_product"], tables)
    return _build_history_for_orders(
        headers.filter(lower("email") == lower(lit(email))), tables
    )


def build_status_responses(requests: DataFrame, tables: Tables) -> DataFrame:
    """Build one JSON ``document`` per order for each customer who sent a status request."""
    requesters = (
        requests.filter(col("route") == STATUS)
        .groupBy(customer_key())
        .agg(F.max("ts").alias("asked_at"))
    )
    headers = skew_join(
        _select_order_headers(tables["shop_orders"]).withColumn(
            "email", customer_key()
        ),
        requesters,
        "email",
    )
    document = to_json(struct("products", "price", "status", "timestamp"))
    return _build_history_for_orders(materialize(headers), tables).select(
        "order_id", "email", "asked_at", document.alias("document")
    )


def order_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    email: str | None = None,
) -> DataFrame:
    """Publish the nested order history of all customers, or only the one matching ``email``."""
    return publish(
        target, order_history=build_history(read_snapshot(spark, source), email)
    )


def customer_history_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Answer all status requests in one batch by exporting the requesters' orders as JSON.

    The ``customer_history`` output in the target is a directory with one JSON line per order:
    ``{"order_id": ..., "email": ..., "order": {...}}``.
    """
    tables = read_snapshot(spark, source)
    responses = materialize(build_status_responses(tables["customer_requests"], tables))
    envelope_prefix = regexp_replace(
        to_json(struct("order_id", "email")), r"\}\z", ',"order":'
    )
    json_lines = responses.select(concat(envelope_prefix, "document", lit("}")))
    draft = open_draft(spark, target)
    json_lines.write.text(draft.new_file("customer_history"))
    draft.commit()
    return responses
