"""Parse and validate order requests.

A body is JSON like ``{"requests": [{"id": 7, "quantity": 2}], "address": "0x..."}``. It is
untrusted input, so its structure can't be assumed and a malformed body must never fail a job.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    floor,
    get,
    lit,
    posexplode,
    printf,
    sha2,
    size,
    struct,
    transform,
    try_sum,
    unhex,
    when,
)

from tillhouse.functions import json_values as json
from tillhouse.functions.accounts import canonical_account, is_account
from tillhouse.functions.checks import first_matching_rule, null_as_false
from tillhouse.functions.dates import is_within_interval
from tillhouse.functions.money import line_amount
from tillhouse.model import ORDER, PRICE_TYPE
from tillhouse.operators.ordering import (
    with_preceding_aggregates,
    preceding_max,
    preceding_sum,
)
from tillhouse.operators.pruning import prune_by_semi_join
from tillhouse.operators.skew import skew_join
from tillhouse.plans.relations import customer_key, deduplicate_entries
from tillhouse.scratch import materialize
from tillhouse.session import using_settings
from tillhouse.sources.snapshots import open_draft, read_snapshot

# Error messages returned to the customer verbatim. Item indexes are zero-based.
NO_ITEMS = "Field requests is missing."
ITEM_MESSAGES = {
    "no_id": "Product id is missing for request number %d.",
    "no_quantity": "Product quantity is missing for request number %d.",
    "bad_id": "Invalid product id for request number %d.",
    "bad_quantity": "Invalid product quantity for request number %d.",
    "unknown_product": "Invalid product for request number %d.",
}
NO_ADDRESS = "Field address is missing."
BAD_ADDRESS = "Invalid address."

RESUBMISSION_GAP = timedelta(seconds=60)


def order_entries(requests: DataFrame) -> DataFrame:
    """Filter the request log to the entries that place an order."""
    return requests.filter(col("route") == ORDER)


def _parse_item(item: Column) -> Column:
    product_id = item["id"]
    quantity = item["quantity"]
    missing_field_error = first_matching_rule(
        (product_id.isNull(), "no_id"), (quantity.isNull(), "no_quantity")
    )
    return struct(
        json.as_positive_integer(product_id).alias("product_id"),
        json.as_positive_integer(quantity).alias("quantity"),
        missing_field_error.alias("missing"),
    )


def parse_orders(requests: DataFrame) -> DataFrame:
    """Deduplicate order requests and parse each one once into typed columns.

    ``items`` is null when the body has no item list. ``address_error`` is null when
    ``customer_account`` is valid.
    """
    spark = requests.sparkSession
    entries = deduplicate_entries(order_entries(requests), "ts", "email", "body")
    document = col("document")
    address = col("address")
    address_error = first_matching_rule(
        (json.get_field(document, "address").isNull() | (address == ""), NO_ADDRESS),
        (~null_as_false(is_account(address)), BAD_ADDRESS),
    )
    items = json.extract_records(json.get_field(document, "requests"), "id", "quantity")
    with using_settings(spark, json.ALLOW_DUPLICATE_KEYS_CONF):
        return materialize(
            entries.withColumn("sealed", json.parse_with_checksum(col("body")))
            .withColumn("document", json.verify_and_unwrap(col("sealed"), col("body")))
            .withColumn("address", json.as_string(json.get_field(document, "address")))
            .select(
                "request_id",
                "ts",
                "email",
                transform(items, _parse_item).alias("items"),
                canonical_account(address).alias("customer_account"),
                address_error.alias("address_error"),
            )
        )


def validate_items(parsed_requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per requested item, with its unit price and first error in ``problem``."""
    items = parsed_requests.select(
        "request_id", posexplode("items").alias("position", "item")
    ).select("request_id", col("position").cast("bigint"), "item.*")
    prices = products.select(
        col("id").alias("product_id"), col("price").alias("unit_price")
    )
    error_type = first_matching_rule(
        (col("missing").isNotNull(), col("missing")),
        (col("product_id").isNull(), "bad_id"),
        (col("quantity").isNull(), "bad_quantity"),
        (col("unit_price").isNull(), "unknown_product"),
    )
    return skew_join(items, prices, "product_id", "left").select(
        "request_id",
        "position",
        "product_id",
        "quantity",
        "unit_price",
        error_type.alias("problem"),
    )


def validate_orders(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Parse order requests and add ``accepted``, the first error's ``message`` and the ``price``.

    The price is null if the total overflows the price type (10^16 or more).
    """
    parsed_requests = parse_orders(requests)
    # Encode item position and error type as one integer, so the minimum is the first error.
    num_error_types = len(ITEM_MESSAGES)
    error_type_index = array_position(lit(list(ITEM_MESSAGES)), col("problem")) - 1
    item_summary = (
        validate_items(parsed_requests, products)
        .groupBy("request_id")
        .agg(
            F.min(col("position") * num_error_types + error_type_index).alias("fault"),
            try_sum(line_amount(col("quantity"), col("unit_price"))).alias("total"),
        )
    )
    encoded_error = col("fault")
    template = get(
        lit(list(ITEM_MESSAGES.values())), (encoded_error % num_error_types).cast("int")
    )
    item_error = printf(template, floor(encoded_error / num_error_types))
    message = coalesce(
        when(col("items").isNull(), NO_ITEMS), item_error, "address_error"
    )
    is_accepted = col("message").isNull()
    price = when(size("items") == 0, 0).otherwise(col("total")).try_cast(PRICE_TYPE)
    return (
        parsed_requests.join(item_summary, "request_id", "left")
        .withColumn("message", message)
        .withColumns({"accepted": is_accepted, "price": when(is_accepted, price)})
        .drop("fault", "total", "address_error")
    )


def get_rejected_requests(
    requests: DataFrame, validated_requests: DataFrame
) -> DataFrame:
    """Return each rejected order request with its body and first error."""
    errors = validated_requests.filter(~col("accepted")).select("request_id", "message")
    entries = order_entries(requests).select("request_id", "ts", "email", "body")
    deduplicated_entries = prune_by_semi_join(
        entries, errors, "request_id"
    ).dropDuplicates(["request_id"])
    return deduplicated_entries.join(errors, "request_id")


def find_resubmissions(
    requests: DataFrame, max_gap: timedelta = RESUBMISSION_GAP
) -> DataFrame:
    """Find order requests sent within ``max_gap`` of the customer's previous identical request."""
    entries = deduplicate_entries(
        order_entries(requests).filter(col("body").isNotNull()),
        "ts",
        customer_key(),
        unhex(sha2("body", 256)).alias("digest"),
    )
    is_resubmission = is_within_interval(col("previous_ts"), col("ts"), max_gap)
    sessionized_entries = with_preceding_aggregates(
        entries,
        ["email", "digest"],
        ["ts", "request_id"],
        {"previous_ts": preceding_max(col("ts")), "place": preceding_sum(lit(1))},
        {
            "run_start": preceding_max(
                when(~is_resubmission, struct("place", "request_id"))
            )
        },
    )
    return sessionized_entries.filter(is_resubmission).select(
        "request_id",
        "email",
        col("run_start.request_id").alias("first_request_id"),
        (col("place") - col("run_start.place")).alias("copy_no"),
    )


def order_validation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate every order request, report its first error, and quarantine invalid requests."""
    tables = read_snapshot(spark, source)
    requests = tables["customer_requests"]
    validated_requests = validate_orders(requests, tables["products"])
    draft = open_draft(spark, target)
    draft.write(
        order_validation=validated_requests.select("request_id", "accepted", "message")
    )
    draft.write(
        invalid_requests=get_rejected_requests(requests, draft["order_validation"])
    )
    return draft.commit()["order_validation"]


def order_request_items(spark: SparkSession, source: str) -> DataFrame:
    """List the items of all order requests, including rejected ones, to show total demand."""
    tables = read_snapshot(spark, source)
    return validate_items(parse_orders(tables["customer_requests"]), tables["products"])


def double_submitted_orders(spark: SparkSession, source: str) -> DataFrame:
    """Find order requests resubmitted within a minute, each of which creates a duplicate order."""
    return find_resubmissions(read_snapshot(spark, source)["customer_requests"])
