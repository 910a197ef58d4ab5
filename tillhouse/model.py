"""Table schemas and enumerated column values for the shop."""

from typing import Protocol

from pyspark.sql import DataFrame

# Order statuses, in lifecycle order.
CREATED, PENDING, COMPLETE = STATUSES = ("CREATED", "PENDING", "COMPLETE")
OPEN_STATUSES = (CREATED, PENDING)

CUSTOMER, COURIER, OWNER = ROLES = ("customer", "courier", "owner")
PAY, PICK_UP, DELIVER = ORDER_ACTIONS = ("pay", "pick_up", "deliver")
ORDER, SEARCH, STATUS = ROUTES = ("order", "search", "status")

PRICE_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

SCHEMAS = {
    "products": f"id bigint, name string, price {PRICE_TYPE}",
    "categories": "id bigint, name string",
    "category_product": "id bigint, product_id bigint, category_id bigint",
    "shop_orders": (
        f"id bigint, status string, price {PRICE_TYPE}, created_at timestamp_ntz, email string,"
        " contract string"
    ),
    "order_product": "id bigint, order_id bigint, product_id bigint, quantity bigint",
    "escrows": (
        "order_id bigint, customer_account string, courier_account string, amount bigint,"
        " paid boolean, closed boolean"
    ),
    "shop_users": "id bigint, email string, forename string, surname string, role string",
    "status_changes": (
        "change_id bigint, order_id bigint, new_status string, changed_at timestamp_ntz,"
        " logged_at timestamp_ntz"
    ),
    "catalog_feeds": "feed_id bigint, uploaded_at timestamp_ntz, content string",
    "customer_requests": (
        "request_id bigint, ts timestamp_ntz, email string, route string, body string,"
        " args struct<name: string, category: string>"
    ),
    "order_events": (
        "seq bigint, ts timestamp_ntz, order_id string, action string, account string,"
        " email string"
    ),
    "user_requests": (
        "seq bigint, ts timestamp_ntz, action string, email string, forename string,"
        " surname string, password string"
    ),
    "login_attempts": (
        "seq bigint, ts timestamp_ntz, email string, password_sent boolean,"
        " password_matched boolean"
    ),
    "later_export": (
        f"entry_id bigint, table_name string, row_id bigint, name string, price {PRICE_TYPE},"
        " product_id bigint, category_id bigint, email string, forename string, surname string,"
        " role string, status string, created_at timestamp_ntz, contract string, order_id bigint,"
        " quantity bigint, customer_account string, courier_account string, amount bigint,"
        " paid boolean, closed boolean"
    ),
}

# The ordering key of each log table. Rows with the same key are duplicates.
LOG_KEYS = {
    "status_changes": "change_id",
    "catalog_feeds": "feed_id",
    "customer_requests": "request_id",
    "order_events": "seq",
    "user_requests": "seq",
    "login_attempts": "seq",
    "later_export": "entry_id",
}
# The non-log tables. The first column of each is a unique key.
STORED_TABLES = tuple(name for name in SCHEMAS if name not in LOG_KEYS)


class Tables(Protocol):
    """A lookup of DataFrames by table name, such as a snapshot or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...
