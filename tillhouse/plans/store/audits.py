"""Integrity checks and cross-table reconciliation for the stored tables."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    length,
    lit,
    lower,
    size,
    when,
    zeroifnull,
)

from tillhouse.functions.aggregates import sum_money
from tillhouse.functions.checks import (
    explode_matching_rules,
    first_matching_rule,
    null_as_false,
)
from tillhouse.functions.money import escrow_amount, line_amount
from tillhouse.functions.statuses import is_complete, status_rank
from tillhouse.model import COMPLETE, CREATED, PENDING, ROLES, STATUSES, Tables
from tillhouse.operators.merging import explode_rows, union_all
from tillhouse.operators.sizes import create_bulk_session, is_small, estimate_task_count
from tillhouse.operators.skew import skew_join
from tillhouse.plans.catalog.upkeep import check_link_integrity
from tillhouse.plans.fulfilment.timeline import filter_known_statuses
from tillhouse.plans.orders.lines import check_line_integrity
from tillhouse.plans.relations import select_orders, select_products
from tillhouse.sources.snapshots import (
    open_draft,
    publish,
    read_published,
    read_snapshot,
)

# Name length limits of the operational database.
MAX_PRODUCT_NAME = 45
MAX_CATEGORY_NAME = 25

_AUDITED = (
    "order_product",
    "category_product",
    "products",
    "categories",
    "shop_orders",
    "shop_users",
)


class IntegrityRules(NamedTuple):
    """A table with the helper columns its rules need, and each rule's violation condition."""

    rows: DataFrame
    broken: dict[str, Column]


def _flag_duplicates(table: DataFrame, column: str) -> DataFrame:
    """Add a ``repeated`` flag, true if a row with a smaller id has the same lowercased value."""
    first_occurrences = table.groupBy(lower(column).alias("first_with")).agg(
        F.min("id").alias("id")
    )
    return table.join(first_occurrences, "id", "left").withColumn(
        "repeated", col("first_with").isNull()
    )


def _name_rules(max_length: int) -> dict[str, Column]:
    return {
        "empty_name": col("name") == "",
        "long_name": length("name") > max_length,
        "repeated_name": col("repeated"),
    }


def build_integrity_rules(shop: Tables) -> dict[str, IntegrityRules]:
    """Build the integrity rules for each audited table."""
    line_counts = shop["order_product"].groupBy(col("order_id").alias("id")).count()
    return {
        "order_product": IntegrityRules(
            check_line_integrity(shop),
            {
                "missing_order": ~col("has_order"),
                "missing_product": ~col("has_product"),
                "bad_quantity": col("quantity") <= 0,
            },
        ),
        "category_product": IntegrityRules(
            check_link_integrity(shop),
            {
                "missing_product": ~col("has_product"),
                "missing_category": ~col("has_category"),
                "repeated_link": col("copies").isNull(),
            },
        ),
        "products": IntegrityRules(
            _flag_duplicates(shop["products"], "name"),
            {"bad_price": col("price") <= 0, **_name_rules(MAX_PRODUCT_NAME)},
        ),
        "categories": IntegrityRules(
            _flag_duplicates(shop["categories"], "name"), _name_rules(MAX_CATEGORY_NAME)
        ),
        "shop_orders": IntegrityRules(
            shop["shop_orders"].join(line_counts, "id", "left"),
            {
                "bad_status": ~col("status").isin(*STATUSES),
                "lost_lines": (col("price") > 0) & col("count").isNull(),
            },
        ),
        "shop_users": IntegrityRules(
            _flag_duplicates(shop["shop_users"], "email"),
            {"bad_role": ~col("role").isin(*ROLES), "repeated_email": col("repeated")},
        ),
    }


def find_violations(rules: dict[str, IntegrityRules]) -> DataFrame:
    """Return ``table_name, row_id, rule`` for every rule violation."""
    return union_all(
        *(
            df.select(
                lit(table).alias("table_name"),
                col("id").alias("row_id"),
                explode_matching_rules(conditions).alias("rule"),
            )
            for table, (df, conditions) in rules.items()
        )
    )


def count_violations(
    violations: DataFrame, rules: dict[str, IntegrityRules]
) -> DataFrame:
    """Count ``violations`` per rule, including rules with no violations."""
    all_rules = explode_rows(
        *(
            {"table_name": lit(table), "rule": lit(rule)}
            for table, (_, conditions) in rules.items()
            for rule in conditions
        )
    )
    combined = union_all(violations, violations.sparkSession.range(1).select(all_rules))
    return combined.groupBy("table_name", "rule").agg(
        count("row_id").alias("violations")
    )


def reconcile_order_totals(shop: Tables) -> DataFrame:
    """Return orders whose stored price doesn't match their exact line total, with the reason."""
    priced_lines = skew_join(
        shop["order_product"], select_products(shop, "price"), "product_id", "left"
    )
    totals = (
        priced_lines.withColumn("amount", line_amount(col("quantity"), col("price")))
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            sum_money("amount").alias("computed_price"),
            bool_or(col("price").isNull()).alias("lacks_product"),
        )
    )
    reason = first_matching_rule(
        (col("line_count").isNull(), "no_lines"),
        (col("lacks_product"), "missing_product"),
    ).otherwise("total_differs")
    computed_price = zeroifnull("computed_price")
    return (
        select_orders(shop["shop_orders"], "price")
        .join(totals, "order_id", "left")
        .filter((col("price") != computed_price) | col("lacks_product"))
        .select(
            "order_id",
            zeroifnull("line_count").alias("line_count"),
            col("price").alias("stored_price"),
            computed_price.alias("computed_price"),
            (col("price") - computed_price).alias("difference"),
            reason.alias("reason"),
        )
    )


def reconcile_escrows(orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """Return one row per discrepancy between an order and its escrow."""
    status = col("status")
    amount = col("amount")
    courier = col("courier_account")
    picked_up_with_escrow = status.isin(PENDING, COMPLETE) & amount.isNotNull()
    findings = {
        "no_escrow": amount.isNull(),
        "no_order": status.isNull(),
        "wrong_amount": amount != escrow_amount(col("price")),
        "unpaid_delivery": picked_up_with_escrow & (amount > 0) & ~col("paid"),
        "courier_missing": picked_up_with_escrow & courier.isNull(),
        "courier_early": (status == CREATED) & courier.isNotNull(),
        "not_closed": is_complete() & ~col("closed"),
        "closed_early": ~is_complete() & col("closed"),
    }
    return (
        select_orders(orders, "status", "price")
        .join(escrows, "order_id", "full")
        .select(
            "order_id",
            explode_matching_rules(findings).alias("finding"),
            status,
            amount,
        )
    )


def reconcile_status_feed(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return orders whose change feed has gaps or whose furthest status isn't the stored one."""
    logged_statuses = (
        filter_known_statuses(changes)
        .groupBy("order_id")
        .agg(
            *(bool_or(col("new_status") == status).alias(status) for status in STATUSES)
        )
    )
    feed_status = first_matching_rule(
        *((col(status), status) for status in reversed(STATUSES))
    )
    missing_statuses = [
        when(
            (status_rank("stored_status") >= rank) & ~null_as_false(col(status)), status
        )
        for rank, status in enumerate(STATUSES, 1)
    ]
    return (
        select_orders(orders, col("status").alias("stored_status"))
        .join(logged_statuses, "order_id", "full")
        .select(
            "order_id",
            "stored_status",
            feed_status.alias("feed_status"),
            array_compact(array(*missing_statuses)).alias("missing"),
        )
        .filter(
            (size("missing") > 0) | ~col("stored_status").eqNullSafe(col("feed_status"))
        )
    )


def store_integrity_audit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish all integrity violations in a snapshot, and the violation count for each rule."""
    shop = read_snapshot(spark, source)
    row_counts = (shop[name].count() for name in _AUDITED if not is_small(shop[name]))
    task_count = estimate_task_count(spark, max(row_counts, default=0))
    session = create_bulk_session(spark, task_count) if task_count > 1 else spark
    rules = build_integrity_rules(read_snapshot(session, source, shop.version))
    draft = open_draft(session, target)
    draft.write(violations=find_violations(rules))
    draft.write(violation_counts=count_violations(draft["violations"], rules))
    published = draft.commit()
    return read_published(spark, published.folder, published.version)["violations"]


def order_total_audit(spark: SparkSession, source: str) -> DataFrame:
    """List the orders whose stored price doesn't reconcile with their lines to the cent."""
    return reconcile_order_totals(read_snapshot(spark, source))


def escrow_reconciliation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish all discrepancies between the orders and their separately written escrows."""
    shop = read_snapshot(spark, source)
    findings = reconcile_escrows(shop["shop_orders"], shop["escrows"])
    return publish(target, escrow_reconciliation=findings)


def status_feed_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find the orders whose change feed is incomplete or contradicts the stored status."""
    shop = read_snapshot(spark, source)
    return reconcile_status_feed(shop["shop_orders"], shop["status_changes"])
