"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import (
    BASE_TIME,
    create_df,
    query_rows,
    collect_sorted_rows,
    fixture_data_dir,
)
from tillhouse.plans.sales import estimates

PERIODS_SQL = "unnest([strftime(created_at, '%Y-%m'), 'all']) AS period"


@pytest.fixture(params=["supplied", "awkward"])
def source(request, awkward) -> str:
    return awkward if request.param == "awkward" else fixture_data_dir("sf0.1")


def test_category_buyers(spark, source):
    exact = query_rows(
        source,
        f"""
        SELECT category_id, period, count(DISTINCT lower(email))
        FROM (SELECT *, {PERIODS_SQL} FROM shop_orders WHERE status = 'COMPLETE') o
        JOIN order_product l ON l.order_id = o.id
        JOIN category_product USING (product_id)
        JOIN categories c ON c.id = category_id
        GROUP BY 1, 2
        """,
    )
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(estimates.category_buyers_approx(spark, source))
    }
    assert actual.keys() == {row[:2] for row in exact}
    assert all(abs(actual[row[:2]] - row[2]) <= max(0.04 * row[2], 1) for row in exact)


def test_order_value_quantiles(spark, source):
    sql = f"SELECT status, {PERIODS_SQL}, price FROM shop_orders"
    groups = query_rows(
        source, f"SELECT status, period, list(price) FROM ({sql}) GROUP BY 1, 2"
    )
    prices_by_group = {row[:2]: sorted(row[2]) for row in groups}
    actual = collect_sorted_rows(estimates.order_value_quantiles_approx(spark, source))
    assert {row[:2] for row in actual} == prices_by_group.keys()
    for status, period, count, min_price, *quantiles, max_price in actual:
        prices = prices_by_group[status, period]
        assert (count, min_price, max_price) == (len(prices), prices[0], prices[-1])
        for probability, price in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_quantiles_preserve_decimal_prices_beyond_double_precision(spark):
    price = Decimal("9999999999999999.99")
    orders = create_df(spark, [(1, "CREATED", price, BASE_TIME, "", "")], "shop_orders")
    assert set(
        collect_sorted_rows(estimates.estimate_order_values(orders), "p50", "p99")
    ) == {(price, price)}


def assert_heavy_hitters(result, exact: list[tuple]) -> None:
    actual = {row[:2]: row[2:] for row in collect_sorted_rows(result)}
    assert actual and actual.keys() <= {row[:2] for row in exact}
    for month, product, line_count, monthly_total in exact:
        if (month, product) in actual:
            estimated_count, reported_total = actual[month, product]
            assert (
                reported_total == monthly_total and line_count >= 0.004 * monthly_total
            )
            assert abs(estimated_count - line_count) <= 0.001 * monthly_total
        else:
            assert line_count < 0.005 * monthly_total


def test_heavy_hitters(spark, source):
    exact = query_rows(
        source,
        """
        SELECT date_trunc('month', created_at)::DATE AS month, product_id, count(*),
               sum(count(*)) OVER (PARTITION BY month)::BIGINT
        FROM order_product l JOIN shop_orders o ON o.id = l.order_id GROUP BY 1, 2
        """,
    )
    assert_heavy_hitters(estimates.heavy_products_approx(spark, source), exact)


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    line_id = col("id")
    bucket = col("id") % 10_000
    product_id = (
        when(bucket < 50, -1)
        .when(bucket < 89, -2)
        .when(bucket < 3000, -3)
        .otherwise(line_id)
    )
    lines = spark.range(1_000_000).withColumns(
        {"order_id": lit(1), "product_id": product_id, "quantity": lit(1)}
    )
    orders = create_df(
        spark, [(1, "CREATED", Decimal(1), BASE_TIME, "", "")], "shop_orders"
    )
    result = estimates.estimate_heavy_hitters(
        {"shop_orders": orders, "order_product": lines}
    )
    counts = {-1: 5_000, -2: 3_900, -3: 291_100}
    assert_heavy_hitters(
        result, [(BASE_TIME.date(), *count, 1_000_000) for count in counts.items()]
    )
