"""Test that the models beat simple baselines on held-out data without leaking it into training."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.support import (
    BASE_TIME,
    assert_rows_equal,
    write_export,
    query_rows,
    collect_sorted_rows,
    fixture_data_dir,
)
from tillhouse.jobs import JOBS
from tillhouse.model import SCHEMAS
from tillhouse.plans.models.demand import forecast_series


@pytest.fixture(scope="module")
def source() -> str:
    return fixture_data_dir("sf0.01")


def copy_with_overrides(source: str, folder, **queries: str) -> str:
    """Copy the source tables, replacing the named ones with the results of the given queries."""
    tables = {
        name: query_rows(source, queries.get(name, f"FROM {name}")) for name in SCHEMAS
    }
    return write_export(folder / "altered", **tables)


def validate_and_group_recommendations(rows: list[tuple]) -> dict:
    """Validate rank and score ordering, then return the set of recommendations for each key."""
    ranked_by_key = defaultdict(list)
    for key, rank, suggestion, score in sorted(rows):
        assert rank == len(ranked_by_key[key]) + 1 and np.isfinite(score)
        assert all(score <= prev_score for _, prev_score in ranked_by_key[key])
        ranked_by_key[key].append((suggestion, score))
    return {key: {item for item, _ in ranked} for key, ranked in ranked_by_key.items()}


def test_token_contributes_to_every_category_it_appears_in(spark, tmp_path):
    names = ["Plain"] * 240 + ["Rare"] * 30
    source = write_export(
        tmp_path,
        products=[(0, "Rare", Decimal(1))]
        + [(5 * n + 1, name, 1) for n, name in enumerate(names)],
        categories=[(i, str(i)) for i in range(150)],
        category_product=[
            (n, 5 * n + 1, n // 2 if n < 240 else n - 120) for n in range(270)
        ],
    )
    suggested = collect_sorted_rows(
        JOBS["category_suggestion"](spark, source), "category_id"
    )
    assert suggested == [(120,), (121,), (122,)]


def test_demand_forecast_includes_old_orders(spark, tmp_path):
    source = write_export(
        tmp_path,
        categories=[(1, "Home")],
        category_product=[(1, 1, 1)],
        shop_orders=[
            (i, "COMPLETE", 1, BASE_TIME + timedelta(i), "", "") for i in range(70)
        ],
        order_product=[(i, i, 1, 1) for i in range(70)],
    )
    assert set(
        collect_sorted_rows(JOBS["category_demand_forecast"](spark, source), "forecast")
    ) == {(1.0,)}


def test_category_suggestions_find_held_out_links(spark, source, tmp_path):
    job = JOBS["category_suggestion"]
    model_path = str(tmp_path / "model")
    result = collect_sorted_rows(job(spark, source, model_path))
    links_sql = (
        "SELECT DISTINCT product_id, c.id FROM category_product JOIN categories c"
    )
    labels = query_rows(source, f"{links_sql} ON c.id = category_id")
    products = {product for (product,) in query_rows(source, "SELECT id FROM products")}
    suggestions = validate_and_group_recommendations(result)
    assert suggestions.keys() == products - {
        product for product, _ in labels if product % 5
    }
    assert {len(suggested) for suggested in suggestions.values()} == {3}
    assert (
        np.mean(
            [
                label in suggestions[product]
                for product, label in labels
                if product in suggestions
            ]
        )
        > 0.6
    )

    train_links_sql = "FROM category_product WHERE product_id % 5 <> 0"
    assert (
        collect_sorted_rows(
            job(
                spark,
                copy_with_overrides(source, tmp_path, category_product=train_links_sql),
            )
        )
        == result
    )
    assert collect_sorted_rows(job(spark, source, model=model_path)) == result


def test_unpaid_orders_get_higher_probabilities(spark, source, tmp_path):
    job = JOBS["unpaid_order_model"]
    model_path = str(tmp_path / "model")
    result = job(spark, source, model_path)
    expected_sql = """
        SELECT id, NOT paid FROM shop_orders JOIN escrows ON order_id = id
        WHERE created_at >= '2025-09-01' AND amount > 0
    """
    assert_rows_equal(
        result.select("order_id", "unpaid"), query_rows(source, expected_sql)
    )
    scored = result.toPandas()
    unpaid, paid = (
        scored.probability[scored.unpaid == flag].to_numpy() for flag in (True, False)
    )
    assert (np.sign(unpaid[:, None] - paid).mean() + 1) / 2 > 0.67
    assert abs(scored.probability.mean() - scored.unpaid.mean()) < 0.04

    flipped_labels_sql = """
        SELECT e.* REPLACE (paid <> (created_at >= '2025-09-01') AS paid)
        FROM escrows e JOIN shop_orders o ON o.id = e.order_id
    """
    expected = collect_sorted_rows(result.drop("unpaid"))
    assert_rows_equal(
        job(
            spark, copy_with_overrides(source, tmp_path, escrows=flipped_labels_sql)
        ).drop("unpaid"),
        expected,
    )
    assert_rows_equal(job(spark, source, model=model_path).drop("unpaid"), expected)


def test_delivery_time_model_beats_median_baseline(spark, source, tmp_path):
    job = JOBS["delivery_time_model"]
    model_path = str(tmp_path / "model")
    result = job(spark, source, model_path)
    expected_sql = """
        SELECT order_id, CASE WHEN ended > began THEN epoch(ended - began) / 3600 END
        FROM (SELECT order_id, min(changed_at) FILTER (new_status = 'PENDING') AS began,
                     min(changed_at) FILTER (new_status = 'COMPLETE') AS ended
              FROM status_changes GROUP BY order_id) JOIN escrows USING (order_id)
        WHERE began >= '2025-09-01' AND courier_account IS NOT NULL
    """
    assert_rows_equal(
        result.select("order_id", "actual_hours"), query_rows(source, expected_sql)
    )
    deliveries = result.toPandas()
    assert (
        deliveries.predicted_hours > 0
    ).all() and deliveries.actual_hours.isna().any()
    mae = (deliveries.predicted_hours - deliveries.actual_hours).abs().mean()
    assert (
        mae
        < 0.75
        * (deliveries.actual_hours.median() - deliveries.actual_hours).abs().mean()
    )

    masked_sql = "FROM status_changes WHERE new_status <> 'COMPLETE' OR changed_at < '2025-09-01'"
    masked_result = job(
        spark, copy_with_overrides(source, tmp_path, status_changes=masked_sql)
    )
    expected = collect_sorted_rows(result.drop("actual_hours"))
    assert_rows_equal(masked_result.drop("actual_hours"), expected)
    assert_rows_equal(
        job(spark, source, model=model_path).drop("actual_hours"), expected
    )


def test_demand_forecast_beats_seasonal_naive_baseline(spark, source, tmp_path):
    job = JOBS["category_demand_forecast"]
    result = job(spark, source)
    demand_sql = """
        SELECT category_id, created_at::DATE, count(DISTINCT o.id) FROM shop_orders o
        JOIN order_product l ON l.order_id = o.id JOIN category_product USING (product_id)
        GROUP BY 1, 2
    """
    demand = Counter({row[:2]: row[2] for row in query_rows(source, demand_sql)})
    last_monday = datetime(2025, 10, 27).date()
    model_error = 0
    baseline_error = 0
    for category, day, actual, forecast in collect_sorted_rows(result):
        assert actual == demand[category, day] and forecast >= 0
        model_error += abs(forecast - actual)
        baseline_error += abs(
            demand[category, last_monday + timedelta(day.weekday())] - actual
        )
    assert result.count() == 28 * len(query_rows(source, "FROM categories"))
    assert model_error < 0.95 * baseline_error

    train_source = copy_with_overrides(
        source, tmp_path, shop_orders="FROM shop_orders WHERE created_at < '2025-11-03'"
    )
    assert collect_sorted_rows(
        job(spark, train_source).drop("actual")
    ) == collect_sorted_rows(result.drop("actual"))


def test_outlier_does_not_affect_trend_or_weekly_seasonality():
    series = [
        (100 + 10 * week) * factor
        for week in range(9)
        for factor in (1, 1, 1, 1, 1, 2, 3)
    ]
    history = series[:56]
    history[50] *= 10
    assert forecast_series(history, 7) == pytest.approx(series[56:])


def test_segments_have_low_within_cluster_variance(spark, source, tmp_path):
    job = JOBS["customer_segments"]
    model_path = str(tmp_path / "model")
    result = job(spark, source, model_path)
    expected_sql = """
        SELECT lower(email), max(max(created_at)) OVER ()::DATE - max(created_at)::DATE,
               count(*), sum(price)
        FROM shop_orders WHERE status = 'COMPLETE' GROUP BY 1
    """
    rfm_df = result.select("email", "recency_days", "order_count", "spend")
    assert_rows_equal(rfm_df, query_rows(source, expected_sql))
    customers = result.toPandas()
    spend = customers.spend.astype(float)
    features = [
        customers.recency_days,
        np.log1p(customers.order_count),
        np.log1p(spend),
    ]
    points = np.column_stack(features)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.segment).mean() > 0.97
    assert (
        distances[np.arange(len(points)), customers.segment].sum()
        < 0.33 * (points**2).sum()
    )
    assert_rows_equal(job(spark, source, model=model_path), collect_sorted_rows(result))


def test_customers_with_identical_features_share_a_segment(spark, tmp_path):
    orders = [
        (i, "COMPLETE", Decimal(-1), BASE_TIME, f"user{i}@shop.example", "")
        for i in range(3)
    ]
    segments = JOBS["customer_segments"](
        spark, write_export(tmp_path, shop_orders=orders)
    )
    assert collect_sorted_rows(segments, "segment") == [(0,)] * 3


@pytest.mark.parametrize(
    ("job", "options"),
    [
        ("category_suggestion", {}),
        ("unpaid_order_model", {}),
        ("unpaid_order_model", {"cutoff": datetime(2020, 1, 1).date()}),
        ("delivery_time_model", {"cutoff": datetime(2025, 3, 12).date()}),
        ("category_demand_forecast", {}),
    ],
)
def test_predictions_are_finite_on_edge_case_rows(spark, awkward, job, options):
    predictions = [
        row[-1] for row in collect_sorted_rows(JOBS[job](spark, awkward, **options))
    ]
    assert predictions and all(0 <= value < float("inf") for value in predictions)


def test_scoring_requires_a_saved_model(spark, awkward, tmp_path):
    with pytest.raises(FileNotFoundError):
        JOBS["unpaid_order_model"](spark, awkward, model=str(tmp_path))


def test_flags_injected_abusers_but_not_legitimate_high_volume_customer(
    spark, tmp_path
):
    # Synthetic callers: the reseller and 100 customers each pay for their own orders once.
    owners = {i: "reseller" if i >= 100 else f"customer{i}" for i in range(600)}
    owners |= dict.fromkeys(range(600, 630), "forger")
    account = "0x" + "a" * 40
    wrong_account = "0x" + "b" * 40
    calls = [(str(order_id), owner) for order_id, owner in owners.items()]
    calls += [("5", "customer5")] * 30
    calls += [(str(10_000 + i), "prober") for i in range(30)]
    calls += [(str(i), "thief") for i in range(30)]
    traffic_profiles = [
        ("reseller", "search", 20),
        ("poller", "status", 0.01),
        ("scraper", "search", 0.01),
    ]
    requests = [
        (n * interval, caller, route)
        for caller, route, interval in traffic_profiles
        for n in range(5000)
    ]
    source = write_export(
        tmp_path,
        shop_orders=[
            (order_id, "CREATED", Decimal(1), BASE_TIME, owner, "")
            for order_id, owner in owners.items()
        ],
        escrows=[(order_id, account, None, 1, False, False) for order_id in owners],
        order_events=[
            (
                n,
                BASE_TIME + timedelta(minutes=n),
                order_id,
                "pay",
                wrong_account if caller == "forger" else account,
                caller,
            )
            for n, (order_id, caller) in enumerate(calls)
        ],
        customer_requests=[
            (n, BASE_TIME + timedelta(seconds=offset), caller, route, None, None)
            for n, (offset, caller, route) in enumerate(requests)
        ],
        user_requests=[
            (n, BASE_TIME, "register_customer", "owner", "A", "B", None)
            for n in range(40)
        ],
    )
    scored = JOBS["unusual_callers"](spark, source)
    assert dict(collect_sorted_rows(scored.where("score > 3"), "email", "reason")) == {
        "customer5": "retries",
        "prober": "unknown_orders",
        "thief": "foreign_orders",
        "forger": "wrong_accounts",
        "poller": "bursts",
        "scraper": "bursts",
        "owner": "targeted",
    }
    assert collect_sorted_rows(
        scored.where("email = 'owner'"), "requests", "retries"
    ) == [(0, 0)]
