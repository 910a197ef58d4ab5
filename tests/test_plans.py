"""Test that query plans for the recurring reports avoid unnecessary reads and shuffles."""

import re

import pytest

from tillhouse import read_snapshot
from tillhouse.plans.fulfilment.events import validate_events
from tillhouse.plans.fulfilment.waiting import find_orders_awaiting_courier
from tillhouse.plans.sales.statistics import product_report, units_sold


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> list[list[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return sorted(re.findall(r"(\w+):", schema) for schema in schemas)


def test_product_report_prunes_unused_columns(spark, awkward, plan_of):
    plan = plan_of(product_report(read_snapshot(spark, awkward)))
    line_columns = ["order_id", "product_id", "quantity"]
    assert get_scanned_columns(plan) == [["id", "name"], ["id", "status"], line_columns]


def test_status_filters_are_pushed_down_to_scan(spark, awkward, plan_of):
    snapshot = read_snapshot(spark, awkward)
    assert "EqualTo(status,CREATED)" in plan_of(
        find_orders_awaiting_courier(snapshot["shop_orders"])
    )
    assert "EqualTo(status,COMPLETE)" in plan_of(units_sold(snapshot))


def test_product_report_respects_broadcast_threshold(spark, awkward, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "Broadcast" not in plan_of(product_report(read_snapshot(session, awkward)))


def test_event_validation_windows_share_one_sort(spark, awkward, plan_of):
    snapshot = read_snapshot(spark, awkward)
    operators = re.findall(
        r"^\(\d+\) (\w+)",
        plan_of(validate_events(snapshot["order_events"], snapshot)),
        re.M,
    )
    assert (
        operators.count("Window"),
        operators.count("Sort"),
        operators.count("Exchange"),
    ) == (3, 1, 2)
