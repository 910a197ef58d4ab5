"""Test that a refresh avoids redundant scans of stored tables and uploaded feed lines."""

from decimal import Decimal

import pytest

from tests.support import (
    assert_rows_equal,
    timestamp_at,
    write_export,
    collect_sorted_rows,
    capture_scans,
)
from tillhouse.plans.catalog.importing import apply_feeds
from tillhouse.plans.orders.intake import apply_requests
from tillhouse.sources.snapshots import open_draft, read_snapshot

# The account and email address in this file are synthetic test data.
ACCOUNT = "0x" + "1" * 40
ORDER_BODY = f'{{"requests": [{{"id": 1, "quantity": 2}}], "address": "{ACCOUNT}"}}'


@pytest.fixture
def draft(spark, tmp_path):
    source = write_export(
        tmp_path,
        products=[(1, "Rake", Decimal(4)), (2, None, Decimal(1))],
        categories=[(1, "Garden"), (2, None)],
        shop_orders=[(1, "CREATED", Decimal(4), timestamp_at(), "ann@example.com", "")],
        order_product=[(1, 1, 1, 1), (2, None, 1, 1), (3, 99, 1, 1)],
        escrows=[(order_id, ACCOUNT, None, 4, False, False) for order_id in (1, 2, 2)],
        customer_requests=[
            (1, timestamp_at(), "ann@example.com", "order", ORDER_BODY, None)
        ]
        * 2,
        catalog_feeds=[
            (1, timestamp_at(), "Lost,rake,3"),
            (2, timestamp_at(), None),
            (3, timestamp_at(), ""),
            (4, timestamp_at(), "Home|garden,Vase,3\nHOME|Light,Lamp,5"),
            (5, timestamp_at(), "Late,Vase,3"),
        ],
    )
    return open_draft(spark, None, base=read_snapshot(spark, source))


def test_order_id_conflicts_are_found_without_a_full_scan(spark, draft, monkeypatch):
    scans = capture_scans(spark, monkeypatch)
    apply_requests(draft, draft["customer_requests"])
    for table in ("escrows.parquet", "order_product.parquet"):
        table_scans = [
            scan
            for scan in scans
            if table in scan.folders and "order_id" in scan.columns
        ]
        assert table_scans and all(
            "GreaterThan" in scan.filters for scan in table_scans
        )


def test_only_rows_referencing_a_new_order_id_are_quarantined(draft):
    apply_requests(draft, draft["customer_requests"])
    assert collect_sorted_rows(draft["displaced_escrows"], "order_id") == [(2,), (2,)]
    assert collect_sorted_rows(draft["escrows"], "order_id") == [(1,), (2,)]
    assert "displaced_lines" not in draft
    lines = draft["order_product"].select("id", "order_id")
    assert_rows_equal(lines, [(1, 1), (2, None), (3, 99), (4, 2)])


def test_feed_lines_are_scanned_once_for_errors_and_loaded_once(
    spark, draft, monkeypatch
):
    scans = capture_scans(spark, monkeypatch)
    apply_feeds(draft, draft["catalog_feeds"])
    (error_scan,) = [scan for scan in scans if "IsNotNull(problem)" in scan.filters]
    line_scans = [scan for scan in scans if scan.folders == error_scan.folders]
    assert sum("categories" in scan.columns for scan in line_scans) == 1


def test_only_loaded_lines_create_categories(draft):
    apply_feeds(draft, draft["catalog_feeds"])
    assert_rows_equal(
        draft["categories"], [(1, "Garden"), (2, None), (3, "Home"), (4, "Light")]
    )
    assert collect_sorted_rows(draft["rejected_feeds"], "feed_id") == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]
