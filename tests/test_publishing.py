"""Test published job outputs, recovery from interruptions and idempotent reruns."""

import json
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    write_export,
    local_path,
    run_duckdb_query,
    query_rows,
    collect_sorted_rows,
    write_table,
)
from tillhouse import read_snapshot
from tillhouse.definitions import load_sql_definitions
from tillhouse.jobs import JOBS
from tillhouse.model import SCHEMAS, STORED_TABLES
from tillhouse.plans.store import refresh
from tillhouse.sources.snapshots import open_draft

SQL_DEFINITIONS = load_sql_definitions()


def read_snapshot_rows(spark, folder) -> dict[str, list[tuple]]:
    snapshot = read_snapshot(spark, str(folder))
    return {name: collect_sorted_rows(snapshot[name]) for name in SCHEMAS}


@pytest.fixture(scope="module")
def refreshed(spark, awkward, tmp_path_factory):
    target = tmp_path_factory.mktemp("refreshed")
    return target, collect_sorted_rows(
        refresh.store_refresh(spark, awkward, str(target))
    )


def test_refresh_matches_running_its_jobs_sequentially(
    spark, awkward, refreshed, tmp_path
):
    source = awkward
    for job in ("catalog_import", "order_intake", "order_state"):
        assert_matches_sql(
            JOBS[job](spark, source, str(tmp_path / job)), SQL_DEFINITIONS[job], source
        )
        source = write_export(
            tmp_path / f"after_{job}", **read_snapshot_rows(spark, tmp_path / job)
        )
    target, reports = refreshed
    assert read_snapshot_rows(spark, target) == read_snapshot_rows(spark, source)
    products = query_rows(source, SQL_DEFINITIONS["product_statistics"])
    categories = query_rows(source, SQL_DEFINITIONS["category_statistics"])
    assert_rows_equal(
        reports,
        [("products", name, None, sold, waiting) for name, sold, waiting in products]
        + [
            ("categories", name, position, sold, None)
            for position, name, sold in categories
        ],
    )


def test_refresh_keeps_ids_unique_and_quarantines_rejected_records(spark, refreshed):
    snapshot = read_snapshot(spark, str(refreshed[0]))
    for name in STORED_TABLES:
        ids = [row[0] for row in collect_sorted_rows(snapshot[name])]
        assert len(ids) == len(set(ids))
    for kind, key in (("feed", "feed_id"), ("request", "request_id"), ("event", "seq")):
        failed = collect_sorted_rows(
            snapshot[f"{kind}_outcomes"].dropna(subset="message"), key, "message"
        )
        assert (
            failed
            and collect_sorted_rows(snapshot[f"rejected_{kind}s"], key, "message")
            == failed
        )


def test_interrupted_refresh_resumes_after_last_completed_stage(
    spark, awkward, refreshed, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(refresh.STAGES, "order_events", interrupt)
        refresh.store_refresh(spark, awkward, str(tmp_path))
    assert read_snapshot(spark, str(tmp_path)).version == 0

    monkeypatch.setitem(refresh.STAGES, "catalog_feeds", interrupt)
    monkeypatch.setitem(refresh.STAGES, "customer_requests", interrupt)
    assert (
        collect_sorted_rows(refresh.store_refresh(spark, awkward, str(tmp_path)))
        == refreshed[1]
    )
    assert read_snapshot_rows(spark, tmp_path) == read_snapshot_rows(
        spark, refreshed[0]
    )


def test_interrupted_refresh_restarts_when_logs_change(spark, tmp_path, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    feeds = [(1, timestamp_at(), "Home,Vase,3"), (2, timestamp_at(), "Garden,Rake,4")]
    source = write_export(tmp_path / "source", catalog_feeds=feeds[:1])
    target = str(tmp_path / "store")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(refresh.STAGES, "customer_requests", interrupt)
        refresh.store_refresh(spark, source, target)
    write_table(tmp_path / "source" / "catalog_feeds.parquet", "catalog_feeds", feeds)
    assert collect_sorted_rows(
        refresh.store_refresh(spark, source, target), "name"
    ) == [("Garden",), ("Home",)]


def test_replaying_applied_logs_is_idempotent(spark, awkward, refreshed, tmp_path):
    rerun_df = refresh.store_refresh(
        spark, str(refreshed[0]), str(tmp_path), logs=awkward
    )
    assert collect_sorted_rows(rerun_df) == refreshed[1]
    assert read_snapshot_rows(spark, tmp_path) == read_snapshot_rows(
        spark, refreshed[0]
    )


def diff_snapshots(
    before: dict[str, list[tuple]], after: dict[str, list[tuple]]
) -> list[tuple]:
    changes = []
    for table in STORED_TABLES:
        columns = StructType.fromDDL(SCHEMAS[table]).names
        old, new = (
            {row[0]: row for row in snapshot[table]} for snapshot in (before, after)
        )
        changes += [(table, key, "added", []) for key in new.keys() - old.keys()]
        changes += [(table, key, "removed", []) for key in old.keys() - new.keys()]
        for key in old.keys() & new.keys():
            if changed_columns := [
                name for name, a, b in zip(columns, old[key], new[key]) if a != b
            ]:
                changes.append((table, key, "changed", changed_columns))
    return changes


def test_store_changes_match_full_snapshot_diff(spark, awkward, refreshed):
    before = read_snapshot_rows(spark, awkward)
    after = read_snapshot_rows(spark, refreshed[0])
    expected = diff_snapshots(before, after)
    assert {change[2] for change in expected} == {"added", "changed", "removed"}
    quarantined = collect_sorted_rows(
        read_snapshot(spark, str(refreshed[0]))["displaced_lines"], "id"
    )
    assert_rows_equal(
        [(key,) for _, key, change, _ in expected if change == "removed"], quarantined
    )
    assert_rows_equal(JOBS["store_changes"](spark, awkward), expected)
    reverse_diff = JOBS["store_changes"](spark, str(refreshed[0]), later=awkward)
    assert_rows_equal(reverse_diff, diff_snapshots(after, before))


def test_anonymization_preserves_sales_metrics_and_is_idempotent(
    spark, awkward, tmp_path
):
    pseudonyms = dict(
        collect_sorted_rows(JOBS["order_anonymization"](spark, awkward, str(tmp_path)))
    )
    expected = [
        (order_id, *other_fields, pseudonyms.get(order_id, email), contract)
        for order_id, *other_fields, email, contract in generate_edge_case_tables()[
            "shop_orders"
        ]
    ]
    assert pseudonyms
    assert_rows_equal(read_snapshot(spark, str(tmp_path))["shop_orders"], expected)
    sales = JOBS["daily_sales"](spark, str(tmp_path))
    assert_matches_sql(sales, SQL_DEFINITIONS["daily_sales"], awkward)
    assert JOBS["order_anonymization"](spark, str(tmp_path)).isEmpty()


def test_anonymization_defers_only_open_orders(spark, tmp_path):
    statuses = {1: "COMPLETE", 2: "PENDING", 3: "COMPLETE"}
    email = "gone@shop.example"
    orders = [
        (n, status, Decimal(1), timestamp_at(), email, "")
        for n, status in statuses.items()
    ]
    source = write_export(tmp_path / "source", shop_orders=orders)
    store = str(tmp_path / "store")
    pseudonym = "customer-1@erased.invalid"
    assert_rows_equal(
        JOBS["order_anonymization"](spark, source, store),
        [(1, pseudonym), (3, pseudonym)],
    )

    draft = open_draft(spark, store)
    draft.write(shop_orders=draft["shop_orders"].withColumn("status", lit("COMPLETE")))
    draft.commit()
    assert_rows_equal(
        JOBS["order_anonymization"](spark, store, store), [(2, pseudonym)]
    )
    assert set(
        collect_sorted_rows(read_snapshot(spark, store)["shop_orders"], "email")
    ) == {(pseudonym,)}


def test_intake_appends_lines_and_an_open_escrow_per_order(spark, awkward, tmp_path):
    orders = (
        JOBS["order_intake"](spark, awkward, str(tmp_path))
        .orderBy("order_id")
        .collect()
    )
    before = read_snapshot(spark, awkward)
    after = read_snapshot(spark, str(tmp_path))
    assert_rows_equal(
        after["escrows"].exceptAll(before["escrows"]),
        [
            (o.order_id, o.customer_account, None, o.escrow_amount, False, False)
            for o in orders
        ],
    )
    displaced = collect_sorted_rows(before["escrows"].exceptAll(after["escrows"]))
    assert displaced and collect_sorted_rows(after["displaced_escrows"]) == displaced
    new_lines = sorted(
        collect_sorted_rows(after["order_product"].exceptAll(before["order_product"]))
    )
    expected_lines = [
        (o.order_id, line.product_id, line.quantity) for o in orders for line in o.lines
    ]
    assert [line[1:] for line in new_lines] == expected_lines
    is_new_order = col("order_id").between(orders[0].order_id, orders[-1].order_id)
    orphans = collect_sorted_rows(before["order_product"].filter(is_new_order))
    assert orphans and collect_sorted_rows(after["displaced_lines"]) == orphans
    assert (
        sorted(collect_sorted_rows(after["order_product"].filter(is_new_order)))
        == new_lines
    )


@pytest.mark.parametrize(
    "job", ["user_import", "user_request_replay", "user_registry_stream"]
)
def test_no_password_is_written(spark, awkward, tmp_path, job):
    JOBS[job](spark, awkward, str(tmp_path))
    files = list(tmp_path.rglob("*.parquet"))
    assert files
    assert not any(
        "made-up-secret" in str(pq.read_table(file).to_pydict()) for file in files
    )


def test_erasure_removes_exactly_the_accepted_emails(spark, awkward, tmp_path):
    outcomes = JOBS["user_erasure"](spark, awkward, str(tmp_path))
    erased = {
        email.lower()
        for (email,) in collect_sorted_rows(outcomes.filter("accepted"), "email")
    }
    expected = read_snapshot_rows(spark, awkward)
    expected["shop_users"] = [
        u for u in expected["shop_users"] if u[1].lower() not in erased
    ]
    assert erased and read_snapshot_rows(spark, tmp_path) == expected


def test_category_link_cleanup_is_idempotent(spark, awkward, tmp_path):
    first_target = str(tmp_path / "once")
    second_target = str(tmp_path / "twice")
    excess = (
        JOBS["category_link_cleanup"](spark, awkward, first_target)
        .agg(F.sum("excess_units"))
        .first()
    )
    JOBS["category_link_cleanup"](spark, first_target, second_target)
    assert read_snapshot(spark, second_target)["removed_links"].isEmpty()
    assert read_snapshot_rows(spark, second_target) == read_snapshot_rows(
        spark, first_target
    )
    reports = (
        JOBS["category_statistics"](spark, source) for source in (awkward, first_target)
    )
    before, after = (report.agg(F.sum("sold")).first()[0] for report in reports)
    assert before - after == excess[0] > 0


def test_integrity_audit_reports_violation_count_per_rule(spark, awkward, tmp_path):
    violations = JOBS["store_integrity_audit"](spark, awkward, str(tmp_path))
    counts = [
        row[2]
        for row in collect_sorted_rows(
            read_snapshot(spark, str(tmp_path))["violation_counts"]
        )
    ]
    assert (len(counts), sum(counts)) == (17, violations.count())


def test_history_export_contains_each_requesters_orders(spark, awkward, tmp_path):
    export_df = JOBS["customer_history_export"](spark, awkward, str(tmp_path))
    requests_sql = "SELECT lower(email), max(ts) FROM customer_requests WHERE route = 'status' GROUP BY 1"
    last_requested_at = dict(query_rows(awkward, requests_sql))
    expected = {}
    for order in run_duckdb_query(
        awkward, SQL_DEFINITIONS["order_history"]
    ).to_pylist():
        order_id = order.pop("order_id")
        email = order.pop("email").lower()
        if email in last_requested_at:
            expected[order_id] = {"order_id": order_id, "email": email, "order": order}

    actual = {}
    for order_id, email, requested_at, document in collect_sorted_rows(export_df):
        assert requested_at == last_requested_at[email]
        order = json.loads(document, parse_float=Decimal)
        actual[order_id] = {"order_id": order_id, "email": email, "order": order}
    assert expected and actual == expected

    folder = local_path(read_snapshot(spark, str(tmp_path)).files["customer_history"])
    lines = [
        line
        for file in folder.glob("part-*")
        for line in file.read_bytes().splitlines()
    ]
    written = [json.loads(line, parse_float=Decimal) for line in lines]
    assert len(written) == len(expected)
    assert {record["order_id"]: record for record in written} == expected


def test_overwriting_one_fact_partition_preserves_the_others(spark, awkward, tmp_path):
    def get_partition_paths() -> dict[str, str]:
        return read_snapshot(spark, str(tmp_path)).tables["order_line_facts"].folders

    all_rows = collect_sorted_rows(
        JOBS["order_line_facts"](spark, awkward, str(tmp_path))
    )
    before = get_partition_paths()
    assert (
        collect_sorted_rows(
            JOBS["order_line_facts"](spark, awkward, str(tmp_path), "2025-03")
        )
        == all_rows
    )
    assert [
        month for month, path in get_partition_paths().items() if path != before[month]
    ] == ["2025-03"]
    assert len(before) > 1


def test_late_arriving_changes_merge_into_status_history(spark, awkward, tmp_path):
    changes = generate_edge_case_tables()["status_changes"]
    for batch_id, batch in enumerate((changes[200:], changes[:230])):
        source = write_export(tmp_path / str(batch_id), status_changes=batch)
        history = JOBS["order_status_history"](spark, source, str(tmp_path / "history"))
    assert_matches_sql(history, SQL_DEFINITIONS["order_status_history"], awkward)


def test_history_merge_reads_only_new_files_and_rewrites_affected_partitions(
    skewed, tmp_path
):
    def merge_and_get_partition_paths() -> dict[str, str]:
        JOBS["order_status_history"](skewed, str(tmp_path), str(tmp_path / "history"))
        tables = read_snapshot(skewed, str(tmp_path / "history")).tables
        return tables["order_status_history"].folders

    feed_dir = tmp_path / "status_changes.parquet"
    april = timestamp_at(days=35)
    first_batch = [
        (1, 1, "CREATED", timestamp_at(), timestamp_at()),
        (2, 2, "CREATED", april, april),
    ]
    write_table(feed_dir / "first.parquet", "status_changes", first_batch)
    before = merge_and_get_partition_paths()
    assert merge_and_get_partition_paths() == before

    # Corrupt the first file, preserving its size and mtime, so any attempt to reread it fails.
    file_stat = (feed_dir / "first.parquet").stat()
    (feed_dir / "first.parquet").write_bytes(bytes(file_stat.st_size))
    os.utime(
        feed_dir / "first.parquet", ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns)
    )
    second_batch = [first_batch[0], (3, 2, "PENDING", april, april)]
    write_table(feed_dir / "second [1].parquet", "status_changes", second_batch)
    assert [
        month
        for month, path in merge_and_get_partition_paths().items()
        if path != before[month]
    ] == ["2025-04"]


def test_late_arriving_change_moves_delivery_to_earlier_date(spark, tmp_path):
    march = timestamp_at(days=5)
    april = timestamp_at(days=35)
    may = timestamp_at(days=65)
    source = write_export(
        tmp_path / "source",
        order_product=[(1, 1, 9, 2), (2, 1, 9, 3), (3, 2, 8, 1)],
        status_changes=[
            (1, 1, "COMPLETE", april, april),
            (2, 2, "COMPLETE", april, april),
            (3, 1, "COMPLETE", march, may),
            (4, 2, "COMPLETE", may, may),
        ],
    )
    merge = JOBS["product_sales_incremental"]
    target = str(tmp_path / "sales")
    unchanged_row = (8, april.date(), 1, 1)
    assert_rows_equal(
        merge(spark, source, target, load="2025-04"),
        [(9, april.date(), 5, 1), unchanged_row],
    )
    corrected = [(9, march.date(), 5, 1), unchanged_row]
    assert_rows_equal(merge(spark, source, target), corrected)
    assert_rows_equal(merge(spark, source, target), corrected)
    assert read_snapshot(spark, target).version == 2
    assert_rows_equal(merge(spark, source, target, load="2025-04"), corrected)
