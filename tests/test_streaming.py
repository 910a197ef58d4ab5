"""Test that batch boundaries, duplicates, reordering and restarts don't affect stream results."""

import os
from dataclasses import replace
from decimal import Decimal
from itertools import count, product
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    write_export,
    run_duckdb_query,
    collect_sorted_rows,
    run_concurrently,
    get_selected_cases,
    create_skew_test_session,
    write_table,
)
from tillhouse import read_snapshot
from tillhouse.definitions import load_sql_definitions
from tillhouse.jobs import JOBS, STREAMING_JOBS

SQL_DEFINITIONS = load_sql_definitions()
ORDERED_STREAMS = {
    "order_event_stream",
    "order_intake_stream",
    "catalog_feed_stream",
    "user_registry_stream",
    "settlement_stream",
}


class StreamFeeder:
    """Test harness that feeds input files to a streaming job."""

    def __init__(self, spark, name, source, folder):
        self.spark = spark
        self.job = STREAMING_JOBS[name]
        self.source = source
        self.arrivals = folder / "arrivals"
        self.target = folder / "target"
        self._numbers = count()

    def deliver(self, rows: list[tuple]) -> None:
        index = next(self._numbers)
        write_table(self.arrivals / f"{index}.parquet", self.job.log, rows)
        os.utime(self.arrivals / f"{index}.parquet", (1e9 + index, 1e9 + index))

    def run(self, job=None):
        paths = str(self.arrivals), self.source, str(self.target)
        (job or self.job).follow(
            self.spark, *paths, files_per_batch=1
        ).awaitTermination()
        return read_snapshot(self.spark, str(self.target))

    def result_after(self, *rows: tuple):
        self.deliver(list(rows))
        return self.run()[self.job.result]


def build_log_batches(name: str) -> list[list[tuple]]:
    """Split the job's edge-case log into three batches, with duplicates across batches."""
    rng = Random(name)
    rows = generate_edge_case_tables()[STREAMING_JOBS[name].log]
    rows.sort(key=lambda row: row[0] if name in ORDERED_STREAMS else rng.random())
    first_end = len(rows) // 4
    second_end = 2 * len(rows) // 3
    overlap = rows[first_end - 9 : first_end + 9]
    return [
        rows[:first_end],
        rows[first_end:second_end] + rows[:9],
        rows[second_end:] + overlap,
    ]


@pytest.fixture(scope="module")
def troubled_runs(request, spark, awkward, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_case(case):
        name, plan = case
        session = (
            spark.newSession()
            if plan == "small"
            else create_skew_test_session(spark, 2000)
        )
        session.conf.set("spark.sql.session.timeZone", "America/New_York")
        feeder = StreamFeeder(session, name, awkward, root / plan / name)
        first_batch, second_batch, third_batch = build_log_batches(name)
        feeder.deliver(first_batch)
        feeder.run()

        # Simulate a crash after the batch is published but before Spark commits the checkpoint.
        for commit_file in feeder.target.glob("checkpoint/*/commits/*0*"):
            commit_file.unlink()

        def write_then_fail(transaction, batch_df):
            feeder.job.apply(transaction, batch_df)
            raise InterruptedError

        feeder.deliver(second_batch)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            feeder.run(replace(feeder.job, apply=write_then_fail))
        feeder.deliver(third_batch)
        return feeder.run()

    return run_concurrently(
        run_case,
        get_selected_cases(request, test_result_survives_repeats_disorder_and_stops),
    )


@pytest.mark.parametrize(
    ("name", "plan"), list(product(STREAMING_JOBS, ["small", "large"]))
)
def test_result_survives_repeats_disorder_and_stops(troubled_runs, awkward, name, plan):
    snapshot = troubled_runs[name, plan].result()
    assert snapshot.version == 3
    expected_columns = run_duckdb_query(awkward, SQL_DEFINITIONS[name]).column_names
    result_df = snapshot[STREAMING_JOBS[name].result].select(*expected_columns)
    assert assert_matches_sql(result_df, SQL_DEFINITIONS[name], awkward)


@pytest.mark.parametrize(
    ("stream", "batch", "tables"),
    [
        (
            "catalog_feed_stream",
            "catalog_import",
            ["products", "categories", "category_product"],
        ),
        (
            "order_intake_stream",
            "order_intake",
            ["shop_orders", "order_product", "escrows"],
        ),
        ("user_registry_stream", "user_request_replay", ["shop_users"]),
    ],
)
def test_stream_output_matches_batch_output(
    spark, awkward, tmp_path, stream, batch, tables
):
    def run_and_collect(job: str) -> list[list[tuple]]:
        JOBS[job](spark.newSession(), awkward, str(tmp_path / job))
        return [
            collect_sorted_rows(read_snapshot(spark, str(tmp_path / job))[name])
            for name in tables
        ]

    futures = run_concurrently(run_and_collect, [stream, batch])
    assert futures[stream].result() == futures[batch].result()


def test_batch_job_resumes_from_event_stream_state(spark, awkward, tmp_path):
    feeder = StreamFeeder(spark, "order_event_stream", awkward, tmp_path)
    feeder.result_after(
        *(
            event
            for event in generate_edge_case_tables()["order_events"]
            if event[0] < 700
        )
    )
    state_df = JOBS["order_state"](spark, str(feeder.target)).drop(
        "accepted_events", "last_seq"
    )
    expected_sql = (
        f"SELECT {', '.join(state_df.columns)} FROM ({SQL_DEFINITIONS['order_state']})"
    )
    assert_matches_sql(state_df, expected_sql, awkward)


def change(
    change_id: int, order_id: int, status: str, hours: float, late: float = 0
) -> tuple:
    return (
        change_id,
        order_id,
        status,
        timestamp_at(hours=hours),
        timestamp_at(hours=hours + late),
    )


def test_alert_is_raised_after_deadline_and_retracted_by_late_arriving_pickup(
    spark, tmp_path
):
    feeder = StreamFeeder(
        spark, "overdue_pickups_stream", write_export(tmp_path / "source"), tmp_path
    )
    alert = (1, timestamp_at(), timestamp_at(hours=72))
    assert_rows_equal(
        feeder.result_after(change(1, 1, "CREATED", 0), change(2, 2, "CREATED", 72)), []
    )
    assert_rows_equal(
        feeder.result_after(change(3, 3, "UNHEARD_OF", 73)), [(*alert, None)]
    )
    assert_rows_equal(
        feeder.result_after(change(4, 1, "COMPLETE", 90)),
        [(*alert, timestamp_at(hours=90))],
    )
    assert_rows_equal(feeder.result_after(change(5, 1, "PENDING", 72, late=30)), [])


def count_rewritten_partitions(
    feeder: StreamFeeder, table: str, *rows: tuple
) -> tuple[int, int]:
    """Return the number of partitions rewritten by one more batch and the total before it."""
    paths_before = set(feeder.run().tables[table].folders.values())
    feeder.deliver(list(rows))
    return len(paths_before - set(feeder.run().tables[table].folders.values())), len(
        paths_before
    )


def test_single_product_batch_rewrites_one_bucket(spark, tmp_path):
    source = write_export(
        tmp_path / "source",
        products=[(n, f"Product {n}", Decimal(1)) for n in range(40)],
        order_product=[(n, n, n, 1) for n in range(40)],
    )
    feeder = StreamFeeder(spark, "product_statistics_stream", source, tmp_path)
    feeder.deliver([change(n, n, "CREATED", 0) for n in range(40)])
    assert count_rewritten_partitions(
        feeder, feeder.job.result, change(40, 7, "COMPLETE", 1)
    ) == (1, 4)


def test_deletion_rewrites_one_bucket_and_last_user_stays_deleted(spark, tmp_path):
    def make_deletion(seq: int, user_id: int) -> tuple:
        return (
            seq,
            timestamp_at(),
            "delete",
            f"USER{user_id}@shop.example",
            None,
            None,
            None,
        )

    users = [(n, f"user{n}@shop.example", "A", "B", "customer") for n in range(40)]
    source = write_export(tmp_path / "source", shop_users=users)
    feeder = StreamFeeder(spark, "user_registry_stream", source, tmp_path)
    feeder.deliver([make_deletion(0, 0)])
    assert count_rewritten_partitions(feeder, "shop_users", make_deletion(1, 1)) == (
        1,
        4,
    )
    feeder.deliver([make_deletion(n, n) for n in range(2, 40)])
    assert collect_sorted_rows(
        feeder.result_after(make_deletion(40, 5)).filter("NOT accepted"), "seq"
    ) == [(40,)]


def test_order_state_uses_rocksdb_by_default(spark, tmp_path):
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    feeder = StreamFeeder(
        spark, "delivery_backlog_stream", write_export(tmp_path / "source"), tmp_path
    )
    feeder.result_after(change(1, 1, "CREATED", 0))
    assert (
        "RocksDBStateStore"
        in next(feeder.target.glob("checkpoint/*/offsets/0")).read_text()
    )


def test_late_request_merges_sessions_across_midnight(spark, tmp_path):
    def request(request_id: int, minutes: int) -> tuple:
        return (
            request_id,
            timestamp_at(minutes=minutes),
            "ann@shop.example",
            "search",
            None,
            None,
        )

    feeder = StreamFeeder(
        spark, "customer_sessions_stream", write_export(tmp_path / "source"), tmp_path
    )
    assert feeder.result_after(request(1, -20), request(2, 40)).count() == 2
    merged_session = (
        "ann@shop.example",
        timestamp_at(minutes=-20),
        timestamp_at(minutes=40),
        3,
        3,
        0,
    )
    assert_rows_equal(feeder.result_after(request(3, 10)), [merged_session])


def test_late_changes_are_recorded_exactly_once(spark, awkward, tmp_path):
    counts_df = JOBS["status_windows_stream"](spark, awkward, str(tmp_path))
    late_df = read_snapshot(spark, str(tmp_path))["late_changes"]
    assert (
        late_df.count()
        == late_df.distinct().count()
        == counts_df.agg(F.sum("late")).first()[0]
        > 0
    )


def test_settlement_replay_is_idempotent(spark, tmp_path):
    source = write_export(
        tmp_path / "source",
        escrows=[
            (order_id, "0x" + "a" * 40, None, 251, True, True) for order_id in (1, 2)
        ],
        status_changes=[
            change(n, order_id, "COMPLETE", n)
            for n, order_id in enumerate([1, 3, 1, 2, 3])
        ],
    )
    for _ in range(2):
        assert (
            JOBS["settlement_stream"](spark, source, str(tmp_path / "target")).count()
            == 2
        )
    snapshot = read_snapshot(spark, str(tmp_path / "target"))
    assert_rows_equal(
        snapshot["daily_payouts"], [(timestamp_at().date(), 2, 502, 100, 320, 82)]
    )
    assert_rows_equal(
        snapshot["completions_without_escrow"], [(3, timestamp_at(hours=1))]
    )


def test_rejects_target_with_missing_checkpoint(spark, tmp_path):
    feeder = StreamFeeder(
        spark, "settlement_stream", write_export(tmp_path / "source"), tmp_path
    )
    feeder.result_after(change(1, 1, "COMPLETE", 0))
    (feeder.target / "checkpoint").rename(feeder.target / "elsewhere")
    with pytest.raises(RuntimeError, match="is gone"):
        feeder.run()
