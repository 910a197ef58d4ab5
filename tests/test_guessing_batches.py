"""Tests for file scans, broadcasts and cross-batch state in the password-guessing stream."""

from dataclasses import replace

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    write_export,
    create_df,
    create_skew_test_session,
    capture_scans,
)
from tillhouse.definitions import load_sql_definitions
from tillhouse.operators.sizes import will_be_broadcast
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import open_draft, read_snapshot
from tillhouse.streaming.guessing import ALERTS_TABLE, PASSWORD_GUESSING, ATTEMPTS_TABLE

# The email address, password and login attempts in this file are synthetic test data.
USER_EMAIL = "ann@example.com"


def test_large_batch_broadcasts_only_small_tables(spark, awkward):
    broadcast_decisions = []

    def spy_apply(draft, batch):
        for session in (draft["shop_users"].sparkSession, batch.sparkSession):
            broadcast_decisions.append(
                [
                    will_be_broadcast(session.range(row_count))
                    for row_count in (1000, 1_000_000)
                ]
            )
        PASSWORD_GUESSING.apply(draft, batch)

    session = create_skew_test_session(spark, broadcast_bytes=10 << 20)
    alerts = replace(PASSWORD_GUESSING, apply=spy_apply).replay(
        session, awkward, None, batches=1
    )
    assert_matches_sql(
        alerts, load_sql_definitions()["password_guessing_stream"], awkward
    )
    assert broadcast_decisions == [[True, False]] * 2
    assert will_be_broadcast(session.range(1_000_000))


def apply_failed_logins(draft, *failures: tuple) -> None:
    attempts = [(*failure, True, False) for failure in failures]
    PASSWORD_GUESSING.apply(
        draft, materialize(create_df(draft.spark, attempts, "login_attempts"))
    )


def test_batch_scans_accounts_and_attempts_once(spark, tmp_path, monkeypatch):
    source = write_export(
        tmp_path,
        shop_users=[(1, USER_EMAIL, "Ann", "Lee", "customer")],
        user_requests=[
            (
                1,
                timestamp_at(),
                "register_customer",
                USER_EMAIL,
                "Ann",
                "Lee",
                "not-a-password",
            )
        ],
    )
    draft = open_draft(spark, None, base=read_snapshot(spark, source))
    scans = capture_scans(spark, monkeypatch)
    apply_failed_logins(
        draft, *((seq, timestamp_at(minutes=seq), USER_EMAIL) for seq in range(6))
    )
    for table in ("shop_users.parquet", "user_requests.parquet", ATTEMPTS_TABLE):
        assert sum(table in scan.folders for scan in scans) == 1, table
    assert_rows_equal(draft[ALERTS_TABLE].select("seq", "recent_failures"), [(5, 5)])


def test_failure_counts_accumulate_across_batches_with_late_duplicate_and_null_records(
    spark, tmp_path
):
    draft = open_draft(spark, None, base=read_snapshot(spark, write_export(tmp_path)))
    apply_failed_logins(draft)
    burst = [(seq, timestamp_at(minutes=5 + seq), USER_EMAIL) for seq in range(5)]
    null_timestamp_rows = [(seq, None, USER_EMAIL) for seq in range(20, 27)]
    apply_failed_logins(
        draft,
        *burst,
        *null_timestamp_rows,
        (30, timestamp_at(minutes=9), None),
        (31, timestamp_at(minutes=9), ""),
    )
    apply_failed_logins(
        draft, *burst, *[(5, timestamp_at(minutes=15), USER_EMAIL.upper())] * 2
    )
    assert_rows_equal(draft[ALERTS_TABLE].select("seq", "recent_failures"), [(5, 5)])
    apply_failed_logins(draft, (6, timestamp_at(minutes=6), USER_EMAIL))
    assert_rows_equal(
        draft[ALERTS_TABLE].select("seq", "recent_failures"), [(4, 5), (5, 6)]
    )
