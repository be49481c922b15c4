"""Tests for streaming jobs with multiple micro-batches, out-of-order data, duplicates and crashes."""

from pathlib import Path

import pytest

from duebook.streaming import (
    accounts,
    accounts_sql,
    ledger,
    ledger_sql,
    security,
    security_sql,
)
from duebook.streaming.feeds import TriggerConfig
from tests.awkward import generate_edge_case_tables
from tests.books import add_file, timestamp_at, change, installment, plan, update
from tests.comparing import assert_matches_sql, sort_rows, read_folder_text
from tests.settings import crash_after_append, crash_before_table_commit

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture
def interrupted(spark, book, output_dir):
    """Return a helper that checks a stream matches the reference SQL after crash recovery.

    The stream processes the first file, crashes on the second, then restarts and runs through
    the third.
    """

    def assert_recovers(job, feed_name, sql, crash_context):
        tables = generate_edge_case_tables()
        rows = tables[feed_name]
        data_dir = book(**(tables | {feed_name: rows[:200]}))
        job(spark, data_dir, output_dir=output_dir, pace=ONE_FILE_PER_BATCH)
        add_file(data_dir, feed_name, rows[200:400])
        add_file(data_dir, feed_name, rows[400:] + rows[:50])
        with crash_context:
            job(spark, data_dir, output_dir=output_dir, pace=ONE_FILE_PER_BATCH)
        result_df = job(spark, data_dir, output_dir=output_dir, pace=ONE_FILE_PER_BATCH)
        assert_matches_sql(result_df, sql, data_dir)

    return assert_recovers


@pytest.mark.parametrize(
    ("job", "sql", "table"),
    [
        (
            ledger.ledger_upsert_stream,
            ledger_sql.CURRENT_LEDGER,
            "current_installments",
        ),
        (ledger.rolling_collections_stream, ledger_sql.CURRENT_COLLECTIONS, "report"),
        (ledger.rolling_collections_stream, ledger_sql.CURRENT_COLLECTIONS, "ledger"),
        (ledger.missed_streak_alerts_stream, ledger_sql.NEW_STREAKS, "ledger"),
    ],
    ids=["ledger", "collections-before-report", "collections-after-report", "streaks"],
)
def test_ledger_streams_match_batch_result_after_restart(interrupted, job, sql, table):
    interrupted(job, "installment_updates", sql, crash_before_table_commit(table))


@pytest.mark.parametrize(
    ("job", "sql", "table"),
    [
        (
            accounts.masked_customers_stream,
            accounts_sql.CURRENT_MASKED_CUSTOMERS,
            "current_masked_customers",
        ),
        (
            accounts.merchant_link_alerts_stream,
            accounts_sql.MERCHANT_LINK_ALERTS,
            "merchant_link_alerts",
        ),
    ],
    ids=["masked-customers", "merchant-links"],
)
def test_customer_streams_recover_and_store_no_raw_pii(
    interrupted, output_dir, job, sql, table
):
    interrupted(job, "change_feed", sql, crash_before_table_commit(table))
    output_text = read_folder_text(output_dir)
    assert [
        pii
        for pii in ("c7@mail.example", "'T7'", "mail-", "print-")
        if pii in output_text
    ] == []


def test_audit_stream_does_not_duplicate_batch_appended_before_crash(
    interrupted, output_dir
):
    job = security.audit_stream
    sql = security_sql.DATED_AUDIT_LOG
    interrupted(job, "change_feed", sql, crash_after_append())
    assert (Path(output_dir) / "audit_log" / "log_date=2026-07-03").is_dir()


def test_burst_windows_match_batch_result_after_restart(interrupted):
    job = security.update_burst_stream
    sql = security_sql.BURST_WINDOWS
    interrupted(job, "change_feed", sql, crash_before_table_commit("burst_alerts"))


def test_late_arriving_file_raises_burst_alerts_across_midnight(spark, book):
    midnight = 12 * 3600
    data_dir = book(
        change_feed=[change(1, midnight + 5, 1), change(9, midnight + 9000, 9)]
    )
    add_file(
        data_dir, "change_feed", [change(key, midnight - 15, key) for key in (2, 3)]
    )
    alerts_df = security.update_burst_stream(
        spark, data_dir, pace=ONE_FILE_PER_BATCH, threshold=2, seconds=36
    )
    assert sorted(sort_rows(alerts_df)) == [
        ("agent", timestamp_at(midnight + start), 3) for start in (-30, -20)
    ]


def test_future_dated_write_does_not_suppress_burst_alerts(spark, book, output_dir):
    data_dir = book(change_feed=[change(1, 86_400, 9, received_at=timestamp_at(0))])
    for key, delay in [(2, 1), (3, 120), (4, 120), (5, 120.000001)]:
        add_file(
            data_dir,
            "change_feed",
            [change(key, 9, key, received_at=timestamp_at(9 + delay))],
        )
    alerts_df = security.update_burst_stream(
        spark, data_dir, output_dir=output_dir, pace=ONE_FILE_PER_BATCH, threshold=2
    )
    assert sorted(sort_rows(alerts_df)) == [
        ("agent", timestamp_at(start), 3) for start in range(-50, 1, 10)
    ]


def test_detects_burst_across_runs_using_only_state_store(spark, book, output_dir):
    def run_stream():
        options = {
            "output_dir": output_dir,
            "threshold": 2,
            "seconds": 10,
            "forget_after_days": 1,
        }
        return sort_rows(security.update_burst_stream(spark, data_dir, **options))

    data_dir = book(change_feed=[change(1, 0, 1), change(2, 1, 2)])
    assert run_stream() == [] and not any(Path(output_dir).rglob("*.parquet"))
    add_file(
        data_dir, "change_feed", [change(2, 1, 2), change(3, 2, 1), change(4, 3, 3)]
    )
    assert run_stream() == [("agent", timestamp_at(0), 3)]


def test_off_hours_window_includes_10pm_and_excludes_6am(spark, book):
    boundary_offsets = [
        10 * 3600 - 0.000001,
        10 * 3600,
        18 * 3600 - 0.000001,
        18 * 3600,
    ]
    data_dir = book(
        change_feed=[
            change(change_id, offset, 1)
            for change_id, offset in enumerate(boundary_offsets)
        ]
    )
    assert sort_rows(
        security.off_hours_alerts(spark, data_dir).select("change_id")
    ) == [(1,), (2,)]


def test_missed_streak_alert_is_retracted_when_payment_breaks_streak(
    spark, book, output_dir
):
    data_dir = book(
        payment_plans=[plan(1)],
        installments=[
            installment(1, 1, "missed"),
            installment(1, 2),
            installment(1, 3, "late"),
        ],
        installment_updates=[update(1, 0, installment(1, 2, "missed"))],
    )
    alerts_df = ledger.missed_streak_alerts_stream(
        spark, data_dir, output_dir=output_dir
    )
    assert sort_rows(alerts_df) == [(1, 1, 3)]
    add_file(data_dir, "installment_updates", [update(2, 1, installment(1, 2))])
    assert ledger.missed_streak_alerts_stream(
        spark, data_dir, output_dir=output_dir
    ).isEmpty()
