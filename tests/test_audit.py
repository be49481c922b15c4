"""Test applying and auditing changes, using synthetic change feeds."""

import hashlib
import random

import pytest

from duebook.plans import audit
from duebook.sources.incremental import KeyedTable
from duebook.sources.stored import OutputStore
from tests.books import add_file, timestamp_at, change, customer
from tests.comparing import sort_rows, read_folder_text
from tests.settings import override_conf, crash_before_table_commit


def test_audit_log_records_each_write_once_without_row_values(spark, book, output_dir):
    writes = [change(1, 0, 5, "INSERT"), change(2, 1, 5, actor=None)]
    ignored_events = [
        change(3, 2, 5, "READ"),
        change(4, 3, 5, target_table="payment_plans"),
    ]
    input_dir = book(change_feed=writes + ignored_events)
    assert audit.audit_log(spark, input_dir, output_dir=output_dir).count() == 2
    add_file(input_dir, "change_feed", [*writes, change(5, 4, 5, "DELETE", actor="")])
    assert sort_rows(audit.audit_log(spark, input_dir, output_dir=output_dir)) == [
        (1, timestamp_at(0), "customers", "INSERT", "agent"),
        (2, timestamp_at(1), "customers", "UPDATE", "sqlite_session_user"),
        (5, timestamp_at(4), "customers", "DELETE", ""),
    ]
    assert "TX-C5" not in read_folder_text(output_dir)


def test_interrupted_merge_writes_audit_log_first_and_recovers_on_retry(
    spark, book, output_dir
):
    feed = [
        change(1, 0, 1, row={"status": "closed"}),
        change(2, 0, 2, "DELETE"),
        change(3, 0, 4, "INSERT"),
        change(4, 0, None),
        change(5, 9, 1, customer_row=None),
    ]
    input_dir = book(
        customers=[customer(1), customer(2), customer(3)], change_feed=feed * 2
    )
    customers_table = KeyedTable(
        OutputStore(spark, output_dir), "current_customers", ["customer_id"]
    )

    def read_statuses():
        return dict(customers_table.read().select("customer_id", "status").collect())

    with crash_before_table_commit("current_customers", "part"):
        audit.apply_changes_audited(spark, input_dir, output_dir=output_dir)
    assert read_statuses() == {1: "active", 2: "active", 3: "active"}
    assert spark.read.parquet(f"{output_dir}/audit_log").count() == 5

    for _ in range(2):
        report = audit.apply_changes_audited(spark, input_dir, output_dir=output_dir)
        assert sort_rows(report)[0] == ("customers", 3, 1, 1, 1, 3, 5, 2)
    assert read_statuses() == {1: "closed", 3: "active", 4: "active"}
    quarantine = spark.read.parquet(f"{output_dir}/unusable_writes").select(
        "change_id", "reason"
    )
    assert sort_rows(quarantine) == [(4, "missing_key"), (5, "missing_row")]


def test_history_adds_version_only_when_tracked_value_changes(cluster_like, book):
    feed = [
        change(1, 1, 1, row={"email": "new@mail.example"}),
        change(2, 2, 1, row={"risk_band": "D"}),
        change(3, 2, 1, "DELETE"),
        change(4, 3, 1, "DELETE"),
        change(5, 4, 1, row={"risk_band": "D"}),
    ]
    input_dir = book(customers=[customer(1)], change_feed=feed * 3)
    history = audit.customer_history(cluster_like, input_dir)
    assert sort_rows(
        history.select("version_no", "risk_band", "valid_from", "valid_to")
    ) == [
        (1, "B", None, timestamp_at(2)),
        (2, "D", timestamp_at(2), timestamp_at(2)),
        (3, "D", timestamp_at(4), None),
    ]


def test_burst_alerts_count_distinct_customers_in_half_open_window(spark, book):
    updates = [
        (0, 1),
        (1, 2),
        (2, 2),
        (10, 3),
        (11.999999, 4),
        (12, 4),
        (30, 5),
        (30, 6),
        (30, 7),
    ]
    input_dir = book(
        change_feed=[
            change(change_id, *update) for change_id, update in enumerate(updates)
        ]
    )
    alerts = audit.update_burst_alerts(spark, input_dir, threshold=2, seconds=10)
    counts = dict(alerts.select("change_id", "customers_updated").collect())
    assert counts == {4: 3, 6: 3, 7: 3, 8: 3}


def test_burst_alerts_on_sparse_feed_match_brute_force(spark, book):
    rng = random.Random(8)
    updates = [(rng.randint(0, 1200), rng.randint(1, 12)) for _ in range(250)]
    input_dir = book(
        change_feed=[
            change(change_id, *update) for change_id, update in enumerate(updates)
        ]
    )
    counts = {
        change_id: len(
            {
                customer_id
                for event_time, customer_id in updates
                if window_end - 10 < event_time <= window_end
            }
        )
        for change_id, (window_end, _) in enumerate(updates)
    }
    expected = {change_id: count for change_id, count in counts.items() if count > 4}
    alerts = audit.update_burst_alerts(spark, input_dir, threshold=4, seconds=10)
    assert (
        expected
        and dict(alerts.select("change_id", "customers_updated").collect()) == expected
    )


def test_burst_episode_ends_only_after_full_window_without_alerts(spark, book):
    event_times = [5, 5, 14.999999, 24.5, 34.5]
    feed = [change(i, event_time, i) for i, event_time in enumerate(event_times)]
    input_dir = book(change_feed=[*feed, *feed, change(9, 30, 9, actor="other")])
    assert sorted(
        sort_rows(audit.burst_containments(spark, input_dir, threshold=0, seconds=10))
    ) == [
        ("agent", timestamp_at(5), timestamp_at(24.5), 4, 3),
        ("agent", timestamp_at(34.5), timestamp_at(34.5), 1, 1),
        ("other", timestamp_at(30), timestamp_at(30), 1, 1),
    ]


def test_detects_sequence_gaps_of_any_length(cluster_like, book):
    ids = [-1, 0, 2, 4095, 4096, 4096, 2**62]
    gaps = audit.audit_sequence_gaps(
        cluster_like, book(change_feed=[change(n, 0, 1) for n in ids])
    )
    assert sort_rows(gaps) == [
        (1, 1, 1),
        (3, 4094, 4092),
        (4097, 2**62 - 1, 2**62 - 4097),
    ]


def test_snapshot_diff_compares_exact_values(spark, book):
    updated_customer = customer(2, email="C2@mail.example", credit_limit_usd=1000.001)
    input_dir = book(
        customers_prior=[customer(1), customer(2), customer(3)],
        customers=[customer(1), updated_customer, customer(4)],
    )
    assert sort_rows(audit.snapshot_diff(spark, input_dir)) == [
        (2, "UPDATE", "credit_limit_usd,email"),
        (3, "DELETE", None),
        (4, "INSERT", None),
    ]


def test_ticket_covers_listed_tables_during_half_open_validity_period(spark, book):
    base_ticket = {
        "status": "approved",
        "valid_from": timestamp_at(0),
        "covered_tables": ["customers"] * 2,
    }
    tickets = [
        base_ticket | {"ticket_id": 1, "valid_to": timestamp_at(10)},
        base_ticket | {"ticket_id": 2, "status": "Approved"},
        base_ticket | {"ticket_id": 3, "covered_tables": None},
    ]
    ticket_refs = [(0, 1), (10, 1), (-1, 3), (5, 2), (999, 3), (5, 4), (5, None)]
    feed = [
        change(change_id, event_time, 1, ticket_id=ticket_id)
        for change_id, (event_time, ticket_id) in enumerate(ticket_refs)
    ]
    input_dir = book(change_feed=feed + feed, change_tickets=tickets)
    assert [
        row[-1]
        for row in sort_rows(audit.audit_ticket_reconciliation(spark, input_dir))
    ] == [
        *["covered", "outside_period", "outside_period", "not_approved"],
        *["table_not_covered", "unknown_ticket", "no_ticket"],
    ]


@pytest.mark.parametrize("cut_in_tasks_up_to", ["1000", "10"])
def test_review_sample_is_reproducible(cluster_like, book, cut_in_tasks_up_to):
    feed = [
        *(change(change_id, 0, 1) for change_id in range(40)),
        change(99, 0, 1, "DELETE"),
    ]
    expected_ids = sorted(
        range(40),
        key=lambda change_id: hashlib.sha256(str(change_id).encode()).digest(),
    )[:25]
    conf = {"spark.sql.optimizer.windowGroupLimitThreshold": cut_in_tasks_up_to}
    with override_conf(cluster_like, conf):
        sample = sort_rows(
            audit.audit_review_sample(cluster_like, book(change_feed=feed + feed))
        )
    expected_updates = [
        (change_id, "customers", "UPDATE", 40, 1.6) for change_id in expected_ids
    ]
    assert sample == sort_rows([*expected_updates, (99, "customers", "DELETE", 1, 1.0)])
