"""Tests for risk cases and customer patterns, using datasets small enough to verify by hand."""

from datetime import date, timedelta

import pytest

from duebook.operators.risk.cases import with_severity
from duebook.plans import identity, risk
from duebook.rules import EscalationThresholds, SeverityWeights
from duebook.sources.literals import create_literal_df
from duebook.sources.stored import OutputStore
from tests.books import (
    timestamp_at,
    make_customer_chain,
    customer,
    installment,
    instrument,
    merchant,
    plan,
    write_input_tables,
)
from tests.comparing import assert_same_rows, sort_rows, read_folder_text


def decision(decision_id, offset_seconds, customer_id, verdict):
    return {
        "decision_id": decision_id,
        "decided_at": timestamp_at(offset_seconds),
        "customer_id": customer_id,
        "decision": verdict,
    }


@pytest.fixture(scope="module")
def ring(spark, tmp_path_factory):
    """Return job arguments for a dataset with precomputed identity components.

    The dataset contains a fraud ring around merchant 7 and a household.
    """
    ring_customers = [
        customer(customer_id, tax_id="TX-M7") for customer_id in (1, 2, 3)
    ]
    data_dir = write_input_tables(
        tmp_path_factory.mktemp("ring"),
        merchants=[merchant(7), merchant(8)],
        customers=[*ring_customers, *make_customer_chain([4, 5]), customer(6)],
        payment_plans=[
            plan(1, 1, 7),
            plan(2, 1, 8),
            plan(3, 2, 8),
            plan(4, 4, 7),
            plan(5, 6, 8),
        ],
        installments=[
            installment(1, 1, "missed"),
            installment(1, 2, "written_off", "2026-08-01"),
            installment(2, 1),
            installment(4, 1, "scheduled", "2026-08-01"),
            installment(5, 1, "missed"),
        ],
        review_decisions=[
            decision(1, 9, 1, "false_positive"),
            decision(2, 9, 2, "confirm_fraud"),
            decision(3, 1, 4, "confirm_fraud"),
            decision(4, 2, 5, "needs_info"),
            decision(5, 0, 6, "confirm_fraud"),
            decision(6, 0, 99, "confirm_fraud"),
        ],
    )
    components_dir = str(tmp_path_factory.mktemp("components"))
    identity.identity_components(spark, data_dir, output_dir=components_dir)
    return {"spark": spark, "data_dir": data_dir, "components_dir": components_dir}


def test_case_file_scores_size_concentration_and_delinquency(ring):
    assert sort_rows(risk.case_file(**ring)) == [
        ("c_1", 4, 0.3333, 0.5, 123.33, 1),
        ("c_4", 2, 0.0, 0.0, 20.0, 2),
    ]
    reweighted_df = risk.case_file(
        **ring, as_of=date(2026, 8, 1), weights=SeverityWeights(-3, 0, 3)
    )
    assert sort_rows(
        reweighted_df.select("component_id", "severity_score", "rank")
    ) == [
        ("c_1", -10.0, 2),
        ("c_4", -6.0, 1),
    ]


def test_case_file_includes_merchant_only_clusters_unless_customer_required(
    spark, book
):
    data_dir = book(merchants=[merchant(1), merchant(2, owner_tax_id="TX-M1")])
    assert sort_rows(risk.case_file(spark, data_dir)) == [("m_1", 2, 0.0, 0.0, 20.0, 1)]
    assert risk.case_file(spark, data_dir, require_customer=True).isEmpty()


def test_severity_score_rounds_half_up(spark):
    midpoint_rows = [(2, numerator / 160, 0.0) for numerator in range(1, 160, 2)]
    schema = "cluster_size int, concentration double, delinquency double"
    metrics_df = create_literal_df(spark, midpoint_rows, schema)
    scores = [row.severity_score for row in with_severity(metrics_df).collect()]
    assert scores == [
        (2000 + (numerator * 625 + 5) // 10) / 100 for numerator in range(1, 160, 2)
    ]


def test_escalates_only_clusters_meeting_all_thresholds(ring):
    thresholds = EscalationThresholds(size=4, concentration=1 / 3, delinquency=0.5)
    assert sort_rows(risk.case_escalations(**ring, bar=thresholds)) == [
        ("c_1", 4, 0.3333, 0.5, 123.33, 7, 40.0)
    ]
    for metric, value in thresholds._asdict().items():
        stricter_thresholds = thresholds._replace(**{metric: value + 0.01})
        assert risk.case_escalations(**ring, bar=stricter_thresholds).isEmpty()


def test_member_profiles_count_orders_for_both_customer_and_merchant(ring):
    profiles_df = risk.cluster_member_profiles(**ring)
    assert sort_rows(
        profiles_df.select("node_id", "plan_count", "order_usd", "inside_order_usd")
    ) == [
        (1, 2, 80.0, 40.0),
        (2, 1, 40.0, 0.0),
        (3, 0, 0.0, 0.0),
        (4, 1, 40.0, 0.0),
        (5, 0, 0.0, 0.0),
        (7, 2, 80.0, 40.0),
    ]
    assert "TX-M7" not in str(profiles_df.collect())


def test_false_positive_rate_is_null_for_unresolved_link_type(ring):
    assert sort_rows(risk.link_kind_verdicts(**ring)) == [
        ("email", 1, 0, 0, None),
        ("tax_id", 1, 1, 0, 0.0),
    ]


def test_merchant_case_filters_by_merchant_id_and_threshold(ring):
    suspect_row = (1, "c_1", 2, 1, 0.5, 2, 1, 0.5)
    assert sort_rows(risk.merchant_case(**ring, merchant_id=7)) == [suspect_row]
    zero_threshold_df = risk.merchant_case(**ring, merchant_id=7, threshold=0.0)
    assert sort_rows(zero_threshold_df) == [
        suspect_row,
        (2, "c_1", 1, 0, 0.0, 0, 0, 0.0),
    ]
    assert risk.merchant_case(**ring, merchant_id=404).isEmpty()


def test_review_queue_keeps_unresolved_cases_and_masks_member_pii(ring, output_dir):
    assert sort_rows(risk.review_queue(**ring, output_dir=output_dir)) == [
        ("c_4", 2, 20.0, 1)
    ]
    store = OutputStore(ring["spark"], output_dir)
    score_columns = ["size_points", "concentration_points", "delinquency_points"]
    assert sort_rows(store.table("review_queue").read().select(score_columns)) == [
        (20.0, 0.0, 0.0)
    ]
    members_df = (
        store.table("review_queue_members").read().select("node_id", "email_masked")
    )
    assert sort_rows(members_df) == [(4, "l***@x.example"), (5, "l***@x.example")]
    assert "link4" not in read_folder_text(
        output_dir
    ) and "1990-05-17" not in read_folder_text(output_dir)


def test_freeze_list_covers_whole_clusters_and_logs_each_freeze_once(ring, output_dir):
    for _ in range(2):
        assert sort_rows(risk.freeze_list(**ring, output_dir=output_dir)) == [
            ("customer", 1, "c_1", 2, 20.0),
            ("customer", 2, "c_1", 2, 0.0),
            ("customer", 3, "c_1", 2, 0.0),
            ("customer", 6, "c_6", 5, 10.0),
            ("merchant", 7, "c_1", 2, 30.0),
        ]
    assert ring["spark"].read.parquet(f"{output_dir}/freeze_trail").count() == 5


def test_bust_out_requires_long_clean_history_followed_by_mostly_defaults(spark, book):
    payment_histories = {
        1: (15, "......xxxx."),
        2: (14, "......xxxx."),
        3: (30, ".....xxxxx"),
        4: (30, "......xx"),
        5: (30, "......xxx."),
        6: (30, "......xxx"),
    }
    start_date = date(2025, 1, 1)
    installments = [
        installment(
            customer_id * 10 + n % 2,
            n,
            "missed" if marker == "x" else "paid",
            str(due_date),
        )
        for customer_id, (interval_days, history) in payment_histories.items()
        for n, marker in enumerate(history)
        for due_date in [start_date + timedelta(interval_days * n)]
    ]
    plans = [
        plan(customer_id * 10 + offset, customer_id)
        for customer_id in payment_histories
        for offset in (0, 1)
    ]
    data_dir = book(payment_plans=plans, installments=installments)
    assert sort_rows(risk.bust_out_customers(spark, data_dir)) == [
        (1, start_date + timedelta(90), 6, 5, 4, 40.0),
        (6, start_date + timedelta(180), 6, 3, 3, 30.0),
    ]


def test_payment_restores_available_credit_only_from_next_day(spark, book):
    creation_dates = {
        1: "2026-01-01",
        2: "2026-02-14",
        3: "2026-02-14",
        4: "2026-02-15",
    }
    data_dir = book(
        customers=[customer(1, credit_limit_usd=10.0)],
        payment_plans=[
            plan(plan_id, created_at=day) for plan_id, day in creation_dates.items()
        ],
        installments=[installment(1, 1), installment(3, 1, "scheduled")],
    )
    assert sort_rows(risk.over_limit_orders(spark, data_dir)) == [(3, 1, 20.0, 10.0)]


def test_cluster_exposure_sums_credit_limits_and_unpaid_installments(ring):
    expected = [("c_1", 4, 3000.0, 20.0, 10.0), ("c_4", 2, 2000.0, 10.0, 0.0)]
    assert sort_rows(risk.cluster_exposure(**ring)) == expected


def test_loss_exposure_ranking_scales_largest_loss_to_100_points(ring):
    expected = [("c_1", 4, 1 / 3, 10.0, 173.33, 1), ("c_4", 2, 0.0, 0.0, 20.0, 2)]
    assert sort_rows(risk.loss_exposure_ranking(**ring)) == expected


def test_vintage_curves_exclude_clusters_with_no_due_installments(ring):
    assert sort_rows(risk.cluster_vintage_curves(**ring)) == [("c_1", 1, 2, 0.5)]
    later_curves_df = risk.cluster_vintage_curves(**ring, as_of=date(2026, 8, 1))
    assert sort_rows(later_curves_df) == [
        ("c_1", 1, 2, 0.5),
        ("c_1", 7, 3, 0.6667),
        ("c_4", 7, 1, 0.0),
    ]


def test_merchant_cases_include_only_customers_in_same_cluster(ring):
    assert sort_rows(risk.merchant_cases_all(**ring)) == [
        (7, 1, "c_1", 2, 1, 0.5, 2, 1, 0.5)
    ]
    assert sort_rows(risk.merchant_watchlist(**ring)) == [
        (7, "c_1", 4, 1.0, 1, 0.5, 1.0, 0.0)
    ]


def test_worst_merchant_case_includes_all_linked_customers(ring):
    assert sort_rows(risk.worst_merchant_case(**ring)) == [
        (7, 2.0, "c_1", 1, 2, 1, True, 0.5),
        (7, 2.0, "c_1", 2, 1, 0, False, 0.0),
        (7, 2.0, "c_1", 3, 0, 0, False, 0.0),
    ]


def test_worst_merchant_case_breaks_ties_by_larger_cluster(spark, book):
    data_dir = book(
        merchants=[merchant(1), merchant(3), merchant(2, owner_tax_id="TX-M3")],
        customers=[customer(1, tax_id="TX-M1"), customer(2, tax_id="TX-M3")],
    )
    expected = [(2, 0.0, "c_2", 2, 0, 0, False, 0.0)]
    assert sort_rows(risk.worst_merchant_case(spark, data_dir)) == expected


def test_spending_counts_only_positive_amounts(ring, book):
    orders = {1: (7, 90.0), 2: (8, 10.0), 3: (8, -500.0)}
    plans = [
        plan(plan_id, 1, merchant_id, order_amount_usd=amount)
        for plan_id, (merchant_id, amount) in orders.items()
    ]
    cases_df = risk.case_file_by_amount(
        **ring | {"data_dir": book(payment_plans=plans)}
    )
    assert sort_rows(cases_df) == [
        ("c_1", 4, 0.9, 0.0, 130.0, 1),
        ("c_4", 2, 0.0, 0.0, 20.0, 2),
    ]


@pytest.mark.parametrize(
    "last_onset, found", [("2026-03-30", True), ("2026-03-31", False)]
)
def test_detects_coordinated_defaults_within_30_day_window(
    ring, book, last_onset, found
):
    first_default_dates = {
        1: "2026-03-01",
        2: "2026-03-01",
        3: last_onset,
        4: "2026-03-02",
    }
    data_dir = book(
        payment_plans=[plan(key, key) for key in first_default_dates],
        installments=[
            installment(key, 1, "missed", due_date)
            for key, due_date in first_default_dates.items()
        ],
    )
    coordinated_df = risk.coordinated_defaults(**ring | {"data_dir": data_dir})
    assert sort_rows(coordinated_df) == [("c_1", date(2026, 3, 1), 3, 3)] * found


def test_cleared_cluster_is_listed_and_excluded_from_escalations(ring, book):
    job_kwargs = ring | {
        "data_dir": book(
            customers=[customer(customer_id) for customer_id in range(1, 6)],
            payment_plans=[plan(1, 4)],
            installments=[installment(1, 1, "missed")],
            review_decisions=[
                decision(1, 0, 4, "confirm_fraud"),
                decision(2, 0, 5, "false_positive"),
            ],
        )
    }
    expected = [("customer", 4, "c_4", 2, 10.0), ("customer", 5, "c_4", 2, 0.0)]
    assert sort_rows(risk.cleared_list(**job_kwargs)) == expected
    escalated_df = risk.case_escalations(
        **job_kwargs, bar=EscalationThresholds(2, 0, 0)
    )
    assert sort_rows(escalated_df.select("component_id")) == [("c_1",)]


def test_severity_precision_includes_all_clusters_tied_at_cutoff(spark, book):
    cluster_sizes = [4] * 9 + [3, 3, 2, 1]
    fraud_ids = {0, 1, 110, 120}
    customers = [
        customer(
            customer_id,
            tax_id=f"T{cluster_index}",
            is_confirmed_fraud=int(customer_id in fraud_ids),
        )
        for cluster_index, size in enumerate(cluster_sizes)
        for customer_id in range(10 * cluster_index, 10 * cluster_index + size)
    ]
    expected = [
        (10, 11, 1, 1 / 11, 0.5),
        (100, 12, 2, 1 / 6, 0.75),
        (1000, 12, 2, 1 / 6, 0.75),
    ]
    assert_same_rows(
        risk.severity_precision(spark, book(customers=customers)), expected
    )


def test_first_payment_defaults_use_only_first_installment_of_first_booked_order(
    spark, book
):
    data_dir = book(
        customers=[
            customer(1, signup_at="2026-01-20"),
            customer(2, signup_at=""),
            customer(3),
        ],
        payment_plans=[
            *[plan(1, 1, created_at="2026-01-01"), plan(2, 1), plan(3, 1)],
            *[plan(4, 2), plan(5, 3), plan(6, 3)],
        ],
        installments=[
            *[installment(2, 1, "missed"), installment(3, 1)],
            installment(4, 1, "late", "2026-07-01"),
            *[
                installment(5, 1),
                installment(5, 2, "missed"),
                installment(6, 1, "missed"),
            ],
        ],
    )
    expected = [(1, 2, 1, -5, False), (2, 4, 1, None, True)]
    assert sort_rows(risk.first_payment_defaults(spark, data_dir)) == expected


def test_backtest_flags_ring_from_last_link_until_concentration_drops(
    spark, book, output_dir
):
    data_dir = book(
        merchants=[merchant(7)],
        customers=[
            *(customer(customer_id, tax_id="TX-M7") for customer_id in (2, 3, 4)),
            *[customer(5), customer(1, tax_id="TX-M7", signup_at="2026-02-30")],
        ],
        payment_instruments=[
            instrument(1, 5, "card", "card-m7", added_at="2026-02-02")
        ],
        payment_plans=[
            *(plan(key, key, 7) for key in (2, 3, 4, 5)),
            plan(6, 2, 8, created_at="2026-05-01", order_amount_usd=7.505),
        ],
        installments=[
            installment(2, 1, "missed", paid_date="2026-02-14"),
            installment(2, 2, due_date="2026-03-01", paid_date="2026-03-02"),
            installment(2, 3, "scheduled", "2026-03-02"),
            installment(6, 1, "missed"),
        ],
    )
    flagged_df = risk.ring_detection_backtest(spark, data_dir, output_dir=output_dir)
    expected = [
        (date(2026, 3, 1), "c_2", 5, 1.0, 0.5, 7.51),
        (date(2026, 4, 1), "c_2", 5, 1.0, 2 / 3, 7.51),
    ]
    assert_same_rows(flagged_df, expected)
    assert any("as_of=2026-03-01" in path for path in flagged_df.inputFiles())
