"""Tests for repayment reports on datasets small enough to verify by hand."""

from datetime import date, timedelta

import pytest

from duebook.plans import repayment, repayment_sql
from duebook.sources.stored import OutputStore
from tests.books import customer, installment, merchant, plan, update
from tests.comparing import assert_same_rows, sort_rows, fetch_sql_rows


@pytest.fixture
def two_merchants(book):
    return book(
        merchants=[merchant(1), merchant(2), merchant(3)],
        payment_plans=[plan(1, created_at="2026-01-31"), plan(2, merchant_id=2)],
        installments=[
            installment(1, 1, "paid", "2026-02-01"),
            installment(1, 2, "missed", "2026-07-01"),
            installment(1, 3, "written_off", "2026-07-02"),
            installment(1, 4, "written_off", "2026-08-02"),
            installment(2, 1, "late", "2026-02-28"),
            installment(2, 2, "scheduled", "2026-09-01"),
        ],
        installment_updates=[
            update(1, 0, installment(2, 1, "paid", "2026-02-28")),
            update(2, 0, installment(1, 1), "DELETE"),
        ],
    )


def test_vintage_curve_uses_calendar_months_and_only_due_installments(
    spark, two_merchants
):
    curve_df = repayment.vintage_curve(spark, two_merchants)
    assert sort_rows(curve_df) == [("2026-01", 1, 2, 0.5), ("2026-01", 6, 3, 0.6667)]
    earlier_curve_df = repayment.vintage_curve(
        spark, two_merchants, as_of=date(2026, 2, 27)
    )
    assert sort_rows(earlier_curve_df) == [("2026-01", 1, 1, 0.0)]


def test_vintage_chart_data_filters_by_merchant(spark, two_merchants, output_dir):
    repayment.vintage_chart_data(
        spark, two_merchants, output_dir=output_dir, merchant_id=2
    )
    stored_df = OutputStore(spark, output_dir).table("vintage_chart_data").read()
    assert sort_rows(stored_df) == [(2, "2026-01", 1, 1, 1.0)]


def test_vintage_refresh_corrects_past_months_and_is_idempotent(
    spark, two_merchants, output_dir
):
    for _ in range(2):
        curve_df = repayment.vintage_curve_refresh(
            spark, two_merchants, output_dir=output_dir
        )
        assert sort_rows(curve_df) == [
            ("2026-01", 1, 1, 0.0),
            ("2026-01", 6, 3, 0.6667),
        ]
    with pytest.raises(ValueError, match="rolled back"):
        repayment.vintage_curve_refresh(spark, two_merchants, as_of=date(2026, 6, 1))


def test_only_matured_ranking_excludes_early_write_offs(spark, two_merchants):
    assert sort_rows(repayment.delinquency_rank(spark, two_merchants).drop("name")) == [
        (1, 0.75, 1, 1.5, 1, 0),
        (2, 0.5, 2, 1.0, 2, 0),
        (3, 0.0, 3, 0.0, 3, 0),
    ]
    assert sort_rows(
        repayment.delinquency_rank_matured(spark, two_merchants).drop("name")
    ) == [
        (1, 0.75, 1, 0.5, 2, -1),
        (2, 0.5, 2, 1.0, 1, 1),
        (3, 0.0, 3, 0.0, 3, 0),
    ]


def test_streaks_span_blocks_and_break_ties_by_earliest_start(spark, book):
    missed_by_plan = {
        1: [1, 2, 2, 4, 5],
        2: [7, *range(4000, 12_400), 12_402],
        3: [-2, -1, 0, 1, 2**31 - 1, -(2**31)],
        4: [1, 10, 11, 12, 4095, 4096],
    }
    ledger = [
        installment(plan_id, number, "missed", installment_id=plan_id * 100_000 + index)
        for plan_id, numbers in missed_by_plan.items()
        for index, number in enumerate(numbers)
    ]
    input_dir = book(
        payment_plans=[plan(plan_id) for plan_id in range(1, 6)], installments=ledger
    )
    assert sort_rows(repayment.missed_streaks(spark, input_dir)) == [
        (1, 2, 1, 2),
        (2, 8400, 4000, 12_399),
        (3, 4, -2, 1),
        (4, 3, 10, 12),
        (5, 0, None, None),
    ]


def test_rolling_total_uses_calendar_days_and_ignores_nulls(spark, book):
    amount_by_date = {
        "2026-01-01": 1.0,
        "2026-01-30": 2.0,
        "2026-01-31": None,
        "2026-06-01": None,
    }
    ledger = [
        installment(1, number, paid_date=day, paid_amount_usd=amount)
        for number, (day, amount) in enumerate(amount_by_date.items())
    ]
    input_dir = book(payment_plans=[plan(1)], installments=ledger)
    assert sort_rows(repayment.rolling_collections(spark, input_dir)) == [
        (1, "2026-01-01", 1.0, 1.0),
        (1, "2026-01-30", 2.0, 3.0),
        (1, "2026-01-31", None, 2.0),
        (1, "2026-06-01", None, None),
    ]
    rolling_31d_df = repayment.rolling_collections(spark, input_dir, days=31)
    assert (
        rolling_31d_df.filter("paid_date = '2026-01-31'").first().rolling_31d_collected
        == 3.0
    )


def test_plan_rolls_through_delinquency_buckets_until_settled(spark, book):
    ledger = [
        installment(1, 1, "late", "2026-01-31", paid_date="2026-04-30"),
        installment(1, 2, "late", "2026-04-29", paid_date="2026-05-01"),
    ]
    input_dir = book(payment_plans=[plan(1)], installments=ledger)
    assert sort_rows(
        repayment.roll_rates(spark, input_dir).drop("plan_count", "roll_rate")
    ) == [
        (date(2026, 2, 28), "current", "1-30"),
        (date(2026, 3, 31), "1-30", "31-60"),
        (date(2026, 4, 30), "31-60", "1-30"),
        (date(2026, 5, 31), "1-30", "settled"),
    ]
    assert sort_rows(
        repayment.month_end_balances(spark, input_dir, as_of=date(2026, 2, 28))
    ) == [
        (1, date(2026, 1, 31), 1, 20.0, 0.0),
        (1, date(2026, 2, 28), 1, 20.0, 10.0),
    ]


def test_survival_curve_right_censors_recent_plans(spark, book):
    statuses_by_plan = {
        1: ["paid"],
        2: ["paid", "late", "late"],
        3: ["paid"] * 4,
        4: ["missed"],
    }
    input_dir = book(
        customers=[customer(1)],
        payment_plans=[plan(plan_id) for plan_id in statuses_by_plan],
        installments=[
            installment(plan_id, number, status)
            for plan_id, statuses in statuses_by_plan.items()
            for number, status in enumerate(statuses, start=1)
        ],
    )
    assert_same_rows(
        repayment.first_default_survival(spark, input_dir).drop(
            "product_type", "risk_band"
        ),
        [(1, 4, 1, 0.75), (2, 2, 1, 0.375), (3, 1, 0, 0.375), (4, 1, 0, 0.375)],
    )


def test_approx_customer_counts_are_within_tolerance(spark, book):
    order_dates = ["2026-01-05", "2026-02-05", "2026-05-05", "not a date"]
    plans = [
        plan(
            key,
            key * 7 % 25_013 - 9,
            max(key % 40, 30),
            created_at=order_dates[key % 7 % 4],
        )
        for key in range(50_000)
    ]
    input_dir = book(payment_plans=[*plans, plan(-1), plan(-2)])
    exact_rows = sort_rows(
        fetch_sql_rows(repayment_sql.EXACT_MERCHANT_CUSTOMERS, input_dir)
    )
    approx_rows = sort_rows(repayment.approx_merchant_customers(spark, input_dir))
    for actual, expected in zip(approx_rows, exact_rows, strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


@pytest.fixture
def troubled_plan(book):
    """Create a dataset with three plans.

    Plan 1 has late, written-off, missed and scheduled installments. Plan 2 is recent and
    references an unknown customer and merchant. Plan 3 has no installments.
    """
    return book(
        customers=[customer(1)],
        merchants=[merchant(1)],
        payment_plans=[
            plan(1, total_repayable_usd=44.0),
            plan(2, 9, 9, created_at="2026-06-20"),
            plan(3),
        ],
        installments=[
            installment(1, 1, "late", paid_date="2026-02-17", late_fee_usd=2.005),
            installment(1, 2, "written_off", "2026-03-01"),
            installment(1, 3, "missed", "2026-06-01"),
            installment(1, 4, "scheduled", "2026-07-01"),
            installment(2, 1, "scheduled", "2026-07-20"),
        ],
    )


def test_cohort_without_due_installments_has_null_rate(spark, troubled_plan):
    expected = [("2026-01-01", 1, 4, 3, 0.75), ("2026-06-01", 1, 0, 0, None)]
    assert_same_rows(repayment.cohort_delinquency(spark, troubled_plan), expected)


def test_aging_uses_oldest_open_installment(spark, troubled_plan):
    expected = [(1, "1-30", 1, 20.0, 10.0), (9, "current", 1, 10.0, 0.0)]
    assert_same_rows(repayment.delinquency_aging(spark, troubled_plan), expected)
    next_day_df = repayment.delinquency_aging(
        spark, troubled_plan, as_of=date(2026, 7, 2)
    )
    assert (1, "31-60", 1, 20.0, 20.0) in sort_rows(next_day_df)


def test_merchant_economics_subtracts_write_offs_from_fees_and_interest(
    spark, troubled_plan
):
    expected = [(1, "2026-01", 1, 40.0, 1.2, 4.0, 2.01, 10.0, -2.79)]
    assert_same_rows(repayment.merchant_economics(spark, troubled_plan), expected)


def test_segment_cube_distinguishes_subtotals_from_null_dimensions(
    spark, troubled_plan
):
    cube = repayment.delinquency_by_segment(
        spark, troubled_plan, as_of=date(2026, 8, 1)
    ).collect()
    expected = [
        (0, "B", "NA", "Home", "pay_in_4", 4, 3, 1, 0.75),
        (0, None, None, None, "pay_in_4", 1, 0, 1, 0.0),
        (14, None, None, None, "pay_in_4", 5, 3, 2, 0.6),
        (15, None, None, None, None, 5, 3, 2, 0.6),
    ]
    assert len(cube) == 2 * 14 + 2
    assert_same_rows([row for row in cube if row.rolled_up in (0, 14, 15)], expected)


def test_days_late_includes_only_payments_after_due_date(spark, book):
    paid_dates = [str(date(2026, 2, 14) + timedelta(days)) for days in range(-5, 101)]
    ledger = [
        installment(1, number, paid_date=day)
        for number, day in enumerate([*paid_dates, "soon"])
    ]
    input_dir = book(
        customers=[customer(1)], payment_plans=[plan(1)], installments=ledger
    )
    expected = [("pay_in_4", "B", 100, 100, 50, 90, 99)]
    assert_same_rows(repayment.approx_days_late(spark, input_dir), expected)
