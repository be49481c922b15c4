"""Tests for data quality checks on handcrafted invalid rows. The corrupted values are synthetic."""

import pytest

from duebook.operators.governance.quality import DataQualityError, validate_primary_keys
from duebook.plans import loading, quality, quality_sql
from duebook.sources.book import InputTables
from tests.books import customer, installment, instrument, merchant, plan
from tests.comparing import assert_matches_sql, assert_same_rows

BLOCK_BOUNDARY_IDS = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**63 - 1]


def test_counts_duplicate_primary_keys_at_block_boundaries(spark, book):
    ids = [*range(-70, 70), *BLOCK_BOUNDARY_IDS, *BLOCK_BOUNDARY_IDS]
    input_dir = book(
        customers=map(customer, ids), merchants=map(merchant, BLOCK_BOUNDARY_IDS)
    )
    report_df = quality.dq_keys(spark, input_dir)
    assert_matches_sql(report_df, quality_sql.DQ_KEYS, input_dir)
    assert report_df.filter("table_name = 'customers'").first().repeated_keys == len(
        BLOCK_BOUNDARY_IDS
    )


def test_single_null_primary_key_fails_validation(spark, book):
    validate_primary_keys(
        InputTables(spark, book(customers=map(customer, BLOCK_BOUNDARY_IDS))).tables
    )
    with pytest.raises(DataQualityError, match="'merchants': 1"):
        validate_primary_keys(
            InputTables(spark, book(merchants=[merchant(None)])).tables
        )


@pytest.fixture
def faulty(book):
    return book(
        customers=[
            customer(1, credit_limit_usd=0.0, dob="2000-02-29"),
            customer(
                2, region="na", tax_id="  ", dob="1900-02-29", is_confirmed_fraud=2
            ),
            customer(3, region="na", email="\t", risk_band="", signup_at=" 2025-01-01"),
        ],
        merchants=[merchant(1, onboarded_at="", owner_dob="0000-01-01")],
        payment_instruments=[
            instrument(1, 1, "card", ""),
            instrument(2, 9, "bank", "b"),
            instrument(3, 1, "CARD", None),
        ],
        payment_plans=[plan(1), plan(2, 9, 8)],
        installments=[
            installment(1, 1),
            installment(2, 1, "missed"),
            installment(7, 1, "LATE"),
        ],
    )


def test_counts_rows_per_table(spark, faulty):
    assert dict(loading.table_counts(spark, faulty).collect()) == {
        **{"customers": 3, "merchants": 1, "payment_instruments": 3},
        **{"payment_plans": 2, "installments": 3},
    }


def test_required_check_trims_only_spaces_and_allows_optional_blanks(spark, faulty):
    report = quality.dq_required(spark, faulty).collect()
    expected = [
        ("customers", "tax_id", 3, 1, 1),
        ("customers", "risk_band", 3, 1, 1),
        ("merchants", "onboarded_at", 1, 1, 1),
        ("payment_instruments", "card_fingerprint", 3, 3, 1),
        ("payment_instruments", "bank_account_fingerprint", 3, 2, 0),
        ("installments", "paid_date", 3, 2, 0),
        ("installments", "paid_amount_usd", 3, 2, 0),
    ]
    assert len(report) == 45
    assert_same_rows([row for row in report if row.missing_count], expected)


def test_foreign_key_check_requires_only_direct_parent(spark, faulty):
    expected = [
        ("payment_instruments", "customer_id", 2, 9),
        ("payment_plans", "customer_id", 2, 9),
        ("payment_plans", "merchant_id", 2, 8),
        ("installments", "plan_id", 700_001, 7),
    ]
    assert_same_rows(quality.dq_foreign_keys(spark, faulty), expected)


def test_accepted_values_check_requires_exact_match(spark, faulty):
    expected = [
        ("customers", "region", "na", 2),
        ("customers", "risk_band", "", 1),
        ("customers", "is_confirmed_fraud", "2", 1),
        ("payment_instruments", "instrument_type", "CARD", 1),
        ("installments", "status", "LATE", 1),
    ]
    assert_same_rows(quality.dq_accepted_values(spark, faulty), expected)


def test_flags_invalid_dates_but_allows_missing_paid_date(spark, faulty):
    expected = [
        ("customers", "dob", 2, "no_such_day"),
        ("customers", "signup_at", 3, "bad_format"),
        ("merchants", "onboarded_at", 1, "empty"),
        ("merchants", "owner_dob", 1, "no_such_day"),
    ]
    assert_same_rows(quality.dq_dates(spark, faulty), expected)


def test_flags_missing_out_of_range_and_duplicate_installment_numbers(spark, book):
    numbers = {1: [4, 3, 2, 1], 2: [1, 1, 5, 5, 0], 9: [7]}
    input_dir = book(
        payment_plans=[plan(1), plan(2), plan(3), plan(4, num_installments=-1)],
        installments=[
            installment(key, number) for key in numbers for number in numbers[key]
        ],
    )
    expected = [(2, 4, 5, 3, 3, 2), (3, 4, 0, 4, 0, 0)]
    assert_same_rows(quality.dq_installment_numbers(spark, input_dir), expected)


def test_flags_plan_terms_inconsistent_with_product_or_schedule(spark, book):
    input_dir = book(
        payment_plans=[
            plan(1, total_repayable_usd=40.004),
            plan(2, product_type="pay_in_5"),
            plan(3, product_type="pay_monthly_6"),
            plan(4, apr_bps=100, total_repayable_usd=39.99),
            plan(5),
        ],
        installments=[
            *(installment(1, number) for number in range(1, 5)),
            installment(5, 1, due_date="2026-02-15"),
        ],
    )
    expected = [
        (2, "unknown_product"),
        (3, "wrong_count"),
        (3, "wrong_apr"),
        (4, "wrong_apr"),
    ]
    expected += [(4, "wrong_total"), (5, "schedule_sum"), (5, "first_due")]
    assert_same_rows(quality.dq_plan_terms(spark, input_dir), expected)


def test_flags_inconsistent_status_payment_and_fee(spark, book):
    ledger = [
        installment(0, 1, paid_date=""),
        installment(0, 2, paid_date="2026-07-02", paid_amount_usd=None),
        installment(0, 3, "scheduled", "2026-07-01"),
        installment(0, 4, "scheduled", "2026-07-02", late_fee_usd=1.0),
        installment(0, 5, "missed", "2026-07-02"),
        installment(0, 6, "late", "2026-07-01", late_fee_usd=5.0),
    ]
    expected = [
        (1, "paid_without_date"),
        (1, "amount_without_date"),
        (2, "date_without_amount"),
    ]
    expected += [
        (2, "paid_in_future"),
        (3, "scheduled_but_due"),
        (4, "fee_without_default"),
    ]
    report_df = quality.dq_ledger_status(spark, book(installments=ledger))
    assert_same_rows(report_df, [*expected, (5, "default_not_due")])
