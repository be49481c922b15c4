"""Tests for model quality on holdout data and for data leakage."""

import numpy as np
import pandas as pd
import pytest

from duebook.operators.models import defaults, forecast, fraud
from duebook.plans import models, models_sql, risk_sql
from duebook.sources.book import InputTables
from duebook.sources.stored import OutputStore
from tests.awkward import generate_edge_case_tables
from tests.books import make_customer_chain, customer, installment, merchant, plan
from tests.comparing import assert_matches_sql, assert_same_rows, fetch_sql_rows


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].mean() - (positives + 1) / 2) / negatives


def assert_all_finite(rows):
    assert np.isfinite(np.array(rows, dtype=float)).all()


def test_fraud_model_beats_default_rate_baseline_on_holdout(
    spark, large_book, output_dir
):
    scores = models.fraud_account_model(
        spark, large_book, output_dir=output_dir
    ).toPandas()
    customers = pd.read_parquet(f"{large_book}/customers.parquet")
    assert len(scores) == len(customers) and scores.fraud_score.between(0, 1).all()
    holdout = scores.merge(customers).query("held_out and is_confirmed_fraud in (0, 1)")
    auc = area_under_curve(holdout.fraud_score, holdout.is_confirmed_fraud == 1)
    metrics = OutputStore(spark, output_dir).table("fraud_model/quality").read().first()
    assert metrics.model_auc == pytest.approx(auc) and auc > metrics.baseline_auc


def test_holdout_labels_do_not_leak_into_features(spark, book):
    def collect_features(tables):
        source = InputTables(spark, book(**tables))
        df = fraud.build_customer_features(
            source.accounts, source.plans, source.installments
        )
        return df.drop("label").collect()

    tables = generate_edge_case_tables()
    original_features = collect_features(tables)
    assert_all_finite(original_features)
    for row in tables["customers"]:
        if row["customer_id"] % fraud.HOLDOUT_MODULUS == 0:
            row["is_confirmed_fraud"] = 1 - row["is_confirmed_fraud"]
    assert_same_rows(collect_features(tables), original_features)


def test_features_distinguish_large_ring_members_from_unlinked_customers(spark, book):
    rings = {"small": range(100, 121), "large": range(200, 400)}
    members = [
        customer(key, email=name, tax_id=name) for name in rings for key in rings[name]
    ]
    source = InputTables(spark, book(customers=[customer(1), *members]))
    df = fraud.build_customer_features(
        source.accounts, source.plans, source.installments
    )
    actual_df = df.select(
        "customer_id", "log_email_partners", "log_circle_size", "tie_strength"
    )
    expected = [
        (
            ring[0],
            np.log(len(ring)),
            np.log(len(ring)),
            np.log1p(2 / np.log2(len(ring))),
        )
        for ring in rings.values()
    ]
    assert_same_rows(
        actual_df.where("customer_id IN (1, 100, 200)"), [(1, 0.0, 0.0, 0.0), *expected]
    )


def test_default_model_beats_risk_band_baseline_out_of_time(
    spark, large_book, output_dir
):
    scores_df = models.plan_default_model(spark, large_book, output_dir=output_dir)
    assert_matches_sql(
        scores_df.drop("default_score"), models_sql.PLAN_LABELS, large_book
    )
    test_set = scores_df.where("data_split = 'test'").toPandas()
    auc = area_under_curve(test_set.default_score, test_set.label == 1)
    metrics = (
        OutputStore(spark, output_dir).table("default_model/quality").read().first()
    )
    assert metrics.model_auc == pytest.approx(auc) and auc > metrics.baseline_auc


def make_tables_as_of(as_of: str) -> dict[str, list[dict]]:
    """Build the edge-case tables, clearing statuses, fees, fraud labels and later payments."""
    tables = generate_edge_case_tables()
    for row in tables["installments"]:
        if (row["paid_date"] or "") > as_of:
            row.update(paid_date="", paid_amount_usd=None)
    for name in ("installments", "payment_plans", "customers"):
        for row in tables[name]:
            row.update(status="unknown", late_fee_usd=0.0, is_confirmed_fraud=0)
    return tables


def test_plan_features_use_only_history_before_order_date(spark, book, awkward_book):
    def collect_features(input_dir):
        source = InputTables(spark, input_dir)
        df = defaults.build_plan_features(
            source.customers, source.merchants, source.plans, source.installments
        )
        early_plans_df = source.plans.where("created_at <= '2026-01-31'")
        return (
            df.join(early_plans_df, "plan_id", "left_semi")
            .drop("label", "data_split")
            .collect()
        )

    full_history_features = collect_features(awkward_book)
    assert_all_finite(full_history_features)
    assert_same_rows(
        collect_features(book(**make_tables_as_of("2026-01-30"))), full_history_features
    )


def test_forecast_beats_schedule_baseline(spark, sample_book, output_dir):
    result = models.collections_forecast(
        spark, sample_book, output_dir=output_dir
    ).toPandas()
    predictions = (result.forecast_usd, result.scheduled_usd)
    errors = [
        (prediction - result.actual_usd).abs().sum() for prediction in predictions
    ]
    report_df = (
        OutputStore(spark, output_dir)
        .table(f"forecast_errors/cutoff={forecast.CUTOFF_DATE}")
        .read()
    )
    assert (
        report_df.first()[-2:] == pytest.approx(errors) and errors[0] < 0.75 * errors[1]
    )


def test_forecast_ignores_data_after_cutoff(spark, book, awkward_book):
    result_df = models.collections_forecast(spark, awkward_book)
    collections_df = result_df.where("forecast_usd >= 0").drop("forecast_usd")
    assert_matches_sql(
        collections_df, models_sql.SCHEDULED_AND_ACTUAL_COLLECTIONS, awkward_book
    )
    point_in_time_df = models.collections_forecast(
        spark, book(**make_tables_as_of("2026-06-01"))
    )
    assert_same_rows(point_in_time_df.drop("actual_usd"), result_df.drop("actual_usd"))


def test_fitted_severity_weights_minimize_regularized_loss(spark, awkward_book):
    fitted = dict(models.severity_weights_fit(spark, awkward_book).collect())
    names = ("log_size", "concentration", "delinquency", "intercept")
    weights = np.array([fitted[name] for name in names])
    examples = np.array(
        fetch_sql_rows(risk_sql.SEVERITY_EXAMPLES, awkward_book), dtype=float
    )
    features = np.c_[examples[:, :3], np.ones(len(examples))]
    has_fraud = examples[:, 3]
    residuals = 1 / (1 + np.exp(-features @ weights)) - has_fraud
    gradient = features.T @ residuals / len(features) + 0.001 * weights * [1, 1, 1, 0]
    assert np.abs(gradient).max() < 1e-7


def test_severity_fit_is_empty_for_single_class(spark, book):
    assert models.severity_weights_fit(
        spark, book(customers=make_customer_chain([1, 2]))
    ).isEmpty()


def test_merchant_with_injected_fraud_ring_has_top_anomaly_score(spark, book):
    ring_merchant, small_merchant = 31, 32
    plans = [plan(key, key, 1 + key % 30) for key in range(10, 610)]
    plans += [plan(key, 1 + key % 3, ring_merchant) for key in range(700, 715)] + [
        plan(800, 9, small_merchant)
    ]
    ledger = [
        installment(key, 1, "missed" if key >= 700 or key % 7 == 0 else "paid")
        for key in (row["plan_id"] for row in plans)
    ]
    input_dir = book(
        merchants=[merchant(key) for key in range(1, 34)],
        customers=[customer(key, tax_id=f"TX-M{ring_merchant}") for key in (1, 2, 3)],
        payment_plans=[*plans, plan(900, 9, 404)],
        installments=ledger,
    )
    rows = models.merchant_anomaly_scores(spark, input_dir).collect()
    scores = {row.merchant_id: row for row in rows}
    assert (
        sorted(scores) == list(range(1, 34)) and scores[ring_merchant].anomaly_rank == 1
    )
    assert (
        scores[ring_merchant].anomaly_score > 5 * scores[small_merchant].anomaly_score
    )
