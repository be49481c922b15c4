"""Tests for the physical plan properties that determine whether a job scales."""

import re
from functools import cache

import pytest

from duebook.cli import JOBS
from duebook.operators import joins
from tests.books import add_file, csv_lines, installment, update
from tests.comparing import (
    collect_job_plans,
    assert_matches_sql,
    get_final_plan,
    find_column_scans,
)
from tests.test_restatements import REFERENCE_QUERIES

UNSCALABLE_PLAN_PATTERNS = (
    "CartesianProduct",
    "NestedLoop",
    "EvalPython",
    "SinglePartition",
)


@pytest.mark.parametrize(
    "job",
    [
        "vintage_curve",
        "missed_streaks",
        "rolling_collections",
        "delinquency_rank",
        "month_end_balances",
        "roll_rates",
        "over_limit_orders",
        "update_burst_alerts",
        "identity_components",
        "identity_components_exact",
        "case_file",
        "cluster_shapes",
    ],
)
def test_job_avoids_cross_joins_python_udfs_and_single_partitions(
    cluster_like, awkward_book, job
):
    plan = "".join(collect_job_plans(lambda: JOBS[job](cluster_like, awkward_book)))
    assert [pattern for pattern in UNSCALABLE_PLAN_PATTERNS if pattern in plan] == []


def test_vintage_curve_prunes_ledger_columns_and_pushes_down_date_filter(
    spark, sample_book
):
    plan = get_final_plan(JOBS["vintage_curve"](spark, sample_book))
    assert "ReadSchema: struct<plan_id:bigint,due_date:string,status:string>" in plan
    assert "LessThanOrEqual(due_date,2026-07-01)" in plan


def test_cohort_delinquency_prunes_unused_columns(cluster_like, sample_book):
    plan = get_final_plan(JOBS["cohort_delinquency"](cluster_like, sample_book))
    assert "amount_due_usd" not in plan
    # One shuffle each for the ledger (reused by its join), the payment plans and the cohorts.
    assert len(re.findall(r"^\(\d+\) ShuffleQueryStage", plan, re.MULTILINE)) == 3


@pytest.mark.parametrize("job", ["dq_dates", "dq_ledger_status"])
def test_row_level_jobs_do_not_shuffle(spark, awkward_book, job):
    assert "Exchange" not in get_final_plan(JOBS[job](spark, awkward_book))


def test_audit_sample_applies_group_limit_before_shuffle(spark, awkward_book):
    plan = get_final_plan(JOBS["audit_review_sample"](spark, awkward_book))
    assert "row_number(), 25, Partial" in plan


@pytest.mark.parametrize("job", ["case_file", "merchant_case"])
def test_case_jobs_push_down_due_date_filter_and_use_broadcast_semi_join(
    spark, sample_book, job
):
    plans = collect_job_plans(lambda: JOBS[job](spark, sample_book))
    ledger_scans = find_column_scans(plans, "due_date")
    assert ledger_scans and all(
        "LessThanOrEqual(due_date," in scan for scan in ledger_scans
    )
    assert all(
        "BroadcastHashJoin LeftSemi" in plan for plan in plans if "due_date" in plan
    )
    assert any("message" in plan for plan in plans) == (job == "case_file")


@pytest.mark.parametrize(
    "job", ["vintage_curve", "rolling_collections", "over_limit_orders"]
)
def test_salting_hot_keys_preserves_results(
    cluster_like, awkward_book, monkeypatch, job
):
    for name, value in {"_SAMPLE_SHARE": 1.0, "HOT_ROWS": 5, "_SALTS": 3}.items():
        monkeypatch.setattr(joins, name, value)
    get_result = cache(lambda: JOBS[job](cluster_like, awkward_book))
    assert "salt#" in "".join(collect_job_plans(get_result))
    assert_matches_sql(get_result(), REFERENCE_QUERIES[job], awkward_book)


@pytest.mark.parametrize(
    "job", ["rolling_collections_stream", "missed_streak_alerts_stream"]
)
def test_small_batch_pushes_down_key_filters_to_ledger_scans(
    spark, book, output_dir, job
):
    input_dir = book(installments=[installment(7, 1), installment(7, 2, "missed")])
    JOBS[job](spark, input_dir, output_dir=output_dir)
    add_file(input_dir, "installment_updates", [update(1, 0, installment(7, 2))])
    plans = collect_job_plans(
        lambda: JOBS[job](spark, input_dir, output_dir=output_dir)
    )
    base_ledger_scans = [
        scan
        for scan in find_column_scans(plans, "installment_id")
        if not re.search("row_version|update_id|-part", scan)
    ]
    predicates = "EqualTo(installment_id,700002)", "EqualTo(plan_id,7)"
    assert base_ledger_scans and all(
        any(pred in scan for pred in predicates) for scan in base_ledger_scans
    )


def test_csv_append_scans_only_incoming_key_range(spark, book):
    input_dir = book(csv_lines=csv_lines("installments", "7,1,2,2026-03-01,2,,,0,paid"))
    plans = "".join(
        collect_job_plans(lambda: JOBS["csv_append_ledger"](spark, input_dir))
    )
    assert (
        "LessThanOrEqual(installment_id,7)" in plans
        and "BroadcastHashJoin LeftSemi" in plans
    )
