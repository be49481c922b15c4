"""Tests that every job with an exact result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from duebook.cli import JOBS
from duebook.plans import (
    audit_sql,
    identity_sql,
    layouts_sql,
    loading_sql,
    privacy_sql,
    quality_sql,
    repayment_sql,
    risk_sql,
    runs_sql,
)
from duebook.streaming import accounts_sql, ledger_sql, security_sql
from tests.comparing import assert_matches_sql
from tests.settings import CLUSTER_LIKE_CONF, override_conf

SQL_MODULES = (
    audit_sql,
    identity_sql,
    layouts_sql,
    loading_sql,
    privacy_sql,
    quality_sql,
    repayment_sql,
    risk_sql,
    runs_sql,
)
REFERENCE_QUERIES = {
    job: getattr(module, job.upper())
    for job in JOBS
    for module in SQL_MODULES
    if hasattr(module, job.upper())
} | {
    "approx_days_late": repayment_sql.DAYS_LATE_PERCENTILES,
    "ledger_layout": layouts_sql.PLAN_STATEMENTS,
    "audit_stream": security_sql.DATED_AUDIT_LOG,
    "off_hours_alerts": security_sql.OFF_HOURS_ALERTS,
    "update_burst_stream": security_sql.BURST_WINDOWS,
    "masked_customers_stream": accounts_sql.CURRENT_MASKED_CUSTOMERS,
    "merchant_link_alerts_stream": accounts_sql.MERCHANT_LINK_ALERTS,
    "ledger_upsert_stream": ledger_sql.CURRENT_LEDGER,
    "rolling_collections_stream": ledger_sql.CURRENT_COLLECTIONS,
    "missed_streak_alerts_stream": ledger_sql.NEW_STREAKS,
}


def compare_selected_jobs(request, spark, input_dir):
    """Compare the test class's selected jobs with their reference SQL; return a future per job.

    Comparisons run concurrently because each uses only one core.
    """

    def compare_job(job):
        assert_matches_sql(
            JOBS[job](spark, input_dir), REFERENCE_QUERIES[job], input_dir
        )

    items = [item for item in request.session.items if item.cls is request.cls]
    jobs = [item.callspec.params["job"] for item in items]
    with ThreadPoolExecutor(5) as pool:
        return {job: pool.submit(compare_job, job) for job in jobs}


class TestSampleBook:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, sample_book):
        return compare_selected_jobs(request, spark, sample_book)

    # The sample dataset has no device sightings table.
    @pytest.mark.parametrize(
        "job", sorted(set(REFERENCE_QUERIES) - {"device_linked_components"})
    )
    def test_job_matches_reference_sql(self, comparisons, job):
        comparisons[job].result()


class TestAwkwardBookWithoutBroadcasts:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, awkward_book):
        with override_conf(spark, CLUSTER_LIKE_CONF):
            return compare_selected_jobs(request, spark, awkward_book)

    @pytest.mark.parametrize("job", sorted(REFERENCE_QUERIES))
    def test_job_matches_reference_sql(self, comparisons, job):
        comparisons[job].result()
