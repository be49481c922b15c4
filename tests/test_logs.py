"""Crash recovery tests: each job that appends to a log is interrupted mid-append and rerun."""

import pytest

from duebook.cli import JOBS
from tests.comparing import assert_matches_sql
from tests.settings import crash_before_job_commit, crash_after_first_file_move
from tests.test_restatements import REFERENCE_QUERIES

LOG_TABLE_BY_JOB = {
    "audit_log": "audit_log",
    "audit_stream": "audit_log",
    "apply_changes_audited": "audit_log",
    "off_hours_alerts": "off_hours_alerts",
    "merchant_link_alerts_stream": "merchant_link_writes",
    "freeze_list": "freeze_trail",
}


@pytest.mark.parametrize(
    ("job", "stop"),
    [
        *((job, crash_before_job_commit) for job in LOG_TABLE_BY_JOB),
        ("audit_stream", crash_after_first_file_move),
        ("merchant_link_alerts_stream", crash_after_first_file_move),
    ],
)
def test_entries_are_logged_exactly_once_after_crash(
    spark, awkward_book, output_dir, job, stop
):
    with stop():
        JOBS[job](spark, awkward_book, output_dir=output_dir)
    rerun_df = JOBS[job](spark, awkward_book, output_dir=output_dir)
    log_df = spark.read.parquet(f"{output_dir}/{LOG_TABLE_BY_JOB[job]}")
    assert log_df.count() == log_df.distinct().count() > 0
    assert_matches_sql(rerun_df, REFERENCE_QUERIES[job], awkward_book)
