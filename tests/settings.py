"""Context managers for overriding Spark session config and injecting write failures."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from duebook.sources import files
from duebook.sources.incremental import AppendOnlyLog
from duebook.sources.stored import StagedWrite

# Disable auto-broadcast joins and partition coalescing, and use a time zone with daylight saving.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/New_York",
}


@contextmanager
def override_conf(spark, values):
    """Override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def crash_before_table_commit(table: str, kind: str = ""):
    """Inject and expect a failure after a write to the table is staged, just before its commit."""
    original_commit = StagedWrite.commit

    def commit_or_fail(staged_write):
        if f"/{table}/" in staged_write.path and staged_write.path.endswith(kind):
            raise RuntimeError("stopped on purpose")
        return original_commit(staged_write)

    with patch.object(StagedWrite, "commit", commit_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


@contextmanager
def crash_after_append():
    """Inject and expect a failure immediately after a log append."""
    original_append = AppendOnlyLog.append

    def append_and_fail(log, entries):
        original_append(log, entries)
        raise RuntimeError("stopped on purpose")

    with patch.object(AppendOnlyLog, "append", append_and_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


@contextmanager
def crash_before_job_commit():
    """Inject and expect a failure in a log write, after task commit but before job commit."""
    original_append = AppendOnlyLog.append
    original_write = DataFrameWriter.parquet

    def write_task_output_and_fail(writer, path, **options):
        task_dir = (
            Path(path) / "_temporary" / "0" / "task_202607020000000000_0001_m_000000"
        )
        original_write(writer, str(task_dir), **options)
        assert any(task_dir.glob("log_date=*/*.parquet"))
        raise RuntimeError("stopped on purpose")

    @contextmanager
    def staging_folder_without_cleanup(spark, parent):
        yield f"{parent}/_staging-of-a-killed-job"

    def append_and_fail(log, entries):
        with patch.object(DataFrameWriter, "parquet", write_task_output_and_fail):
            with patch.object(
                files, "staging_folder", staging_folder_without_cleanup, create=True
            ):
                original_append(log, entries)

    with patch.object(AppendOnlyLog, "append", append_and_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


@contextmanager
def crash_after_first_file_move():
    """Inject and expect a failure after an append moves its first file into the log."""
    original_move = files.move

    def move_and_fail(*args):
        original_move(*args)
        raise RuntimeError("stopped on purpose")

    with patch.object(files, "move", move_and_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
