"""Tests for stored tables, logs and scratch space under repeated writes and failures."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col, lit

from duebook.sources.incremental import AppendOnlyLog, KeyedTable, build_change_columns
from duebook.sources.literals import create_literal_df
from duebook.sources.scratch import materialize, scratch_scope, shared_root
from duebook.sources.stored import OutputStore
from tests.comparing import sort_rows
from tests.settings import crash_before_table_commit


@pytest.fixture
def output(spark, output_dir):
    return OutputStore(spark, output_dir)


def test_readers_see_previous_version_until_write_commits(spark, output):
    first_version_df = output.publish("numbers", spark.range(2))
    failing_df = spark.range(9).filter(assert_true(col("id") < 8, "half way").isNull())
    with pytest.raises(Exception, match="half way"):
        output.publish("numbers", failing_df)
    with crash_before_table_commit("numbers"):
        output.publish("numbers", spark.range(5))
    assert output.table("numbers").read().count() == 2

    output.publish("numbers", spark.range(3))
    output.table("numbers").append(spark.range(1))
    assert (first_version_df.count(), output.table("numbers").read().count()) == (2, 4)
    assert len(output.table("numbers").superseded()) == 3


def test_reading_missing_table_raises(output):
    with pytest.raises(FileNotFoundError):
        output.table("nothing").read()


@pytest.mark.parametrize("size", [0, 2])
def test_partitioned_table_preserves_schema(spark, output, size):
    input_df = spark.range(size).select(col("id").cast("string").alias("code"), "id")
    output.publish("coded", input_df, partition_by=["code"])
    stored_df = output.table("coded").read()
    assert stored_df.dtypes == input_df.dtypes and sort_rows(stored_df) == sort_rows(
        input_df
    )


@pytest.mark.parametrize("compact_after", [1, 100])
def test_merge_keeps_latest_change_regardless_of_arrival_order(
    spark, output, compact_after
):
    def merge_changes(*rows):
        changes_df = create_literal_df(spark, rows, "key int, value string, n int")
        change_columns = build_change_columns("n", deleted=col("value") == "gone")
        table.merge(changes_df.select("key", "value", *change_columns))

    table = KeyedTable(output, "keyed", ["key"], compact_after)
    initial_df = create_literal_df(
        spark, [(1, "old"), (2, "old"), (3, "old")], "key int, value string"
    )
    table.start_from(initial_df)
    merge_changes((1, "new", 5), (1, "stale", 4), (2, "gone", 5), (4, "gone", 5))
    merge_changes(
        (1, "late", 3), (2, "late", 3), (4, "late", 3), (5, "added", 1), (5, "added", 1)
    )
    merge_changes((2, "later still", 4), (4, "back", 6))
    table.start_from(initial_df)
    assert sort_rows(table.read()) == [
        (1, "new"),
        (3, "old"),
        (4, "back"),
        (5, "added"),
    ]
    assert sort_rows(
        table.read(lambda df: df.filter("value <> 'new' AND key < 4"))
    ) == [(3, "old")]
    assert set(sort_rows(table.changed_keys())) == {(1,), (2,), (4,), (5,)}


def test_table_compacts_only_after_configured_number_of_merges(spark, output):
    table = KeyedTable(output, "keyed", ["id"], compact_after=2)
    table.start_from(spark.range(100).withColumn("n", lit(0)))
    for n in range(1, 5):
        table.merge(
            spark.range(n, n + 2).select(
                "id", lit(n).alias("n"), *build_change_columns("n")
            )
        )
    assert sort_rows(table.read().filter("n > 0")) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
    ]
    stored_table = output.table("keyed")
    assert len(list(Path(stored_table.path).glob("*-whole"))) == 2
    assert (stored_table.appended(), len(stored_table.superseded())) == (2, 3)


def test_filtered_read_reflects_updates_to_filter_column(spark, output):
    table = KeyedTable(output, "keyed", ["id"])
    table.start_from(spark.range(1000).withColumn("team", col("id") % 500))
    updates_df = create_literal_df(spark, [(7, 8), (8, 7)], "id bigint, team bigint")
    table.merge(updates_df.select("*", *build_change_columns(lit(1))))
    filtered_df = table.read(lambda df: df.filter("team = 7"))
    assert sort_rows(filtered_df) == [(507, 7), (8, 7)]


def test_log_deduplicates_entries_without_rewriting_existing_files(spark, output):
    def make_entries(*ids):
        return create_literal_df(
            spark, [(n, date(2026, 7, n)) for n in ids], "id int, log_date date"
        )

    def snapshot_files():
        return {
            path: path.read_bytes() for path in Path(output.folder).rglob("*.parquet")
        }

    log = AppendOnlyLog(output, "log", ["id"])
    assert log.read(make_entries(1)).count() == 0
    log.append(make_entries(1, 1, 9))
    files_before = snapshot_files()
    log.append(make_entries(9, 3))
    log.append(make_entries(1))
    assert sort_rows(log.read(make_entries(1)).select("id")) == [(1,), (3,), (9,)]
    assert files_before.items() < snapshot_files().items()


def test_scratch_files_use_shared_root_and_are_deleted_on_scope_exit(spark):
    def get_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_path = get_file_path(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_path = get_file_path(materialize(spark.range(3)))
        assert scoped_path.is_relative_to(urlparse(shared_root(spark)).path)
    assert unscoped_path.exists() and not scoped_path.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
