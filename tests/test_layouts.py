"""Tests for the bucketed ledger: completeness, report parity and shuffle-free joins."""

import re
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, desc, lit

from duebook.operators.governance.changes import has_same_rows
from duebook.operators.repayment import sectioned
from duebook.plans import layouts, layouts_sql, repayment_sql
from duebook.sources.book import InputTables
from duebook.sources.buckets import (
    _choose_bucket_count,
    _write_buckets,
    read_segments,
    write_segments,
)
from duebook.sources.stored import OutputStore
from tests.books import installment, merchant, plan
from tests.comparing import assert_matches_sql, get_final_plan, sort_rows
from tests.settings import CLUSTER_LIKE_CONF, override_conf, crash_before_table_commit


@pytest.fixture(scope="module")
def compared(spark, sample_book, tmp_path_factory):
    """Compare layouts on the sample data with auto-broadcast off and return the output store."""
    store = OutputStore(spark, tmp_path_factory.mktemp("layout"))
    with override_conf(spark, CLUSTER_LIKE_CONF):
        totals_df = layouts.layout_before_after(
            spark, sample_book, output_dir=store.folder, buckets=8
        )
    assert_matches_sql(totals_df, layouts_sql.LAYOUT_BEFORE_AFTER, sample_book)
    return store


def test_every_row_is_stored_once_and_unchanged(spark, compared, sample_book):
    bucketed, hot = read_segments(spark, compared.folder)
    source = InputTables(spark, sample_book)
    assert sort_rows(bucketed.plans.union(hot.plans)) == sort_rows(source.plans)
    assert sort_rows(bucketed.installments.union(hot.installments)) == sort_rows(
        source.installments
    )


def test_hot_plan_is_excluded_from_buckets_and_split_across_files(spark, compared):
    bucketed, hot = read_segments(spark, compared.folder)
    assert sort_rows(hot.plans.select("plan_id")) == [(1,)]
    bucket_row_counts, hot_file_row_counts = (
        [
            size
            for _, size in segment.installments.groupBy("_metadata.file_path")
            .count()
            .collect()
        ]
        for segment in (bucketed, hot)
    )
    assert len(bucket_row_counts) == 8 and max(bucket_row_counts) < 1.2 * min(
        bucket_row_counts
    )
    assert max(hot_file_row_counts) < sum(hot_file_row_counts) / 2


def test_plans_and_ledger_join_without_a_shuffle(cluster_like, compared):
    bucketed, hot = read_segments(cluster_like, compared.folder)
    assert "Exchange" not in get_final_plan(
        bucketed.join(bucketed.installments, bucketed.plans)
    )
    assert "Shuffle" not in get_final_plan(hot.join(hot.installments, hot.plans))


@pytest.mark.parametrize("rows", [0, 40_000_001, 2_400_000_001])
def test_bucket_count_scales_with_row_count(spark, rows):
    num_buckets = _choose_bucket_count(spark, rows)
    assert (
        rows / num_buckets <= 1_000_000
        and num_buckets % spark.sparkContext.defaultParallelism == 0
    )


def test_bucket_rows_are_sorted_by_date_before_write(spark, tmp_path):
    due_date = date_add(lit("2026-01-01"), (col("id") * 37 % 101).cast("int")).cast(
        "string"
    )
    ledger_df = spark.range(500).select(
        col("id").alias("plan_id"), due_date.alias("due_date")
    )
    with patch.object(DataFrameWriter, "saveAsTable", autospec=True) as mock_save:
        _write_buckets(ledger_df, str(tmp_path / "ledger"), 1, "due_date")
    writer_df = mock_save.call_args.args[0]._df
    due_dates = [row.due_date for row in writer_df.collect()]
    assert len(due_dates) == 500 and due_dates == sorted(due_dates)
    query_plan = get_final_plan(
        writer_df.sortWithinPartitions(F.hash("plan_id"), "due_date")
    )
    assert query_plan.partition("== Initial Plan ==")[0].count("Sort (") == 2


def test_bucket_sorts_malformed_dates_lexicographically(spark, tmp_path):
    # The malformed dates are synthetic.
    due_dates = [
        "2026-10-01",
        "soon",
        "2026-9-1",
        None,
        "2026-02-30",
        "",
        "2026-01-05",
        "2026-10-01",
    ]
    rows = [(None, text) for text in due_dates]
    ledger_df = spark.createDataFrame(rows, "plan_id long, due_date string")
    _write_buckets(ledger_df, str(tmp_path / "ledger"), 1, "due_date")
    (bucket_file,) = (tmp_path / "ledger").glob("*.parquet")
    expected = [None, *sorted(text for text in due_dates if text is not None)]
    assert pq.read_table(bucket_file)["due_date"].to_pylist() == expected


def test_payments_from_both_segments_use_single_aggregation(cluster_like, compared):
    report_df = sectioned.rolling_collections(
        read_segments(cluster_like, compared.folder)
    )
    query_plan = get_final_plan(report_df).partition("== Initial Plan ==")[0]
    assert query_plan.count("HashAggregate") == 2 and query_plan.count(" Exchange") == 2


def test_lookup_prunes_buckets_and_pushes_down_date_filter(spark, compared):
    ledger_df = read_segments(spark, compared.folder)[0].installments
    counts_df = (
        ledger_df.filter("plan_id = 7 AND due_date <= '2026-03-31'")
        .groupBy("plan_id")
        .count()
    )
    query_plan = get_final_plan(counts_df)
    assert "SelectedBucketsCount: 1 out of 8" in query_plan
    assert "LessThanOrEqual(due_date,2026-03-31)" in query_plan


@pytest.mark.parametrize("report", sorted(layouts._CONTROLS))
def test_bucketed_report_matches_sql_and_shuffles_fewer_rows(
    compared, sample_book, report
):
    sql = getattr(repayment_sql, report.upper())
    assert_matches_sql(compared.table(report).read(), sql, sample_book)
    metrics_df = compared.table("layout_work").read().filter(col("report") == report)
    after, before = metrics_df.orderBy("layout").collect()
    assert 0 < after.rows_shuffled < before.rows_shuffled / 1.5 and after.seconds > 0
    assert "Bucketed: true" in after.query_plan and "Bucketed" not in before.query_plan
    if report in ("vintage_curve", "rolling_collections"):
        shuffle_pattern = re.compile(r"Exchange hashpartitioning\(plan_id")
        assert shuffle_pattern.search(before.query_plan) and not shuffle_pattern.search(
            after.query_plan
        )


def test_rerun_replaces_both_tables_atomically(spark, book, output_dir):
    def write_plan(plan_id):
        source = InputTables(
            spark,
            book(payment_plans=[plan(plan_id)], installments=[installment(plan_id, 1)]),
        )
        write_segments(
            OutputStore(spark, output_dir), source.plans, source.installments, buckets=2
        )

    def read_plan_ids():
        tables = [
            df for segment in read_segments(spark, output_dir) for df in segment[:2]
        ]
        return [row.plan_id for df in tables for row in df.collect()]

    write_plan(1)
    with crash_before_table_commit("ledger_layout"):
        write_plan(2)
    assert read_plan_ids() == [1, 1]
    write_plan(3)
    assert read_plan_ids() == [3, 3]


def test_has_same_rows_detects_duplicate_row(spark):
    df = spark.range(3).withColumn("nothing", lit(None).cast("double"))
    assert has_same_rows(df, df.orderBy(desc("id")))
    assert not has_same_rows(df, df.union(df.limit(1)))


@pytest.mark.parametrize("spread_by", [None, "id"])
def test_has_same_rows_compares_values_and_duplicate_counts(spark, spread_by):
    def create_df(*values):
        return spark.sql(f"SELECT * FROM VALUES {', '.join(values)} AS given(id, sign)")

    a = "(1, double('NaN'))"
    b = "(1, double(NULL))"
    c = "(NULL, 0.5D)"
    assert has_same_rows(
        create_df(a, a, b, c), create_df(c, a, b, a).select("sign", "id"), spread_by
    )
    assert not has_same_rows(create_df(a, a, b, c), create_df(a, b, b, c), spread_by)
    assert not has_same_rows(create_df(a, c), create_df(a, "(NULL, 0.25D)"), spread_by)


def test_no_reports_are_written_on_layout_mismatch(spark, book, output_dir):
    data_dir = book(
        merchants=[merchant(1)],
        payment_plans=[plan(1)],
        installments=[installment(1, 1)],
    )
    original_fn = sectioned.missed_streaks
    with patch.object(
        sectioned, "missed_streaks", lambda segments: original_fn(segments).limit(0)
    ):
        with pytest.raises(
            layouts.LayoutMismatchError, match=r"rows of missed_streaks\."
        ):
            layouts.layout_before_after(
                spark, data_dir, output_dir=output_dir, buckets=2
            )
    assert not any(
        any(Path(output_dir, name).rglob("*.parquet")) for name in layouts._CONTROLS
    )
