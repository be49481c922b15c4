"""Jobs that write a bucketed ledger layout for the repayment reports and benchmark it."""

from dataclasses import astuple
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from duebook.functions.numbers import to_cents, total
from duebook.operators.governance.changes import has_same_rows
from duebook.operators.joins import union_all
from duebook.operators.repayment import sectioned
from duebook.plans import repayment
from duebook.rules import AS_OF
from duebook.session import run_concurrently
from duebook.sources.book import InputTables
from duebook.sources.buckets import read_segments, write_segments
from duebook.sources.literals import create_literal_df
from duebook.sources.metering import collect_metrics
from duebook.sources.scratch import materialize
from duebook.sources.stored import OutputStore

# The column summed to produce each report's control total.
_CONTROLS = {
    "vintage_curve": lambda: col("installments_due"),
    "missed_streaks": lambda: col("longest_missed_streak"),
    "rolling_collections": lambda: to_cents("collected_that_day"),
    "delinquency_rank": lambda: col("seasoned_rank"),
    "cohort_delinquency": lambda: col("total_matured_defaulted"),
}

# A low-skew partition key per report: each value has one row, or at most one per day or month.
_SPREAD_BY = {
    "vintage_curve": "cohort_month",
    "missed_streaks": "plan_id",
    "rolling_collections": "merchant_id",
    "delinquency_rank": "merchant_id",
    "cohort_delinquency": "cohort_month",
}

_WORK = (
    "report string, layout string, seconds double, rows_read long, rows_shuffled long, "
    "bytes_shuffled long, bytes_broadcast long, query_plan string"
)


class LayoutMismatchError(RuntimeError):
    """Raised when a report returns different rows on the bucketed tables than on the input."""


def ledger_layout(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    buckets: int | None = None,
) -> DataFrame:
    """Write plans and ledger co-bucketed by plan and sorted by date, isolating skewed plans.

    Reports given the output directory as `layout_dir` can then join the two without a shuffle,
    and filters on plan or due date skip most files. Returns one row per plan with its counts and
    sums, read back from the bucketed tables to verify that they are complete.
    """
    inputs = InputTables(spark, data_dir)
    output = OutputStore(spark, output_dir)
    write_segments(output, inputs.plans, inputs.installments, buckets)
    return sectioned.build_plan_statements(read_segments(spark, output.folder), as_of)


def layout_before_after(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    buckets: int | None = None,
) -> DataFrame:
    """Benchmark five reports on the input tables and on the bucketed `ledger_layout` tables.

    Shows whether the layout justifies its one-time shuffle. Raises if the results differ. Writes
    the reports computed from the layout, and records each run's query plan, duration and I/O
    metrics in `layout_work`. Returns the row count and a control total per report and layout.
    """
    inputs = InputTables(spark, data_dir)
    output = OutputStore(spark, output_dir)
    write_segments(output, inputs.plans, inputs.installments, buckets)
    output.publish("merchants", inputs.merchants)
    reports = {
        "vintage_curve": partial(repayment.vintage_curve, as_of=as_of),
        "missed_streaks": repayment.missed_streaks,
        "rolling_collections": repayment.rolling_collections,
        "delinquency_rank": partial(repayment.delinquency_rank, as_of=as_of),
        "cohort_delinquency": partial(repayment.cohort_delinquency, as_of=as_of),
    }
    results, drafts, metric_rows = {}, {}, []
    # Run sequentially so resource contention does not distort the timings.
    for name, report_fn in reports.items():
        with collect_metrics() as before_metrics:
            results[name, "before"] = materialize(report_fn(spark, data_dir))
        with collect_metrics() as after_metrics:
            after_df = report_fn(spark, output.folder, layout_dir=output.folder)
            drafts[name] = output.table(name).metered_draft(after_df)
        results[name, "after"] = drafts[name].rows
        metric_rows += [
            (name, "before", *astuple(before_metrics)),
            (name, "after", *astuple(after_metrics)),
        ]

    def is_unchanged(name: str) -> bool:
        return has_same_rows(
            results[name, "before"], results[name, "after"], _SPREAD_BY[name]
        )

    unchanged_by_report = run_concurrently(spark, is_unchanged, reports)
    if changed_reports := [name for name in reports if not unchanged_by_report[name]]:
        for draft in drafts.values():
            draft.discard()
        raise LayoutMismatchError(
            f"The layout changes the rows of {', '.join(changed_reports)}."
        )
    for draft in drafts.values():
        draft.commit()
    output.publish("layout_work", create_literal_df(spark, metric_rows, _WORK))
    return union_all(
        report_df.agg(
            lit(name).alias("report"),
            lit(layout).alias("layout"),
            count("*").alias("row_count"),
            total(_CONTROLS[name]()).alias("control_total"),
        )
        for (name, layout), report_df in results.items()
    )
