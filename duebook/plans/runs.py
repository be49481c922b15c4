"""Scheduled runs that write several tables for one date."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from duebook.operators.governance import privacy, quality
from duebook.operators.joins import union_all
from duebook.operators.risk import cases
from duebook.plans import repayment
from duebook.plans.identity_store import IdentityStore
from duebook.rules import AS_OF
from duebook.session import run_concurrently
from duebook.sources.book import InputTables
from duebook.sources.schemas import CORE_SCHEMAS
from duebook.sources.stored import OutputStore

logger = logging.getLogger(__name__)


def _count_table_rows(
    tables: Mapping[str, DataFrame], run_date: date, *columns: str
) -> DataFrame:
    return union_all(
        df.agg(lit(name), lit(run_date), F.count("*")).toDF(*columns, "row_count")
        for name, df in tables.items()
    )


def repayment_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    layout_dir: str | None = None,
) -> DataFrame:
    """Write the four scheduled repayment reports for one date.

    Each report is written to `<report>/as_of=<date>`, so a rerun overwrites only that partition.
    Set `layout_dir` to the output directory of `ledger_layout` to avoid shuffling the ledger.
    Returns the row count of each report.
    """
    output = OutputStore(spark, output_dir)
    reports = {
        "vintage_curve": partial(repayment.vintage_curve, as_of=as_of),
        "missed_streaks": repayment.missed_streaks,
        "rolling_collections": repayment.rolling_collections,
        "delinquency_rank": partial(repayment.delinquency_rank, as_of=as_of),
    }

    def write_report(name: str) -> DataFrame:
        report_df = reports[name](spark, data_dir, layout_dir=layout_dir)
        return output.publish(f"{name}/as_of={as_of}", report_df)

    published = run_concurrently(spark, write_report, reports)
    return _count_table_rows(published, as_of, "report", "as_of")


class NightlyRun:
    """Output tables for one run date. The run is published once its manifest is written."""

    def __init__(self, spark: SparkSession, output_dir: str | None, run_date: date):
        self.run_date = run_date
        self.output = OutputStore(
            spark, OutputStore(spark, output_dir).path(f"run_date={run_date}")
        )
        self.manifest = self.output.table("manifest")

    def read(self, name: str) -> DataFrame:
        """Read an output table. Fails until the run is published, even if the table is complete."""
        if not self.manifest.exists():
            raise FileNotFoundError(
                f"The run of {self.run_date} has not been published."
            )
        return self.output.table(name).read()


def _run_quality_checks(inputs: InputTables) -> DataFrame:
    """Fail on schema or primary key violations, and return counts of non-fatal issues."""
    quality.validate_schemas(
        {name: inputs.table(name, declared=False) for name in CORE_SCHEMAS}
    )
    tables = inputs.tables
    quality.validate_primary_keys(tables)
    group_cols = ["table_name", "column_name", "problem"]
    orphans = (
        quality.find_orphan_rows(tables)
        .withColumn("problem", lit("unknown_id"))
        .select(group_cols)
    )
    return (
        orphans.unionByName(quality.find_invalid_dates(tables).select(group_cols))
        .groupBy(group_cols)
        .count()
    )


def nightly_risk_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = AS_OF,
) -> DataFrame:
    """Validate the inputs, then publish the clusters, case file and masked tables for a date.

    Schema and primary key violations fail the run. Orphan rows and invalid dates are only
    counted in the `findings` table. A restarted run reuses completed tables.

    Returns the manifest, which holds each table's row count. It is written last, and
    `NightlyRun.read` fails until it exists.
    """
    inputs = InputTables(spark, data_dir)
    output = NightlyRun(spark, output_dir, run_date).output
    findings = output.once("findings", lambda: _run_quality_checks(inputs))
    for problem, count in findings.groupBy("problem").sum("count").collect():
        logger.warning("%d values in the book have the problem %s", count, problem)

    identities = IdentityStore(output)
    identities.build_if_missing(inputs.accounts)
    measures = cases.compute_cluster_measures(
        identities.clusters, inputs.plans, inputs.installments, run_date
    )
    views = privacy.masked_views(inputs.accounts)
    published = {
        "identity_components": identities.components,
        "case_file": output.once("case_file", lambda: cases.case_file(measures)),
        **run_concurrently(
            spark, lambda name: output.once(name, lambda: views[name]), views
        ),
    }
    return output.once(
        "manifest",
        lambda: _count_table_rows(published, run_date, "output_name", "run_date"),
    )
