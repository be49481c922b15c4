"""Data quality checks for the input tables.

The files enforce no constraints, and the reports skip invalid rows. These jobs show how much data
is affected. They identify rows by id and return no PII.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.operators.governance import quality
from duebook.rules import AS_OF
from duebook.sources.book import InputTables


def dq_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate primary and natural keys.

    Returns one row per primary key, and one each for the natural keys of installments, orders and
    instruments, which identify the same record under a new id. Such duplicates are double-counted
    in every report.
    """
    return quality.report_duplicate_keys(InputTables(spark, data_dir).tables)


def dq_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each column in the five core tables.

    Returns one row per column with counts of null, empty and blank (spaces only) values.
    `violation_count` excludes values that are allowed to be missing: the payment fields of an
    unpaid installment, and the fingerprint that does not apply to an instrument's type.
    """
    return quality.count_missing_values(InputTables(spark, data_dir).tables)


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign key violations.

    Joins silently drop these orphan rows. Returns one row per instrument, plan or installment and
    the nonexistent customer, merchant or plan id that it references.
    """
    return quality.find_orphan_rows(InputTables(spark, data_dir).tables)


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid regions, risk bands, fraud labels, instrument types and installment statuses.

    Jobs match these values exactly, so a status written as 'LATE' does not count as a default.
    Returns one row per column and invalid value, with its row count.
    """
    return quality.find_unaccepted_values(InputTables(spark, data_dir).tables)


def dq_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing and invalid dates.

    Returns one row per affected value, with the `problem`: 'empty', 'bad_format' or 'no_such_day'.
    An empty payment date means the installment is unpaid, and is not reported.
    """
    return quality.find_invalid_dates(InputTables(spark, data_dir).tables)


def dq_installment_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List plans whose installments are not numbered consecutively from 1 to the agreed count.

    A gap in the sequence also breaks a streak of defaults. Returns one row per affected plan with
    counts of missing, out-of-range and duplicate installment numbers.
    """
    inputs = InputTables(spark, data_dir)
    return quality.check_installment_numbering(inputs.plans, inputs.installments)


def dq_plan_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List plans with inconsistent terms.

    Returns one row per plan and violated rule: an unknown product, an installment count or interest
    rate that does not match the product, a total inconsistent with the principal or schedule, or an
    incorrect first due date.
    """
    inputs = InputTables(spark, data_dir)
    return quality.check_plan_terms(inputs.plans, inputs.installments)


def dq_ledger_status(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """List installments whose status is inconsistent with their other fields.

    Some reports use the status and others the payment date, so these rows make them disagree.
    Returns one row per installment and violated rule, such as 'paid_without_date'.
    """
    return quality.check_installment_statuses(
        InputTables(spark, data_dir).installments, as_of
    )
