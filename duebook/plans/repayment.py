"""Repayment reports.

Reports that accept `layout_dir` can read plans and installments from the `ledger_layout` output
directory, which allows the two tables to be joined without a shuffle.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.operators.governance.changes import extract_ledger_changes
from duebook.operators.repayment import (
    balances,
    collections,
    delinquency,
    merchants,
    sectioned,
    streaks,
    vintage,
)
from duebook.rules import AS_OF
from duebook.sources.book import InputTables
from duebook.sources.buckets import read_segments
from duebook.sources.stored import OutputStore

NEXT_AS_OF = date(2026, 7, 31)


def vintage_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    layout_dir: str | None = None,
) -> DataFrame:
    """Compute the cumulative default rate of each monthly cohort by months on book.

    Comparing cohorts at the same age shows whether credit quality is improving. Returns one row
    per order month and calendar month on book, with the cumulative number of due installments and
    their default rate.
    """
    if layout_dir:
        return sectioned.build_vintage_curves(read_segments(spark, layout_dir), as_of)
    tables = InputTables(spark, data_dir)
    return vintage.vintage_curves(tables.plans, tables.installments, as_of)


def vintage_chart_data(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    merchant_id: int | None = None,
) -> DataFrame:
    """Write per-merchant vintage curve data for plotting.

    Returns the `vintage_curve` rows for each merchant, plus portfolio totals with a null merchant
    ID. If `merchant_id` is set, returns only that merchant's rows.
    """
    tables = InputTables(spark, data_dir)
    curves = vintage.build_merchant_curves(
        tables.plans, tables.installments, as_of, merchant_id
    )
    return OutputStore(spark, output_dir).publish("vintage_chart_data", curves)


def vintage_curve_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    stored_as_of: date = AS_OF,
    as_of: date = NEXT_AS_OF,
) -> DataFrame:
    """Incrementally refresh the stored vintage curves to a later date.

    Baseline ledger counts at `stored_as_of` are written once. Every refresh starts from that
    baseline, adds newly due rows and applies `installment_updates`, so reprocessing the same
    updates is idempotent. Returns the curves at `as_of`.
    """
    tables = InputTables(spark, data_dir)
    store = OutputStore(spark, output_dir)
    plans = tables.plans
    installments = tables.installments
    baseline = store.once(
        f"vintage_cells/as_of={stored_as_of}",
        lambda: vintage.compute_vintage_cells(plans, installments, stored_as_of),
    )
    store.once("current_vintage_curve", lambda: vintage.accumulate_cells(baseline))
    changes = extract_ledger_changes(tables.table("installment_updates"))
    cells = vintage.roll_cells_forward(
        baseline, plans, installments, changes, stored_as_of, as_of
    )
    return store.publish("current_vintage_curve", vintage.accumulate_cells(cells))


def missed_streaks(
    spark: SparkSession, data_dir: str, *, layout_dir: str | None = None
) -> DataFrame:
    """Find each plan's longest streak of consecutive defaulted installments.

    Consecutive defaults are a stronger risk signal than an isolated one. Returns one row per plan
    with the streak length and its first and last installment numbers, or 0 and nulls if there is
    none. The earliest streak wins ties. Includes installments written off before their due date.
    """
    if layout_dir:
        return sectioned.missed_streaks(read_segments(spark, layout_dir))
    tables = InputTables(spark, data_dir)
    return streaks.missed_streaks(tables.plans, tables.installments)


def rolling_collections(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = collections.ROLLING_DAYS,
    layout_dir: str | None = None,
) -> DataFrame:
    """Compute each merchant's daily collections and their rolling sum over the trailing `days`.

    Returns one row per merchant and payment date. The window spans calendar days rather than rows,
    so days without payments lower the total instead of extending the window.
    """
    if layout_dir:
        return sectioned.rolling_collections(read_segments(spark, layout_dir), days)
    tables = InputTables(spark, data_dir)
    return collections.rolling_collections(tables.plans, tables.installments, days)


def approx_days_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment delay percentiles to help schedule reminders and write-offs.

    Returns one row per product and risk band with the number of late payments and the median, 90th
    percentile, 99th percentile and maximum of their delay in days.
    """
    tables = InputTables(spark, data_dir)
    return collections.compute_days_late_percentiles(
        tables.customers, tables.plans, tables.installments
    )


def delinquency_rank(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    layout_dir: str | None = None,
) -> DataFrame:
    """Rank merchants by naive (all installments) and seasoned (due installments) default rates.

    The naive denominator includes installments that are not yet due, which understates risk for
    fast-growing merchants. Returns one row per merchant with both rates and ranks; a large positive
    `rank_delta` means the merchant is riskier than its naive rank suggests. Early write-offs can
    push the seasoned rate above 1.
    """
    tables = InputTables(spark, data_dir)
    if layout_dir:
        plan_totals = sectioned.join_plan_totals(
            read_segments(spark, layout_dir), as_of
        )
        return delinquency.rank_merchants(tables.merchants, plan_totals)
    return delinquency.build_merchant_ranking(
        tables.merchants, tables.plans, tables.installments, as_of
    )


def delinquency_rank_matured(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Rank merchants like `delinquency_rank`, but count only due defaults in the seasoned rate.

    This makes the rate a true fraction of due installments, so early write-offs cannot inflate it.
    """
    tables = InputTables(spark, data_dir)
    return delinquency.build_merchant_ranking(
        tables.merchants, tables.plans, tables.installments, as_of, matured_only=True
    )


def cohort_delinquency(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    layout_dir: str | None = None,
) -> DataFrame:
    """Compute each monthly cohort's default rate over the installments due by `as_of`.

    Returns one row per order month with counts of plans, due installments and defaults. The rate is
    null for cohorts with no installments due yet.
    """
    if layout_dir:
        plan_totals = sectioned.join_plan_totals(
            read_segments(spark, layout_dir), as_of
        )
        return delinquency.aggregate_cohort_rates(plan_totals)
    tables = InputTables(spark, data_dir)
    return delinquency.compute_default_rates_by_cohort(
        tables.plans, tables.installments, as_of
    )


def delinquency_by_segment(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute default rates by risk band, region, merchant category and product.

    Returns the full cube for use in pivot tables, with a distinct customer count per cell. A null
    dimension is either unknown or rolled up: the `rolled_up` bitmask flags rolled-up dimensions
    with the values 8, 4, 2 and 1, in the order above.
    """
    tables = InputTables(spark, data_dir)
    return delinquency.compute_default_rates_by_segment(
        tables.customers, tables.merchants, tables.plans, tables.installments, as_of
    )


def first_default_survival(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the probability that a plan has no default in its first n installments.

    Plans without a default are right-censored at their last due installment, so recent plans are
    included without inflating survival. Returns one row per product, risk band and installment
    number.
    """
    tables = InputTables(spark, data_dir)
    return delinquency.estimate_first_default_survival(
        tables.customers, tables.plans, tables.installments, as_of
    )


def delinquency_aging(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Group each merchant's unpaid plans into aging buckets by their oldest unpaid due date.

    Older debt is less likely to be collected, so reserves are set by bucket. Returns one row per
    merchant and bucket with the plan count, outstanding balance and overdue balance. Excludes
    written-off amounts.
    """
    tables = InputTables(spark, data_dir)
    return balances.build_aging_report(tables.plans, tables.installments, as_of)


def month_end_balances(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Reconstruct each merchant's historical month-end balances from payment dates.

    The ledger has no snapshots and stores only current statuses. Returns one row per merchant and
    month end with open plans, up to `as_of`: plan count, outstanding balance and overdue balance.
    """
    tables = InputTables(spark, data_dir)
    return balances.month_end_balances(tables.plans, tables.installments, as_of)


def roll_rates(spark: SparkSession, data_dir: str, *, as_of: date = AS_OF) -> DataFrame:
    """Compute plan transition rates between aging buckets across consecutive month ends.

    Rising roll rates into later buckets are a leading indicator of losses. Returns one row per
    month end and state pair, with the plan count and its share of all plans in the starting state.
    """
    tables = InputTables(spark, data_dir)
    return balances.roll_rates(tables.plans, tables.installments, as_of)


def merchant_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lender's margin by merchant and order month.

    A merchant with many defaults may still be profitable. Returns one row per merchant and order
    month: principal, merchant fee, interest, late fees, write-offs and the resulting `margin_usd`.
    """
    tables = InputTables(spark, data_dir)
    return merchants.compute_merchant_economics(
        tables.merchants, tables.plans, tables.installments
    )


def approx_merchant_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts for each merchant.

    Order growth without customer growth is a sign of self-dealing. Returns one row per merchant
    and order month. The plan count is exact; the estimates have a standard error of about 1%.
    """
    return merchants.estimate_distinct_customers(InputTables(spark, data_dir).plans)
