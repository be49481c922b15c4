"""Plan-level ledger aggregates, the input to most reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from duebook.functions.dates import parse_validated_date, is_date
from duebook.functions.ledger import is_default, is_due, is_unpaid
from duebook.functions.numbers import to_cents, total, cents_to_usd
from duebook.rules import AS_OF


def filter_dated_plans(plans: DataFrame) -> DataFrame:
    """Filter to plans with a valid order date and add the parsed date as `created_on`."""
    return plans.filter(is_date("created_at")).withColumn(
        "created_on", parse_validated_date("created_at")
    )


def compute_plan_totals(installments: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Aggregate counts and amounts in cents per plan_id. Spark prunes unselected aggregates."""
    flagged_installments = installments.select(
        "plan_id",
        is_due(as_of).alias("is_due"),
        is_default().alias("is_default"),
        is_unpaid().alias("is_unpaid"),
        (col("status") == "written_off").alias("is_written_off"),
        to_cents("amount_due_usd").alias("amount"),
        to_cents("paid_amount_usd").alias("paid"),
        to_cents("late_fee_usd").alias("late_fee"),
    )
    is_due_default = col("is_due") & col("is_default")
    return flagged_installments.groupBy("plan_id").agg(
        count("*").alias("installments"),
        count_if("is_default").alias("defaults"),
        count_if("is_due").alias("due"),
        count_if(is_due_default).alias("due_defaults"),
        total("amount").alias("scheduled_cents"),
        total("paid").alias("paid_cents"),
        total("late_fee").alias("late_fee_cents"),
        total("amount", "is_written_off").alias("written_off_cents"),
        total("amount", "is_unpaid").alias("open_cents"),
        total("amount", is_due_default & col("is_unpaid")).alias("open_default_cents"),
    )


def with_plan_totals(
    plans: DataFrame, installments: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Add the `compute_plan_totals` columns, filled with 0 for plans without installments."""
    totals = compute_plan_totals(installments, as_of)
    return plans.join(totals, "plan_id", "left").fillna(0, subset=totals.columns[1:])


def plan_statements(
    plans: DataFrame, installments: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Return each plan's installment counts (all, due, defaulted) and amounts (scheduled, paid)."""
    return with_plan_totals(plans, installments, as_of).select(
        "plan_id",
        "customer_id",
        "merchant_id",
        col("installments").alias("installment_count"),
        col("due").alias("due_count"),
        "due_defaults",
        cents_to_usd("scheduled_cents").alias("amount_due_usd"),
        cents_to_usd("paid_cents").alias("paid_amount_usd"),
    )
