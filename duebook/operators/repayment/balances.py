"""Current and month-end open balances, and roll rates between aging buckets."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from duebook.functions.dates import (
    parse_validated_date,
    is_date,
    month_end,
    month_index,
    parse_date,
)
from duebook.functions.ledger import is_unpaid, past_due_bucket
from duebook.functions.numbers import to_cents, total, cents_to_usd
from duebook.operators.joins import HotKeys
from duebook.operators.repayment.totals import filter_dated_plans
from duebook.rules import AS_OF


def build_aging_report(
    plans: DataFrame, installments: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate open plans and balances by merchant and aging bucket.

    Each plan is bucketed by the days since its oldest open due date.
    """
    is_open = is_unpaid() & (col("status") != "written_off") & is_date("due_date")
    open_installments = installments.filter(is_open).select(
        "plan_id",
        parse_validated_date("due_date").alias("due_on"),
        to_cents("amount_due_usd").alias("amount"),
    )
    per_plan = open_installments.groupBy("plan_id").agg(
        past_due_bucket(datediff(lit(as_of), F.min("due_on"))).alias("bucket"),
        total("amount").alias("open"),
        total("amount", col("due_on") < lit(as_of)).alias("overdue"),
    )
    return (
        per_plan.join(plans, "plan_id")
        .groupBy("merchant_id", "bucket")
        .agg(
            count("*").alias("plan_count"),
            cents_to_usd(F.sum("open")).alias("open_usd"),
            cents_to_usd(F.sum("overdue")).alias("overdue_usd"),
        )
    )


def _horizon_month(as_of: date) -> Column:
    """Return the index of the first month that ends after `as_of`."""
    return month_index(date_add(lit(as_of), 1))


def _with_closed_month(installments: DataFrame, as_of: date) -> DataFrame:
    """Return installments with `closed`, the payment month capped at the horizon month."""
    return installments.filter(is_date("due_date")).select(
        "plan_id",
        parse_validated_date("due_date").alias("due_on"),
        least(month_index(parse_date("paid_date")), _horizon_month(as_of)).alias(
            "closed"
        ),
        to_cents("amount_due_usd").alias("amount"),
    )


def _get_plan_open_months(plans: DataFrame) -> DataFrame:
    """Return the merchant and `opened` month of each plan with a valid order date."""
    opened_month = month_index("created_on").alias("opened")
    return filter_dated_plans(plans).select("plan_id", "merchant_id", opened_month)


def _was_ever_open() -> Column:
    return col("opened") < col("closed")


def month_end_balances(
    plans: DataFrame, installments: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compute open plans, outstanding and overdue balances per merchant and month end to `as_of`.

    To avoid exploding installments by month, each emits a positive delta when it opens or becomes
    overdue and a negative delta when it is paid. A running sum per merchant gives the balances.
    """
    ledger = _with_closed_month(installments, as_of)
    open_months = _get_plan_open_months(plans)
    overdue_from = least(month_index(date_add("due_on", 1)), "closed").alias(
        "overdue_from"
    )
    amount_intervals = (
        HotKeys(installments, "plan_id")
        .lookup(ledger, open_months)
        .groupBy("merchant_id", "opened", overdue_from, "closed")
        .agg(F.sum("amount").alias("amount"))
    )
    # A plan stays open until its last installment closes.
    plan_intervals = (
        ledger.groupBy("plan_id")
        .agg(F.max("closed").alias("closed"))
        .join(open_months, "plan_id")
        .groupBy("merchant_id", "opened", "closed")
        .agg(count("*").alias("plans"))
    )
    intervals = amount_intervals.unionByName(
        plan_intervals, allowMissingColumns=True
    ).filter(_was_ever_open())

    def build_delta(
        month: Column, plans_sign: int, outstanding_sign: int, overdue_sign: int
    ) -> Column:
        return struct(
            month.alias("month"),
            (col("plans") * plans_sign).alias("plans"),
            (col("amount") * outstanding_sign).alias("outstanding"),
            (col("amount") * overdue_sign).alias("overdue"),
        )

    deltas = array(
        build_delta(col("opened"), 1, 1, 0),
        build_delta(greatest("opened", "overdue_from"), 0, 0, 1),
        build_delta(col("closed"), -1, -1, -1),
    )
    metric_cols = ("plans", "outstanding", "overdue")
    monthly_deltas = (
        intervals.select("merchant_id", inline(deltas))
        .groupBy("merchant_id", "month")
        .agg(*(total(name).alias(name) for name in metric_cols))
    )
    running_window = Window.partitionBy("merchant_id").orderBy("month")
    balances = monthly_deltas.select(
        "merchant_id",
        "month",
        (lead("month").over(running_window) - 1).alias("holds_through"),
        *(F.sum(name).over(running_window).alias(name) for name in metric_cols),
    ).filter(col("plans") > 0)
    return balances.withColumn(
        "month", explode(sequence("month", "holds_through"))
    ).select(
        "merchant_id",
        month_end("month").alias("month_end"),
        col("plans").alias("open_plans"),
        cents_to_usd("outstanding").alias("outstanding_usd"),
        cents_to_usd("overdue").alias("overdue_usd"),
    )


def roll_rates(
    plans: DataFrame, installments: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compute plan counts and roll rates between aging buckets at consecutive month ends.

    A plan's oldest open due date changes only in a month with a payment. Its history is split into
    intervals at those months, and identical intervals are aggregated before exploding by month.
    """
    closed_months = (
        _with_closed_month(installments, as_of)
        .groupBy("plan_id", "closed")
        .agg(F.min("due_on").alias("due_on"))
    )
    desc_window = Window.partitionBy("plan_id").orderBy(desc("closed"))
    later_months_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    intervals = closed_months.withColumns(
        {
            "previous": lead("closed").over(desc_window),
            "oldest_due": F.min("due_on").over(desc_window),
            "next_oldest_due": F.min("due_on").over(later_months_window),
        }
    )
    start_month = greatest("opened", "previous").alias("since")
    interval_counts = (
        intervals.join(_get_plan_open_months(plans), "plan_id")
        .filter(_was_ever_open())
        .groupBy(start_month, "closed", "oldest_due", "next_oldest_due")
        .count()
    )

    def get_aging_state(month: Column, oldest_due: Column) -> Column:
        bucket = past_due_bucket(datediff(month_end(month), oldest_due))
        return coalesce(bucket, lit("settled"))

    month = col("month")
    oldest_due = col("oldest_due")
    ending_oldest_due = when(month < col("closed"), oldest_due).otherwise(
        col("next_oldest_due")
    )
    transitions = (
        interval_counts.withColumn(
            "month", explode(sequence(col("since") + 1, "closed"))
        )
        .filter(month < _horizon_month(as_of))
        .groupBy(
            month_end(month).alias("month_end"),
            get_aging_state(month - 1, oldest_due).alias("from_state"),
            get_aging_state(month, ending_oldest_due).alias("to_state"),
        )
        .agg(F.sum("count").alias("plan_count"))
    )
    from_state_total = F.sum("plan_count").over(
        Window.partitionBy("month_end", "from_state")
    )
    return transitions.withColumn("roll_rate", col("plan_count") / from_state_total)
