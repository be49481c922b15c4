"""Customer-level abuse detection based on order and repayment history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    stack,
    struct,
    when,
)

from duebook.functions.dates import parse_validated_date, parse_date
from duebook.functions.ledger import is_default, is_due, is_unpaid
from duebook.functions.numbers import to_cents, total, cents_to_usd
from duebook.operators.joins import HotKeys, lookup
from duebook.operators.ordering import SlicedGroups
from duebook.operators.repayment.totals import filter_dated_plans
from duebook.rules import AS_OF
from duebook.sources.scratch import materialize

# Bust-out thresholds: a clean repayment history followed by installments that mostly default.
MIN_CLEAN_INSTALLMENTS = 6
MIN_CLEAN_DAYS = 90
MIN_LATER_INSTALLMENTS = 3
MIN_LATER_DEFAULT_PERCENT = 80


def find_first_payment_defaults(
    customers: DataFrame, plans: DataFrame, installments: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Find customers who defaulted on the first installment of their first scheduled order."""
    is_first_payment_default = (
        (col("installment_no") == 1) & is_default() & is_due(as_of)
    )
    plan_flags = installments.groupBy("plan_id").agg(
        bool_or(is_first_payment_default).alias("missed_first"),
        bool_and(is_unpaid()).alias("never_paid"),
    )
    order_struct = struct("created_on", "plan_id", "merchant_id", "missed_first")
    customer_summary = (
        plans.withColumn("created_on", parse_date("created_at"))
        .join(plan_flags, "plan_id")
        .groupBy("customer_id")
        .agg(
            F.min(when(col("created_on").isNotNull(), order_struct)).alias("first"),
            bool_and("never_paid").alias("never_paid"),
        )
    )
    return (
        customer_summary.filter("first.missed_first")
        .join(customers, "customer_id")
        .select(
            "customer_id",
            "first.plan_id",
            "first.merchant_id",
            datediff("first.created_on", parse_date("signup_at")).alias(
                "days_to_first_order"
            ),
            "never_paid",
        )
    )


def find_bust_outs(
    plans: DataFrame, installments: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Find customers with months of clean repayment who then defaulted on most installments.

    Plan-level aggregates give each customer's first default date and filter out most customers.
    Installments before and after that date are counted only for the remaining candidates.
    """
    due_installments = installments.filter(is_due(as_of)).withColumn(
        "due_on", parse_validated_date("due_date")
    )
    plan_stats = due_installments.groupBy("plan_id").agg(
        count("*").alias("due"),
        count_if(is_default()).alias("defaults"),
        total(to_cents("amount_due_usd"), is_default()).alias("defaulted"),
        F.min("due_on").alias("first_due"),
        F.min(when(is_default(), col("due_on"))).alias("first_default"),
    )
    candidates = materialize(
        plan_stats.join(plans, "plan_id")
        .groupBy("customer_id")
        .agg(
            F.sum("due").alias("due"),
            F.sum("defaults").alias("later_defaults"),
            cents_to_usd(F.sum("defaulted")).alias("defaulted_usd"),
            F.min("first_due").alias("first_due"),
            F.min("first_default").alias("break_date"),
        )
        .filter(datediff("break_date", "first_due") >= MIN_CLEAN_DAYS)
        .filter(col("due") >= MIN_CLEAN_INSTALLMENTS + MIN_LATER_INSTALLMENTS)
        .filter(
            col("later_defaults") * 100
            >= MIN_LATER_INSTALLMENTS * MIN_LATER_DEFAULT_PERCENT
        )
    )
    candidate_plans = materialize(
        lookup(plans, candidates, "customer_id").select(
            "plan_id", "customer_id", "break_date"
        )
    )
    later_counts = (
        HotKeys(installments, "plan_id")
        .lookup(due_installments, candidate_plans)
        .filter(col("due_on") >= col("break_date"))
        .groupBy("customer_id")
        .agg(count("*").alias("later_installments"))
    )
    clean_count = col("due") - col("later_installments")
    scaled_default_threshold = col("later_installments") * MIN_LATER_DEFAULT_PERCENT
    return (
        candidates.join(later_counts, "customer_id")
        .filter(clean_count >= MIN_CLEAN_INSTALLMENTS)
        .filter(col("later_installments") >= MIN_LATER_INSTALLMENTS)
        .filter(col("later_defaults") * 100 >= scaled_default_threshold)
        .select(
            "customer_id",
            "break_date",
            clean_count.alias("clean_installments"),
            "later_installments",
            "later_defaults",
            "defaulted_usd",
        )
    )


def _find_over_limit_candidates(
    customers: DataFrame, plans: DataFrame, installments: DataFrame
) -> DataFrame:
    """Return dated plans, with `limit` in cents, of customers whose total borrowing exceeds it."""
    borrowed_amounts = installments.groupBy("plan_id").agg(
        total(greatest(to_cents("amount_due_usd"), lit(0))).alias("borrowed")
    )
    orders = filter_dated_plans(plans).select("plan_id", "customer_id", "created_on")
    limits = customers.select(
        "customer_id", to_cents("credit_limit_usd").alias("limit")
    )
    candidates = (
        orders.join(borrowed_amounts, "plan_id", "left")
        .groupBy("customer_id")
        .agg(total("borrowed").alias("borrowed"))
        .join(limits, "customer_id")
        .filter(col("borrowed") > col("limit"))
    )
    return lookup(orders, candidates.drop("borrowed"), "customer_id")


def over_limit_orders(
    customers: DataFrame, plans: DataFrame, installments: DataFrame
) -> DataFrame:
    """Find orders after which the customer's balance exceeded their credit limit.

    Orders increase a running balance and payments reduce it, which avoids a self-join against
    earlier orders. Payments take effect the following day.
    """
    orders = materialize(_find_over_limit_candidates(customers, plans, installments))
    amounts = (
        HotKeys(installments, "plan_id")
        .lookup(installments, orders, "left_semi")
        .groupBy("plan_id", parse_date("paid_date").alias("paid_on"))
        .agg(total(to_cents("amount_due_usd")).alias("amount"))
    )
    is_prepaid = coalesce(col("paid_on") < col("created_on"), lit(False))
    amount = when(~is_prepaid, col("amount"))
    ledger_entries = stack(
        lit(2),
        *(col("created_on"), lit(False), col("plan_id"), amount),
        *(col("paid_on"), lit(True), lit(0).cast("long"), -amount),
    ).alias("day", "is_payment", "plan_id", "amount")
    sort_keys = ["day", "is_payment", "plan_id"]
    transactions = (
        orders.join(amounts, "plan_id", "left")
        .select("customer_id", "limit", ledger_entries)
        .filter(col("day").isNotNull())
        .groupBy("customer_id", "limit", *sort_keys)
        .agg(total("amount").alias("amount"))
    )
    sliced_transactions = SlicedGroups.by_sampling(
        transactions, ["customer_id"], sort_keys
    )
    return (
        sliced_transactions.with_running_total("exposure", "amount")
        .rows.filter(~col("is_payment") & (col("exposure") > col("limit")))
        .select(
            "plan_id",
            "customer_id",
            cents_to_usd("exposure").alias("exposure_usd"),
            cents_to_usd("limit").alias("credit_limit_usd"),
        )
    )
