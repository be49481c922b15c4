"""Point-in-time features and labels for the plan default model."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from duebook.functions.dates import parse_validated_date, parse_date
from duebook.functions.ledger import is_due
from duebook.functions.numbers import to_cents, total
from duebook.operators.joins import HotKeys, lookup
from duebook.operators.repayment.totals import filter_dated_plans, with_plan_totals
from duebook.rules import AS_OF, INSTALLMENT_COUNTS, RISK_BANDS
from duebook.sources.scratch import materialize

TEST_START_DATE = date(2026, 1, 1)

# Output columns of `build_plan_features` that are not model features.
NON_FEATURE_COLUMNS = ("plan_id", "label", "data_split", "band_order")

# Fallback for unknown risk bands.
_MIDDLE_RISK_BAND = "C"

# Late rates are smoothed towards this prior rate to stabilize short histories. The prior is
# weighted by a pseudo-count of installments for each entity type.
_PRIOR_LATE_RATE = 0.1
_PRIOR_INSTALLMENTS = {"customer": 3, "merchant": 30}


def _clipped_log1p(value: Column | str) -> Column:
    return log1p(greatest(value, lit(0)))


def _compute_prior_history(
    orders: DataFrame, outcomes: DataFrame, entity: str
) -> DataFrame:
    """Compute history features per entity and order date, using only strictly earlier dates."""
    key = f"{entity}_id"
    count_cols = ["orders", "due", "late"]
    daily_counts = (
        orders.select(key, col("created_on").alias("day"), lit(1).alias("orders"))
        .unionByName(
            outcomes.select(key, "day", "due", "late"), allowMissingColumns=True
        )
        .groupBy(key, "day")
        .agg(*(total(name).alias(name) for name in count_cols))
    )
    running_window = Window.partitionBy(key).orderBy("day")
    previous_orders, due, late = (
        F.sum(name).over(running_window) - col(name) for name in count_cols
    )
    prior_count = _PRIOR_INSTALLMENTS[entity]
    late_rate = (late + prior_count * _PRIOR_LATE_RATE) / (due + prior_count)
    history = daily_counts.select(
        key,
        col("day").alias("created_on"),
        "orders",
        log1p(previous_orders).alias(f"{entity}_log_orders"),
        log(late_rate / (1 - late_rate)).alias(f"{entity}_late_log_odds"),
    )
    return history.filter(col("orders") > 0).drop("orders")


def build_plan_features(
    customers: DataFrame,
    merchants: DataFrame,
    plans: DataFrame,
    installments: DataFrame,
    as_of: date = AS_OF,
    test_start_date: date = TEST_START_DATE,
) -> DataFrame:
    """Return `NON_FEATURE_COLUMNS` and numeric features for each plan with a valid order date.

    To avoid leakage, features use no status columns and no history from the order date onwards.
    The label is 1 if a due installment defaulted, 0 if some are due but none of them defaulted,
    and null otherwise.
    """
    is_on_time = coalesce(
        parse_date("paid_date") <= parse_validated_date("due_date"), lit(False)
    )
    due_installments = installments.filter(is_due(as_of)).select(
        "plan_id",
        parse_validated_date("due_date").alias("day"),
        lit(1).alias("due"),
        (~is_on_time).cast("int").alias("late"),
    )
    plan_keys = plans.select("plan_id", "customer_id", "merchant_id")
    outcomes = materialize(
        HotKeys(installments, "plan_id")
        .lookup(due_installments, plan_keys)
        .drop("plan_id")
    )
    orders = filter_dated_plans(plans)
    profiles = customers.select(
        "customer_id", "risk_band", "credit_limit_usd", "signup_at"
    )
    enriched = lookup(
        with_plan_totals(orders, installments, as_of), profiles, "customer_id", "left"
    )
    enriched = lookup(
        enriched, merchants.select("merchant_id", "mdr_bps"), "merchant_id", "left"
    )
    for entity in _PRIOR_INSTALLMENTS:
        enriched = lookup(
            enriched,
            _compute_prior_history(orders, outcomes, entity),
            [f"{entity}_id", "created_on"],
        )

    label = when(col("due_defaults") > 0, 1).when(col("due") > 0, 0)
    in_train_period = col("created_on") < lit(test_start_date)
    split = (
        when(label.isNull(), "unlabelled")
        .when(in_train_period, "train")
        .otherwise("test")
    )
    band = when(col("risk_band").isin(*RISK_BANDS), col("risk_band")).otherwise(
        _MIDDLE_RISK_BAND
    )
    tenure_days = datediff("created_on", parse_date("signup_at"))
    indicators = {
        **{f"band_{name}": band == name for name in RISK_BANDS},
        **{f"is_{name}": col("product_type") == name for name in INSTALLMENT_COUNTS},
        "is_new_customer": coalesce(tenure_days < 30, lit(False)),
    }
    return enriched.select(
        "plan_id",
        label.alias("label"),
        split.alias("data_split"),
        array_position(lit(list(RISK_BANDS)), band).cast("double").alias("band_order"),
        *(
            condition.cast("double").alias(name)
            for name, condition in indicators.items()
        ),
        _clipped_log1p(to_cents("order_amount_usd")).alias("log_amount"),
        _clipped_log1p(to_cents("credit_limit_usd")).alias("log_limit"),
        _clipped_log1p("mdr_bps").alias("log_merchant_fee"),
        "customer_log_orders",
        "customer_late_log_odds",
        "merchant_late_log_odds",
    )
