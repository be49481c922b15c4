"""Forecast next month's collections from historical collection rates on open balances.

Open balances are reconstructed at the cutoff and at several earlier snapshot dates, then segmented
by days until due, plan arrears and risk band. Each segment's collection rate is estimated from the
earlier snapshots, using only payments made on or before the cutoff.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    get,
    greatest,
    lit,
    posexplode,
    when,
)

from duebook.functions.dates import parse_date
from duebook.functions.numbers import to_cents, total, cents_to_usd
from duebook.operators.joins import HotKeys, lookup
from duebook.operators.repayment.totals import filter_dated_plans
from duebook.rules import RISK_BANDS
from duebook.sources.scratch import materialize

CUTOFF_DATE = date(2026, 6, 1)
HORIZON_DAYS = 30

_LOOKBACK_PERIODS = 6
_RECENT_DAYS = 60
_ARREARS_BUCKET_COUNT = 6
_SEGMENT_COLUMNS = ("timing", "arrears", "band")

# Inclusive upper bounds of the timing buckets, in days from the snapshot to the due date.
_TIMING_UPPER_BOUNDS = (
    -60,
    -30,
    -15,
    -7,
    0,
    5,
    15,
    25,
    HORIZON_DAYS,
    HORIZON_DAYS + 5,
    HORIZON_DAYS + 15,
)
_OVERFLOW_BUCKET = 1000

# Prior weight, in cents, for smoothing a sparse segment's rate towards its parent segment's rate.
_PRIOR_CENTS = 200_000


def _timing_bucket(days_until_due: Column) -> Column:
    return coalesce(
        *(when(days_until_due <= bound, bound) for bound in _TIMING_UPPER_BOUNDS),
        lit(_OVERFLOW_BUCKET),
    )


def _compute_arrears_buckets(ledger: DataFrame, snapshots: list[date]) -> DataFrame:
    """Bucket each plan at each snapshot by the unpaid share of its recently due installments."""
    buckets = []
    for snapshot in map(lit, snapshots):
        is_recent = datediff(snapshot, "due_on").between(0, _RECENT_DAYS)
        due_count = count_if(is_recent)
        paid_count = count_if(is_recent & (col("paid_on") <= snapshot))
        buckets.append(
            ceil(
                _ARREARS_BUCKET_COUNT * (due_count - paid_count) / (due_count + 1)
            ).cast("byte")
        )
    return ledger.groupBy("plan_id").agg(array(*buckets).alias("arrears"))


def _aggregate_open_balances(
    customers: DataFrame, orders: DataFrame, installments: DataFrame, cutoff: date
) -> DataFrame:
    """Sum the cents open at the snapshots and collected within the horizon, by segment.

    Balances at the cutoff are also grouped by merchant.
    """
    snapshots = [
        cutoff - timedelta(offset * HORIZON_DAYS)
        for offset in range(_LOOKBACK_PERIODS + 1)
    ]
    ledger = installments.select(
        "plan_id",
        parse_date("due_date").alias("due_on"),
        parse_date("paid_date").alias("paid_on"),
        to_cents("amount_due_usd").alias("amount"),
        to_cents("paid_amount_usd").alias("paid"),
    )
    band = when(col("risk_band").isin(*RISK_BANDS), col("risk_band")).otherwise("")
    plan_profiles = (
        lookup(
            orders, customers.select("customer_id", "risk_band"), "customer_id", "left"
        )
        .withColumn("band", band)
        .join(_compute_arrears_buckets(ledger, snapshots), "plan_id")
    )

    def is_open(snapshot_date: Column) -> Column:
        return coalesce(col("paid_on") > snapshot_date, lit(True))

    snapshot = col("snapshot")
    is_past = col("back") > 0
    paid_within_horizon = datediff("paid_on", snapshot) <= HORIZON_DAYS
    return (
        HotKeys(installments, "plan_id")
        .lookup(ledger.filter(is_open(lit(snapshots[-1]))), plan_profiles)
        .select("*", posexplode(lit(snapshots)).alias("back", "snapshot"))
        .filter((col("created_on") <= snapshot) & is_open(snapshot))
        .groupBy(
            when(~is_past, col("merchant_id")).alias("merchant_id"),
            is_past.alias("is_past"),
            _timing_bucket(datediff("due_on", snapshot)).alias("timing"),
            get("arrears", "back").alias("arrears"),
            "band",
        )
        .agg(
            total("amount").alias("open"),
            total("paid", paid_within_horizon).alias("collected"),
        )
    )


def _is_scheduled() -> Column:
    return col("timing").between(1, HORIZON_DAYS)


def _estimate_collection_rates(balances: DataFrame) -> DataFrame:
    """Estimate each segment's collection rate, falling back to the schedule without history."""
    history = balances.groupBy(*_SEGMENT_COLUMNS).agg(
        *(
            greatest(total(name, "is_past"), lit(0)).alias(name)
            for name in ("open", "collected")
        )
    )
    rate = _is_scheduled().cast("double")
    for depth in range(1, len(_SEGMENT_COLUMNS) + 1):
        segment_window = Window.partitionBy(*_SEGMENT_COLUMNS[:depth])
        collected = F.sum("collected").over(segment_window) + rate * _PRIOR_CENTS
        rate = collected / (F.sum("open").over(segment_window) + _PRIOR_CENTS)
    return history.select(*_SEGMENT_COLUMNS, rate.alias("rate"))


def forecast_collections(
    customers: DataFrame,
    plans: DataFrame,
    installments: DataFrame,
    cutoff: date = CUTOFF_DATE,
) -> DataFrame:
    """Return scheduled, actual and forecast collections in USD over the horizon, per merchant.

    Includes every merchant with a plan created on or before the cutoff.
    """
    orders = filter_dated_plans(plans).filter(col("created_on") <= lit(cutoff))
    balances = materialize(
        _aggregate_open_balances(customers, orders, installments, cutoff)
    )
    forecast_cents = greatest(F.round(F.sum(col("open") * col("rate"))), lit(0.0))
    # The rates are safe to broadcast: timing, arrears and band each have at most a dozen values.
    per_merchant = (
        balances.filter(~col("is_past"))
        .join(broadcast(_estimate_collection_rates(balances)), list(_SEGMENT_COLUMNS))
        .groupBy("merchant_id")
        .agg(
            cents_to_usd(total("open", _is_scheduled())).alias("scheduled_usd"),
            cents_to_usd(total("collected")).alias("actual_usd"),
            cents_to_usd(forecast_cents).alias("forecast_usd"),
        )
    )
    all_merchants = (
        orders.select("merchant_id")
        .distinct()
        .join(per_merchant, "merchant_id", "left")
    )
    return all_merchants.fillna(0.0, subset=per_merchant.columns[1:])


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the forecast and the schedule baseline."""
    return forecast.agg(
        count("*").alias("merchants"),
        total("actual_usd").alias("actual_usd"),
        total(F.abs(col("forecast_usd") - col("actual_usd"))).alias(
            "forecast_error_usd"
        ),
        total(F.abs(col("scheduled_usd") - col("actual_usd"))).alias(
            "schedule_error_usd"
        ),
    )
