"""Daily and rolling collections, and days-late percentiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, unix_date, when

from duebook.functions.dates import parse_validated_date, is_date
from duebook.functions.numbers import to_cents, total, cents_to_usd
from duebook.operators.joins import HotKeys, JoinFunction, lookup

ROLLING_DAYS = 30
PERCENTILES = (50, 90, 99)

_METRIC_COLUMNS = ("payments", "amounts", "collected_cents")


def _collected_cents_or_null() -> Column:
    """Return the day's collected cents, or null if all of its payment amounts are null."""
    return when(col("amounts") > 0, col("collected_cents"))


def sum_by_merchant_day(metrics: DataFrame) -> DataFrame:
    """Sum payment metrics by merchant and day."""
    sum_exprs = [total(name).alias(name) for name in _METRIC_COLUMNS]
    return metrics.groupBy("merchant_id", "paid_on").agg(*sum_exprs)


def compute_payment_metrics(
    plans: DataFrame,
    installments: DataFrame,
    weight: Column | int = 1,
    join: JoinFunction | None = None,
) -> DataFrame:
    """Compute the per-payment metrics that `compute_daily_collections` aggregates.

    Pass a custom `join` to take advantage of the tables' physical layout.
    """
    payments = installments.filter(is_date("paid_date")).select(
        "plan_id",
        parse_validated_date("paid_date").alias("paid_on"),
        lit(weight).alias("payments"),
        to_cents("paid_amount_usd").alias("paid_cents"),
    )
    return (join or HotKeys(installments, "plan_id").lookup)(payments, plans).select(
        "merchant_id",
        "paid_on",
        "payments",
        when(col("paid_cents").isNotNull(), col("payments")).alias("amounts"),
        (col("paid_cents") * col("payments")).alias("collected_cents"),
    )


def compute_daily_collections(
    plans: DataFrame,
    installments: DataFrame,
    weight: Column | int = 1,
    join: JoinFunction | None = None,
) -> DataFrame:
    """Compute the payment count, non-null amount count and collected cents per merchant and day.

    A row with a `weight` of -1 retracts its payment.
    """
    return sum_by_merchant_day(
        compute_payment_metrics(plans, installments, weight, join)
    )


def with_trailing_total(daily: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Add a trailing sum to the output of `compute_daily_collections`.

    The window spans `days` calendar days, including the current day.
    """
    if days < 1:
        raise ValueError("The trailing window must span at least one day.")
    merchant_window = Window.partitionBy("merchant_id").orderBy(unix_date("paid_on"))
    trailing_window = merchant_window.rangeBetween(1 - days, Window.currentRow)
    return daily.withColumn(
        "trailing_cents", F.sum(_collected_cents_or_null()).over(trailing_window)
    )


def format_collections_report(totals: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Convert the output of `with_trailing_total` to the report schema."""
    return totals.select(
        "merchant_id",
        col("paid_on").cast("string").alias("paid_date"),
        cents_to_usd(_collected_cents_or_null()).alias("collected_that_day"),
        cents_to_usd("trailing_cents").alias(f"rolling_{days}d_collected"),
    )


def rolling_collections(
    plans: DataFrame, installments: DataFrame, days: int = ROLLING_DAYS
) -> DataFrame:
    """Compute daily and rolling collections for each merchant and day with a payment."""
    daily = compute_daily_collections(plans, installments)
    return format_collections_report(with_trailing_total(daily, days), days)


def compute_days_late_percentiles(
    customers: DataFrame, plans: DataFrame, installments: DataFrame
) -> DataFrame:
    """Compute days-late percentiles for late payments, by product and risk band.

    Delays are whole days, so a histogram is both exact and smaller than a quantile sketch.
    """
    is_late = (
        (col("paid_date") > col("due_date"))
        & is_date("paid_date")
        & is_date("due_date")
    )
    days_late = datediff(
        parse_validated_date("paid_date"), parse_validated_date("due_date")
    )
    late_payments = installments.filter(is_late).select(
        "plan_id", days_late.alias("delay")
    )
    segment_cols = ["product_type", "risk_band"]
    plans_with_band = lookup(
        plans, customers.select("customer_id", "risk_band"), "customer_id"
    )
    histogram = (
        HotKeys(installments, "plan_id")
        .lookup(late_payments, plans_with_band)
        .groupBy(*segment_cols, "delay")
        .agg(count("*").alias("payments"))
    )
    segment_window = Window.partitionBy(*segment_cols)
    cumulative_counts = histogram.withColumns(
        {
            "at_or_below": F.sum("payments").over(segment_window.orderBy("delay")),
            "late_payments": F.sum("payments").over(segment_window),
        }
    )
    percentile_reached = {
        p: col("at_or_below") * 100 >= col("late_payments") * p for p in PERCENTILES
    }
    return cumulative_counts.groupBy(*segment_cols, "late_payments").agg(
        F.max("delay").alias("max_days"),
        *(
            F.min(when(condition, col("delay"))).alias(f"p{p}_days")
            for p, condition in percentile_reached.items()
        ),
    )
