"""Lender margin and distinct customer counts by merchant."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
)

from duebook.functions.dates import month_label
from duebook.functions.numbers import to_cents, total, cents_to_usd
from duebook.operators.repayment.totals import filter_dated_plans, compute_plan_totals

BASIS_POINTS = 10_000

# 2**13 HyperLogLog buckets give a standard error of about 1.2%.
_HLL_PRECISION = 13


def compute_merchant_economics(
    merchants: DataFrame, plans: DataFrame, installments: DataFrame
) -> DataFrame:
    """Compute fees, interest, write-offs and margin per merchant and order month."""
    principal = to_cents("order_amount_usd")
    cohorts = (
        filter_dated_plans(plans)
        .join(compute_plan_totals(installments), "plan_id")
        .groupBy("merchant_id", month_label("created_at").alias("cohort_month"))
        .agg(
            count("*").alias("plan_count"),
            total(principal).alias("principal"),
            total(to_cents("total_repayable_usd") - principal).alias("interest"),
            F.sum("late_fee_cents").alias("late_fees"),
            F.sum("written_off_cents").alias("written_off"),
        )
    )
    merchant_fee = col("principal").cast("double") * col("mdr_bps") / BASIS_POINTS
    margin = merchant_fee + (col("interest") + col("late_fees") - col("written_off"))
    return cohorts.join(merchants, "merchant_id").select(
        "merchant_id",
        "cohort_month",
        "plan_count",
        cents_to_usd("principal").alias("principal_usd"),
        cents_to_usd(merchant_fee).alias("merchant_fee_usd"),
        cents_to_usd("interest").alias("interest_usd"),
        cents_to_usd("late_fees").alias("late_fees_usd"),
        cents_to_usd("written_off").alias("written_off_usd"),
        cents_to_usd(margin).alias("margin_usd"),
    )


def estimate_distinct_customers(plans: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct customers per merchant from monthly HLL sketches."""
    monthly_sketches = (
        filter_dated_plans(plans)
        .groupBy("merchant_id", month_label("created_at").alias("order_month"))
        .agg(
            count("*").alias("plan_count"),
            hll_sketch_agg("customer_id", _HLL_PRECISION).alias("sketch"),
        )
    )

    def estimate_cardinality(sketch: Column, plan_count: Column) -> Column:
        return least(hll_sketch_estimate(sketch), plan_count)

    running_window = Window.partitionBy("merchant_id").orderBy("order_month")
    customers_to_date = estimate_cardinality(
        hll_union_agg("sketch").over(running_window),
        F.sum("plan_count").over(running_window),
    )
    return monthly_sketches.select(
        "merchant_id",
        "order_month",
        "plan_count",
        estimate_cardinality(col("sketch"), col("plan_count")).alias(
            "customers_in_month"
        ),
        customers_to_date.alias("customers_to_date"),
    )
