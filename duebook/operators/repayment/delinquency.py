"""Default rates by merchant, cohort and segment, and plan survival analysis."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping_id,
    lag,
    least,
    lit,
    product,
    sequence,
    trunc,
    try_divide,
    when,
)

from duebook.functions.ledger import is_default, is_due
from duebook.functions.numbers import ratio_or_zero, round_rate
from duebook.operators.joins import HotKeys, lookup
from duebook.operators.ordering import with_ranks
from duebook.operators.repayment.totals import filter_dated_plans, compute_plan_totals
from duebook.rules import AS_OF

# Chunk size for filling long gaps between installment numbers.
_FILL_STEP = 10_000


def build_merchant_ranking(
    merchants: DataFrame,
    plans: DataFrame,
    installments: DataFrame,
    as_of: date = AS_OF,
    matured_only: bool = False,
) -> DataFrame:
    """Compute naive and seasoned default rates for every merchant, and rank by each.

    The naive rate divides by all installments, which understates risk for merchants with many
    recent orders. The seasoned rate divides by due installments. It counts all defaults, so early
    write-offs can push it above 1. With `matured_only`, it counts only defaults that are due.
    """
    plans_with_totals = plans.join(compute_plan_totals(installments, as_of), "plan_id")
    return rank_merchants(merchants, plans_with_totals, matured_only)


def rank_merchants(
    merchants: DataFrame, plans_with_totals: DataFrame, matured_only: bool = False
) -> DataFrame:
    """Return the `build_merchant_ranking` result for plans joined to `compute_plan_totals`."""
    count_cols = ["installments", "defaults", "due", "due_defaults"]
    per_merchant = plans_with_totals.groupBy("merchant_id").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    rates = merchants.join(per_merchant, "merchant_id", "left").select(
        "merchant_id",
        "name",
        ratio_or_zero("defaults", "installments").alias("naive"),
        ratio_or_zero("due_defaults" if matured_only else "defaults", "due").alias(
            "seasoned"
        ),
    )
    return with_ranks(
        rates, {"naive_rank": "naive", "seasoned_rank": "seasoned"}
    ).select(
        "merchant_id",
        "name",
        round_rate("naive").alias("naive_rate"),
        "naive_rank",
        round_rate("seasoned").alias("seasoned_rate"),
        "seasoned_rank",
        (col("naive_rank") - col("seasoned_rank")).alias("rank_delta"),
    )


def compute_default_rates_by_cohort(
    plans: DataFrame, installments: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compute the seasoned default rate per monthly cohort, or null if nothing is due yet."""
    return aggregate_cohort_rates(
        plans.join(compute_plan_totals(installments, as_of), "plan_id")
    )


def aggregate_cohort_rates(plans_with_totals: DataFrame) -> DataFrame:
    """Aggregate default rates by monthly cohort from plans joined to `compute_plan_totals`."""
    due_count = F.sum("due")
    default_count = F.sum("due_defaults")
    return (
        filter_dated_plans(plans_with_totals)
        .groupBy(trunc("created_on", "month").alias("cohort_month"))
        .agg(
            count("*").alias("total_plans"),
            due_count.alias("total_matured_installments"),
            default_count.alias("total_matured_defaulted"),
            round_rate(try_divide(default_count, due_count)).alias(
                "seasoned_delinquency_rate"
            ),
        )
        .withColumn("cohort_month", col("cohort_month").cast("string"))
    )


def compute_default_rates_by_segment(
    customers: DataFrame,
    merchants: DataFrame,
    plans: DataFrame,
    installments: DataFrame,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute seasoned default rates over the cube of risk band, region, category and product.

    `rolled_up` is a bitmask of the rolled-up dimensions, with values 8, 4, 2 and 1 in that order.
    Each customer has one band and one region, so distinct customer counts are additive across those
    dimensions. Customer-level rows therefore need only four grouping sets instead of sixteen.
    """
    sum_exprs = [F.sum("due").alias("due"), F.sum("due_defaults").alias("due_defaults")]
    matured_plans = plans.join(
        compute_plan_totals(installments.filter(is_due(as_of)), as_of), "plan_id"
    )
    per_customer = (
        lookup(
            matured_plans,
            merchants.select("merchant_id", "category"),
            "merchant_id",
            "left",
        )
        .groupingSets(
            [
                ["customer_id", "category", "product_type"],
                ["customer_id", "category"],
                ["customer_id", "product_type"],
                ["customer_id"],
            ],
            "customer_id",
            "category",
            "product_type",
        )
        .agg(grouping_id().alias("order_level"), *sum_exprs)
    )
    profiles = customers.select("customer_id", "risk_band", "region")
    order_dims = ["order_level", "category", "product_type"]
    per_profile = (
        lookup(per_customer, profiles, "customer_id", "left")
        .groupBy(*order_dims, "risk_band", "region")
        .agg(count("*").alias("customer_count"), *sum_exprs)
    )
    cube = per_profile.groupingSets(
        [
            [*order_dims, "risk_band", "region"],
            [*order_dims, "risk_band"],
            [*order_dims, "region"],
            order_dims,
        ],
        *order_dims,
        "risk_band",
        "region",
    ).agg(
        grouping_id().alias("profile_level"),
        F.sum("customer_count").alias("customer_count"),
        *sum_exprs,
    )
    return cube.select(
        (col("profile_level") * 4 + col("order_level")).cast("int").alias("rolled_up"),
        "risk_band",
        "region",
        "category",
        "product_type",
        col("due").alias("due_installments"),
        "due_defaults",
        "customer_count",
        ratio_or_zero("due_defaults", "due").alias("seasoned_rate"),
    )


def _compute_survival_times(
    plans: DataFrame, installments: DataFrame, as_of: date
) -> DataFrame:
    """Return each plan's first defaulted installment number, or its last observed if censored."""
    installment_no = col("installment_no")
    due_installments = installments.filter(
        is_due(as_of) & (installment_no >= 1)
    ).select(
        "plan_id",
        "installment_no",
        when(is_default(), installment_no).alias("defaulted_no"),
    )
    plan_terms = plans.select(
        "plan_id", "customer_id", "product_type", "num_installments"
    )
    return (
        HotKeys(installments, "plan_id")
        .lookup(due_installments, plan_terms)
        .filter(installment_no <= col("num_installments"))
        .groupBy("plan_id", "customer_id", "product_type")
        .agg(
            coalesce(F.min("defaulted_no"), F.max(installment_no))
            .cast("long")
            .alias("exit_no"),
            F.min("defaulted_no").isNotNull().alias("failed"),
        )
    )


def estimate_first_default_survival(
    customers: DataFrame, plans: DataFrame, installments: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Estimate Kaplan-Meier default-free survival after each installment, by product and band."""
    segment_cols = ["product_type", "risk_band"]
    risk_bands = customers.select("customer_id", "risk_band")
    exit_counts = (
        lookup(
            _compute_survival_times(plans, installments, as_of),
            risk_bands,
            "customer_id",
        )
        .groupBy(*segment_cols, "exit_no")
        .agg(count("*").alias("exits"), count_if("failed").alias("failures"))
    )
    asc_window = Window.partitionBy(*segment_cols).orderBy("exit_no")
    desc_window = Window.partitionBy(*segment_cols).orderBy(desc("exit_no"))
    survival_steps = (
        exit_counts.withColumn("at_risk", F.sum("exits").over(desc_window))
        .withColumn(
            "after", product(1 - col("failures") / col("at_risk")).over(asc_window)
        )
        .withColumn("before", lag("after", default=1.0).over(asc_window))
        .withColumn("from_no", lag("exit_no", default=0).over(asc_window) + 1)
    )
    # Survival is constant between exits; fill the gaps so every installment number has a row.
    chunks = survival_steps.withColumn(
        "from_no", explode(sequence("from_no", "exit_no", lit(_FILL_STEP)))
    ).repartition(*segment_cols, "from_no")
    chunk_end = least(col("from_no") + _FILL_STEP - 1, col("exit_no"))
    is_exit = col("number") == col("exit_no")
    return chunks.withColumn("number", explode(sequence("from_no", chunk_end))).select(
        *segment_cols,
        col("number").cast("int").alias("installment_no"),
        "at_risk",
        when(is_exit, col("failures")).otherwise(0).alias("first_defaults"),
        when(is_exit, col("after")).otherwise(col("before")).alias("survival"),
    )
