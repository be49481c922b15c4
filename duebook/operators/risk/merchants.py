"""Detection of self-dealing between merchants and customers in the same identity cluster."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit

from duebook.functions.ledger import is_due
from duebook.functions.numbers import ratio_or_zero, round_rate, total
from duebook.operators.identity.clusters import Clusters
from duebook.operators.joins import ReusableJoinSide, lookup
from duebook.operators.ordering import with_ranks
from duebook.operators.repayment.totals import compute_plan_totals, with_plan_totals
from duebook.rules import AS_OF, CONCENTRATION_THRESHOLD


def _get_cluster_plans(clusters: Clusters, plans: DataFrame) -> DataFrame:
    """Return the plans of the clusters' customers across all merchants."""
    orders = plans.select("plan_id", "customer_id", "merchant_id")
    return lookup(orders, clusters.customers, "customer_id")


def _compute_customer_stats(
    cluster_plans: DataFrame, installments: DataFrame, as_of: date, *extra_aggs: Column
) -> DataFrame:
    """Aggregate order and repayment counts per customer from `_get_cluster_plans` output."""
    return (
        with_plan_totals(cluster_plans, installments.filter(is_due(as_of)), as_of)
        .groupBy("customer_id", "component_id")
        .agg(
            count("*").alias("total_plans"),
            F.sum("due").alias("matured_installments"),
            F.sum("due_defaults").alias("matured_defaults"),
            *extra_aggs,
        )
    )


def _compute_customer_stats_at_merchant(
    merchant_id: int,
    cluster: Clusters,
    plans: DataFrame,
    installments: DataFrame,
    as_of: date,
) -> DataFrame:
    """Run `_compute_customer_stats` for one cluster, adding a `plans_at_merchant` count."""
    plans_at_merchant = count_if(col("merchant_id") == merchant_id).alias(
        "plans_at_merchant"
    )
    orders = ReusableJoinSide(_get_cluster_plans(cluster, plans))
    return _compute_customer_stats(
        orders.rows, orders.sift(installments, "plan_id"), as_of, plans_at_merchant
    )


def _filter_by_concentration(
    customer_stats: DataFrame, threshold: float, *key_cols: str
) -> DataFrame:
    concentration = ratio_or_zero("plans_at_merchant", "total_plans")
    default_rate = ratio_or_zero("matured_defaults", "matured_installments")
    return customer_stats.filter(concentration >= threshold).select(
        *key_cols,
        "component_id",
        "total_plans",
        "plans_at_merchant",
        round_rate(concentration).alias("order_concentration"),
        "matured_installments",
        "matured_defaults",
        round_rate(default_rate).alias("seasoned_default_rate"),
    )


def merchant_case(
    clusters: Clusters,
    plans: DataFrame,
    installments: DataFrame,
    merchant_id: int,
    threshold: float = CONCENTRATION_THRESHOLD,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return same-cluster customers whose order share at the merchant is at least `threshold`."""
    cluster = clusters.around_merchant(merchant_id)
    customer_stats = _compute_customer_stats_at_merchant(
        merchant_id, cluster, plans, installments, as_of
    )
    return _filter_by_concentration(customer_stats, threshold, "customer_id")


def worst_merchant_case(
    clusters: Clusters,
    plans: DataFrame,
    installments: DataFrame,
    threshold: float = CONCENTRATION_THRESHOLD,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return all customers linked to the merchant with the highest default rate.

    The rate divides all defaults, including those not yet due, by the number of due installments.
    """
    clusters_with_customers = clusters.composition.filter(col("num_customers") > 0)
    candidates = ReusableJoinSide(
        lookup(clusters.merchants, clusters_with_customers, "component_id")
    )
    orders = ReusableJoinSide(
        lookup(
            plans.select("plan_id", "merchant_id"),
            candidates.rows,
            "merchant_id",
            "left_semi",
        )
    )
    totals = compute_plan_totals(orders.sift(installments, "plan_id"), as_of)
    merchant_stats = (
        orders.rows.join(totals, "plan_id")
        .groupBy("merchant_id")
        .sum("defaults", "due")
    )
    ranked_merchants = (
        candidates.rows.join(merchant_stats, "merchant_id", "left")
        .withColumn("rate", ratio_or_zero("sum(defaults)", "sum(due)"))
        .orderBy(desc("rate"), desc("cnt"), "merchant_id")
        .select("merchant_id", "rate", "component_id")
    )
    merchant_id, rate, component_id = ranked_merchants.first() or (None, None, None)

    cluster = clusters.named(component_id)
    customer_stats = _compute_customer_stats_at_merchant(
        merchant_id, cluster, plans, installments, as_of
    )
    plans_at_merchant = col("plans_at_merchant")
    members = cluster.customers.join(
        customer_stats, ["customer_id", "component_id"], "left"
    ).fillna(0)
    return members.select(
        lit(merchant_id).cast("long").alias("merchant_id"),
        lit(rate).cast("double").alias("merchant_rate"),
        "component_id",
        "customer_id",
        "total_plans",
        plans_at_merchant,
        (
            (plans_at_merchant > 0)
            & (ratio_or_zero(plans_at_merchant, "total_plans") >= threshold)
        ).alias("self_dealing"),
        ratio_or_zero("matured_defaults", "matured_installments").alias(
            "seasoned_default_rate"
        ),
    )


def build_all_merchant_cases(
    clusters: Clusters,
    plans: DataFrame,
    installments: DataFrame,
    threshold: float = CONCENTRATION_THRESHOLD,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return `merchant_case` rows for every merchant, limited to customers it has sold to."""
    insider_order_counts = (
        clusters.orders(plans)
        .filter("is_inside")
        .groupBy("merchant_id", "customer_id")
        .agg(count("*").alias("plans_at_merchant"))
    )
    customer_stats = _compute_customer_stats(
        _get_cluster_plans(clusters, plans), installments, as_of
    )
    return _filter_by_concentration(
        lookup(insider_order_counts, customer_stats, "customer_id"),
        threshold,
        "merchant_id",
        "customer_id",
    )


def build_watchlist(
    clusters: Clusters,
    merchants: DataFrame,
    plans: DataFrame,
    installments: DataFrame,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return clustered merchants with their global rank and insider and outsider default rates."""

    def compute_default_rate(condition: Column | None = None) -> Column:
        return ratio_or_zero(total("due_defaults", condition), total("due", condition))

    is_inside = col("is_inside")
    rates = (
        clusters.orders(with_plan_totals(plans, installments, as_of), "left")
        .groupBy("merchant_id")
        .agg(
            compute_default_rate().alias("seasoned_rate"),
            ratio_or_zero(count_if(is_inside), count("*")).alias("insider_share"),
            compute_default_rate(is_inside).alias("insider_rate"),
            compute_default_rate(~is_inside).alias("outsider_rate"),
        )
    )
    all_merchants = merchants.select("merchant_id").join(rates, "merchant_id", "left")
    ranked_merchants = with_ranks(
        all_merchants.fillna(0.0, subset=rates.columns[1:]),
        {"seasoned_rank": "seasoned_rate"},
    )
    clustered_merchants = lookup(clusters.merchants, clusters.sizes, "component_id")
    return clustered_merchants.join(ranked_merchants, "merchant_id").select(
        "merchant_id",
        "component_id",
        "cluster_size",
        "seasoned_rate",
        "seasoned_rank",
        "insider_share",
        "insider_rate",
        "outsider_rate",
    )
