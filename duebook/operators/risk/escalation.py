"""Case escalation and cluster member profiles for analyst review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, stack, struct

from duebook.functions.accounts import CUSTOMER, MERCHANT
from duebook.functions.numbers import to_cents, round_rate, total, cents_to_usd
from duebook.operators.identity.clusters import Clusters
from duebook.operators.risk.review import get_masked_members
from duebook.rules import ESCALATION_THRESHOLDS, EscalationThresholds


def find_escalations(
    clusters: Clusters,
    scored: DataFrame,
    plans: DataFrame,
    thresholds: EscalationThresholds = ESCALATION_THRESHOLDS,
) -> DataFrame:
    """Return the `scored` clusters that meet all three thresholds, with self-dealing metrics.

    `lead_merchant_id` is the member merchant with the most intra-cluster orders, with ties broken
    by lowest ID. `self_dealt_usd` is the total principal of intra-cluster orders.
    """
    escalated = scored.filter(
        (col("cluster_size") >= thresholds.size)
        & (col("concentration") >= thresholds.concentration)
        & (col("delinquency") >= thresholds.delinquency)
    )
    merchant_sort_key = struct(-col("orders"), "merchant_id")
    self_dealing_stats = (
        clusters.orders(plans)
        .filter("is_inside")
        .groupBy("component_id", "merchant_id")
        .agg(
            count("*").alias("orders"),
            total(to_cents("order_amount_usd")).alias("principal"),
        )
        .groupBy("component_id")
        .agg(
            min_by("merchant_id", merchant_sort_key).alias("lead_merchant_id"),
            F.sum("principal").alias("principal"),
        )
    )
    return escalated.join(self_dealing_stats, "component_id", "left").select(
        "component_id",
        "cluster_size",
        round_rate("concentration").alias("concentration_metric"),
        round_rate("delinquency").alias("seasoned_delinquency_rate"),
        "severity_score",
        "lead_merchant_id",
        cents_to_usd(coalesce("principal", lit(0))).alias("self_dealt_usd"),
    )


def build_member_profiles(
    clusters: Clusters, customers: DataFrame, merchants: DataFrame, plans: DataFrame
) -> DataFrame:
    """Return masked members of multi-account clusters, with totals of orders placed or received."""
    node_keys = ["node_type", "node_id"]
    parties = stack(lit(2), lit(CUSTOMER), "customer_id", lit(MERCHANT), "merchant_id")
    order_stats = (
        clusters.orders(plans, "left")
        .select(
            "is_inside",
            to_cents("order_amount_usd").alias("amount"),
            parties.alias(*node_keys),
        )
        .groupBy(node_keys)
        .agg(
            count("*").alias("plan_count"),
            cents_to_usd(total("amount")).alias("order_usd"),
            cents_to_usd(total("amount", "is_inside")).alias("inside_order_usd"),
        )
    )
    members = get_masked_members(clusters, clusters.sizes, customers, merchants)
    return members.join(order_stats, node_keys, "left").fillna(
        0, subset=order_stats.columns[len(node_keys) :]
    )
