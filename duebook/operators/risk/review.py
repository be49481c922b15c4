"""Analyst case review: the review queue, account blocklists and ranking evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from duebook.functions.accounts import (
    CUSTOMER,
    MERCHANT,
    customer_uid,
    merchant_uid,
    node_columns,
)
from duebook.functions.ledger import is_unpaid
from duebook.functions.numbers import ratio_or_zero, total, cents_to_usd
from duebook.operators.governance.privacy import mask
from duebook.operators.identity.clusters import Clusters
from duebook.operators.identity.graph import LinkGraph
from duebook.operators.identity.holdings import LINKING_ID_TYPES
from duebook.operators.joins import lookup
from duebook.operators.ordering import with_ranks
from duebook.operators.repayment.totals import compute_plan_totals
from duebook.sources.scratch import materialize

CONFIRMED = "confirm_fraud"
CLEARED = "false_positive"
RANK_CUTOFFS = (10, 100, 1000)


def get_latest_verdicts(
    clusters: Clusters, customers: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Return the latest decision and its customer for each cluster, including singletons."""
    decision_struct = struct(
        "decided_at", "decision_id", "decision", "analyst", "customer_id"
    )
    latest_per_customer = decisions.groupBy("customer_id").agg(
        F.max(decision_struct).alias("latest")
    )
    return (
        latest_per_customer.join(customers, "customer_id", "left_semi")
        .join(clusters.customers, "customer_id", "left")
        .groupBy(coalesce("component_id", customer_uid()).alias("component_id"))
        .agg(F.max("latest").alias("latest"))
        .select("component_id", "latest.*")
    )


def get_open_cases(scored: DataFrame, latest_verdicts: DataFrame) -> DataFrame:
    """Return scored clusters that are neither confirmed nor cleared, with their `queue_rank`."""
    closed_cases = latest_verdicts.filter(col("decision").isin(CONFIRMED, CLEARED))
    open_cases = scored.join(closed_cases, "component_id", "left_anti")
    return with_ranks(open_cases, {"queue_rank": "severity_score"})


def get_masked_members(
    clusters: Clusters, cases: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return the member accounts of the clusters in `cases`, with PII masked."""
    profile_cols = ["region", "tax_id_hashed", "dob_masked", "email_masked"]
    masked_customers = mask(customers).select(
        lit(CUSTOMER), "customer_id", customer_uid(), *profile_cols
    )
    masked_merchants = mask(merchants).select(
        lit(MERCHANT),
        "merchant_id",
        merchant_uid(),
        "region",
        *(f"owner_{c}" for c in profile_cols[1:]),
    )
    profiles = masked_customers.union(masked_merchants).toDF(
        "node_type", "node_id", "account", *profile_cols
    )
    members = lookup(clusters.labels, cases, "component_id", "left_semi")
    return members.join(profiles, "account").drop("account")


def get_accounts_by_verdict(
    clusters: Clusters, latest_verdicts: DataFrame, decision: str
) -> DataFrame:
    """Return each `account` in clusters whose latest verdict is `decision`, with that verdict."""
    verdicts = materialize(latest_verdicts.filter(col("decision") == decision))
    reviewed_accounts = verdicts.select(customer_uid().alias("account"), "component_id")
    unlinked = reviewed_accounts.join(clusters.labels, "account", "left_anti")
    return lookup(
        clusters.labels.unionByName(unlinked),
        verdicts.drop("customer_id"),
        "component_id",
    )


def with_outstanding_balance(
    accounts: DataFrame, plans: DataFrame, installments: DataFrame
) -> DataFrame:
    """Format `get_accounts_by_verdict` output as nodes and add each account's outstanding balance.

    The balance covers plans on which the account is either the customer or the merchant.
    """
    parties = explode(array(customer_uid(), merchant_uid()))
    balances = (
        plans.join(compute_plan_totals(installments.filter(is_unpaid())), "plan_id")
        .withColumn("account", parties)
        .groupBy("account")
        .agg(F.sum("open_cents").alias("open_cents"))
    )
    return accounts.join(balances, "account", "left").select(
        *node_columns(),
        "component_id",
        "decision_id",
        cents_to_usd(coalesce("open_cents", lit(0))).alias("open_usd"),
        "decided_at",
        "analyst",
    )


def count_verdicts_by_id_types(
    intra_cluster_graph: LinkGraph, latest_verdicts: DataFrame
) -> DataFrame:
    """Count verdicts by the combination of identifier types linking each cluster's accounts."""
    id_types = [
        when(bool_or(col("id_type") == id_type), id_type)
        for id_type in sorted(LINKING_ID_TYPES)
    ]
    confirmed, cleared = (
        count_if(col("decision") == verdict) for verdict in (CONFIRMED, CLEARED)
    )
    return (
        intra_cluster_graph.holdings.groupBy("component_id")
        .agg(concat_ws("+", *id_types).alias("link_kinds"))
        .join(latest_verdicts, "component_id", "left")
        .groupBy("link_kinds")
        .agg(
            count("*").alias("cluster_count"),
            confirmed.alias("confirmed_clusters"),
            cleared.alias("cleared_clusters"),
            try_divide(cleared, confirmed + cleared).alias("false_alarm_rate"),
        )
    )


def count_frauds_per_cluster(clusters: Clusters, customers: DataFrame) -> DataFrame:
    """Count confirmed `frauds` per `component_id`, which is null for unlinked customers."""
    return (
        customers.filter(col("is_confirmed_fraud") == 1)
        .join(clusters.customers, "customer_id", "left")
        .groupBy("component_id")
        .agg(count("*").alias("frauds"))
    )


def evaluate_ranking(
    ranked: DataFrame, fraud_counts: DataFrame, cutoffs: Sequence[int] = RANK_CUTOFFS
) -> DataFrame:
    """Compute cluster-level precision and customer-level recall at each rank cutoff."""
    cutoff_metrics = []
    for cutoff in cutoffs:
        is_flagged = col("rank") <= cutoff
        flagged_count = count_if(is_flagged)
        true_positives = count_if(is_flagged & (col("frauds") > 0))
        cutoff_metrics.append(
            struct(
                lit(cutoff).alias("cutoff"),
                flagged_count.alias("flagged_clusters"),
                true_positives.alias("fraud_clusters"),
                ratio_or_zero(true_positives, flagged_count).alias("cluster_precision"),
                ratio_or_zero(total("frauds", is_flagged), total("frauds")).alias(
                    "customer_recall"
                ),
            )
        )
    joined = ranked.join(fraud_counts, "component_id", "full")
    return joined.agg(array(*cutoff_metrics).alias("lines")).select(inline("lines"))
