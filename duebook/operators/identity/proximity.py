"""Graph proximity of accounts to confirmed fraud accounts, merchants and each other."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
)

from duebook.functions.accounts import account_id, customer_uid, is_customer
from duebook.operators.identity.graph import LinkGraph
from duebook.operators.joins import ReusableJoinSide, lookup, union_all
from duebook.rules import MAX_HOPS
from duebook.sources.scratch import materialize

DAMPING = 0.85
DIFFUSION_STEPS = 10
REACH_HOPS = 3

_STEPS_PER_PLAN = 5

# 2**12 HyperLogLog buckets: a standard error of about 1.6 %, and near exact for small sets.
_HLL_PRECISION = 12


def _get_fraud_accounts(customers: DataFrame) -> DataFrame:
    fraud_customers = customers.filter(col("is_confirmed_fraud") == 1)
    return fraud_customers.select(customer_uid().alias("account"), "customer_id")


def find_nearest_fraud(
    graph: LinkGraph, customers: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return the nearest confirmed fraud customer and hop count for accounts within `max_hops` of one.

    Ties are broken by the lowest customer ID.
    """
    message = col("message")

    def build_message(hops: Column, customer_id: Column) -> Column:
        return struct(hops.alias("hops"), customer_id.alias("nearest_fraud_id")).alias(
            "message"
        )

    fraud_accounts = _get_fraud_accounts(customers)
    customer_id = col("customer_id")
    seeds = lookup(graph.holdings, fraud_accounts, "account").select(
        "*", build_message(lit(1), customer_id)
    )
    reached = graph.spread(
        seeds, max_hops, build_message(message.hops + 1, message.nearest_fraud_id)
    )
    return (
        reached.unionByName(
            fraud_accounts.select("account", build_message(lit(0), customer_id))
        )
        .groupBy("account")
        .agg(F.min(message).alias("nearest"))
        .select("account", "nearest.*")
    )


def find_merchant_paths(
    graph: LinkGraph, max_hops: int = MAX_HOPS, merchant_id: int | None = None
) -> DataFrame:
    """Return a shortest path of UIDs from each merchant to each customer within `max_hops`.

    If `merchant_id` is given, only paths from that merchant are returned.
    """
    message = col("message")

    def build_message(hops: Column, path: Column) -> Column:
        return struct(hops.alias("hops"), path.alias("path"))

    seeds = graph.holdings.filter(~is_customer()).withColumns(
        {"merchant_id": account_id(), "message": build_message(lit(1), col("account"))}
    )
    if merchant_id is not None:
        seeds = seeds.filter(col("merchant_id") == merchant_id)
    next_message = build_message(message.hops + 1, concat_ws(">", message.path, "via"))
    reached = graph.spread(seeds, max_hops, next_message, apart=["merchant_id"])
    return reached.filter(is_customer()).select(
        "merchant_id",
        account_id().alias("customer_id"),
        "message.hops",
        concat_ws(">", message.path, "account").alias("path"),
    )


def propagate_risk_scores(
    graph: LinkGraph,
    customers: DataFrame,
    steps: int = DIFFUSION_STEPS,
    damping: float = DAMPING,
) -> DataFrame:
    """Propagate a `risk_score` between 0 and 1 from confirmed fraud accounts to linked accounts.

    Each identifier gets the mean score of its holders, and each account the mean of its identifiers,
    so one fraudster among thousands sharing a payroll account barely affects the others. Means are
    linear, so each peer group is treated as a single holder weighted by its size until the last step.
    """
    if steps < 1:
        raise ValueError("Suspicion has to spread for at least one step.")
    seed = col("customer_id").isNotNull().cast("double").alias("seed")
    accounts = graph.peer_groups().join(
        _get_fraud_accounts(customers), "account", "left"
    )
    holdings = lookup(
        graph.holdings, accounts.select("account", "peers", seed), "account"
    )
    peer_holdings = ReusableJoinSide(
        holdings.groupBy("peers", "identifier").agg(
            avg("seed").alias("seed"), count("*").alias("weight")
        )
    )
    mean_score = (F.sum(col("risk_score") * col("weight")) / F.sum("weight")).alias(
        "value"
    )
    damped_score = ((1 - damping) * F.max("seed") + damping * avg("value")).alias(
        "risk_score"
    )
    initial_scores = peer_holdings.rows.withColumnRenamed("seed", "risk_score")
    identifier_scores = initial_scores.groupBy("identifier").agg(mean_score)
    for step in range(1, steps):
        peer_scores = (
            peer_holdings.lookup(identifier_scores, "identifier")
            .groupBy("peers")
            .agg(damped_score)
        )
        identifier_scores = (
            peer_holdings.lookup(peer_scores, "peers")
            .groupBy("identifier")
            .agg(mean_score)
        )
        if step % _STEPS_PER_PLAN == 0:
            identifier_scores = materialize(identifier_scores)
    return (
        lookup(holdings, identifier_scores, "identifier")
        .groupBy("account")
        .agg(damped_score)
    )


def estimate_reach(graph: LinkGraph, hops: int = REACH_HOPS) -> DataFrame:
    """Estimate the number of accounts within n hops of each linked account, as `reach_<n>` columns.

    Uses HyperANF (Boldi, Rosa and Vigna, 2011): neighbourhoods are fixed-size sketches merged along
    the links. Each peer group has one sketch, and only the estimate is joined back to its accounts.
    """
    members = graph.peer_groups()
    peer_holdings = materialize(
        lookup(graph.holdings, members, "account")
        .select("peers", "identifier")
        .distinct()
    )
    merged_sketch = hll_union_agg("sketch").alias("sketch")
    cardinality = hll_sketch_estimate("sketch").alias("reach")
    id_sketches = graph.holdings.groupBy("identifier").agg(
        hll_sketch_agg("account", _HLL_PRECISION).alias("sketch")
    )
    estimates = []
    for hop in range(1, hops + 1):
        peer_sketches = materialize(
            lookup(peer_holdings, id_sketches, "identifier")
            .groupBy("peers")
            .agg(merged_sketch)
        )
        estimates.append(
            peer_sketches.select("peers", lit(hop).alias("hop"), cardinality)
        )
        id_sketches = (
            lookup(peer_holdings, peer_sketches, "peers")
            .groupBy("identifier")
            .agg(merged_sketch)
        )

    def build_reach_column(hop: int) -> Column:
        # Use the running maximum so estimation error cannot make reach decrease with more hops.
        running_max = F.max(when(col("hop") <= hop, col("reach")))
        return greatest(running_max, lit(2)).alias(f"reach_{hop}")

    peer_reach = (
        union_all(estimates)
        .groupBy("peers")
        .agg(*map(build_reach_column, range(1, hops + 1)))
    )
    return lookup(members, peer_reach, "peers").drop("peers")
