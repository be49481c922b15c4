"""Connected components of linked accounts, each labelled by its lexicographically smallest uid.

Functions named `..._labels` return `account` and `component_id` for linked accounts only.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from duebook.functions.accounts import node_columns, node_uid
from duebook.operators.identity.graph import (
    WIDE_ACCOUNT_THRESHOLD,
    LinkGraph,
    digest,
    neighbours,
    filter_duplicate_keys,
)
from duebook.operators.identity.holdings import get_account_uids
from duebook.operators.identity.propagation import find_component_roots
from duebook.operators.joins import lookup
from duebook.rules import MAX_HOLDERS, MAX_HOPS
from duebook.sources.book import AccountTables
from duebook.sources.scratch import materialize


def hop_labels(graph: LinkGraph, max_hops: int = MAX_HOPS) -> DataFrame:
    """Label accounts with the minimum uid within `max_hops`. Longer chains may get several labels."""
    messages = graph.holdings.withColumn("message", col("account"))
    return graph.spread(messages, max_hops).toDF("account", "component_id")


def windowed_labels(holdings: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """Compute `hop_labels` for `account`, `identifier` input that the caller has verified is small.

    Each hop is two window functions on a single partition, so all hops run in one stage with no
    joins. The input may contain duplicate rows and unshared identifiers.
    """
    by_identifier = Window.partitionBy("identifier")
    by_account = Window.partitionBy("account")
    is_shared = F.min("account").over(by_identifier) != F.max("account").over(
        by_identifier
    )
    df = holdings.coalesce(1).withColumns(
        {"is_shared": is_shared, "component_id": col("account")}
    )
    df = df.filter("is_shared")
    for min_label in [
        F.min("component_id").over(w) for w in (by_identifier, by_account)
    ] * max_hops:
        df = df.withColumn("component_id", min_label)
    return df.select("account", "component_id").distinct()


def compute_exact_labels(graph: LinkGraph) -> DataFrame:
    """Label accounts with their component's minimum uid in a logarithmic number of iterations.

    Linking each identifier to its holder's minimum one gives the same connectivity as all pairs.
    """
    min_ids = materialize(
        graph.holdings.groupBy("account").agg(F.min("identifier").alias("node"))
    )
    edges = lookup(graph.holdings, min_ids, "account").select("identifier", "node")
    roots = lookup(
        min_ids, find_component_roots(edges.toDF("one", "other")), "node", "left"
    ).select("account", coalesce("root", "node").alias("root"))
    component_ids = roots.groupBy("root").agg(F.min("account").alias("component_id"))
    return lookup(roots, component_ids, "root").select("account", "component_id")


def with_component_sizes(labels: DataFrame, name: str = "component_size") -> DataFrame:
    """Add a column with the row count of each `component_id`."""
    labels = materialize(labels)
    sizes = labels.groupBy("component_id").agg(count("*").alias(name))
    return lookup(labels, sizes, "component_id").select(*labels.columns, name)


def add_singleton_clusters(accounts: AccountTables, labels: DataFrame) -> DataFrame:
    """Add each unlinked account to the labels as a singleton cluster."""
    all_accounts = get_account_uids(accounts).join(labels, "account", "left")
    return all_accounts.withColumn("component_id", coalesce("component_id", "account"))


def to_node_columns(rows: DataFrame) -> DataFrame:
    """Replace `account` with the `node_type` and `node_id` columns used in published tables."""
    return rows.select(
        *node_columns(), *(name for name in rows.columns if name != "account")
    )


def _with_ignored_identifier_counts(labels: DataFrame, ignored: DataFrame) -> DataFrame:
    counts = ignored.groupBy("account").agg(count("*").alias("ignored_identifiers"))
    return labels.join(counts, "account", "left").fillna(
        0, subset=["ignored_identifiers"]
    )


def compute_guarded_components(
    accounts: AccountTables, graph: LinkGraph, max_holders: int = MAX_HOLDERS
) -> DataFrame:
    """Compute exact clusters, ignoring identifiers above `max_holders` and counting them per account."""
    labels = add_singleton_clusters(
        accounts, compute_exact_labels(graph.up_to(max_holders))
    )
    return _with_ignored_identifier_counts(
        labels, graph.holdings.filter(col("holders") > max_holders)
    )


def _build_compound_identifiers(holdings: DataFrame) -> DataFrame:
    """Build a compound `identifier` for each pair of an account's identifiers of different types."""
    account_ids = holdings.select("account", "id_type", "identifier")
    return (
        account_ids.join(account_ids.toDF("account", "other_type", "other"), "account")
        .filter(col("id_type") < col("other_type"))
        .select("account", digest("identifier", "other").alias("identifier"))
    )


def _find_strong_neighbors(
    to_expand: DataFrame, to_probe: DataFrame, holdings: DataFrame
) -> DataFrame:
    """Find each account's strongly linked neighbours, itself included, through `to_expand`.

    The second identifier type may come from `to_probe`, whose other holders are never enumerated.
    Each neighbour's `identifier` is the digest of the source account.
    """
    columns = ["source", "account", "id_type"]
    candidates = materialize(neighbours(to_expand, holdings).select(columns).distinct())
    probe_ids = to_probe.select(col("account").alias("source"), "identifier")
    probes = candidates.select("source", "account").distinct().join(probe_ids, "source")
    return (
        candidates.unionByName(
            lookup(probes, holdings, ["account", "identifier"]).select(columns)
        )
        .groupBy("source", "account")
        .agg((F.min("id_type") != F.max("id_type")).alias("is_strong"))
        .filter("is_strong")
        .select("account", digest("source").alias("identifier"))
    )


def build_strong_link_graph(
    graph: LinkGraph, degree_threshold: int = WIDE_ACCOUNT_THRESHOLD
) -> LinkGraph:
    """Build a graph with the same clusters as the links backed by at least two identifier types.

    Each pair of an account's identifiers of different types forms a compound identifier. An account
    with more than `degree_threshold` identifiers pairs only its high-degree (hub) identifiers and
    looks up neighbours through the rest. It enumerates the hubs' holders instead only if there are
    fewer of them than identifier pairs.
    """
    holdings = graph.bridges()
    is_wide = col("shared") > degree_threshold
    is_hub = col("holders") > degree_threshold
    if holdings.filter(is_wide).isEmpty():
        return LinkGraph.of_identifiers(_build_compound_identifiers(holdings))
    holdings = materialize(filter_duplicate_keys(holdings, ["identifier"], "holders"))
    is_pairing_cheaper = (F.pow(count("*"), 2) <= F.sum("holders")).alias("combines")
    strategies = (
        holdings.filter(is_wide & is_hub).groupBy("account").agg(is_pairing_cheaper)
    )
    wide_holdings = materialize(
        lookup(holdings.filter(is_wide), strategies, "account", "left")
    )
    should_pair = is_hub & col("combines")
    to_pair = wide_holdings.filter(should_pair).drop("combines")
    compound_ids = _build_compound_identifiers(
        holdings.filter(~is_wide).unionByName(to_pair)
    )
    strong_links = _find_strong_neighbors(
        wide_holdings.filter(~should_pair), to_pair, holdings
    )
    return LinkGraph.of_identifiers(materialize(compound_ids.unionByName(strong_links)))


def merge_cluster_labels(labels: DataFrame, holdings: DataFrame) -> DataFrame:
    """Merge the clusters in materialized `labels` whose accounts share an identifier.

    Returns each `account` with its previous `cluster` and its new `component_id`.
    """
    old_labels = labels.toDF("account", "cluster")
    by_cluster = (
        lookup(holdings, old_labels, "account")
        .select("cluster", "identifier")
        .distinct()
    )
    cluster_graph = LinkGraph.of_identifiers(by_cluster.toDF("account", "identifier"))
    cluster_mapping = compute_exact_labels(cluster_graph).toDF(
        "cluster", "component_id"
    )
    return lookup(old_labels, cluster_mapping, "cluster", "left").select(
        "account", "cluster", coalesce("component_id", "cluster").alias("component_id")
    )


def merge_clusters_by_sightings(
    accounts: AccountTables,
    graph: LinkGraph,
    sightings: DataFrame,
    max_holders: int | None = None,
) -> DataFrame:
    """Compute exact clusters and merge those whose accounts were seen with the same phone or device.

    `sightings` has `node_type`, `node_id`, `signal` (such as phone, login_address or device) and
    `value`. Every value links accounts unless it was seen with more than `max_holders` of them; such
    values are counted in `ignored_identifiers`. `identity_component_id` is the cluster before merging.
    """
    claims = sightings.filter(col("value") != "").select(
        node_uid().alias("account"),
        coalesce("signal", lit("")).alias("id_type"),
        col("value").alias("id_value"),
    )
    shared = LinkGraph.of_claims(claims, accounts).holdings
    is_ignored = lit(False) if max_holders is None else col("holders") > max_holders
    identity_labels = materialize(
        add_singleton_clusters(accounts, compute_exact_labels(graph))
    )
    merged = merge_cluster_labels(identity_labels, shared.filter(~is_ignored))
    with_sizes = with_component_sizes(
        merged.withColumnRenamed("cluster", "identity_component_id")
    )
    return _with_ignored_identifier_counts(with_sizes, shared.filter(is_ignored))


def find_hop_limit_splits(
    limited_labels: DataFrame, exact_labels: DataFrame
) -> DataFrame:
    """Find the components in `exact_labels` that `limited_labels` splits into multiple clusters."""
    cluster_sizes = (
        exact_labels.join(
            limited_labels.withColumnRenamed("component_id", "cluster"), "account"
        )
        .groupBy("component_id", "cluster")
        .count()
    )
    return (
        cluster_sizes.groupBy("component_id")
        .agg(
            F.sum("count").alias("component_size"),
            count("*").alias("cluster_count"),
            F.max("count").alias("largest_cluster_size"),
            count_if(col("count") == 1).alias("stranded_accounts"),
        )
        .filter(col("cluster_count") > 1)
    )
