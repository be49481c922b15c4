"""Identity graph jobs. None of them returns, stores or logs a raw identifier.

Customers and merchants are both accounts, identified by a uid such as `c_12` or `m_3`. Two accounts
are linked when they share an email, tax id, card or bank account. Jobs that take `components_dir`
can read the graph from an earlier run; see `identity_store`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from duebook.functions.accounts import node_uid
from duebook.operators.identity import (
    communities,
    components,
    holdings,
    matching,
    proximity,
    structure,
)
from duebook.operators.identity.components import (
    to_node_columns,
    compute_exact_labels,
    add_singleton_clusters,
)
from duebook.operators.identity.graph import LinkGraph
from duebook.operators.identity.refresh import relabel_affected_accounts
from duebook.plans.identity_store import IdentityProvider, IdentityStore
from duebook.rules import CASE_MERCHANT_ID, MAX_HOLDERS, MAX_HOPS
from duebook.sources.book import InputTables
from duebook.sources.incremental import KeyedTable, build_change_columns
from duebook.sources.layout import cluster_for_write, build_pushdown_filter
from duebook.sources.scratch import materialize
from duebook.sources.stored import OutputStore


def identity_identifiers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a lookup table from hashed identifiers to the accounts that hold them.

    An investigator can hash a suspect email or card and find its holders without access to the raw
    tables. Returns one row per account and identifier, shared or not. The output is partitioned by
    `id_type` and sorted by `id_hash`, so lookups can skip most files.
    """
    identifiers_df = materialize(
        holdings.build_hashed_holdings(InputTables(spark, data_dir).accounts)
    )
    sorted_df = cluster_for_write(identifiers_df, ["id_type", "id_hash", "node_uid"])
    return OutputStore(spark, output_dir).publish(
        "identity_identifiers", sorted_df, ["id_type"]
    )


def identifier_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each attribute distinguishes accounts.

    This justifies linking on emails, tax ids and fingerprints but not on birth dates or regions,
    which unrelated accounts often share. Returns one row per attribute with its cardinality, the
    number of account pairs it would link, and its Shannon entropy in bits.
    """
    return holdings.build_entropy_report(InputTables(spark, data_dir).accounts)


def identity_edges(
    spark: SparkSession, data_dir: str, *, components_dir: str | None = None
) -> DataFrame:
    """Export the graph as an edge list, for tools that need pairs of accounts.

    Returns each edge once per direction. An identifier with k holders produces k * (k - 1) rows, so
    one placeholder email can dominate the output. `identity_hub_links` represents the same
    information in k rows.
    """
    return structure.build_edge_list(
        IdentityProvider(InputTables(spark, data_dir), components_dir).graph
    )


def identity_hub_links(
    spark: SparkSession, data_dir: str, *, components_dir: str | None = None
) -> DataFrame:
    """Export the full graph in bipartite form, which scales linearly with the number of accounts.

    Returns one row per account and shared identifier. The identifier appears as an anonymous `hub`
    with its type and number of `holders`; accounts with the same hub are linked.
    """
    return structure.build_hub_links(
        IdentityProvider(InputTables(spark, data_dir), components_dir).graph
    )


def identity_components(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Compute and write clusters of accounts that may belong to the same entity.

    This table is the input to the fraud jobs: pass its `output_dir` as their `components_dir`.
    Returns one row per account, whose `component_id` is the lexicographically smallest uid within
    `max_hops` hops. An unlinked account is labelled with its own uid.
    """
    store = IdentityStore(OutputStore(spark, output_dir))
    store.rebuild(InputTables(spark, data_dir).accounts, max_hops)
    return store.components


def identity_components_exact(
    spark: SparkSession, data_dir: str, *, components_dir: str | None = None
) -> DataFrame:
    """Compute exact connected components, with no hop limit.

    A fraud ring can exceed the hop limit of `identity_components` by reusing each identifier only
    once. Returns one row per account with the smallest uid in its connected component and that
    component's size.
    """
    inputs = InputTables(spark, data_dir)
    components_df = components.with_component_sizes(
        compute_exact_labels(IdentityProvider(inputs, components_dir).graph)
    )
    return to_node_columns(
        add_singleton_clusters(inputs.accounts, components_df).fillna(
            1, subset=["component_size"]
        )
    )


def identity_components_guarded(
    spark: SparkSession,
    data_dir: str,
    *,
    components_dir: str | None = None,
    max_holders: int = MAX_HOLDERS,
) -> DataFrame:
    """Compute connected components, excluding identifiers shared by too many accounts.

    A payroll bank account or a dummy email would otherwise merge thousands of unrelated accounts.
    Returns one row per account with its connected component and the number of its identifiers
    excluded for having more than `max_holders` holders.
    """
    inputs = InputTables(spark, data_dir)
    graph = IdentityProvider(inputs, components_dir).graph
    return to_node_columns(
        components.compute_guarded_components(inputs.accounts, graph, max_holders)
    )


def identity_components_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute connected components after normalizing emails and tax ids.

    Changing case, padding or hyphens is the easiest way to evade an exact match. Returns one row
    per account with its connected component.
    """
    accounts = InputTables(spark, data_dir).accounts
    graph = LinkGraph.of_claims(
        holdings.normalize_identifiers(holdings.extract_claims(accounts)), accounts
    )
    return to_node_columns(
        add_singleton_clusters(accounts, compute_exact_labels(graph))
    )


def strong_link_components(
    spark: SparkSession, data_dir: str, *, components_dir: str | None = None
) -> DataFrame:
    """Compute connected components using only links backed by at least two identifier types.

    A household may share a card, but rarely both a card and a tax id, so false positives are rare.
    Returns one row per account that has such a link, with its component and the component's size.
    """
    graph = IdentityProvider(InputTables(spark, data_dir), components_dir).graph
    return to_node_columns(
        components.with_component_sizes(
            compute_exact_labels(components.build_strong_link_graph(graph))
        )
    )


def device_linked_components(
    spark: SparkSession,
    data_dir: str,
    *,
    components_dir: str | None = None,
    max_holders: int | None = None,
) -> DataFrame:
    """Merge identity components that share a phone, address or device in `device_sightings`.

    Devices cost more to replace than emails or cards. By default every shared value links accounts,
    which is needed to detect device farms; set `max_holders` to exclude public networks. Returns
    one row per account with its original component (`identity_component_id`), its merged component
    and that component's size, and the number of its values that were excluded.
    """
    inputs = InputTables(spark, data_dir)
    graph = IdentityProvider(inputs, components_dir).graph
    sightings_df = inputs.table("device_sightings")
    return to_node_columns(
        components.merge_clusters_by_sightings(
            inputs.accounts, graph, sightings_df, max_holders
        )
    )


def identity_components_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Incrementally refresh stored clusters from the change feed and report reassigned accounts.

    The baseline is the tables that `identity_components` wrote to `output_dir` for the same input.
    They are built if missing and rejected if built with a different `max_hops`. The first run
    indexes them. After that, only components affected by the feed are read and relabelled, and only
    changed rows are merged into `current_identity_components`, so the job is idempotent.

    Returns one row per account whose cluster differs from the baseline, before any feed changes.
    The old cluster is null for a new account, and the new cluster is null for a deleted one.
    """
    inputs = InputTables(spark, data_dir)
    output = OutputStore(spark, output_dir)
    key_cols = ["node_type", "node_id"]
    accounts = inputs.accounts
    baseline_store = IdentityStore(output)
    baseline_store.build_if_missing(accounts, max_hops)
    target_table = KeyedTable(output, "current_identity_components", key_cols)
    target_table.start_from(cluster_for_write(baseline_store.components, key_cols))

    # Recheck previously reassigned accounts, since newer feed records may revert those changes.
    previously_changed_df = target_table.changed_keys().select(
        node_uid().alias("account")
    )
    labels_df = relabel_affected_accounts(
        baseline_store.index(accounts),
        inputs.change_feed,
        previously_changed_df,
        max_hops,
    )
    nodes_df = to_node_columns(labels_df)
    new_component_id = col("new_component_id")
    pushdown_filter = build_pushdown_filter(nodes_df, "node_id")
    existing_df = target_table.read(
        lambda df: df.filter(pushdown_filter).join(nodes_df, key_cols, "left_semi")
    )
    changes_df = nodes_df.join(existing_df, key_cols, "left").filter(
        ~new_component_id.eqNullSafe(col("component_id"))
    )
    change_cols = build_change_columns(
        lit(target_table.last_sequence() + 1), deleted=new_component_id.isNull()
    )
    target_table.merge(
        changes_df.select(
            *key_cols, new_component_id.alias("component_id"), *change_cols
        )
    )
    reassigned_df = labels_df.filter(
        ~new_component_id.eqNullSafe(col("old_component_id"))
    )
    return reassigned_df.withColumnRenamed("account", "node_uid")


def hop_limit_splits(
    spark: SparkSession, data_dir: str, *, components_dir: str | None = None
) -> DataFrame:
    """Find connected components that the hop limit splits into multiple clusters.

    Each cluster is scored separately, so a split component ranks too low in the case file. Returns
    one row per affected component with its size, its cluster count, its largest cluster, and the
    `stranded_accounts` that end up in singleton clusters and therefore in no case.
    """
    provider = IdentityProvider(InputTables(spark, data_dir), components_dir)
    return components.find_hop_limit_splits(
        provider.clusters.labels, compute_exact_labels(provider.graph)
    )


def component_sizes(
    spark: SparkSession, data_dir: str, *, components_dir: str | None = None
) -> DataFrame:
    """Count the customers and merchants in each cluster.

    Legitimate clusters are small, so size is the first signal for prioritizing investigations.
    Returns one row per cluster of two or more accounts; `cnt` is its size.
    """
    return IdentityProvider(
        InputTables(spark, data_dir), components_dir
    ).clusters.composition


def cluster_link_evidence(
    spark: SparkSession, data_dir: str, *, components_dir: str | None = None
) -> DataFrame:
    """List the hashed identifiers shared within each cluster.

    This lets an analyst show that three customers use a merchant's tax id without seeing the raw
    value. Returns one row per cluster and identifier with two or more holders in that cluster, with
    customer and merchant counts.
    """
    return structure.get_link_evidence(
        IdentityProvider(InputTables(spark, data_dir), components_dir).inner_graph
    )


def cluster_shapes(
    spark: SparkSession, data_dir: str, *, components_dir: str | None = None
) -> DataFrame:
    """Classify each cluster of three or more accounts as a clique, a star or another topology.

    Fraud rings tend to be fully connected or linked through one central account. Returns one row
    per cluster with its edge count, density, maximum degree and `shape`.
    """
    provider = IdentityProvider(InputTables(spark, data_dir), components_dir)
    return structure.classify_cluster_shapes(provider.clusters, provider.inner_graph)


def cluster_communities(
    spark: SparkSession,
    data_dir: str,
    *,
    components_dir: str | None = None,
    max_size: int = MAX_HOLDERS,
) -> DataFrame:
    """Split clusters of more than `max_size` accounts into densely connected communities.

    Returns one row per account in those clusters with its `community_id`, `community_size` and
    `shared_kinds`, the average number of identifier types a member shares within the community. A
    fraud ring is never split, regardless of size, and its `tie` is 'close'. Many accounts linked by
    a single identifier type, such as a payroll account, form one 'crowd' community.
    """
    provider = IdentityProvider(InputTables(spark, data_dir), components_dir)
    return to_node_columns(
        communities.split_oversized_clusters(
            provider.clusters, provider.graph, max_size
        )
    )


def largest_cluster_figure(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    components_dir: str | None = None,
) -> DataFrame:
    """Write the nodes and links needed to plot the largest cluster.

    Returns the nodes with their label, colour and degree, or no rows if no accounts are linked.
    This cluster usually contains the most widely shared identifiers, so links are written as
    account-hub rows rather than account pairs, with the hub nodes in a separate table.
    """
    provider = IdentityProvider(InputTables(spark, data_dir), components_dir)
    cluster = provider.clusters.largest()
    subgraph = provider.graph.within(cluster.labels)
    output = OutputStore(spark, output_dir)
    links_df = output.publish(
        "largest_cluster_figure/links", structure.build_hub_links(subgraph)
    )
    output.publish("largest_cluster_figure/hubs", structure.build_figure_hubs(links_df))
    return output.publish(
        "largest_cluster_figure/nodes", structure.build_figure_nodes(cluster, subgraph)
    )


def merchant_cluster_figure(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    components_dir: str | None = None,
    merchant_id: int = CASE_MERCHANT_ID,
    component_id: str | None = None,
) -> DataFrame:
    """Write the nodes and links needed to plot one cluster.

    Selects the cluster by `component_id` if given, otherwise by `merchant_id`. Nodes are labelled
    by id only. Returns the links within the cluster, once per direction.
    """
    provider = IdentityProvider(InputTables(spark, data_dir), components_dir)
    if component_id is None:
        cluster = provider.clusters_near(f"m_{merchant_id}").around_merchant(
            merchant_id
        )
    else:
        cluster = provider.clusters_near(component_id).named(component_id)
    subgraph = provider.graph.within(cluster.labels)
    output = OutputStore(spark, output_dir)
    nodes_df = output.publish(
        "cluster_figure/nodes", structure.build_figure_nodes(cluster, subgraph)
    )
    component_id_col = nodes_df.select("component_id").limit(1).scalar()
    return output.publish(
        "cluster_figure/links",
        subgraph.links().withColumn("component_id", component_id_col),
    )


def fraud_proximity(
    spark: SparkSession,
    data_dir: str,
    *,
    components_dir: str | None = None,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Compute each account's hop distance to the nearest confirmed fraudulent customer.

    Returns one row per account within `max_hops` of one, with the distance and that customer. Ties
    are broken by smallest id. A fraudulent customer is at distance 0 from itself.
    """
    inputs = InputTables(spark, data_dir)
    graph = IdentityProvider(inputs, components_dir).graph
    return to_node_columns(
        proximity.find_nearest_fraud(graph, inputs.customers, max_hops)
    )


def merchant_link_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    components_dir: str | None = None,
    max_hops: int = MAX_HOPS,
    merchant_id: int | None = None,
) -> DataFrame:
    """Find a shortest path from each merchant to each customer within `max_hops` hops.

    The path shows how two accounts in a cluster are connected. Returns one row per merchant and
    customer, with a `path` such as `m_3>c_12>c_40`. Output per cluster grows as merchants times
    customers, so pass `merchant_id` when investigating a single case.
    """
    graph = IdentityProvider(InputTables(spark, data_dir), components_dir).graph
    return proximity.find_merchant_paths(graph, max_hops, merchant_id)


def fraud_risk_propagation(
    spark: SparkSession,
    data_dir: str,
    *,
    components_dir: str | None = None,
    steps: int = proximity.DIFFUSION_STEPS,
    damping: float = proximity.DAMPING,
) -> DataFrame:
    """Propagate risk scores from confirmed fraudulent customers to linked accounts.

    Unlike hop distance, the score decays with the number of accounts sharing the identifiers along
    the path. Returns one row per linked account with a `risk_score` from 0 to 1. In each of the
    `steps` iterations, `damping` weights an account's neighbours relative to its own label.
    """
    inputs = InputTables(spark, data_dir)
    graph = IdentityProvider(inputs, components_dir).graph
    return to_node_columns(
        proximity.propagate_risk_scores(graph, inputs.customers, steps, damping)
    )


def approx_account_reach(
    spark: SparkSession, data_dir: str, *, components_dir: str | None = None
) -> DataFrame:
    """Estimate the size of each linked account's neighbourhood at one, two and three hops.

    A neighbourhood that keeps growing suggests a fraud ring, and is much cheaper to compute than
    clusters. Returns `reach_1` to `reach_3`, including the account itself, with a standard error of
    about 2%.
    """
    graph = IdentityProvider(InputTables(spark, data_dir), components_dir).graph
    return to_node_columns(proximity.estimate_reach(graph))


def weighted_identity_matching(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate the probability that accounts sharing an identifier are the same entity.

    Rare values carry more weight than common ones, and birth date and region also contribute. The
    weights are learned without labels and written to `match_weights`.

    Writes and returns `match_groups`: one row per account and group of accounts matching on the
    same values, with the resulting score for each pair in the group. Most groups are a single pair.
    A pair in several groups takes the highest score, which `matching.score_pairs` looks up.
    """
    output = OutputStore(spark, output_dir)
    match_groups_df, model = matching.match_accounts(
        InputTables(spark, data_dir).accounts
    )
    output.publish("match_weights", model.summary(spark))
    return output.publish("match_groups", match_groups_df)


def identity_match_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate `weighted_identity_matching` scores against the findings in `identity_checks`.

    The weights are learned without labels, so this report validates them. Each pair uses its latest
    finding and is included only if that is same_party or different. Returns one row per set of
    matching attributes, with the number of same-entity pairs and the mean `match_probability`.
    """
    inputs = InputTables(spark, data_dir)
    match_groups_df, _ = matching.match_accounts(inputs.accounts)
    return matching.build_calibration_report(
        match_groups_df, inputs.table("identity_checks"), inputs.accounts
    )
