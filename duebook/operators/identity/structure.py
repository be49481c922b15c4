"""Internal structure of clusters: links, degrees, shapes and visualisation data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bit_get,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    initcap,
    inline,
    lit,
    lower,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from duebook.functions.accounts import (
    account_id,
    account_type,
    is_customer,
    node_columns,
)
from duebook.operators.identity.clusters import Clusters
from duebook.operators.identity.graph import LinkGraph, set_hash
from duebook.operators.joins import FanOutJoin, lookup
from duebook.sources.scratch import materialize

# Node colours for graph figures.
CUSTOMER_COLOR = "#3498db"
MERCHANT_COLOR = "#e74c3c"
HUB_COLOR = "#95a5a6"

# A "crowd" is a high-degree identifier with more holders than this. Its links are counted without
# being enumerated.
_CROWD_THRESHOLD = 16

# A "pool" is a group of accounts with the same set of crowds. It is "wide" if it has more crowds
# than this, and "narrow" otherwise.
_MAX_COUNTED_CROWDS = 10


def _count_neighbors_by_subset(narrow_pools: DataFrame) -> DataFrame:
    """Return inclusion-exclusion terms: signed counts of other holders of each subset of `crowds`."""
    masks = sequence(lit(1), F.pow(2, F.size("crowds")).cast("int") - 1)
    subset = F.filter("crowds", lambda _, position: bit_get("mask", position) == 1)
    subsets = narrow_pools.withColumn("mask", explode(masks)).withColumn(
        "subset", subset
    )
    totals = subsets.groupBy("subset").agg(F.sum("members").alias("total"))
    sign = when(F.size("subset") % 2 == 1, 1).otherwise(-1)
    return lookup(subsets, totals, "subset").select(
        "pool", (sign * (col("total") - 1)).alias("partners")
    )


def _find_overlapping_pools(
    wide_holdings: DataFrame, pool_holdings: DataFrame
) -> DataFrame:
    """Return (`pool`, `other_pool`) pairs, in both orders, that share a crowd and include a wide pool."""
    other_pools = pool_holdings.select("identifier", col("pool").alias("other_pool"))
    pairs = FanOutJoin(other_pools, ["identifier"], "other_pool").join(wide_holdings)
    swapped = struct(col("other_pool").alias("pool"), col("pool").alias("other_pool"))
    return pairs.select(inline(array(struct("pool", "other_pool"), swapped))).distinct()


def _count_overlap_neighbors(overlaps: DataFrame, pools: DataFrame) -> DataFrame:
    """Count the neighbours that a member of `pool` has in each overlapping pool, excluding itself."""
    pool_sizes = pools.select(col("pool").alias("other_pool"), "members")
    self_count = (col("pool") == col("other_pool")).cast("long")
    return lookup(overlaps, pool_sizes, "other_pool").select(
        "pool", (col("members") - self_count).alias("partners")
    )


def _list_non_crowd_neighbors(
    non_crowd_holdings: DataFrame, memberships: DataFrame, overlaps: DataFrame
) -> DataFrame:
    """Return one row per endpoint of each link between accounts that share no crowd."""
    holdings = lookup(non_crowd_holdings, memberships, "account", "left")
    holdings = holdings.select("identifier", "account", "pool", "crowds")
    other_holdings = holdings.toDF("identifier", "other", "other_pool", "other_crowds")
    is_counted = arrays_overlap("crowds", "other_crowds").eqNullSafe(True)
    links = holdings.join(other_holdings, "identifier").filter(
        col("account") != col("other")
    )
    uncounted_links = lookup(
        links.filter(~is_counted), overlaps, overlaps.columns, "left_anti"
    )
    neighbor_pairs = uncounted_links.select("account", "other").distinct()
    return neighbor_pairs.select("account", lit(1).alias("partners"))


def compute_degrees(
    graph: LinkGraph,
    crowd_threshold: int = _CROWD_THRESHOLD,
    max_counted_crowds: int = _MAX_COUNTED_CROWDS,
) -> DataFrame:
    """Compute the exact degree (number of directly linked accounts) of each linked `account`.

    Neighbours through crowds are counted once per pool, and only wide pools are joined to other
    pools. The two thresholds affect the query plan but not the result.
    """
    is_crowd = col("holders") > crowd_threshold
    is_wide = col("pool.size") > max_counted_crowds
    crowd_holdings = graph.holdings.filter(is_crowd).select("identifier", "account")
    account_pools = materialize(
        crowd_holdings.groupBy("account").agg(set_hash("identifier").alias("pool"))
    )
    pools = account_pools.groupBy("pool").agg(
        F.min("account").alias("account"), count("*").alias("members")
    )
    pool_holdings = materialize(
        lookup(crowd_holdings, pools, "account").drop("account")
    )
    narrow_pools = (
        pool_holdings.filter(~is_wide)
        .groupBy("pool", "members")
        .agg(sort_array(collect_list("identifier")).alias("crowds"))
    )
    overlaps = materialize(
        _find_overlapping_pools(pool_holdings.filter(is_wide), pool_holdings)
    )
    counts_by_pool = (
        _count_neighbors_by_subset(narrow_pools)
        .unionByName(_count_overlap_neighbors(overlaps, pools))
        .groupBy("pool")
        .agg(F.sum("partners").alias("partners"))
    )
    memberships = lookup(account_pools, narrow_pools, "pool", "left")
    non_crowd_neighbors = _list_non_crowd_neighbors(
        graph.holdings.filter(~is_crowd), memberships, overlaps
    )
    neighbor_counts = (
        lookup(account_pools, counts_by_pool, "pool")
        .drop("pool")
        .unionByName(non_crowd_neighbors)
    )
    return neighbor_counts.groupBy("account").agg(F.sum("partners").alias("degree"))


def _with_degrees(clusters: Clusters, subgraph: LinkGraph) -> DataFrame:
    return clusters.labels.join(compute_degrees(subgraph), "account", "left").fillna(
        0, subset=["degree"]
    )


def classify_cluster_shapes(clusters: Clusters, subgraph: LinkGraph) -> DataFrame:
    """Return the link count, density and shape of each cluster with at least three accounts.

    `subgraph` is the graph of intra-cluster links.
    """
    size = col("cluster_size")
    link_count = col("link_count")
    possible_links = shiftright(size * (size - 1), 1)
    is_star = (link_count == size - 1) & (col("max_degree") == size - 1)
    shape = (
        when(link_count == possible_links, "clique")
        .when(is_star, "star")
        .otherwise("other")
    )
    by_cluster = _with_degrees(clusters, subgraph).groupBy("component_id")
    return (
        by_cluster.agg(
            count("*").alias("cluster_size"),
            shiftright(F.sum("degree"), 1).alias("link_count"),
            F.max("degree").alias("max_degree"),
        )
        .filter(size >= 3)
        .withColumns({"density": link_count / possible_links, "shape": shape})
        .select(
            "component_id",
            "cluster_size",
            "link_count",
            "density",
            "max_degree",
            "shape",
        )
    )


def get_link_evidence(subgraph: LinkGraph) -> DataFrame:
    """Return the hashed identifiers that link each cluster, with their holder counts.

    `subgraph` is the graph of intra-cluster links.
    """
    return subgraph.holdings.groupBy("component_id", "id_type", "id_hash").agg(
        count_if(is_customer()).alias("customer_holders"),
        count_if(~is_customer()).alias("merchant_holders"),
    )


def build_edge_list(graph: LinkGraph) -> DataFrame:
    """Return every direct link in both directions, with the type, ID and UID of each endpoint."""
    columns = []
    for endpoint in ("source", "target"):
        uid = col(f"{endpoint}_uid")
        columns += [
            account_type(uid).alias(f"{endpoint}_type"),
            account_id(uid).alias(f"{endpoint}_id"),
            uid,
        ]
    return graph.links().select(columns)


def build_figure_nodes(cluster: Clusters, subgraph: LinkGraph) -> DataFrame:
    """Return a cluster's accounts with a label, colour and degree, excluding PII."""
    return _with_degrees(cluster, subgraph).select(
        col("account").alias("node_uid"),
        *node_columns(),
        "component_id",
        concat_ws(" ", initcap(account_type()), account_id()).alias("label"),
        when(is_customer(), CUSTOMER_COLOR).otherwise(MERCHANT_COLOR).alias("color"),
        "degree",
    )


def build_hub_links(graph: LinkGraph) -> DataFrame:
    """Return all links as a bipartite edge list of linear size; accounts sharing a `hub` are linked."""
    return graph.holdings.select(
        col("account").alias("node_uid"),
        lower(F.hex("identifier")).alias("hub"),
        "id_type",
        "holders",
    )


def build_figure_hubs(hub_links: DataFrame) -> DataFrame:
    """Return the distinct hub nodes from `build_hub_links`, labelled by identifier type."""
    hubs = hub_links.select("hub", "id_type", "holders").distinct()
    label = concat(lit("Shared "), "id_type")
    return hubs.withColumns({"label": label, "color": lit(HUB_COLOR)})
