"""Community detection for splitting oversized clusters.

Each holding contributes its identifier's rarity weight, divided among the edges to the other
holders. The edge weight (`tie`) between two groups is multiplied by the number of identifier types
they share. Accounts with identical holdings start in one group, and groups merge along their
strongest edges as long as those reach a minimum fraction of the group's total weight.

In a large ring, every pairwise edge is weak, so each group is also scored against its circles. A
circle is the set of all groups that hold a combination of identifiers, at most one per type.

No identifiers are excluded and community size is not capped. Every edge that meets the merge
threshold is scored exactly, without enumerating all pairs for high-degree identifiers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from duebook.operators.identity.clusters import Clusters
from duebook.operators.identity.graph import LinkGraph, rarity_weight, set_hash
from duebook.operators.joins import lookup, union_all
from duebook.rules import MAX_HOLDERS
from duebook.sources.scratch import materialize

# Minimum edge weight, as a fraction of a group's weight, to merge into a heavier group or a circle.
MIN_COHESION = 0.25

# An oversized community is a 'crowd' if its members average fewer shared identifier types than this.
_CLOSE_KINDS = 1.5


def _assign_pool_keys(graph: LinkGraph) -> DataFrame:
    """Assign each `account` a `pool` key, a 128-bit hash of its identifier set."""
    hashes = [bit_xor(xxhash64(lit(seed), "identifier")) for seed in range(2)]
    pool = concat_ws("/", *hashes).alias("pool")
    return materialize(graph.holdings.groupBy("account").agg(pool))


def _count_group_holders(held: DataFrame) -> DataFrame:
    """Count the `members` of each group that hold each `identifier`.

    `side` is a struct of `weight` and `group`, and `width` is the group's identifier count.
    """
    holder_counts = held.groupBy("group", "identifier", "id_type", "holders").agg(
        F.sum("members").alias("members")
    )
    # Round sums so that floating-point summation order does not affect comparisons.
    weight = F.round(F.sum(col("members") * rarity_weight()), 6)
    group_stats = holder_counts.groupBy("group").agg(
        struct(weight.alias("weight"), "group").alias("side"), count("*").alias("width")
    )
    return materialize(lookup(holder_counts, group_stats, "group").drop("group"))


def _tie_strength(other_holders: Column, kind: Column) -> Column:
    """Aggregate the edge weight between a group's `members` and each identifier's `other_holders`."""
    weight = rarity_weight() * col("members") * other_holders / (col("holders") - 1)
    return F.round(F.sum(weight) * size(collect_set(kind)), 6)


def _compute_pair_ties(
    holder_counts: DataFrame, kinds: int, cohesion: float
) -> DataFrame:
    """Return the `light`, `heavy` group pairs whose `tie` meets the cohesion threshold.

    A pair can qualify only if the heavier group has at least `cohesion / kinds` of the other holders
    of some identifier. Few groups can have that many, so they drive candidate pair generation.
    """
    # Divide by `kinds + 1` to leave a margin for rounding error.
    min_members = cohesion * (col("holders") - 1) / (kinds + 1)
    lighter = holder_counts.withColumnRenamed("side", "light")
    major_holders, minor_holders = (
        holder_counts.filter(cond)
        .select("identifier", "side", "members")
        .toDF("identifier", "heavy", "n")
        for cond in (col("members") >= min_members, col("members") < min_members)
    )
    pairs = lighter.join(major_holders, "identifier").filter(
        col("light") < col("heavy")
    )
    probes = (
        pairs.select("light", "heavy")
        .distinct()
        .join(lighter.filter(min_members > 1), "light")
    )
    return (
        pairs.unionByName(probes.join(minor_holders, ["identifier", "heavy"]))
        .groupBy("light", "heavy")
        .agg(_tie_strength(col("n"), col("id_type")).alias("tie"))
        .filter(col("tie") >= cohesion * col("light.weight"))
    )


def _assign_circles(holder_counts: DataFrame, key: list[str]) -> DataFrame:
    """Assign each `side` to a `circle` for every key it shares with at least two other groups.

    `widest` is the group in the circle with the most identifiers.
    """
    circles = holder_counts.groupBy(*key).agg(
        set_hash("side.group").alias("sides"),
        F.max(struct("width", "side")).side.alias("widest"),
    )
    memberships = lookup(holder_counts, circles.filter(col("sides.size") > 2), key)
    return memberships.select(col("sides").alias("circle"), "side", "widest").distinct()


def _find_shared_in_circles(
    memberships: DataFrame, holder_counts: DataFrame
) -> DataFrame:
    """Return the holder counts of identifiers shared by multiple groups in a `circle`.

    `others` counts the holders in the circle's other groups, and `common` flags identifiers held by
    every group. The widest group is probed only for identifiers that the rest hold, which avoids
    replicating its potentially large identifier set for each of its circles.
    """
    key = ["identifier", "circle"]
    expanded = memberships.filter(col("side") != col("widest")).join(
        holder_counts, "side"
    )
    probes = expanded.select(*key, col("widest").alias("side")).distinct()
    held = expanded.drop("widest").unionByName(
        probes.join(holder_counts, ["identifier", "side"])
    )
    held = materialize(held)
    totals = held.groupBy(*key).agg(
        F.sum("members").alias("inside"), count("*").alias("groups")
    )
    return lookup(held, totals.filter(col("groups") > 1), key).select(
        *held.columns,
        (col("inside") - col("members")).alias("others"),
        (col("groups") == col("circle.size")).alias("common"),
    )


def _collect_circle_identifiers(holder_counts: DataFrame) -> list[DataFrame]:
    """Collect each circle's shared identifiers, refining circles by one more type per iteration."""
    results = []
    memberships = _assign_circles(holder_counts, ["identifier"])
    while not (memberships := materialize(memberships)).isEmpty():
        shared = materialize(_find_shared_in_circles(memberships, holder_counts))
        results.append(shared)
        common_types = shared.filter("common").select("id_type", "circle").distinct()
        remaining = lookup(shared, common_types, common_types.columns, "left_anti")
        seen = union_all(results).select("circle").distinct()
        memberships = lookup(
            _assign_circles(remaining, ["identifier", "circle"]),
            seen,
            "circle",
            "left_anti",
        )
    return results


def _compute_circle_ties(circle_identifiers: DataFrame, cohesion: float) -> DataFrame:
    """Pair each `side` with the circles where it and another group meet the cohesion threshold.

    All identifiers that a group shares in the circle count towards the threshold. A `circle` is
    ranked by its minimum `tie` over common identifiers only, so that denser subgroups merge first.
    """
    other_holders = col("others")
    common_type = when(col("common"), col("id_type"))
    eligible = (
        circle_identifiers.groupBy("circle", "side")
        .agg(
            _tie_strength(other_holders, common_type).alias("whole"),
            _tie_strength(when(col("common"), other_holders), common_type).alias("tie"),
        )
        .filter(col("whole") >= cohesion * col("side.weight"))
    )
    circles = eligible.groupBy("circle").agg(
        F.min("tie").alias("tie"), count("*").alias("drawn")
    )
    circle_scores = circles.filter(col("drawn") > 1).drop("drawn")
    return lookup(eligible.select("circle", "side"), circle_scores, "circle")


def _suitors(held: DataFrame, kinds: int, cohesion: float) -> DataFrame:
    """Return each `group` whose strongest qualifying edge leads to a heavier merge target, `host`.

    For a circle, the merge target is the heaviest of the groups that selected it.
    """
    holder_counts = _count_group_holders(held)
    ties = _compute_pair_ties(holder_counts, kinds, cohesion).select(
        explode(array("light", "heavy")).alias("side"),
        "tie",
        array(xxhash64("light", "heavy")).alias("bond"),
        "heavy",
    )
    if circle_identifiers := _collect_circle_identifiers(holder_counts):
        circle_ties = _compute_circle_ties(union_all(circle_identifiers), cohesion)
        circle_ties = circle_ties.select("side", "tie", array("circle.*").alias("bond"))
        ties = ties.unionByName(circle_ties, allowMissingColumns=True)
    # All endpoints rank edges in the same order, so the strongest edge overall always yields a merge.
    best_tie = F.max(struct("tie", "bond", "heavy")).alias("best")
    selected_ties = materialize(
        ties.groupBy("side").agg(best_tie).select("side", "best.*")
    )
    heaviest = selected_ties.groupBy("bond").agg(F.max("side").alias("heaviest"))
    return (
        lookup(selected_ties, heaviest, "bond")
        .select("side.group", coalesce("heavy.group", "heaviest.group").alias("host"))
        .filter(col("group") != col("host"))
    )


def _resolve_merge_targets(merges: DataFrame) -> DataFrame:
    """Resolve each `group` to its final merge target, `host`, by pointer jumping.

    Targets are strictly heavier, so the chains are acyclic. Each iteration halves their length.
    """
    while True:
        joined = lookup(merges, merges.toDF("host", "onward"), "host", "left")
        if joined.filter(col("onward").isNotNull()).isEmpty():
            return merges
        merges = materialize(
            joined.select("group", coalesce("onward", "host").alias("host"))
        )


def _assign_pool_groups(
    graph: LinkGraph, pools: DataFrame, cohesion: float
) -> DataFrame:
    """Return the identifiers of each `pool` with its `members` count and final `group`.

    Edges never cross clusters, so a cluster with no merges has converged and is not scored again.
    """
    held = materialize(
        lookup(graph.holdings, pools, "account")
        .groupBy("component_id", "pool", "identifier", "id_type", "holders")
        .agg(count("*").alias("members"), col("pool").alias("group"))
    )
    num_id_types = held.select("id_type").distinct().count()
    converged = []
    while not (merges := materialize(_suitors(held, num_id_types, cohesion))).isEmpty():
        merged = materialize(
            lookup(held, _resolve_merge_targets(merges), "group", "left").withColumn(
                "group", coalesce("host", "group")
            )
        )
        active_ids = (
            merged.filter(col("host").isNotNull()).select("component_id").distinct()
        )
        converged.append(
            lookup(merged.drop("host"), active_ids, "component_id", "left_anti")
        )
        held = materialize(
            lookup(merged.drop("host"), active_ids, "component_id", "left_semi")
        )
    return materialize(union_all([held, *converged]))


def _collect_intra_group_id_types(held: DataFrame) -> DataFrame:
    """Count the identifier types that each `pool` shares within its `group`, as `kinds`."""
    holder_counts = held.groupBy("identifier", "group").agg(
        F.sum("members").alias("inside")
    )
    shared_types = collect_set(when(col("inside") > 1, col("id_type")))
    by_pool = lookup(held, holder_counts, ["identifier", "group"]).groupBy(
        "pool", "group"
    )
    return by_pool.agg(size(shared_types).alias("kinds"))


def split_oversized_clusters(
    clusters: Clusters,
    graph: LinkGraph,
    max_size: int = MAX_HOLDERS,
    cohesion: float = MIN_COHESION,
) -> DataFrame:
    """Assign accounts in clusters above `max_size` to communities, labelled by their minimum uid.

    `tie` is 'crowd' for a community above `max_size` whose members mostly share a single identifier
    type, and 'close' otherwise.
    """
    oversized = clusters.sizes.filter(col("cluster_size") > max_size)
    members = materialize(lookup(clusters.labels, oversized, "component_id"))
    subgraph = graph.within(members)
    pools = _assign_pool_keys(subgraph)
    groups = lookup(
        pools,
        _collect_intra_group_id_types(_assign_pool_groups(subgraph, pools, cohesion)),
        "pool",
    )
    assignments = materialize(
        members.join(groups, "account", "left").withColumn(
            "group", coalesce("group", "account")
        )
    )
    communities = assignments.groupBy("group").agg(
        F.min("account").alias("community_id"),
        count("*").alias("community_size"),
        avg(coalesce("kinds", lit(0))).alias("shared_kinds"),
    )
    is_crowd = (col("community_size") > max_size) & (col("shared_kinds") < _CLOSE_KINDS)
    return lookup(assignments, communities, "group").select(
        "account",
        "component_id",
        "cluster_size",
        *communities.columns[1:],
        when(is_crowd, "crowd").otherwise("close").alias("tie"),
    )
