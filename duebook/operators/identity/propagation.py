"""Message passing over directed edges, where each node keeps the minimum message it receives.

Edges have columns `node` and `next`; messages have columns `node` and `message`. Every node has a
self-loop, which preserves its own message without a union with the previous step. Such a union
would double the size of the query plan at every step.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain, repeat
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode

from duebook.operators.joins import FanOutJoin, ReusableJoinSide, lookup
from duebook.sources.scratch import materialize

# Hops per query plan. On a large graph the first batches are short, because most nodes converge
# immediately and can then be skipped. Each hop through hubs doubles the plan size.
_INITIAL_BATCH_HOPS = (1, 2)
_LONG_BATCH_HOPS = 9
_HUB_BATCH_HOPS = 3

# A step emits at most one message per edge. Up to this many edges, messages are coalesced to one
# partition to avoid further shuffles.
_SMALL_GRAPH_EDGES = 20_000

# Leader search radius for large and small graphs, respectively.
_NEAR_HOPS = 2
_FAR_HOPS = 7


def _make_propagation_step(
    edges: ReusableJoinSide, message_expr: Column, apart: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that propagates messages one step, transforming them with `message_expr`."""
    join = (
        FanOutJoin(edges.rows, ["node"], "next").join
        if apart
        else partial(edges.lookup, on="node")
    )
    receiver = col("next").alias("node")
    min_message = F.min(message_expr).alias("message")
    use_single_partition = (
        edges.is_small and edges.size <= _SMALL_GRAPH_EDGES and not apart
    )

    def step(messages: DataFrame) -> DataFrame:
        received = join(messages).groupBy(receiver, *apart).agg(min_message)
        return received.coalesce(1) if use_single_partition else received

    return step


class HopEdges(NamedTuple):
    """The `edges` for one hop. Some may start at hubs, reached first via `inward` in the same hop."""

    edges: ReusableJoinSide
    inward: ReusableJoinSide | None = None


def spread(
    hop_edges: HopEdges,
    messages: DataFrame,
    hops: int,
    message_expr: Column,
    apart: Sequence[str],
) -> DataFrame:
    """Propagate messages and return the minimum within `hops` of each node.

    The `apart` columns are additional grouping keys, so each combination has its own minimum.
    """
    step = _make_propagation_step(hop_edges.edges, message_expr, apart)
    hub_step = hop_edges.inward and _make_propagation_step(
        hop_edges.inward, message_expr, apart
    )
    initial_batch_sizes = (
        () if hop_edges.edges.is_small and not apart else _INITIAL_BATCH_HOPS
    )
    batch_sizes = chain(
        initial_batch_sizes, repeat(_HUB_BATCH_HOPS if hub_step else _LONG_BATCH_HOPS)
    )
    state = frontier = messages
    while hops > 0:
        batch_hops = min(next(batch_sizes), hops)
        hops -= batch_hops
        for _ in range(batch_hops):
            frontier = step(
                frontier.unionByName(hub_step(frontier)) if hub_step else frontier
            )
        state = (
            state.withColumn("before", col("message"))
            .unionByName(frontier, allowMissingColumns=True)
            .groupBy("node", *apart)
            .agg(F.min("message").alias("message"), F.min("before").alias("before"))
        )
        if hops > 0:
            state = materialize(state)
            frontier = state.filter(~col("before").eqNullSafe(col("message"))).drop(
                "before"
            )
            if frontier.isEmpty():
                break
    return state.drop("before")


def _build_undirected_edges(pairs: DataFrame) -> ReusableJoinSide:
    """Build bidirectional edges and self-loops from (`one`, `other`) pairs of distinct nodes."""
    endpoints = explode(array("one", "other"))
    links = pairs.filter(col("one") != col("other"))
    return ReusableJoinSide(
        links.withColumn("node", endpoints)
        .select("node", endpoints.alias("next"))
        .distinct()
    )


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Map each `node` in the (`one`, `other`) pairs to the `root` of its connected component.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each node picks the smallest
    nearby node as its leader, nodes with the same leader are merged, and isolated nodes are dropped.
    Node IDs must be hashes so that their order is random and every path shrinks by a factor per pass.
    """
    leaders_by_pass: list[DataFrame] = []
    edges = _build_undirected_edges(pairs)
    while edges.size or not leaders_by_pass:
        step = _make_propagation_step(edges, col("message"), ())
        leaders = edges.rows.groupBy("node").agg(F.min("next").alias("message"))
        for _ in range((_FAR_HOPS if edges.is_small else _NEAR_HOPS) - 1):
            leaders = step(leaders)
        leaders = materialize(leaders)
        leaders_by_pass.append(leaders)
        relabeled_edges = lookup(edges.rows, leaders.toDF("node", "one"), "node")
        edges = _build_undirected_edges(
            lookup(relabeled_edges, leaders.toDF("next", "other"), "next")
        )

    roots = leaders_by_pass.pop().toDF("node", "root")
    for leaders in reversed(leaders_by_pass):
        leaders_with_roots = lookup(
            leaders, roots.toDF("message", "root"), "message", "left"
        )
        roots = leaders_with_roots.select(
            "node", coalesce("root", "message").alias("root")
        )
    return roots
