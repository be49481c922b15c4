"""The graph of shared identifiers and its message-passing operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat,
    count,
    explode,
    lit,
    log2,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from duebook.functions import ColumnLike, to_column
from duebook.functions.masking import salted_hash
from duebook.operators.identity import propagation
from duebook.operators.identity.holdings import extract_claims, filter_valid_claims
from duebook.operators.joins import TILE_ROWS, FanOutJoin, ReusableJoinSide, lookup
from duebook.sources.book import AccountTables
from duebook.sources.scratch import materialize

# Maximum number of identifiers per account for which all identifier pairs are generated.
WIDE_ACCOUNT_THRESHOLD = 64

# Components with up to this many holdings are found by lookups alone, without a shuffle.
_MAX_LOOKUP_HOLDINGS = 500


def digest(*parts: ColumnLike) -> Column:
    """Return the 32-byte SHA-256 digest of the concatenated values."""
    return unhex(sha2(concat(*(to_column(part).cast("binary") for part in parts)), 256))


def set_hash(member_col: str) -> Column:
    """Aggregate distinct values into a struct of the set's `size` and its 128-bit hash."""
    hashes = [bit_xor(xxhash64(lit(seed), member_col)) for seed in range(2)]
    return struct(count("*").alias("size"), *hashes)


def rarity_weight() -> Column:
    """Return an identifier's edge weight: 1 for two `holders`, decaying with the log of the count."""
    return 1 / log2("holders")


def filter_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Keep rows whose key occurs more than once, adding the key's row count as `count_col`."""
    counts = df.groupBy(*key_cols).agg(count("*").alias(count_col))
    return lookup(df, counts.filter(col(count_col) > 1), key_cols)


def neighbours(sources: DataFrame, holdings: DataFrame) -> DataFrame:
    """Join `sources`, with `account` renamed to `source`, to every holder of the same identifier.

    The output grows with the product of the two sides, so callers should bound one of them unless
    they need every pair.
    """
    holders = FanOutJoin(
        holdings.select("identifier", "account"), ["identifier"], "account"
    )
    return holders.join(sources.withColumnRenamed("account", "source"))


def _build_linked_pairs(sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Return a `source_uid`, `target_uid` row per identifier shared by two different accounts."""
    pairs = neighbours(sources.select("identifier", "account"), targets)
    edges = pairs.filter(col("source") != col("account")).select("source", "account")
    return edges.toDF("source_uid", "target_uid")


def _build_node_edges(holdings: DataFrame) -> DataFrame:
    """Build edges between the `node`s of each `account`, plus self-loops for nodes with an edge."""
    is_non_loop = col("node") != col("next")
    return (
        holdings.join(holdings.withColumnRenamed("node", "next"), "account")
        .filter(is_non_loop)
        .withColumn("next", explode(array("node", "next")))
        .groupBy("node", "next")
        .agg(when(is_non_loop, F.min("account")).alias("via"))
    )


def _with_short_hash(claims: DataFrame) -> DataFrame:
    """Add `tag`, a short hash of the identifier that is cheap to shuffle but may collide."""
    return claims.withColumn("tag", xxhash64("id_type", "id_value"))


def _prefilter_shared_claims(
    claims: DataFrame, accounts: AccountTables, id_hash: Column
) -> DataFrame:
    """Return valid claims whose `tag` occurs more than once, with values replaced by `id_hash`.

    Nearly all values are unique. Counting tags filters those out, so the full digest is computed
    only for the rest.
    """
    duplicate_tags = materialize(claims.groupBy("tag").count().filter(col("count") > 1))
    candidates = lookup(claims, duplicate_tags, "tag", "left_semi").select(
        "account", "id_type", id_hash.alias("id_hash")
    )
    return filter_valid_claims(candidates, accounts).withColumn(
        "identifier", digest("id_hash", "id_type")
    )


def find_shared_holdings(claims: DataFrame, accounts: AccountTables) -> DataFrame:
    """Return unmaterialized `LinkGraph` rows, excluding duplicate claims and unknown accounts."""
    holdings = materialize(
        _prefilter_shared_claims(
            _with_short_hash(claims), accounts, salted_hash("id_value")
        )
    )
    return filter_duplicate_keys(holdings, ["identifier"], "holders")


class LinkGraph:
    """Materialized `holdings` of identifiers with two or more holders. Contains no raw values.

    Columns: `account`, `identifier` (a digest) and `holders`. A graph built from the account tables
    also has `id_type` and `id_hash`.
    """

    def __init__(self, holdings: DataFrame):
        self.holdings = holdings

    @classmethod
    def of_accounts(cls, accounts: AccountTables) -> "LinkGraph":
        """Build the graph of shared emails, tax ids, cards and bank accounts."""
        return cls.of_claims(extract_claims(accounts), accounts)

    @classmethod
    def of_claims(cls, claims: DataFrame, accounts: AccountTables) -> "LinkGraph":
        """Build a graph from arbitrary `account`, `id_type`, `id_value` rows."""
        return cls(materialize(find_shared_holdings(claims, accounts)))

    @classmethod
    def of_identifiers(cls, holdings: DataFrame) -> "LinkGraph":
        """Build a graph from distinct `account`, `identifier` rows, preserving extra columns."""
        return cls(
            materialize(
                filter_duplicate_keys(
                    holdings.drop("holders"), ["identifier"], "holders"
                )
            )
        )

    def bridges(self) -> DataFrame:
        """Return the holdings of accounts with multiple shared identifiers, counted in `shared`.

        Every path longer than one link passes through such accounts. There are usually few of them.
        """
        holdings = self.holdings.drop("id_hash", "holders")
        return materialize(filter_duplicate_keys(holdings, ["account"], "shared"))

    def peer_groups(self) -> DataFrame:
        """Assign each `account` a `peers` key. Accounts with equal keys hold the same identifiers.

        Such accounts have the same neighbours, so a traversal can treat them as one node. This
        collapses the many holders of a placeholder value into a few rows. Accounts with more than
        two shared identifiers are rare and each get their own key.
        """
        by_identifiers = digest(F.min("identifier"), F.max("identifier"))
        key = when(count("*") <= 2, by_identifiers).otherwise(digest("account"))
        return materialize(self.holdings.groupBy("account").agg(key.alias("peers")))

    def up_to(self, max_holders: int) -> "LinkGraph":
        """Return the subgraph of identifiers with at most `max_holders` holders."""
        return LinkGraph(self.holdings.filter(col("holders") <= max_holders))

    def within(self, labels: DataFrame) -> "LinkGraph":
        """Return the subgraph of links between accounts with the same `component_id` in `labels`."""
        labelled = self.holdings.join(
            labels.select("account", "component_id"), "account"
        )
        local_identifier = digest("identifier", "component_id")
        return LinkGraph.of_identifiers(
            labelled.withColumn("identifier", local_identifier)
        )

    def small_component(self, uid: str, max_hops: int) -> DataFrame | None:
        """Return each `account` in `uid`'s component, or None if it exceeds the size or hop limit."""
        holdings = self.holdings.select("account", "identifier")
        predicate, prev_count = col("account") == uid, 0
        for key in ["identifier", "account"] * max_hops:
            rows = holdings.filter(predicate).take(_MAX_LOOKUP_HOLDINGS + 1)
            if len(rows) > _MAX_LOOKUP_HOLDINGS:
                break
            if len(rows) == prev_count:
                return holdings.filter(predicate).select("account").distinct()
            predicate = col(key).isin(list({row[key] for row in rows}))
            prev_count = len(rows)
        return None

    def around(self, uid: str, max_hops: int) -> "LinkGraph":
        """Return the subgraph of holdings of accounts within `max_hops` links of `uid`."""
        messages = self.holdings.filter(col("account") == uid).withColumn(
            "message", lit(0)
        )
        reachable = self.spread(messages, max_hops)
        return LinkGraph(
            materialize(lookup(self.holdings, reachable, "account", "left_semi"))
        )

    def links(self) -> DataFrame:
        """Return every direct link in both directions, as `source_uid` and `target_uid`.

        Deduplication requires a shuffle, which is expensive for high-degree identifiers. A pair can
        repeat only if both accounts are bridges, so on skewed graphs only those are deduplicated.
        """
        holdings = self.holdings
        if holdings.filter(col("holders") > TILE_ROWS).isEmpty():
            return _build_linked_pairs(holdings, holdings).distinct()
        bridges = self.bridges()
        leaves = lookup(
            holdings, bridges.select("account").distinct(), "account", "left_anti"
        )
        unique_pairs = _build_linked_pairs(leaves, holdings).unionByName(
            _build_linked_pairs(bridges, leaves)
        )
        return unique_pairs.unionByName(
            _build_linked_pairs(bridges, bridges).distinct()
        )

    def spread(
        self,
        messages: DataFrame,
        max_hops: int,
        forward_expr: Column | None = None,
        apart: Sequence[str] = (),
    ) -> DataFrame:
        """Propagate messages up to `max_hops` links and return the minimum received per `account`.

        `messages` contains the senders' holdings with a `message` column. Senders also receive their
        own messages. When an account `via` forwards a message, `forward_expr` gives its new value.
        The columns in `apart` are extra grouping keys for the minimum.
        """
        if max_hops < 1:
            raise ValueError("A message has to travel at least one hop.")
        message = col("message")
        min_message = F.min("message").alias("message")
        if forward_expr is not None:
            message = when(col("via").isNull(), message).otherwise(forward_expr)
        initial = messages.groupBy(col("identifier").alias("node"), *apart).agg(
            min_message
        )
        propagated = propagation.spread(
            self._hop(), initial, max_hops - 1, message, apart
        )
        holdings = self.holdings.select(col("identifier").alias("node"), "account")
        if apart:
            received = FanOutJoin(holdings, ["node"], "account").join(propagated)
        else:
            received = lookup(holdings, propagated, "node")
        return received.groupBy("account", *apart).agg(min_message)

    def _hop(self) -> propagation.HopEdges:
        """Build the edges from each identifier, `via` a holder, to that holder's other identifiers.

        An account with too many identifiers to generate all pairs becomes a node itself.
        Identifiers whose holders share nothing else have no edges and are excluded from the hops.
        """
        holdings = self.holdings.select(col("identifier").alias("node"), "account")
        wide_accounts = (
            holdings.groupBy("account")
            .count()
            .filter(col("count") > WIDE_ACCOUNT_THRESHOLD)
        )
        if wide_accounts.isEmpty():
            return propagation.HopEdges(ReusableJoinSide(_build_node_edges(holdings)))
        wide_accounts = materialize(wide_accounts)
        wide_holdings = lookup(holdings, wide_accounts, "account", "left_semi")
        account_node = col("account").cast("binary")
        null_via = lit(None).cast("string")
        edges = (
            _build_node_edges(lookup(holdings, wide_accounts, "account", "left_anti"))
            .union(wide_holdings.select("node", "node", null_via))
            .union(wide_holdings.select(account_node, "node", "account"))
        )
        in_edges = wide_holdings.select(
            "node", account_node.alias("next"), null_via.alias("via")
        )
        return propagation.HopEdges(ReusableJoinSide(edges), ReusableJoinSide(in_edges))
