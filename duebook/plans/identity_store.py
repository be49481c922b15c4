"""Persist the identity graph and its clusters for reuse across jobs.

Building them requires a full scan of the accounts and several shuffles. A job that is given
`components_dir` (the output directory of `identity_components` or of a nightly run) reads the
persisted tables instead. They must have been built from the same input data.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from duebook.operators.identity.clusters import Clusters
from duebook.operators.identity.components import (
    to_node_columns,
    compute_exact_labels,
    add_singleton_clusters,
    hop_labels,
)
from duebook.operators.identity.graph import LinkGraph, find_shared_holdings
from duebook.operators.identity.holdings import extract_claims
from duebook.operators.identity.index import (
    IdentityIndex,
    build_keys_table,
    build_records_table,
)
from duebook.rules import MAX_HOPS
from duebook.sources.book import AccountTables, InputTables
from duebook.sources.stored import OutputStore


class IdentityStore:
    """Reads and writes two identity tables in an output directory, neither with raw identifiers.

    `identity_links` has one row per account and shared identifier. `identity_components` has one
    row per account, with an `is_linked` flag so readers can filter out the many unlinked accounts.
    """

    def __init__(self, output: OutputStore):
        self._output = output
        self._links = output.table("identity_links")
        self._components = output.table("identity_components")

    def rebuild(self, accounts: AccountTables, max_hops: int = MAX_HOPS) -> None:
        """Overwrite both tables, staging both before committing either."""
        links_draft = self._links.draft(
            find_shared_holdings(extract_claims(accounts), accounts)
        )
        labels_df = hop_labels(LinkGraph(links_draft.rows), max_hops).withColumn(
            "is_linked", lit(True)
        )
        components_df = to_node_columns(
            add_singleton_clusters(accounts, labels_df).fillna({"is_linked": False})
        )
        components_df = components_df.withMetadata(
            "component_id", {"max_hops": max_hops}
        )
        for draft in (links_draft, self._components.draft(components_df)):
            draft.commit()

    def build_if_missing(
        self, accounts: AccountTables, max_hops: int = MAX_HOPS
    ) -> None:
        """Build the tables if missing. Raise if they were built with a different `max_hops`."""
        if not self._components.exists():
            self.rebuild(accounts, max_hops)
        stored_max_hops = self.components.schema["component_id"].metadata.get(
            "max_hops", MAX_HOPS
        )
        if stored_max_hops != max_hops:
            raise ValueError(
                f"The stored clusters reach {stored_max_hops} links, not {max_hops}."
            )

    def index(self, accounts: AccountTables) -> IdentityIndex:
        """Return the index of these accounts' stored clusters, persisting it on first use."""

        def build_records() -> DataFrame:
            labels_df = Clusters.of_table(self.components).labels
            return build_records_table(
                accounts, labels_df, compute_exact_labels(self.graph)
            )

        records_df = self._output.once("identity_records", build_records)
        return IdentityIndex(
            records_df,
            self._output.once("identity_keys", lambda: build_keys_table(records_df)),
        )

    @property
    def components(self) -> DataFrame:
        """`node_type`, `node_id` and `component_id` of every account."""
        return self._components.read().drop("is_linked")

    @property
    def graph(self) -> LinkGraph:
        """The stored graph."""
        return LinkGraph(self._links.read())

    @property
    def clusters(self) -> Clusters:
        """The stored clusters of the linked accounts."""
        return Clusters.of_table(self._components.read().filter("is_linked"))


class IdentityProvider:
    """Reads the graph and clusters from `components_dir` if given, or builds them lazily."""

    def __init__(self, inputs: InputTables, components_dir: str | None = None):
        self._book = inputs
        self._store = (
            IdentityStore(OutputStore(inputs.spark, components_dir))
            if components_dir
            else None
        )

    @cached_property
    def graph(self) -> LinkGraph:
        """The graph of accounts linked by shared identifiers."""
        return (
            self._store.graph
            if self._store
            else LinkGraph.of_accounts(self._book.accounts)
        )

    @cached_property
    def clusters(self) -> Clusters:
        """The cluster assignment of each linked account."""
        return self._store.clusters if self._store else Clusters.of_graph(self.graph)

    def clusters_near(self, uid: str) -> Clusters:
        """Return at least the clusters containing or labelled `uid`, without labelling the rest."""
        return self._store.clusters if self._store else Clusters.near(self.graph, uid)

    @cached_property
    def inner_graph(self) -> LinkGraph:
        """The graph restricted to intra-cluster links."""
        return self.graph.within(self.clusters.labels)
