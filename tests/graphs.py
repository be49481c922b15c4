"""Pairwise, pure-Python reference implementation of the identity graph, used to verify the jobs."""

from collections import defaultdict

from pyspark.sql.functions import col

from duebook.operators.identity.graph import LinkGraph, digest
from duebook.plans.common_sql import accounts
from tests.comparing import fetch_sql_rows


def format_node_uid(row) -> str:
    return f"{row.node_type[0]}_{row.node_id}"


def build_link_graph(account_identifiers) -> LinkGraph:
    identifier = digest("id_type", col("value").cast("string")).alias("identifier")
    return LinkGraph.of_identifiers(
        account_identifiers.select("account", "id_type", identifier)
    )


class ReferenceGraph:
    """Adjacency map where `kinds[a][b]` is the set of identifier types shared by accounts a and b."""

    def __init__(self, data_dir: str):
        accounts_by_identifier = defaultdict(set)
        for account, id_type, value in fetch_sql_rows(
            f"WITH {accounts()} SELECT * FROM held", data_dir
        ):
            accounts_by_identifier[id_type, value].add(account)
        self.kinds = defaultdict(lambda: defaultdict(set))
        for (id_type, _), group in accounts_by_identifier.items():
            for account in group:
                for neighbor in group - {account}:
                    self.kinds[account][neighbor].add(id_type)

    def distances(
        self, start: str, allowed_accounts: set[str] | None = None
    ) -> dict[str, int]:
        """Return breadth-first hop counts from `start`, optionally within `allowed_accounts`."""
        hops, queue = {start: 0}, [start]
        for account in queue:
            for neighbor in self.kinds[account]:
                if neighbor not in hops and (
                    allowed_accounts is None or neighbor in allowed_accounts
                ):
                    hops[neighbor] = hops[account] + 1
                    queue.append(neighbor)
        return hops
