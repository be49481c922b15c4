"""Incremental refresh of identity clusters from a change feed.

Most writes do not change an account's identifiers. Those that do can relabel clusters, but only in
the connected components that the account leaves or joins. The index locates those components, and
only their records are read, updated and relabelled. The source tables are not read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from duebook.operators.governance.changes import extract_table_changes
from duebook.operators.identity.components import hop_labels, windowed_labels
from duebook.operators.identity.graph import LinkGraph
from duebook.operators.identity.index import (
    RECORD_COLUMNS,
    IdentityIndex,
    to_records,
    is_account_record,
)
from duebook.operators.joins import lookup
from duebook.rules import MAX_HOPS
from duebook.sources.book import AccountTables
from duebook.sources.incremental import (
    DELETED_COLUMN,
    VERSION_COLUMN,
    get_latest_changes,
    apply_latest_changes,
)
from duebook.sources.scratch import materialize

# Up to this many records, with a few identifiers each, labelling in a single task takes less time
# than the startup overhead of iterative joins.
FEW_RECORDS = 20_000


def relabel_affected_accounts(
    index: IdentityIndex,
    change_feed: DataFrame,
    extra_accounts: DataFrame,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Relabel each `account` that the full change feed may affect, plus those in `extra_accounts`.

    The result is materialized. `old_component_id` is the account's cluster in the index and
    `new_component_id` is its cluster after applying the feed; either is null if the account does
    not exist at that point. Clusters can merge and split.
    """
    changes = AccountTables(
        *(extract_table_changes(change_feed, table) for table in AccountTables._fields)
    )
    latest_changes = materialize(
        get_latest_changes(
            to_records(changes, VERSION_COLUMN, DELETED_COLUMN), ["record"]
        )
    )
    effective_changes, old_records = index.reach(latest_changes, extra_accounts)
    new_records = materialize(
        apply_latest_changes(
            old_records.select(RECORD_COLUMNS), effective_changes, "record"
        )
    )

    current_accounts = new_records.filter(is_account_record()).select("account")
    holdings = lookup(new_records, current_accounts, "account", "left_semi").select(
        "account", explode("identifiers").alias("identifier")
    )
    if 0 < max_hops <= MAX_HOPS and new_records.count() <= FEW_RECORDS:
        new_labels = windowed_labels(holdings, max_hops)
    else:
        new_labels = hop_labels(LinkGraph.of_identifiers(holdings.distinct()), max_hops)

    # A label never exceeds its account's own UID, so min() falls back to the UID if there is no label.
    null_label = lit(None).cast("string")
    candidate_labels = (
        old_records.filter(is_account_record())
        .select("account", "component_id", null_label)
        .union(current_accounts.select("account", null_label, "account"))
        .union(new_labels.select("account", null_label, "component_id"))
        .union(extra_accounts.select("account", null_label, null_label))
        .toDF("account", "old_component_id", "new_component_id")
    )
    min_labels = [F.min(name).alias(name) for name in candidate_labels.columns[1:]]
    return materialize(candidate_labels.groupBy("account").agg(*min_labels))
