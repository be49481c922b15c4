"""An index that maps any account, instrument or identifier to its connected component.

A record is a customer, merchant or instrument row projected to the fields used for linking: its id
`record`, its `account` and the digests of its `identifiers`. For customers and merchants, the
record id equals the account uid. The index consists of two tables, each sorted for lookups:

- `records`, by `whole`: the minimum uid in the connected component of the record's account;
- `keys`, by a short hash of a record id or an identifier, with the `whole` that it maps to.

Hash collisions are harmless: they only select an extra component, whose relabelling is a no-op.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    lit,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from duebook.functions import ColumnLike
from duebook.functions.accounts import customer_uid, merchant_uid
from duebook.functions.masking import blank_to_null
from duebook.operators.identity.graph import digest
from duebook.operators.identity.holdings import (
    CUSTOMER_COLUMNS,
    INSTRUMENT_COLUMNS,
    LINKING_ID_TYPES,
    MERCHANT_COLUMNS,
)
from duebook.operators.joins import lookup, union_all
from duebook.sources.book import AccountTables
from duebook.sources.incremental import DELETED_COLUMN
from duebook.sources.layout import cluster_for_write, build_pushdown_filter
from duebook.sources.scratch import materialize

RECORD_COLUMNS = ["record", "account", "identifiers"]


def to_records(accounts: AccountTables, *extra_cols: str) -> DataFrame:
    """Convert the three account tables to records, keeping `extra_cols`, which all must have."""

    def build_records(
        df: DataFrame,
        record_id: Column,
        owner: Column,
        id_cols: Mapping[str, ColumnLike],
    ):
        digests = [
            digest(lit(f"{id_type}:"), blank_to_null(value))
            for id_type, value in id_cols.items()
            if id_type in LINKING_ID_TYPES
        ]
        projected = df.select(
            record_id, owner, array_compact(array(*digests)), *extra_cols
        )
        return projected.toDF(*RECORD_COLUMNS, *extra_cols)

    instrument_uid = concat(lit("i_"), col("instrument_id").cast("string"))
    fingerprints = {
        id_type: when(col("instrument_type") == id_type, col(name))
        for id_type, name in INSTRUMENT_COLUMNS.items()
    }
    return union_all(
        [
            build_records(
                accounts.customers, customer_uid(), customer_uid(), CUSTOMER_COLUMNS
            ),
            build_records(
                accounts.merchants, merchant_uid(), merchant_uid(), MERCHANT_COLUMNS
            ),
            build_records(
                accounts.payment_instruments,
                instrument_uid,
                customer_uid(),
                fingerprints,
            ),
        ]
    )


def is_account_record() -> Column:
    """Return whether a record is a customer or merchant, which implies that its account exists."""
    return col("record") == col("account")


def _content_hash() -> Column:
    return digest(to_json(struct("account", "identifiers")))


def _pending_account_key(account_col: str) -> Column:
    """Return the lookup key for an unknown customer's instruments and the components they would join."""
    return xxhash64(lit("arrival"), account_col)


def build_records_table(
    accounts: AccountTables, labels: DataFrame, exact_labels: DataFrame
) -> DataFrame:
    """Build the `records` table from all accounts' `labels` and linked accounts' `exact_labels`.

    `component_id` is null for the instruments of unknown customers.
    """
    assignments = labels.join(exact_labels.toDF("account", "whole"), "account", "left")
    records = lookup(to_records(accounts), assignments, "account", "left")
    with_singletons = records.withColumn("whole", coalesce("whole", "account"))
    return cluster_for_write(materialize(with_singletons), ["whole", "record"])


def build_keys_table(records: DataFrame) -> DataFrame:
    """Build the `keys` table from the stored `records` table."""
    record_keys = records.select(
        xxhash64("record").alias("key"), "whole", _content_hash().alias("content")
    )
    exploded = records.withColumn(
        "key", explode(transform("identifiers", lambda i: xxhash64(i)))
    )
    account_exists = col("component_id").isNotNull()
    identifier_keys = exploded.filter(account_exists).select("key", "whole").distinct()
    orphans = exploded.filter(~account_exists).select("key", "account", "whole")
    pending = orphans.unionByName(lookup(orphans.drop("whole"), identifier_keys, "key"))
    pending_keys = pending.select(
        _pending_account_key("account").alias("key"), "whole"
    ).distinct()
    keys = record_keys.unionByName(
        identifier_keys.union(pending_keys), allowMissingColumns=True
    )
    return cluster_for_write(keys, ["key", "whole"])


class IdentityIndex(NamedTuple):
    """The two stored index tables. Lookups for a small set of keys use predicate pushdown."""

    records: DataFrame
    keys: DataFrame

    def reach(
        self, updates: DataFrame, accounts: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the `updates` that are not no-ops, and the stored records they can affect.

        Affected records are all those in components that the updates leave or join, or that contain
        any of the additional `accounts`. Each record may appear at most once in `updates`.
        """
        record_keys = array(
            xxhash64("record"), xxhash64("account"), _pending_account_key("record")
        )
        identifier_keys = transform(
            "identifiers", lambda identifier: xxhash64(identifier)
        )
        probes = updates.select(
            explode(array_union(record_keys, identifier_keys)).alias("key"),
            "record",
            when(~col(DELETED_COLUMN), _content_hash()).alias("new_content"),
        ).unionByName(
            accounts.select(xxhash64("account").alias("key")), allowMissingColumns=True
        )
        matches = materialize(
            probes.join(
                self.keys.filter(build_pushdown_filter(probes, "key")), "key"
            ).select(
                "record",
                "whole",
                (col("content") == col("new_content")).alias("is_same"),
            )
        )
        unchanged = matches.filter("is_same").select("record")
        affected_ids = (
            matches.join(unchanged, "record", "left_anti").select("whole").distinct()
        )
        candidates = self.records.filter(build_pushdown_filter(affected_ids, "whole"))
        affected_records = materialize(
            lookup(candidates, affected_ids, "whole", "left_semi")
        )
        return updates.join(unchanged, "record", "left_anti"), affected_records
