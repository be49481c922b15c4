"""A tamper-evident audit log.

Each day's entries are the leaves of a Merkle tree (Merkle, 1987), whose root is the `day_digest`.
A seal stores that digest and a `chain_digest` linking it to the previous seal. Changing an entry
invalidates its seal, and changing a seal invalidates all later ones, so a securely stored copy of
the latest chain digest is enough to verify the whole log.
"""

import hashlib
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    equal_null,
    get,
    greatest,
    lag,
    length,
    lit,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.functions.dates import epoch_micros
from duebook.operators.governance.audit import build_audit_log
from duebook.operators.ordering import SlicedGroups
from duebook.sources.incremental import AppendOnlyLog
from duebook.sources.layout import build_pushdown_filter
from duebook.sources.literals import create_empty_df
from duebook.sources.scratch import materialize
from duebook.sources.stored import OutputStore

SEAL_DATE_COLUMN = "seal_date"
STATUS_INTACT = "intact"

_ENTRY_SCHEMA = (
    "id long, action_timestamp timestamp_ntz, target_table string, operation string, "
    f"actor string, {SEAL_DATE_COLUMN} date"
)
_SEAL_SCHEMA = (
    f"{SEAL_DATE_COLUMN} date, entry_count long, day_digest string, chain_digest string"
)

# Height of the subtree reduced within one row. Two tiers leave one node per 16 million entries.
SUBTREE_HEIGHT = 12
_SUBTREE_TIERS = 2


def _concat_fields(*fields: Column) -> Column:
    """Concatenate fields with pipes. Nulls get a placeholder so values cannot shift position."""
    return array_join(array(*(field.cast("string") for field in fields)), "|", "\0")


def _leaf_hash() -> Column:
    fields = map(col, ("target_table", "operation", "actor"))
    return sha2(
        _concat_fields(col("id"), epoch_micros("action_timestamp"), *fields), 256
    )


def _merkle_root(nodes: Column) -> Column:
    """Compute the Merkle root of a node array, promoting any unpaired node to the next level."""

    def hash_pairs(level: Column, _: Column) -> Column:
        def compute_parent(index: Column) -> Column:
            left = get(level, index)
            return coalesce(sha2(concat(left, get(level, index + 1)), 256), left)

        return transform(sequence(lit(0), size(level) - 1, lit(2)), compute_parent)

    levels = sequence(lit(1), length(F.bin(size(nodes))))
    return aggregate(levels, nodes.cast("array<string>"), hash_pairs)[0]


def compute_daily_digests(
    entries: DataFrame, height: int = SUBTREE_HEIGHT
) -> DataFrame:
    """Compute `entry_count` and `day_digest` for each day that has entries.

    Entries are numbered in slices and reduced in aligned subtrees, so no single task has to
    process a whole day.
    """
    leaves = materialize(
        entries.select(SEAL_DATE_COLUMN, "id", _leaf_hash().alias("node"))
    )
    sliced_leaves = SlicedGroups.by_sampling(leaves, [SEAL_DATE_COLUMN], ["id", "node"])
    nodes = sliced_leaves.with_running_total("place", lit(1)).rows.withColumns(
        {"place": col("place") - 1, "entry_count": lit(1)}
    )
    for subtree_id in [shiftright("place", height)] * _SUBTREE_TIERS + [lit(0)]:
        child_nodes = sort_array(collect_list(struct("place", "node")))["node"]
        nodes = (
            nodes.groupBy(SEAL_DATE_COLUMN, subtree_id.alias("subtree"))
            .agg(F.sum("entry_count").alias("entry_count"), child_nodes.alias("below"))
            .select(
                SEAL_DATE_COLUMN, "entry_count", "subtree", _merkle_root(col("below"))
            )
            .toDF(SEAL_DATE_COLUMN, "entry_count", "place", "node")
        )
    return nodes.select(
        SEAL_DATE_COLUMN, "entry_count", col("node").alias("day_digest")
    )


def _build_hash_chain(digests: DataFrame, chain_digest: str) -> list[dict]:
    """Build the daily seals that follow `chain_digest`. The chain must be computed sequentially."""
    seals = []
    for row in sorted(digests.collect()):
        chain_digest = hashlib.sha256(
            f"{chain_digest}|{row[SEAL_DATE_COLUMN]}|{row.day_digest}".encode()
        ).hexdigest()
        seals.append(row.asDict() | {"chain_digest": chain_digest})
    return seals


def verify_seals(entries: DataFrame, seals: DataFrame) -> DataFrame:
    """Return `sealed_entries`, `found_entries` and the first matching `verdict` for each seal.

    Entries on an unsealed day before the latest seal are reported as 'missing_seal'. Later days
    are still open and are not verified.
    """
    previous_digest = coalesce(
        lag("chain_digest").over(Window.orderBy(SEAL_DATE_COLUMN)), lit("")
    )
    expected_digest = sha2(
        _concat_fields(previous_digest, col(SEAL_DATE_COLUMN), col("day_digest")), 256
    )
    sealed = seals.select(
        SEAL_DATE_COLUMN,
        col("entry_count").alias("sealed_entries"),
        col("day_digest").alias("sealed_digest"),
        expected_digest.eqNullSafe(col("chain_digest")).alias("follows"),
    )
    closed_entries = entries.where(
        col(SEAL_DATE_COLUMN) <= lit(seals.agg(F.max(SEAL_DATE_COLUMN)).first()[0])
    )
    recomputed = compute_daily_digests(closed_entries).withColumnRenamed(
        "entry_count", "found_entries"
    )
    count_diff = col("found_entries") - col("sealed_entries")
    verdict = (
        when(col("follows").isNull(), "missing_seal")
        .when(~col("follows"), "forged_seal")
        .when(count_diff < 0, "entries_removed")
        .when(count_diff > 0, "entries_added")
        .when(~equal_null("day_digest", "sealed_digest"), "entries_altered")
        .otherwise(STATUS_INTACT)
    )
    joined = sealed.join(recomputed, SEAL_DATE_COLUMN, "full").fillna(0)
    return joined.select(
        SEAL_DATE_COLUMN, "sealed_entries", "found_entries", verdict.alias("verdict")
    )


class SealedLog:
    """An audit `log` partitioned by arrival date, and its `seals`, which may be stored separately."""

    def __init__(self, output: OutputStore, seals_dir: str | None = None):
        self._spark = output.spark
        self.log = AppendOnlyLog(output, "sealed_audit_log", ["id"], SEAL_DATE_COLUMN)
        self.seals = OutputStore(output.spark, seals_dir or output.folder).table(
            "audit_seals"
        )

    def entries(self) -> DataFrame:
        """Read the currently stored log entries."""
        return self.log.read(create_empty_df(self._spark, _ENTRY_SCHEMA))

    def extend(self, feed: DataFrame, end_date: date | None = None) -> None:
        """Append the feed's new writes and seal days through `end_date` (default: its last day).

        Stored data is never rewritten, and the next run completes an interrupted one. A late write
        whose arrival date is already sealed is assigned to the first open day.
        """
        incoming = build_audit_log(feed, "received_at").withColumnRenamed(
            "log_date", SEAL_DATE_COLUMN
        )
        end_date = end_date or incoming.agg(F.max(SEAL_DATE_COLUMN)).first()[0]
        latest_seal = self._head()
        first_open_date = (
            latest_seal[SEAL_DATE_COLUMN] + timedelta(days=1) if latest_seal else None
        )
        self.log.append(
            self._refiled(incoming, first_open_date) if latest_seal else incoming
        )

        eligible = self.entries().where(col(SEAL_DATE_COLUMN) <= lit(end_date))
        digests = compute_daily_digests(
            eligible.where(col(SEAL_DATE_COLUMN) >= first_open_date)
            if latest_seal
            else eligible
        )
        new_seals = _build_hash_chain(
            digests, latest_seal.chain_digest if latest_seal else ""
        )
        if new_seals or not self.seals.exists():
            arrow_table = pa.Table.from_pylist(
                new_seals, to_arrow_schema(StructType.fromDDL(_SEAL_SCHEMA))
            )
            self.seals.append(self._spark.createDataFrame(arrow_table).coalesce(1))

    def _head(self) -> Row | None:
        return (
            self.seals.read().orderBy(desc(SEAL_DATE_COLUMN)).first()
            if self.seals.exists()
            else None
        )

    def _refiled(self, incoming: DataFrame, first_open_date: date) -> DataFrame:
        """Drop entries already logged on any day, and move late ones to `first_open_date`."""
        new_entries = materialize(self.log.missing(incoming))
        late_entries = new_entries.where(col(SEAL_DATE_COLUMN) < first_open_date)
        already_logged = self.entries().where(build_pushdown_filter(late_entries, "id"))
        unlogged = new_entries.join(already_logged, "id", "left_anti")
        return unlogged.withColumn(
            SEAL_DATE_COLUMN, greatest(SEAL_DATE_COLUMN, lit(first_open_date))
        )
