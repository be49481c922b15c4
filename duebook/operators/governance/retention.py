"""Versioned snapshots of the customers table, retaining only the most recent versions.

Version 0 is the base table. Each later version includes the changes received before its cutoff,
and the latest includes all changes.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    lit,
    max_by,
    reverse,
    transform,
    when,
)

from duebook.operators.governance.changes import has_same_rows, extract_table_changes
from duebook.operators.governance.erasure import IncompleteErasureError
from duebook.operators.joins import union_all
from duebook.sources.incremental import (
    DELETED_COLUMN,
    VERSION_COLUMN,
    get_latest_changes,
    apply_latest_changes,
)
from duebook.sources.stored import StagedWrite, OutputStore, StoredTable

_PRIMARY_KEY = "customer_id"


def get_changes_per_version(
    feed: DataFrame, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Return the cumulative customer changes for each version, starting at version 1."""
    if list(cutoffs) != sorted(cutoffs):
        raise ValueError("The cutoffs must be in ascending order.")
    cutoff_timestamps = [
        lit(cutoff.isoformat()).cast("timestamp_ntz") for cutoff in cutoffs
    ]
    version_feeds = [
        *(
            feed.filter(col("received_at") < cutoff_ts)
            for cutoff_ts in cutoff_timestamps
        ),
        feed,
    ]
    return [
        extract_table_changes(version_feed, "customers")
        for version_feed in version_feeds
    ]


def build_customer_versions(
    customers: DataFrame, version_changes: Sequence[DataFrame]
) -> list[DataFrame]:
    """Return the customer snapshot for each version, starting at version 0."""
    snapshots = [
        apply_latest_changes(
            customers, get_latest_changes(changes, [_PRIMARY_KEY]), _PRIMARY_KEY
        )
        for changes in version_changes
    ]
    return [customers, *snapshots]


def find_deleted_customers(
    customers: DataFrame, version_changes: Sequence[DataFrame], retain_last: int
) -> DataFrame:
    """Return customers absent from the latest version, with the `last_version` containing them.

    `purged_in_run` is the version whose creation expires `last_version`, or null while that
    version is still retained.
    """
    version_numbers = range(1, len(version_changes) + 1)
    changes = union_all(
        df.select(
            _PRIMARY_KEY, VERSION_COLUMN, DELETED_COLUMN, lit(version).alias("known_to")
        )
        for version, df in zip(version_numbers, version_changes)
    )
    deleted_flags = [
        max_by(DELETED_COLUMN, when(col("known_to") == version, col(VERSION_COLUMN)))
        for version in version_numbers
    ]
    deletion_history = changes.groupBy(_PRIMARY_KEY).agg(
        array(lit(None), *deleted_flags).alias("is_deleted")
    )
    base_customers = customers.select(_PRIMARY_KEY, lit(True).alias("listed"))
    presence_flags = transform(
        "is_deleted", lambda is_deleted: coalesce(~is_deleted, "listed", lit(False))
    )
    # 1 if the customer is in the latest version, and 0 if they are in no version.
    version_age = array_position(reverse(presence_flags), True)
    last_version = (len(version_changes) + 1 - version_age).cast("int")
    return (
        deletion_history.join(base_customers, _PRIMARY_KEY, "left")
        .filter(version_age > 1)
        .select(
            _PRIMARY_KEY,
            last_version.alias("last_version"),
            when(version_age > retain_last, last_version + retain_last).alias(
                "purged_in_run"
            ),
        )
    )


class VersionedTable:
    """A table whose versions are stored as separate tables in an output directory."""

    def __init__(self, output: OutputStore, name: str):
        self._output, self._name = output, name

    def table(self, version: int) -> StoredTable:
        """Return the table for the given version, whether or not it exists in storage."""
        return self._output.table(f"{self._name}/version={version}")

    def advance(self, snapshots: Sequence[DataFrame], retain_last: int) -> None:
        """Write the snapshots in order, keeping only the latest `retain_last` after each write.

        An existing version with identical rows is not rewritten. This call deletes only files it
        wrote itself, and cleans them up even on failure. If files from an earlier call contain
        expired rows, it raises `IncompleteErasureError` listing their directories.
        """
        if retain_last < 1:
            raise ValueError("At least one version must be kept.")
        version_numbers = range(len(snapshots))
        retained_versions = version_numbers[-retain_last:]
        next_version = 1 + max(
            (n for n in version_numbers if self.table(n).exists()), default=-1
        )
        writes_to_expire: dict[int, StagedWrite] = {}
        try:
            for version in version_numbers[min(next_version, retained_versions[0]) :]:
                table, df = self.table(version), snapshots[version]
                if not (table.exists() and has_same_rows(table.read(), df)):
                    staged_write = table.draft(df)
                    if version not in retained_versions:
                        writes_to_expire[version] = staged_write
                    staged_write.commit()
                if expired_write := writes_to_expire.pop(version - retain_last, None):
                    expired_write.discard()
        finally:
            for staged_write in writes_to_expire.values():
                staged_write.discard()
        self._require_only(
            union_all(self.table(version).read() for version in retained_versions)
        )

    def _require_only(self, retained_df: DataFrame) -> None:
        """Raise if any version file, committed or not, contains a row absent from `retained_df`."""
        reader = self._output.spark.read.schema(retained_df.schema).option(
            "recursiveFileLookup", True
        )
        all_files = reader.parquet(self._output.path(self._name)).inputFiles()
        orphan_files = set(all_files) - set(retained_df.inputFiles())
        if (
            orphan_files
            and not reader.parquet(*orphan_files).subtract(retained_df).isEmpty()
        ):
            directories = sorted({file.rpartition("/")[0] for file in orphan_files})
            raise IncompleteErasureError(f"Expired rows remain in {directories}.")
