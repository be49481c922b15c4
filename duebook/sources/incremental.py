"""Incremental outputs with idempotent writes, so a batch can safely be replayed."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat, lit, max_by, struct

from duebook.functions import ColumnLike, to_column
from duebook.sources import files
from duebook.sources.layout import cluster_for_write, build_pushdown_filter
from duebook.sources.literals import create_empty_df
from duebook.sources.scratch import materialize
from duebook.sources.stored import StagedWrite, OutputStore

VERSION_COLUMN = "row_version"
DELETED_COLUMN = "row_deleted"

_VERSION_TYPE = "struct<at:timestamp_ntz,sequence:bigint>"

# A filter or semi-join that selects each row independently of the other rows in the DataFrame.
RowFilter = Callable[[DataFrame], DataFrame]


def _select_all_rows(rows: DataFrame) -> DataFrame:
    return rows


def build_change_columns(
    sequence: ColumnLike,
    event_time: ColumnLike | None = None,
    deleted: Column | None = None,
) -> list[Column]:
    """Build the version and delete flag columns. Versions sort by `event_time`, then `sequence`."""
    timestamp = lit(None) if event_time is None else to_column(event_time)
    return [
        struct(timestamp, sequence).cast(_VERSION_TYPE).alias(VERSION_COLUMN),
        (lit(False) if deleted is None else deleted).alias(DELETED_COLUMN),
    ]


def get_latest_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest change per key. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [name for name in changes.columns if name not in key]
    latest = changes.groupBy(*key).agg(
        max_by(struct(*value_columns), VERSION_COLUMN).alias("winner")
    )
    return latest.select(*key, "winner.*").select(changes.columns)


def get_active_rows(changes: DataFrame) -> DataFrame:
    """Drop tombstones and the change columns. Expects one change per key."""
    return changes.filter(~col(DELETED_COLUMN)).drop(VERSION_COLUMN, DELETED_COLUMN)


def apply_latest_changes(
    rows: DataFrame, latest_changes: DataFrame, key: str
) -> DataFrame:
    """Apply upserts and deletes to `rows`. Expects at most one change per key."""
    return rows.join(latest_changes, key, "left_anti").unionByName(
        get_active_rows(latest_changes)
    )


def _has_change_columns(rows: DataFrame) -> bool:
    return VERSION_COLUMN in rows.columns


def _to_baseline_changes(rows: DataFrame) -> DataFrame:
    """Add the change columns if missing, with a null version that any change supersedes."""
    if _has_change_columns(rows):
        return rows
    return rows.withColumns(
        {VERSION_COLUMN: lit(None).cast(_VERSION_TYPE), DELETED_COLUMN: lit(False)}
    )


class KeyedTable:
    """A merge-on-read table that accepts out-of-order inserts, updates and deletes.

    A merge appends only the latest changes instead of rewriting the table; readers apply them to
    the latest snapshot. Deleted keys are kept as tombstones, so a late-arriving older change cannot
    restore them. After `compact_after` merges the table is compacted and sorted by key, so that
    point lookups skip nearly all of its files.
    """

    def __init__(
        self,
        output: OutputStore,
        name: str,
        key: Sequence[str],
        compact_after: int = 100,
    ):
        self._table = output.table(name)
        self._key = list(key)
        self._compact_after = compact_after

    def exists(self) -> bool:
        """Return whether the table has been initialized."""
        return self._table.exists()

    def start_from(self, rows: DataFrame) -> None:
        """Write the initial snapshot, which any change supersedes, unless the table already exists.

        The rows are not shuffled. Apply `cluster_for_write` first if point lookups are expected.
        """
        if not self.exists():
            self._table.replace(rows)

    def read(self, row_filter: RowFilter = _select_all_rows) -> DataFrame:
        """Return the current rows, excluding deleted keys.

        `row_filter` is applied to the latest snapshot before the changes are merged in, so that
        looking up a few rows does not shuffle the table.
        """
        return get_active_rows(self._versions(row_filter))

    def changed_keys(self) -> DataFrame:
        """Return the key of every stored change, including deletes. Keys are not deduplicated."""
        stored = self._stored_changes()
        return (self.read().limit(0) if stored is None else stored).select(self._key)

    def last_sequence(self) -> int:
        """Return the highest sequence number among the stored changes, or 0 if there are none."""
        stored = self._stored_changes()
        if stored is None:
            return 0
        return stored.agg(F.max(f"{VERSION_COLUMN}.sequence")).first()[0] or 0

    def draft(self, changes: DataFrame) -> StagedWrite:
        """Stage the latest change per key, skipping stale ones. Changes take effect on commit."""
        latest = get_latest_changes(changes, self._key)
        if not self.exists():
            return self._table.draft(latest)
        if self._table.appended() >= self._compact_after:
            self._table.replace(cluster_for_write(self._versions(), self._key))
        stored = self._stored_changes()
        return self._table.draft_part(
            latest if stored is None else self._newer(latest, stored)
        )

    def merge(self, changes: DataFrame) -> None:
        """Atomically merge changes, which must have the columns from `build_change_columns`."""
        self.draft(changes).commit()

    def _newer(self, latest: DataFrame, stored: DataFrame) -> DataFrame:
        """Return the `latest` changes that are newer than every `stored` change for their key."""
        latest = materialize(latest)
        stored_versions = (
            stored.filter(build_pushdown_filter(latest, self._key[0]))
            .join(latest, self._key, "left_semi")
            .groupBy(*self._key)
            .agg(F.max(VERSION_COLUMN).alias("to_beat"))
        )
        is_newer = col("to_beat").isNull() | (col(VERSION_COLUMN) > col("to_beat"))
        return (
            latest.join(stored_versions, self._key, "left")
            .filter(is_newer)
            .select(latest.columns)
        )

    def _stored_changes(self) -> DataFrame | None:
        """Return the changes merged so far, if any, without scanning the initial snapshot."""
        parts = [
            rows
            for rows in self._table.parts()
            if rows is not None and _has_change_columns(rows)
        ]
        if not parts:
            return None
        return reduce(DataFrame.unionByName, parts).filter(
            col(f"{VERSION_COLUMN}.sequence").isNotNull()
        )

    def _versions(self, row_filter: RowFilter = _select_all_rows) -> DataFrame:
        """Return the latest version of every key, including tombstones."""
        snapshot, appended = self._table.parts()
        snapshot = _to_baseline_changes(snapshot)
        rows = row_filter(snapshot)
        if appended is not None:
            unchanged = rows.join(
                appended.select(self._key).distinct(), self._key, "left_anti"
            )
            rows = unchanged.unionByName(
                row_filter(get_latest_changes(appended, self._key))
            )
        return rows.select(snapshot.columns)


class AppendOnlyLog:
    """A deduplicated, append-only Parquet dataset partitioned by date.

    Duplicates must have the same `key` and `date_column` values. An append checks for them only in
    its own date partitions and its range of the first key column, so it stays fast as the log grows.
    """

    def __init__(
        self,
        output: OutputStore,
        name: str,
        key: Sequence[str],
        date_column: str = "log_date",
    ):
        self._spark = output.spark
        self._path = output.path(name)
        self._key = list(key)
        self._day = date_column

    def read(self, template: DataFrame) -> DataFrame:
        """Read all entries with the schema of `template`. Empty if nothing has been appended."""
        return self._load(
            [self._path] if files.exists(self._spark, self._path) else [], template
        )

    def near(self, entries: DataFrame) -> DataFrame:
        """Read the log, pruned to the dates in `entries` and their range of the first key column."""
        existing_partitions = set(files.children(self._spark, self._path))
        leading_key = col(self._key[0])
        partition_name = concat(lit(f"{self._day}="), col(self._day).cast("string"))
        partitions, min_key, max_key = entries.agg(
            collect_set(partition_name), F.min(leading_key), F.max(leading_key)
        ).first()
        paths = [
            f"{self._path}/{name}"
            for name in sorted(existing_partitions.intersection(partitions))
        ]
        return self._load(paths, entries).filter(leading_key.between(min_key, max_key))

    def missing(self, entries: DataFrame) -> DataFrame:
        """Return the distinct entries not yet in the log. `entries` may be evaluated twice."""
        deduplicated = entries.distinct()
        if not files.exists(self._spark, self._path):
            return deduplicated
        return deduplicated.join(self.near(entries), self._key, "left_anti").select(
            entries.columns
        )

    def append(self, entries: DataFrame) -> None:
        """Append the entries that are not yet in the log.

        Files are written to a staging folder and then moved into place. A killed write leaves
        committed task output behind, which the next write to the same folder would also publish.
        """
        new_entries = self.missing(entries).hint("rebalance", self._day)
        with files.staging_folder(self._spark, self._path) as staging:
            new_entries.write.partitionBy(self._day).parquet(staging)
            existing_partitions = set(files.children(self._spark, self._path))
            for partition in self._visible(staging):
                source, target = f"{staging}/{partition}", f"{self._path}/{partition}"
                if partition not in existing_partitions:
                    files.move(self._spark, source, target)
                    continue
                for name in self._visible(source):
                    files.move(self._spark, f"{source}/{name}", f"{target}/{name}")

    def _visible(self, folder: str) -> list[str]:
        return [
            name for name in files.children(self._spark, folder) if name[0] not in "._"
        ]

    def _load(self, paths: Sequence[str], template: DataFrame) -> DataFrame:
        if not paths:
            return create_empty_df(self._spark, template.schema)
        reader = self._spark.read.schema(template.schema).option("basePath", self._path)
        return reader.parquet(*paths).select(template.columns)
