"""Crash-safe, versioned Parquet tables. Each table supports one writer at a time.

Files from earlier runs are never modified. A table is replaced by writing the next numbered folder,
which becomes visible only once it has a commit marker; until then readers see the previous version.
"""

import json
import logging
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duebook.sources import files
from duebook.sources.catalog import CatalogTable
from duebook.sources.metering import write_parquet
from duebook.sources.scratch import resolve_output_folder

logger = logging.getLogger(__name__)

_COMMIT_MARKER = "_COMPLETE"
_SCHEMA_FILE = "_schema.json"
_SNAPSHOT = "whole"
_APPEND = "part"
_CATALOG_NAMES = "_catalog"
_WRITE_NAME_PATTERN = re.compile(rf"(\d+)-({_SNAPSHOT}|{_APPEND})")


class _TableWrite(NamedTuple):
    number: int
    label: str
    path: str


class StagedWrite(NamedTuple):
    """A write that can be validated before a commit makes it visible to readers of the table."""

    rows: DataFrame
    path: str

    def commit(self) -> DataFrame:
        """Write the commit marker, update the catalog and return the committed rows."""
        spark = self.rows.sparkSession
        files.touch(spark, f"{self.path}/{_COMMIT_MARKER}")
        StoredTable(spark, self.path.rpartition("/")[0]).update_catalog()
        return self.rows

    def discard(self) -> None:
        """Delete this write's folder, whether or not it has been committed."""
        file_system, hadoop_path = files.resolve(self.rows.sparkSession, self.path)
        file_system.delete(hadoop_path, True)


class StoredTable:
    """A table made up of its latest snapshot and any subsequent appends."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current())

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        return self._load(self._current())

    def register(self, database: str, table: str) -> str:
        """Register a catalog table that is updated on every commit, and return its SQL name."""
        catalog_table = CatalogTable(self.spark, database, table)
        catalog_table.define(
            files.qualify_path(self.spark, self.path), self.read().schema
        )
        files.touch(self.spark, f"{self.path}/{_CATALOG_NAMES}/{database}.{table}")
        self.update_catalog()
        return catalog_table.name

    def update_catalog(self) -> None:
        """Point the catalog tables still linked to this table at its current folders."""
        for name in files.children(self.spark, f"{self.path}/{_CATALOG_NAMES}"):
            catalog_table = CatalogTable(self.spark, *name.split("."))
            if catalog_table.follows(files.qualify_path(self.spark, self.path)):
                catalog_table.show(
                    [
                        files.qualify_path(self.spark, write.path)
                        for write in self._current()
                    ]
                )

    def parts(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the latest snapshot and the rows appended since, if any."""
        writes = self._current()
        return self._load(writes[:1]), self._load(writes[1:]) if writes[1:] else None

    def appended(self) -> int:
        """Return the number of appends since the latest snapshot."""
        return len(self._current()[1:])

    def superseded(self) -> list[str]:
        """List the folders that new readers no longer need, for a retention job to expire."""
        current = self._current()
        older = [write for write in self._writes() if current and write < current[-1]]
        return [write.path for write in older if write not in current]

    def draft(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> StagedWrite:
        """Stage a snapshot that replaces the table on commit."""
        return self._write(rows, _SNAPSHOT, partition_by)

    def metered_draft(self, rows: DataFrame) -> StagedWrite:
        """Stage a snapshot and add its metrics to the enclosing `collect_metrics` block."""
        write = self._next_write(_SNAPSHOT)
        write_parquet(rows, write.path)
        return self._drafted(write, rows.schema)

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents with `rows` and return the stored rows."""
        return self.draft(rows, partition_by).commit()

    def draft_part(self, rows: DataFrame) -> StagedWrite:
        """Stage rows that are appended to the table on commit."""
        return self._write(rows, _APPEND, ())

    def append(self, rows: DataFrame) -> DataFrame:
        """Atomically append `rows` and return them as stored."""
        return self.draft_part(rows).commit()

    def _writes(self) -> list[_TableWrite]:
        matches = map(
            _WRITE_NAME_PATTERN.fullmatch, files.children(self.spark, self.path)
        )
        return sorted(
            _TableWrite(int(m[1]), m[2], f"{self.path}/{m[0]}") for m in matches if m
        )

    def _current(self) -> list[_TableWrite]:
        current: list[_TableWrite] = []
        for write in reversed(self._writes()):
            if files.exists(self.spark, f"{write.path}/{_COMMIT_MARKER}"):
                current.insert(0, write)
                if write.label == _SNAPSHOT:
                    break
        return current

    def _next_write(self, write_type: str) -> _TableWrite:
        version = 1 + max((write.number for write in self._writes()), default=0)
        return _TableWrite(
            version, write_type, f"{self.path}/{version:08d}-{write_type}"
        )

    def _write(
        self, rows: DataFrame, write_type: str, partition_by: Sequence[str]
    ) -> StagedWrite:
        write = self._next_write(write_type)
        rows.write.parquet(write.path, partitionBy=list(partition_by) or None)
        return self._drafted(write, rows.schema)

    def _drafted(self, write: _TableWrite, schema: StructType) -> StagedWrite:
        # Save the schema separately: an empty partitioned write has no files to infer it from.
        files.write_text(self.spark, f"{write.path}/{_SCHEMA_FILE}", schema.json())
        return StagedWrite(self._load([write]), write.path)

    def _load(self, writes: Sequence[_TableWrite]) -> DataFrame:
        if not writes:
            raise FileNotFoundError(f"No complete table at {self.path}")
        schema_json = files.read_text(self.spark, f"{writes[0].path}/{_SCHEMA_FILE}")
        schema = StructType.fromJson(json.loads(schema_json))
        rows = self.spark.read.schema(schema).parquet(*(write.path for write in writes))
        return rows.select(schema.names)


class OutputStore:
    """The tables in a job's output folder."""

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, output_dir)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, self.path(name))

    def publish(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the named table and return the stored rows."""
        return self.table(name).replace(rows, partition_by)

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if an earlier run committed it; otherwise build, store and return it."""
        table = self.table(name)
        if table.exists():
            logger.info("Keeping %s from an earlier run", name)
            return table.read()
        return table.replace(build())
