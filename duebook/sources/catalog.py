"""Catalog tables that expose a stored table and are updated on each of its commits.

A session caches a table's file listing after the first read, but fetches partitions from the
catalog on every query. The data is therefore kept in a partition, and each load points that
partition at its own directory. The change is atomic and visible to all sessions without a refresh.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# The partition column: 0 for the latest load, incremented for each subsequent append.
PARTITION_COLUMN = "stored_part"

_SOURCE_PROPERTY = "duebook.source"


def quote_identifier(*names: str) -> str:
    """Quote each name and join them into a multipart SQL identifier."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def quote_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _hash_source(source: str) -> str:
    # Spark redacts property values containing words like "token", which a path might include.
    return hashlib.sha256(source.encode()).hexdigest()


class CatalogTable:
    """An external Parquet table. All operations are metadata-only."""

    def __init__(self, spark: SparkSession, database: str, table: str):
        self._spark, self._database = spark, database
        self.name = quote_identifier(database, table)

    def follows(self, source: str) -> bool:
        """Return whether the table exists and was last defined for the stored table at `source`."""
        return self._exists() and self._source_mark() == _hash_source(source)

    def define(self, source: str, schema: StructType) -> None:
        """Create the catalog table for the stored table at `source`, or reassign an existing one."""
        properties = f"TBLPROPERTIES ('{_SOURCE_PROPERTY}' = '{_hash_source(source)}')"
        if not self._exists():
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self._database)}"
            )
            self._spark.sql(
                f"CREATE TABLE {self.name} ({schema.toNullable().toDDL()}, {PARTITION_COLUMN} INT) "
                f"USING parquet PARTITIONED BY ({PARTITION_COLUMN}) LOCATION {quote_literal(source)} {properties}"
            )
            return
        existing_schema = self._spark.table(self.name).drop(PARTITION_COLUMN).schema
        if (
            not self._source_mark()
            or existing_schema.simpleString() != schema.simpleString()
        ):
            raise ValueError(f"The catalog has a different table named {self.name}.")
        self._alter(f"SET {properties}")

    def show(self, folders: Sequence[str]) -> None:
        """Point the table's partitions at `folders`: a full load followed by its appends.

        Extra partitions are dropped first, newest to oldest, so readers only see committed states.
        """
        partition_count = len(self._spark.sql(f"SHOW PARTITIONS {self.name}").collect())
        for index in reversed(range(len(folders), partition_count)):
            self._alter(f"DROP PARTITION ({PARTITION_COLUMN} = {index})")
        for index, folder in enumerate(folders):
            partition = f"PARTITION ({PARTITION_COLUMN} = {index})"
            location = f"LOCATION {quote_literal(folder)}"
            self._alter(
                f"{partition} SET {location}"
                if index < partition_count
                else f"ADD {partition} {location}"
            )

    def _exists(self) -> bool:
        return self._spark.catalog.tableExists(self.name)

    def _source_mark(self) -> str | None:
        return dict(self._spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()).get(
            _SOURCE_PROPERTY
        )

    def _alter(self, clause: str) -> None:
        self._spark.sql(f"ALTER TABLE {self.name} {clause}")
