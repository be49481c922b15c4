"""Input tables, read from a directory of `<table>.parquet` or the output of a CSV load."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from duebook.session import tune_session
from duebook.sources import files
from duebook.sources.catalog import quote_identifier
from duebook.sources.schemas import CORE_SCHEMAS, SCHEMAS
from duebook.sources.stored import StoredTable


class AccountTables(NamedTuple):
    """The three PII tables used to build the identity graph."""

    customers: DataFrame
    merchants: DataFrame
    payment_instruments: DataFrame


class InputTables:
    """Lazy access to the tables in an input directory, using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = tune_session(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        """Return the table's Parquet path, which may be a file or a directory."""
        return f"{self.folder}/{table}.parquet"

    def table(self, name: str, declared: bool = True) -> DataFrame:
        """Read a table by name, using its declared schema or inferring one from its files."""
        if stored_table := self._loaded(name):
            return stored_table.read()
        reader = self.spark.read.schema(SCHEMAS[name]) if declared else self.spark.read
        return reader.parquet(self.path(name))

    def relation(self, name: str, database: str) -> str:
        """Return a SQL relation that persistent views can use to read the table's current rows.

        A loaded table's files change with each load, so it is registered in the catalog `database`.
        """
        if stored_table := self._loaded(name):
            return stored_table.register(database, name)
        return quote_identifier(
            "parquet", files.qualify_path(self.spark, self.path(name))
        )

    def _loaded(self, name: str) -> StoredTable | None:
        stored_table = StoredTable(self.spark, f"{self.folder}/{name}")
        return (
            None
            if files.exists(self.spark, self.path(name)) or not stored_table.exists()
            else stored_table
        )

    def create_views(self) -> None:
        """Register the five raw core tables as temporary views with the same names."""
        for name, df in self.tables.items():
            df.createOrReplaceTempView(name)

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The five core tables, keyed by name."""
        return {name: self.table(name) for name in CORE_SCHEMAS}

    @property
    def accounts(self) -> AccountTables:
        """Customers, merchants and payment instruments."""
        return AccountTables(*(self.table(name) for name in AccountTables._fields))

    @property
    def customers(self) -> DataFrame:
        """One row per customer."""
        return self.table("customers")

    @property
    def merchants(self) -> DataFrame:
        """One row per merchant."""
        return self.table("merchants")

    @property
    def plans(self) -> DataFrame:
        """Payment plans: one row per order."""
        return self.table("payment_plans")

    @property
    def installments(self) -> DataFrame:
        """The repayment ledger: one row per scheduled payment."""
        return self.table("installments")

    @property
    def change_feed(self) -> DataFrame:
        """Change data capture (CDC) events for tables other than the ledger."""
        return self.table("change_feed")
