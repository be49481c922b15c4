"""Bucketed storage for plans and installments, so reports don't have to shuffle the ledger.

Both tables are bucketed identically by plan_id. Joins and aggregations by plan run in one task per
bucket, and a single-plan lookup reads one bucket. Within a bucket the ledger is sorted by due date,
so date range filters can skip row groups and pages.

A hot plan would skew its bucket, so hot plans are stored separately. Their installments go to
unbucketed files that can be split across tasks, and their few plan rows are broadcast.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, spark_partition_id

from duebook.functions.dates import parse_validated_date
from duebook.session import run_concurrently, tune_session
from duebook.sources import files
from duebook.sources.catalog import quote_literal
from duebook.sources.layout import cluster_for_write
from duebook.sources.literals import create_literal_df
from duebook.sources.schemas import SCHEMAS, get_key_column
from duebook.sources.scratch import materialize
from duebook.sources.stored import OutputStore

# Approximate maximum installments per bucket. This many take about 150 MB in each of two sorts.
ROWS_PER_BUCKET = 1_000_000

# A plan is hot if its installments exceed 1/N of an average bucket, where N is this value. There
# are therefore fewer than N * buckets hot plans, which bounds the broadcast size.
_PARTITIONS_PER_BUCKET = 2

_BUCKET_KEY = "plan_id"
_SORT_COLUMNS = {"payment_plans": "created_at", "installments": "due_date"}
_MANIFEST_TABLE = "ledger_layout"


class LedgerSegment(NamedTuple):
    """A subset of plans, their installments, and a join `strategy` that avoids a ledger shuffle."""

    plans: DataFrame
    installments: DataFrame
    strategy: str

    def join(self, installments: DataFrame, plans: DataFrame) -> DataFrame:
        """Join DataFrames derived from this segment's installments and plans on plan_id."""
        return installments.join(plans.hint(self.strategy), _BUCKET_KEY)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, as Spark keeps bucketing metadata only in a catalog."""
    name = f"duebook_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _presort_partitions(df: DataFrame, order: str) -> DataFrame:
    """Sort each partition by date to reduce the cost of the bucket writer's sort.

    The writer compares whole rows and hashes both keys on every comparison. A single date column
    uses radix sort instead, leaving the writer to reorder only rows with invalid dates.
    """
    sorted_df = df.sortWithinPartitions(parse_validated_date(order))
    # No-op filter that stops the optimizer from eliminating this sort because another one follows.
    return sorted_df.filter(spark_partition_id() >= 0)


def _write_buckets(df: DataFrame, path: str, buckets: int, order: str) -> None:
    spark = df.sparkSession
    # Partitioning and bucketing use the same hash, so each task writes a single file.
    presorted_df = _presort_partitions(df.repartition(buckets, _BUCKET_KEY), order)
    writer = presorted_df.write.bucketBy(buckets, _BUCKET_KEY).sortBy(order)
    with _temp_table_name(spark) as name:
        writer.saveAsTable(name, "parquet", path=files.qualify_path(spark, path))


def _read_buckets(
    spark: SparkSession, table: str, path: str, buckets: int
) -> DataFrame:
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({SCHEMAS[table].toDDL()}) USING parquet "
            f"CLUSTERED BY ({_BUCKET_KEY}) SORTED BY ({_SORT_COLUMNS[table]}) INTO {buckets} BUCKETS "
            f"LOCATION {quote_literal(files.qualify_path(spark, path))}"
        )
        return spark.table(name)


def _choose_bucket_count(spark: SparkSession, row_count: int) -> int:
    """Choose a multiple of the core count, so no core is idle during the last wave of tasks."""
    cores = spark.sparkContext.defaultParallelism
    target_buckets = cores * max(math.ceil(row_count / (ROWS_PER_BUCKET * cores)), 1)
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def write_segments(
    output: OutputStore,
    plans: DataFrame,
    installments: DataFrame,
    buckets: int | None = None,
) -> None:
    """Replace the stored ledger layout. Readers see the previous one until the write completes.

    If `buckets` is omitted, it is derived from the ledger's row count and the default parallelism.
    """
    spark = output.spark
    ledger_row_count = installments.count()
    buckets = buckets or _choose_bucket_count(spark, ledger_row_count)
    is_hot = col("count") * (buckets * _PARTITIONS_PER_BUCKET) > ledger_row_count
    hot_keys = broadcast(
        materialize(installments.groupBy(_BUCKET_KEY).count().filter(is_hot))
    )
    folder = f"ledger_sections/{uuid.uuid4().hex}"
    tables = {"payment_plans": plans, "installments": installments}

    def write_table(table: str) -> None:
        df = tables[table]
        sort_col = _SORT_COLUMNS[table]
        path = output.path(f"{folder}/{table}")
        _write_buckets(
            df.join(hot_keys, _BUCKET_KEY, "left_anti"), path, buckets, sort_col
        )
        hot_df = df.join(hot_keys, _BUCKET_KEY, "left_semi")
        cluster_for_write(
            hot_df, [_BUCKET_KEY, sort_col, get_key_column(table)]
        ).write.parquet(f"{path}_hot")

    run_concurrently(spark, write_table, tables)
    manifest = create_literal_df(
        spark, [(folder, buckets)], "folder string, buckets int"
    )
    output.publish(_MANIFEST_TABLE, manifest)


def read_segments(
    spark: SparkSession, layout_dir: str
) -> tuple[LedgerSegment, LedgerSegment]:
    """Read the latest bucketed and hot-key segments that `write_segments` wrote to `layout_dir`."""
    output = OutputStore(tune_session(spark), layout_dir)
    folder, buckets = output.table(_MANIFEST_TABLE).read().first()
    paths = {table: output.path(f"{folder}/{table}") for table in _SORT_COLUMNS}
    bucketed_dfs = (
        _read_buckets(spark, table, path, buckets) for table, path in paths.items()
    )
    hot_dfs = (
        spark.read.schema(SCHEMAS[table]).parquet(f"{path}_hot")
        for table, path in paths.items()
    )
    return LedgerSegment(*bucketed_dfs, "merge"), LedgerSegment(*hot_dfs, "broadcast")
