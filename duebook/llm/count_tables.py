"""Hash-partitioned n-gram count tables and their joins to corpus n-grams.

Input rows hold an n-gram hash (`gram`), a document `batch` and the `count` within that batch. This
pre-aggregation leaves one row per n-gram and batch regardless of frequency, which avoids skew.

These rows are several times larger than the source text, so they are processed in multiple passes.
Each pass materializes its result and releases its shuffle files before the next one starts.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from duebook.llm.corpus import get_shuffle_partitions
from duebook.operators.joins import union_all
from duebook.sources.scratch import materialize

PASSES = 4

# Maximum number of n-grams that one task aggregates and holds in its join hash table.
PARTITION_GRAMS = 1 << 20

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def run_in_passes(spark: SparkSession, work: Callable[[int], DataFrame]) -> DataFrame:
    """Call `work` with each pass index, materialize each result and return their union."""
    previous_setting = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        return union_all([materialize(work(pass_idx)) for pass_idx in range(PASSES)])
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_setting)


def is_in_pass(hash_col: Column, pass_idx: int) -> Column:
    """Return whether a hash is assigned to the given pass."""
    return pmod(hash_col, lit(PASSES)) == pass_idx


def repartition_by_hash(ngrams: DataFrame, total_ngrams: int) -> DataFrame:
    """Repartition one pass's rows by hash. `total_ngrams` bounds the row count over all passes."""
    min_partitions = math.ceil(total_ngrams / PASSES / PARTITION_GRAMS)
    return ngrams.repartition(
        max(min_partitions, get_shuffle_partitions(ngrams)), "gram"
    )


def join_other_batch_counts(ngrams: DataFrame) -> DataFrame:
    """Return `batch`, `gram` and its count in other batches (`elsewhere`) for shared n-grams.

    The aggregation and join use the same partitioning, so `repartition_by_hash` is the only
    shuffle of `ngrams`.
    """
    totals = ngrams.groupBy("gram").agg(
        F.sum("count").alias("total"), count("batch").alias("batches")
    )
    joined = ngrams.join(totals.filter(col("batches") > 1).hint("shuffle_hash"), "gram")
    return joined.select(
        "batch", "gram", (col("total") - col("count")).alias("elsewhere")
    )


def join_reference_counts(ngrams: DataFrame, counts: DataFrame) -> DataFrame:
    """Return `batch`, `gram` and its total reference count (`elsewhere`) for grams in `counts`."""
    totals = counts.groupBy("gram").agg(F.sum("count").alias("elsewhere"))
    return ngrams.join(totals.hint("shuffle_hash"), "gram").select(
        "batch", "gram", "elsewhere"
    )
