"""Shuffle a corpus into shards in two passes, using only built-in Spark functions.

The first pass partitions the records by a seeded hash into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly random
permutation of all records, which is split into equally sized shards.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    lead,
    lit,
    log2,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from duebook.llm.corpus import explode_copies, get_shuffle_partitions
from duebook.operators.joins import lookup
from duebook.operators.ordering import SlicedGroups
from duebook.sources.scratch import materialize

BUCKET_BYTES = 32 << 20

# Per-record overhead in bytes. This limits a bucket's row count when records are very small.
_RECORD_OVERHEAD = 256


def _to_hashed_records(df: DataFrame, seed: int) -> DataFrame:
    """Wrap each row in a `record` struct, with a seeded row hash `draw` and its size in `bytes`."""
    values = [df[index].cast("string") for index in range(len(df.columns))]
    size = sum((coalesce(octet_length(v), lit(0)).cast("long") for v in values), lit(0))
    return df.select(
        struct("*").alias("record"),
        xxhash64(lit(seed).cast("long"), *values).alias("draw"),
        (size + _RECORD_OVERHEAD).alias("bytes"),
    )


def _salt_duplicates(
    records: DataFrame, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the hashes of duplicate records to avoid skew from all copies going to one bucket."""
    duplicate_hashes = hashes.filter(col("copies") > 1).select("draw")
    if duplicate_hashes.isEmpty():
        return records, hashes.select("draw")
    duplicate_hashes = materialize(duplicate_hashes)
    duplicate_counts = (
        lookup(records, duplicate_hashes, "draw", "left_semi")
        .groupBy("draw", "record")
        .agg(count("*").alias("copies"))
    )
    salted = explode_copies(materialize(duplicate_counts), "draw").select(
        "record", xxhash64("draw", "copy").alias("draw")
    )
    return (
        lookup(records, duplicate_hashes, "draw", "left_anti").unionByName(salted),
        hashes.filter(col("copies") == 1).select("draw").union(salted.select("draw")),
    )


def swap_target(seed: int) -> Column:
    """Return the index in [0, `step`] to swap with index `step` when shuffling a `bucket`."""
    step_hash = xxhash64(lit(seed).cast("long"), "bucket", "step")
    return pmod(step_hash, col("step") + 1).cast("int")


def fisher_yates(bucket_sizes: DataFrame, seed: int) -> DataFrame:
    """Return the array of shuffled positions (`places`) for each `bucket` of `count` records.

    SQL arrays are immutable, so the swaps are traced rather than applied in place. Step `i` moves
    record `i` to its target index. The next step with the same target moves the record to that
    step's own index, the first step to target that index moves it again, and so on. Pointer
    doubling finds the ends of these chains in O(n log n) for the whole bucket.
    """
    step = col("step")
    target = col("target")
    position = col("place")
    accesses = (
        bucket_sizes.repartition(get_shuffle_partitions(bucket_sizes), "bucket")
        .withColumn("step", explode(sequence(lit(0), col("count").cast("int") - 1)))
        .withColumn("target", swap_target(seed))
        .withColumn("place", explode(array_distinct(array(step, target))))
        .withColumn(
            "pull",
            lead(step).over(Window.partitionBy("bucket", position).orderBy(step)),
        )
    )

    def collect_by_step(index: Column) -> Column:
        return sort_array(
            collect_list(when(position == index, struct(step, position, "pull")))
        )

    traces = accesses.groupBy("bucket").agg(
        collect_by_step(target).alias("landings"), collect_by_step(step).alias("stays")
    )
    permutation = aggregate(
        sequence(lit(0), floor(log2(F.size("stays")))),
        transform("stays", lambda access: coalesce(access["pull"], access["place"])),
        lambda pointers, _: transform(pointers, lambda pointer: get(pointers, pointer)),
        lambda pointers: transform(
            "landings",
            lambda access: coalesce(get(pointers, access["pull"]), access["place"]),
        ),
    )
    return traces.select("bucket", permutation.alias("places"))


def shuffle_into_shards(
    df: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Shuffle rows into shards, adding or replacing `shard` and the contiguous `slot` within it.

    Shard sizes differ by at most one row. The order depends on the row values and the parameters,
    not on input partitioning. Nulls are treated like any other value, and each duplicate row gets
    its own slot. If there are fewer rows than shards, some shards are empty.
    """
    if n_shards < 1:
        raise ValueError("There has to be at least one shard.")
    records = _to_hashed_records(df.drop("shard", "slot"), seed)
    hashes = materialize(
        records.groupBy("draw").agg(
            count("*").alias("copies"), F.sum("bytes").alias("bytes")
        )
    )
    n_rows, n_bytes = (
        value or 1 for value in hashes.agg(F.sum("copies"), F.sum("bytes")).first()
    )
    records, hashes = _salt_duplicates(records.drop("bytes"), hashes)
    bucket = pmod("draw", lit(math.ceil(n_bytes / bucket_bytes)))

    bucket_sizes = (
        hashes.groupBy(bucket.alias("bucket"))
        .count()
        .withColumn("shards", lit(n_shards))
    )
    ordered_buckets = SlicedGroups.by_value(
        materialize(bucket_sizes), ["shards"], ["bucket"], shiftright("bucket", 12)
    )
    bucket_sizes = ordered_buckets.with_running_total("end", "count").rows
    bucket_offsets = bucket_sizes.select(
        "bucket", (col("end") - col("count")).alias("start")
    )
    permutations = fisher_yates(ordered_buckets.rows, seed).join(
        bucket_offsets, "bucket"
    )

    row_idx = row_number().over(Window.partitionBy("bucket").orderBy("draw")) - 1
    shuffled = (
        records.withColumn("bucket", bucket)
        .withColumn("arrival", row_idx)
        .join(permutations.hint("merge"), "bucket")
        .select("record", (col("start") + get("places", "arrival")).alias("position"))
        .withColumn("shard", expr(f"position * {n_shards} div {n_rows}"))
    )
    shard_offset = expr(f"(shard * {n_rows} + {n_shards} - 1) div {n_shards}")
    return shuffled.select(
        "record.*",
        col("shard").cast("int"),
        (col("position") - shard_offset).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write Parquet to a new `path` and read it back.

    The output is partitioned by `shard`, and each file is sorted by `slot`.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)
