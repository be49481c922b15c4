"""Test the two-pass shuffle against a sequential Fisher-Yates reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, expr, lit

from duebook.llm import jobs, sharding
from duebook.llm.corpus import read_table
from tests.comparing import get_final_plan
from tests.llm.samples import (
    sort_rows_null_safe,
    documents,
    make_edge_case_rows,
    xxhash64,
)


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_fisher_yates_matches_sequential_swaps(spark):
    counts = [*range(1, 10), 64, 1500]
    sizes = spark.createDataFrame(list(enumerate(counts)), "bucket long, count long")
    steps = sizes.withColumn("step", explode(expr("sequence(0, int(count) - 1)")))
    permutations = [list(range(count)) for count in counts]
    for bucket, i, j in sorted(
        steps.select("bucket", "step", sharding.swap_target(7)).collect()
    ):
        permutations[bucket][i], permutations[bucket][j] = (
            permutations[bucket][j],
            permutations[bucket][i],
        )
    positions = dict(sharding.fisher_yates(sizes, 7).collect())
    assert positions == {
        bucket: np.argsort(permutation).tolist()
        for bucket, permutation in enumerate(permutations)
    }


def expected_shards(rows, num_shards, seed, bucket_bytes):
    """Sequentially hash rows into buckets, shuffle each bucket, and assign shards and slots."""
    hashed_rows, total_bytes = [], 0
    for row, copies in Counter(rows).items():
        values = [str(value) for value in row if value is not None]
        total_bytes += copies * (sum(len(value.encode()) for value in values) + 256)
        row_hash = xxhash64(seed, *values)
        hashed_rows += [
            (xxhash64(row_hash, copy) if copies > 1 else row_hash, row)
            for copy in range(copies)
        ]
    buckets = [[] for _ in range(math.ceil(total_bytes / bucket_bytes))]
    for row_hash, row in sorted(hashed_rows):
        bucket = row_hash % len(buckets)
        bucket_rows, step = buckets[bucket], len(buckets[bucket])
        bucket_rows.append(row)
        target = xxhash64(seed, bucket, np.int32(step)) % (step + 1)
        bucket_rows[step], bucket_rows[target] = bucket_rows[target], bucket_rows[step]
    shard_sizes = Counter()
    for position, row in enumerate(
        row for bucket_rows in buckets for row in bucket_rows
    ):
        shard = position * num_shards // len(rows)
        yield *row, shard, shard_sizes[shard]
        shard_sizes[shard] += 1


def test_shard_assignments_match_reference(spark):
    rows = [
        *make_edge_case_rows(300),
        *[(5, "copy")] * 40,
        *((doc_id, f"row {doc_id}") for doc_id in range(400)),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sharded = sharding.shuffle_into_shards(docs, 24, seed=3, bucket_bytes=20_000)
    assert sort_rows_null_safe(sharded) == sort_rows_null_safe(
        expected_shards(rows, 24, 3, 20_000)
    )


def test_bucket_permutations_are_uniformly_distributed(spark):
    sizes = spark.range(6000).select(col("id").alias("bucket"), lit(3).alias("count"))
    permutation_counts = Counter(
        tuple(row.places) for row in sharding.fisher_yates(sizes, 0).collect()
    )
    assert len(permutation_counts) == 6 and all(
        880 < count < 1120 for count in permutation_counts.values()
    )


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    def shuffle_range(num_partitions, seed):
        df = spark.range(0, 2000, numPartitions=num_partitions)
        return sharding.shuffle_into_shards(df, 7, seed, bucket_bytes=50_000)

    baseline = shuffle_range(1, 0)
    assert "Python" not in get_final_plan(baseline) and "Arrow" not in get_final_plan(
        baseline
    )
    assert_balanced_and_contiguous(baseline.collect(), 7)
    assert (
        sort_rows_null_safe(baseline)
        == sort_rows_null_safe(shuffle_range(5, 0))
        != sort_rows_null_safe(shuffle_range(1, 1))
    )
    assert (
        abs(baseline.corr("id", "slot")) < 0.1
        and abs(baseline.corr("id", "shard")) < 0.1
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [*make_edge_case_rows(), *[(5, "copy")] * 300]]
)
def test_edge_case_rows_are_written_exactly_once(spark, tmp_path, rows):
    docs = documents(spark, rows)
    sharded = sharding.shuffle_into_shards(docs, 4, bucket_bytes=20_000)
    written = sharding.write_shards(sharded, str(tmp_path / "shards"))
    data_columns = docs.drop("shard", "slot").columns
    assert sort_rows_null_safe(written.select(data_columns)) == sort_rows_null_safe(
        docs.select(data_columns)
    )
    assert_balanced_and_contiguous(written.collect(), 4)
    num_shards_with_other_text = (
        written.filter("text <> 'copy'").select("shard").distinct().count()
    )
    assert num_shards_with_other_text == (4 if len(rows) > 1 else 0)


def test_manifest_matches_written_documents(spark, sample_book):
    manifest = jobs.shard_manifest(spark, sample_book).collect()
    assert_balanced_and_contiguous(manifest, 24)
    assert sort_rows_null_safe(
        (*row[:4], row.grown_shard) for row in manifest
    ) == sort_rows_null_safe(
        (
            doc.doc_id,
            len(doc.text.encode()) + 8,
            zlib.crc32(doc.text.encode()),
            "rows",
            None,
        )
        for doc in read_table(spark, sample_book).collect()
    )
