"""Test data skew from one heavily duplicated row, ID included. No task may get all its copies."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from duebook.llm.corpus import explode_copies
from duebook.llm.exact_dedup import deduplicate
from duebook.llm.packing import pack_chunks
from duebook.llm.simhash import TILE_SIZE, drop_near_duplicates
from tests.llm.samples import sort_rows_null_safe, documents, generate_text

PIECE_SCHEMA = "doc_id long, piece int, length long"


def test_explode_copies_distributes_rows_across_partitions(spark):
    copy_counts = spark.createDataFrame([(1, 200_000), (2, 3)], "key long, copies long")
    exploded = explode_copies(copy_counts, "key")
    copy_stats = exploded.groupBy("key").agg(
        count("*"), count_distinct("copy"), F.max("copy")
    )
    assert sort_rows_null_safe(copy_stats) == [
        (1, 200_000, 200_000, 199_999),
        (2, 3, 3, 2),
    ]
    partition_sizes = (
        exploded.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(row["count"] for row in partition_sizes.collect()) < 70_000


def test_duplicate_chunks_are_distributed_across_packing_groups(spark):
    # If the duplicates stayed in one group, few could share a sequence with a shorter chunk.
    chunks = spark.createDataFrame(
        [(None, 0, 6)] * 1000 + [(i, 0, 4) for i in range(1000)], PIECE_SCHEMA
    )
    packed = pack_chunks(chunks, 2000, capacity=10, group_documents=200).collect()
    assert len({(chunk.sequence_id, chunk.offset) for chunk in packed}) == 2000
    assert len({chunk.sequence_id for chunk in packed}) < 1150


def test_duplicate_detection_does_not_change_packing_of_unique_chunks(spark):
    chunks = spark.createDataFrame(
        [(i, 0, 1 + i % 10) for i in range(300)], PIECE_SCHEMA
    )
    assert sort_rows_null_safe(pack_chunks(chunks, 300, 10, 50)) == sort_rows_null_safe(
        pack_chunks(chunks, 300, 10, 50, may_repeat=False)
    )


def test_exact_dedup_keeps_one_of_many_identical_rows(spark):
    matches = deduplicate(
        documents(spark, [(None, "a  b")] * 9000 + [(1, "c")])
    ).collect()
    assert Counter((row.doc_id, row.group_size, row.kept) for row in matches) == {
        (None, 9000, True): 1,
        (None, 9000, False): 8999,
        (1, 1, True): 1,
    }


def test_near_dedup_prunes_identical_rows_before_shuffle(cluster_like):
    rows = [(None, generate_text(1))] * (TILE_SIZE + 1) + [
        (1, generate_text(2)),
        (2, generate_text(2)),
    ]
    deduplicated = drop_near_duplicates(documents(cluster_like, rows)).select(
        "doc_id", "text"
    )
    plan = deduplicated._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan[: plan.index("row_number(), 1, Partial")]
    assert sort_rows_null_safe(deduplicated) == sort_rows_null_safe(
        [(None, generate_text(1)), (1, generate_text(2))]
    )
