"""Tests for the skew-resistant joins and window functions used on potentially hot keys."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    spark_partition_id,
    when,
)

from duebook.operators import joins
from duebook.operators.ordering import SlicedGroups, with_ranks
from duebook.sources.metering import collect_metrics
from duebook.sources.scratch import materialize
from tests.comparing import assert_same_rows, get_final_plan
from tests.settings import override_conf

SMALL_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def get_max_task_share(df, predicate):
    """Return the largest fraction of rows matching `predicate` produced by a single task."""
    partition_counts_df = df.groupBy(spark_partition_id()).agg(
        count_if(expr(predicate))
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def a_third_on_one_key(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    with override_conf(spark, SMALL_PARTITIONS_CONF):
        yield spark.range(90_000, numPartitions=16).withColumn("key", key)


def test_lookup_splits_skewed_partition_when_joining_aggregate(a_third_on_one_key):
    df = a_third_on_one_key
    joined_df = joins.lookup(df, df.groupBy("key").count(), "key").filter(
        "id + count > 0"
    )
    assert get_max_task_share(joined_df, "key = 0") < 0.2
    totals_df = joined_df.groupBy("key").agg(F.sum("count").alias("total"))
    assert "skew=true" in get_final_plan(totals_df)
    assert totals_df.filter("key = 0").first().total == 30_000**2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_distributes_hot_keys_without_aqe(spark, how):
    key = when(col("id") % 3 < 2, col("id") % 3).otherwise(col("id"))
    df = spark.range(600_000, numPartitions=16).withColumn("key", key)
    lookup_df = spark.range(0, 600_000, 2).select(
        col("id").alias("key"), lit(1).alias("found")
    )
    with override_conf(
        spark, SMALL_PARTITIONS_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        hot_keys = joins.HotKeys(df, "key")
        salted_df = hot_keys.lookup(df, lookup_df, how)
        unsalted_df = df.join(lookup_df, "key", how)
        assert (
            sorted(hot_keys.values) == [0, 1]
            and get_max_task_share(salted_df, "key < 2") < 0.2
        )
        checksum = [count("*"), F.sum(F.hash(*unsalted_df.columns))]
        assert salted_df.agg(*checksum).first() == unsalted_df.agg(*checksum).first()


def test_fan_out_join_distributes_large_group_across_tasks(spark):
    members_df = spark.range(20_003).withColumn("team", (col("id") < 3).cast("int"))
    probe_df = spark.range(20).select(
        col("id").alias("visitor"), (col("id") % 4).alias("team")
    )
    pairs_df = joins.FanOutJoin(members_df, ["team"], "id").join(probe_df)
    assert (
        pairs_df.count()
        == pairs_df.select("visitor", "id").distinct().count()
        == 5 * 20_003
    )
    assert get_max_task_share(pairs_df, "team = 0") < 0.3


def test_reusable_join_side_is_broadcast_only_within_row_threshold(spark):
    assert joins.ReusableJoinSide(spark.range(joins.BROADCAST_ROWS)).is_small
    assert not joins.ReusableJoinSide(spark.range(joins.BROADCAST_ROWS + 1)).is_small


def test_sliced_windows_match_standard_running_total_and_lag(cluster_like):
    rng = random.Random(3)
    groups = {
        key: rng.choices(range(-9, 10), k=n) for key, n in enumerate([1, 300, 2, 40])
    }
    rows = [
        (key, n, value)
        for key, values in groups.items()
        for n, value in enumerate(values)
    ]
    sliced = SlicedGroups.by_sampling(
        cluster_like.createDataFrame(rows, "key int, n int, value int"), ["key"], ["n"]
    )
    assert sliced.rows.filter("key = 1").select("slice").distinct().count() == 3
    result_df = (
        sliced.with_running_total("total", "value")
        .with_previous("before", "value")
        .rows
    )
    expected = [
        (key, n, total, previous)
        for key, values in groups.items()
        for n, (total, previous) in enumerate(zip(accumulate(values), [None, *values]))
    ]
    assert_same_rows(result_df.select("key", "n", "total", "before"), expected)


def test_ties_share_rank_and_leave_gaps(cluster_like):
    rng = random.Random(4)
    values = [
        0.0,
        -0.0,
        -2.5,
        1e-300,
        0.1,
        0.1 + 1e-16,
        1e18,
        *(rng.random() for _ in range(40)),
    ]
    rows = [(key, rng.choice(values), rng.choice(values)) for key in range(300)]
    scores_df = cluster_like.createDataFrame(rows, "key int, a double, b double")
    expected = [
        (
            key,
            a,
            b,
            1 + sum(row[1] > a for row in rows),
            1 + sum(row[2] > b for row in rows),
        )
        for key, a, b in rows
    ]
    assert_same_rows(with_ranks(scores_df, {"rank_a": "a", "rank_b": "b"}), expected)


def test_keys_above_broadcast_threshold_still_filter_rows_before_shuffle(cluster_like):
    num_keys = joins.BROADCAST_ROWS + 1
    ledger_df = cluster_like.range(20 * num_keys).selectExpr("int(id) AS plan_id")
    join_side = joins.ReusableJoinSide(
        cluster_like.range(0, 20 * num_keys, 20).toDF("plan_id")
    )
    with collect_metrics() as metrics:
        counts_df = materialize(
            join_side.sift(ledger_df, "plan_id").groupBy("plan_id").count()
        )
    assert counts_df.filter("plan_id % 20 = 0").count() == num_keys
    assert counts_df.count() - num_keys < 0.01 * 19 * num_keys
    assert (
        metrics.rows_shuffled < 3 * num_keys
        and "SinglePartition" not in metrics.query_plan
    )
