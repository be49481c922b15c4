"""Streaks of consecutive defaulted installments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    element_at,
    inline,
    lag,
    lit,
    struct,
    transform,
    when,
)

from duebook.functions.ledger import is_default
from duebook.operators.ordering import find_runs_by_block


def find_longest_streaks(installments: DataFrame) -> DataFrame:
    """Return `length`, `start` and `end` of the longest streak for each plan_id with a default.

    Ties go to the earliest streak. Each block of installment numbers has at most three candidate
    runs: its longest, plus its first and last, which may extend into an adjacent block. Only these
    are passed to the per-plan window.
    """
    blocks = find_runs_by_block(
        installments.filter(is_default()), ["plan_id"], "installment_no"
    )
    by_length = transform(
        "runs", lambda run: struct(run.first - run.last, run.alias("run"))
    )
    block_candidates = array_distinct(
        array(element_at("runs", 1), array_min(by_length).run, element_at("runs", -1))
    )
    candidate_runs = blocks.select("plan_id", inline(block_candidates))

    plan_window = Window.partitionBy("plan_id").orderBy("first")
    extends_previous = (lag("last").over(plan_window) + 1).eqNullSafe(col("first"))
    streaks = candidate_runs.withColumn(
        "opens_at", when(~extends_previous, col("first"))
    ).select(
        "plan_id",
        F.max("opens_at").over(plan_window).alias("start"),
        col("last").alias("end"),
    )
    longest = F.min(struct(col("start") - col("end"), "start", "end"))
    return (
        streaks.groupBy("plan_id")
        .agg(longest.start.alias("start"), longest.end.alias("end"))
        .withColumn("length", col("end") - col("start") + 1)
    )


def missed_streaks(plans: DataFrame, installments: DataFrame) -> DataFrame:
    """Return each plan's longest streak, with length 0 and null bounds if it has no defaults."""
    return plans.join(find_longest_streaks(installments), "plan_id", "left").select(
        "plan_id",
        coalesce("length", lit(0)).alias("longest_missed_streak"),
        col("start").cast("int").alias("streak_start_installment_no"),
        col("end").cast("int").alias("streak_end_installment_no"),
    )
