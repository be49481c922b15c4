"""Streaming jobs that incrementally maintain the ledger and its reports.

Each job stores its own copy of the ledger columns it needs. An update can move an installment to
another plan or day, and only that copy holds the previous values. The keys of a small batch are
pushed down into every scan, so the batch reads little more than the affected rows.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, date_sub, lit

from duebook.functions.ledger import is_default, is_unpaid
from duebook.functions.masking import blank_to_null
from duebook.operators.governance.changes import extract_ledger_changes
from duebook.operators.joins import lookup
from duebook.operators.repayment import collections
from duebook.operators.repayment.streaks import find_longest_streaks
from duebook.sources.book import InputTables
from duebook.sources.incremental import (
    DELETED_COLUMN,
    VERSION_COLUMN,
    KeyedTable,
    build_change_columns,
    get_active_rows,
    apply_latest_changes,
)
from duebook.sources.layout import cluster_for_write, build_pushdown_filter
from duebook.sources.literals import create_empty_df
from duebook.sources.scratch import materialize
from duebook.sources.stored import OutputStore
from duebook.streaming.feeds import (
    AVAILABLE_NOW,
    TriggerConfig,
    consume_stream,
    read_feed,
)

STREAK_ALERT_LENGTH = 3

_KEY = "installment_id"


def _read_ledger_changes(tables: InputTables, pace: TriggerConfig) -> DataFrame:
    return extract_ledger_changes(read_feed(tables, "installment_updates", pace))


def ledger_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert `installment_updates` into a stored copy of the ledger.

    The most recently posted version of each installment is kept, so a late-arriving update neither
    overwrites a newer row nor restores a deleted one. Returns the `current_installments` table,
    with empty payment dates converted to null.
    """
    tables = InputTables(spark, data_dir)
    output = OutputStore(spark, output_dir)
    paid_date = blank_to_null("paid_date")
    ledger = KeyedTable(output, "current_installments", [_KEY])
    ledger.start_from(tables.installments.withColumn("paid_date", paid_date))
    changes = _read_ledger_changes(tables, pace).withColumn("paid_date", paid_date)
    consume_stream(
        changes, lambda batch, _: ledger.merge(batch), output, "installments", pace
    )
    return ledger.read()


class _IncrementalReport(ABC):
    """Base class for stored reports that are updated incrementally from ledger changes.

    Each micro-batch updates the report first, using the batch ID as the version, and then the
    ledger copy. Replaying a batch after a restart is idempotent: either its version is not newer
    or it no longer produces any changes.
    """

    def __init__(
        self,
        tables: InputTables,
        output: OutputStore,
        name: str,
        key: list[str],
        initial_ledger: DataFrame,
    ):
        self.book = tables
        self.output = output
        self.name = name
        self.report = KeyedTable(output, f"{name}/report", key)
        self.ledger = KeyedTable(output, f"{name}/ledger", [_KEY])
        self.ledger.start_from(cluster_for_write(initial_ledger, [_KEY]))
        self._columns = initial_ledger.columns

    @abstractmethod
    def revise(
        self, previous_rows: DataFrame, changes: DataFrame, batch_id: int
    ) -> DataFrame:
        """Compute the report changes from the ledger `changes` and the rows they replace."""

    def follow(self, pace: TriggerConfig) -> DataFrame:
        """Consume the update stream and return the current report."""
        updates = _read_ledger_changes(self.book, pace).select(
            *self._columns, VERSION_COLUMN, DELETED_COLUMN
        )
        consume_stream(updates, self._take_in, self.output, self.name, pace)
        return self.report.read()

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        staged = self.ledger.draft(batch)
        key_filter = build_pushdown_filter(staged.rows, _KEY)
        previous_rows = self.ledger.read(
            lambda df: df.filter(key_filter).join(staged.rows, _KEY, "left_semi")
        )
        self.report.merge(self.revise(previous_rows, staged.rows, batch_id))
        staged.commit()


class _IncrementalCollections(_IncrementalReport):
    def __init__(self, tables: InputTables, output: OutputStore, days: int):
        paid = tables.installments.filter(~is_unpaid())
        initial_ledger = paid.select(_KEY, "plan_id", "paid_date", "paid_amount_usd")
        key = ["merchant_id", "paid_on"]
        super().__init__(tables, output, f"collections_{days}d", key, initial_ledger)
        self.days = days
        if not self.report.exists():
            daily = collections.compute_daily_collections(tables.plans, paid)
            self.report.start_from(
                cluster_for_write(collections.with_trailing_total(daily, days), key)
            )

    def revise(
        self, previous_rows: DataFrame, changes: DataFrame, batch_id: int
    ) -> DataFrame:
        retractions = previous_rows.withColumn("weight", lit(-1))
        additions = get_active_rows(changes).withColumn("weight", lit(1))
        deltas = materialize(retractions.unionByName(additions))
        plans = self.book.plans.filter(build_pushdown_filter(deltas, "plan_id"))
        corrections = materialize(
            collections.compute_daily_collections(plans, deltas, col("weight"))
        )
        # A correction changes the rolling totals of later days, and recomputing those requires
        # the earlier days in their windows.
        date_ranges = corrections.groupBy("merchant_id").agg(
            F.min("paid_on").alias("first"),
            date_add(F.max("paid_on"), self.days).alias("end"),
        )
        paid_on = col("paid_on")
        merchant_filter = build_pushdown_filter(corrections, "merchant_id")

        def filter_recompute_range(df: DataFrame) -> DataFrame:
            in_range = (paid_on > date_sub("first", self.days)) & (paid_on < col("end"))
            return (
                df.join(date_ranges, "merchant_id")
                .filter(merchant_filter & in_range)
                .select(df.columns)
            )

        stored_daily = self.report.read(filter_recompute_range).select(
            corrections.columns
        )
        daily = collections.sum_by_merchant_day(stored_daily.unionByName(corrections))
        recomputed = collections.with_trailing_total(daily, self.days)
        change_columns = build_change_columns(
            lit(batch_id), deleted=col("payments") == 0
        )
        affected = recomputed.join(date_ranges, "merchant_id").filter(
            paid_on >= col("first")
        )
        return affected.select(*recomputed.columns, *change_columns)


class _IncrementalStreaks(_IncrementalReport):
    def __init__(self, tables: InputTables, output: OutputStore, length: int):
        defaults = tables.installments.filter(is_default())
        initial_ledger = defaults.select(_KEY, "plan_id", "installment_no", "status")
        super().__init__(
            tables, output, f"streaks_of_{length}", ["plan_id"], initial_ledger
        )
        self.length = length
        self.report.start_from(
            create_empty_df(
                tables.spark, "plan_id bigint, streak_before bigint, streak_now bigint"
            )
        )
        streaks = output.once(
            f"{self.name}/opening_streaks",
            lambda: cluster_for_write(
                materialize(find_longest_streaks(defaults)), ["plan_id"]
            ),
        )
        self.opening_streaks = streaks.select(
            "plan_id", col("length").alias("streak_before")
        )

    def revise(
        self, previous_rows: DataFrame, changes: DataFrame, batch_id: int
    ) -> DataFrame:
        affected_plans = materialize(
            previous_rows.select("plan_id").union(changes.select("plan_id")).distinct()
        )
        plan_filter = build_pushdown_filter(affected_plans, "plan_id")
        candidate_plans = materialize(
            affected_plans.join(
                self.opening_streaks.filter(plan_filter), "plan_id", "left"
            )
            .fillna(0, subset=["streak_before"])
            .filter(col("streak_before") < self.length)
        )

        def filter_candidates(df: DataFrame) -> DataFrame:
            return lookup(
                df.filter(plan_filter), candidate_plans, "plan_id", "left_semi"
            )

        streaks = find_longest_streaks(
            apply_latest_changes(self.ledger.read(filter_candidates), changes, _KEY)
        )
        streak_now = coalesce("length", lit(0))
        return candidate_plans.join(streaks, "plan_id", "left").select(
            "plan_id",
            "streak_before",
            streak_now.alias("streak_now"),
            *build_change_columns(lit(batch_id), deleted=streak_now < self.length),
        )


def rolling_collections_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    days: int = collections.ROLLING_DAYS,
) -> DataFrame:
    """Incrementally update the `rolling_collections` report from `installment_updates`.

    A bounced or corrected payment is retracted from the day it was previously counted on, and only
    the affected rolling windows are recomputed. Returns the current report.
    """
    report = _IncrementalCollections(
        InputTables(spark, data_dir), OutputStore(spark, output_dir), days
    )
    return collections.format_collections_report(report.follow(pace), days)


def missed_streak_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    length: int = STREAK_ALERT_LENGTH,
) -> DataFrame:
    """Monitor `installment_updates` for plans that reach `length` consecutive defaults.

    These are new collections cases; plans that already had such a streak in the initial snapshot
    are excluded. Returns one row per plan with its initial and current streak lengths. A payment
    that breaks the streak retracts the alert.
    """
    return _IncrementalStreaks(
        InputTables(spark, data_dir), OutputStore(spark, output_dir), length
    ).follow(pace)
