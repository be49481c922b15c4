"""Change feed jobs: audit logging, audit checks, and CDC merges."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from duebook.operators.governance import audit, changes, seals
from duebook.operators.joins import union_all
from duebook.rules import AUDITED_TABLES, BURST_SECONDS, BURST_THRESHOLD
from duebook.session import run_concurrently, tune_session
from duebook.sources.book import InputTables
from duebook.sources.incremental import AppendOnlyLog, KeyedTable
from duebook.sources.schemas import get_key_column
from duebook.sources.scratch import materialize
from duebook.sources.stored import OutputStore


def _write_audit_log(output: OutputStore, feed_df: DataFrame) -> DataFrame:
    log = AppendOnlyLog(output, "audit_log", ["id"])
    entries_df = audit.build_audit_log(feed_df)
    log.append(entries_df)
    return log.read(entries_df)


def _quarantine_invalid_changes(
    output: OutputStore, feed_df: DataFrame, tables: Sequence[str]
) -> DataFrame:
    log = AppendOnlyLog(output, "unusable_writes", ["change_id"])
    rejected_df = changes.find_rejected_writes(feed_df, tables)
    log.append(rejected_df)
    return log.read(rejected_df)


def _merge_changes(
    output: OutputStore, inputs: InputTables, feed_df: DataFrame, table: str
) -> DataFrame:
    target_table = KeyedTable(output, f"current_{table}", [get_key_column(table)])
    target_table.start_from(inputs.table(table))
    target_table.merge(changes.extract_table_changes(feed_df, table))
    return target_table.read()


def audit_log(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Log the actor, time and operation of each write to a PII table, without the row values.

    The log is append-only and idempotent: each insert, update and delete in the feed is recorded
    once, even with duplicate deliveries or reruns. Returns the full log.
    """
    feed_df = InputTables(spark, data_dir).change_feed
    return _write_audit_log(OutputStore(spark, output_dir), feed_df).drop("log_date")


def audit_log_seals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    seals_dir: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Log audited writes by arrival date and seal each day with a hash-chained digest.

    The seals make the log tamper-evident. Days are sealed up to and including `through`, which
    defaults to the feed's last day; pass yesterday's date if today's writes are still arriving. Use
    a `seals_dir` that the log's writers cannot access. Returns all seals to date.
    """
    sealed_log = seals.SealedLog(OutputStore(spark, output_dir), seals_dir)
    sealed_log.extend(InputTables(spark, data_dir).change_feed, through)
    return sealed_log.seals.read()


def audit_tamper_check(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    seals_dir: str | None = None,
    trusted_digest: str | None = None,
) -> DataFrame:
    """Verify the log that `audit_log_seals` wrote to `data_dir` against its seals.

    Writes and returns `tamper_findings`: one row per seal, showing whether it was forged or its
    day's entries were removed, added or altered. `tamper_verdict` is 'pass' if all are intact.
    Detecting a truncated or rebuilt chain requires `trusted_digest`, a previously saved chain digest.
    """
    sealed_log = seals.SealedLog(OutputStore(tune_session(spark), data_dir), seals_dir)
    output = OutputStore(spark, output_dir)
    seals_df = sealed_log.seals.read()
    findings_df = output.publish(
        "tamper_findings", seals.verify_seals(sealed_log.entries(), seals_df)
    )
    trusted_seals_df = seals_df.filter(col("chain_digest") == trusted_digest)
    is_digest_missing = lit(trusted_digest is not None and trusted_seals_df.isEmpty())
    damaged_count = count_if(col("verdict") != seals.STATUS_INTACT)
    summary_df = findings_df.agg(
        count("*").alias("days_checked"),
        damaged_count.alias("days_damaged"),
        is_digest_missing.alias("trusted_digest_missing"),
        when((damaged_count > 0) | is_digest_missing, "fail")
        .otherwise("pass")
        .alias("verdict"),
    )
    output.publish("tamper_verdict", summary_df)
    return findings_df


def apply_customer_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored customers table.

    The latest write per customer wins, regardless of arrival order. Writes missing a key or row
    payload are quarantined in `unusable_writes`. Returns the `current_customers` table, including
    raw columns.
    """
    inputs = InputTables(spark, data_dir)
    output = OutputStore(spark, output_dir)
    feed_df = inputs.change_feed
    _quarantine_invalid_changes(output, feed_df, ["customers"])
    return _merge_changes(output, inputs, feed_df, "customers")


def apply_changes_audited(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into customers, merchants and instruments, with audit logging.

    The audit log is fully written before any merge, so every visible change has a log entry. Every
    step is idempotent. Returns one row per table reconciling its row counts before and after, with
    the number of writes logged and quarantined.
    """
    inputs = InputTables(spark, data_dir)
    output = OutputStore(spark, output_dir)
    # Reuse one DataFrame so the log and the merges see the same listing of feed files.
    feed_df = inputs.change_feed
    audit_log_df = _write_audit_log(output, feed_df)
    rejected_df = _quarantine_invalid_changes(output, feed_df, AUDITED_TABLES)

    def merge_and_reconcile(table: str) -> DataFrame:
        merged_df = _merge_changes(output, inputs, feed_df, table)
        changes_df = changes.extract_table_changes(feed_df, table)
        row_counts_df = changes.reconcile_row_counts(
            inputs.table(table), merged_df, changes_df, get_key_column(table)
        )
        return row_counts_df.select(lit(table).alias("table_name"), "*")

    report_df = union_all(
        run_concurrently(spark, merge_and_reconcile, AUDITED_TABLES).values()
    )
    for count_col, writes_df in {
        "writes_logged": audit_log_df,
        "writes_unusable": rejected_df,
    }.items():
        write_counts_df = (
            writes_df.groupBy("target_table").count().toDF("table_name", count_col)
        )
        report_df = report_df.join(write_counts_df, "table_name", "left")
    return report_df.fillna(0)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive customer changes by diffing two snapshots, for when no change feed is available.

    Returns one row per customer inserted, deleted or updated since `customers_prior`, with the
    changed column names but no values. Changes reverted between snapshots are not detected.
    """
    inputs = InputTables(spark, data_dir)
    return changes.diff_snapshots(
        inputs.table("customers_prior"), inputs.customers, "customer_id"
    )


def customer_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's credit limit, risk band and status.

    The input snapshot holds only current state, which cannot justify a past decision. Returns one
    row per version, numbered per customer. `valid_from` is null for the snapshot version, and
    `valid_to` is null for a version that is still current.
    """
    inputs = InputTables(spark, data_dir)
    changes_df = changes.extract_table_changes(inputs.change_feed, "customers")
    history_df = changes.build_scd2_history(inputs.customers, changes_df, "customer_id")
    return OutputStore(spark, output_dir).publish("customer_history", history_df)


def update_burst_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = BURST_THRESHOLD,
    seconds: int = BURST_SECONDS,
) -> DataFrame:
    """Flag bursts of customer profile updates by a single actor.

    Bursts can indicate a hijacked session or a runaway script. Returns each update at which its
    actor had updated more than `threshold` distinct customers in the trailing `seconds`. Unlike the
    fixed windows of `update_burst_stream`, this rolling window detects every burst.
    """
    return audit.detect_update_bursts(
        InputTables(spark, data_dir).change_feed, threshold, seconds
    )


def burst_containments(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = BURST_THRESHOLD,
    seconds: int = BURST_SECONDS,
) -> DataFrame:
    """Sessionize the alerts from `update_burst_alerts` into one incident per burst.

    An actor's session only needs to be revoked once per burst. Returns one row per actor and
    incident, with the first alert time (when the session should have been revoked), the last alert
    time, the number of flagged updates and the peak customer count.
    """
    alerts_df = audit.detect_update_bursts(
        InputTables(spark, data_dir).change_feed, threshold, seconds
    )
    return audit.sessionize_alerts(alerts_df, seconds)


def audit_ticket_reconciliation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Check whether each write to a PII table was authorized by a change ticket.

    The ticket must exist, be approved, be valid at the time of the write and cover the table.
    Returns one row per write, whose `finding` is the first failed check or 'covered'. Failures are
    written to `ticket_exceptions` for auditors.
    """
    inputs = InputTables(spark, data_dir)
    findings_df = materialize(
        audit.check_ticket_coverage(inputs.change_feed, inputs.table("change_tickets"))
    )
    exceptions_df = findings_df.filter(col("finding") != "covered")
    OutputStore(spark, output_dir).publish("ticket_exceptions", exceptions_df)
    return findings_df


def audit_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the change feed's `change_id` sequence.

    A gap may indicate writes missing from the audit log. Returns one row per gap with its first and
    last missing id and its length. An empty result means the sequence is contiguous.
    """
    return audit.find_sequence_gaps(
        InputTables(spark, data_dir).change_feed, "change_id"
    )


def audit_review_sample(
    spark: SparkSession, data_dir: str, *, per_stratum: int = audit.SAMPLE_PER_STRATUM
) -> DataFrame:
    """Sample `per_stratum` audited writes per table and operation for manual review.

    Sampling depends only on a hash of the change id, so auditors can reproduce it. Returns the
    sampled writes, each with a `weight` equal to the number of writes it represents.
    """
    return audit.stratified_sample(
        InputTables(spark, data_dir).change_feed, per_stratum
    )
