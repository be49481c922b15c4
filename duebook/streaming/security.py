"""Streaming jobs that maintain the audit log and security alerts from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, timestamp_micros, unix_seconds

from duebook.functions.dates import epoch_micros, from_epoch_seconds
from duebook.operators.governance import audit
from duebook.rules import (
    BURST_SECONDS,
    BURST_THRESHOLD,
    NIGHT_END_HOUR,
    NIGHT_START_HOUR,
)
from duebook.sources.book import InputTables
from duebook.sources.incremental import AppendOnlyLog, KeyedTable, build_change_columns
from duebook.sources.literals import create_empty_df
from duebook.sources.stored import OutputStore
from duebook.streaming.feeds import (
    AVAILABLE_NOW,
    TriggerConfig,
    consume_stream,
    read_feed,
)

# Burst windows slide by WINDOW_STEP seconds. Updates delayed beyond ALLOWED_DELAY are ignored.
WINDOW_STEP = 10
ALLOWED_DELAY = "2 minutes"


def _append_stream_to_log(
    entries: DataFrame, output: OutputStore, name: str, key: str, pace: TriggerConfig
) -> DataFrame:
    """Append the stream to a log. The log deduplicates by key, so no row is dropped as late."""
    log = AppendOnlyLog(output, name, [key])
    consume_stream(entries, lambda batch, _: log.append(batch), output, name, pace)
    return log.read(entries)


def audit_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append writes from the change feed to the audit log as they arrive.

    Logging a write promptly leaves less opportunity to conceal it. Each write is appended exactly
    once to its date partition, even if it arrives late or is redelivered. Returns the full log.
    """
    entries = audit.build_audit_log(
        read_feed(InputTables(spark, data_dir), "change_feed", pace)
    )
    return _append_stream_to_log(
        entries, OutputStore(spark, output_dir), "audit_log", "id", pace
    )


def off_hours_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    start_hour: int = NIGHT_START_HOUR,
    end_hour: int = NIGHT_END_HOUR,
) -> DataFrame:
    """Log an alert for each off-hours write to personal data.

    Off-hours run from `start_hour` (inclusive) to `end_hour` (exclusive), based on event time
    rather than arrival time. No actor is exempt. Returns all alerts so far.
    """
    feed = read_feed(InputTables(spark, data_dir), "change_feed", pace)
    alerts = audit.filter_night_writes(feed, start_hour, end_hour)
    output = OutputStore(spark, output_dir)
    return _append_stream_to_log(
        alerts, output, "off_hours_alerts", "change_id", pace
    ).drop("log_date")


def _count_customers_per_window(
    feed: DataFrame, seconds: int, forget_after_days: int | None
) -> DataFrame:
    """Compute the exact distinct customer count per actor and window, excluding late updates.

    The state store holds one small row per customer and window rather than a set per window, so a
    hot actor is spread across all state partitions. Counts are pre-aggregated before the shuffle.
    """
    deadline = col("changed_at") + expr(f"INTERVAL {ALLOWED_DELAY}")
    updates = audit.filter_profile_updates(feed).filter(col("received_at") <= deadline)
    events = updates.withColumn("instant", timestamp_micros(epoch_micros("changed_at")))
    if forget_after_days is not None:
        events = events.withWatermark("instant", f"{forget_after_days} days")
    window = F.window("instant", f"{seconds} seconds", f"{WINDOW_STEP} seconds")
    return (
        events.select("actor", window, "customer_id")
        .dropDuplicates()
        .groupBy("actor", "window")
        .count()
        .select("actor", from_epoch_seconds(unix_seconds("window.start")), "count")
        .toDF("actor", "window_start", "customers_updated")
    )


def update_burst_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    threshold: int = BURST_THRESHOLD,
    seconds: int = BURST_SECONDS,
    forget_after_days: int | None = None,
) -> DataFrame:
    """Monitor the change feed for actors who update customer profiles in bulk.

    Windows are `seconds` long (at least ten) and slide every ten seconds. A window raises an alert
    as soon as it exceeds `threshold` distinct customers. Updates that arrive over two minutes late
    are left to `update_burst_alerts`; all others are counted regardless of file order or batching.
    Returns one row per actor and window with the latest count.

    To guarantee this, Spark's state store retains every window. `forget_after_days` sets a
    watermark that evicts older windows and drops their updates. Use it only if file delays and
    clock skew always stay below that limit.
    """
    output = OutputStore(spark, output_dir)
    feed = read_feed(InputTables(spark, data_dir), "change_feed", pace)
    counts = _count_customers_per_window(feed, seconds, forget_after_days)
    bursts = counts.filter(col("customers_updated") > threshold)
    alerts = KeyedTable(output, "burst_alerts", ["actor", "window_start"])

    def upsert_alerts(batch: DataFrame, _: int) -> None:
        if not batch.isEmpty():
            # A window's count increases monotonically, so it serves as the alert's version.
            alerts.merge(batch.select("*", *build_change_columns("customers_updated")))

    consume_stream(bursts, upsert_alerts, output, "burst_windows", pace, mode="update")
    return alerts.read() if alerts.exists() else create_empty_df(spark, bursts.schema)
