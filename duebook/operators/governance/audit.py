"""Audit logging, authorization checks and anomaly detection for writes to personal data.

Change feed rows with the same change_id are duplicates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hour,
    inline,
    lag,
    least,
    lit,
    pmod,
    row_number,
    sha2,
    shiftright,
    stack,
    when,
)

from duebook.functions.dates import MICROS_PER_SECOND, epoch_micros
from duebook.functions.numbers import floor_to_multiple
from duebook.operators.joins import ReusableJoinSide, lookup
from duebook.operators.ordering import SlicedGroups, find_runs_by_block
from duebook.rules import (
    AUDITED_TABLES,
    BURST_SECONDS,
    BURST_THRESHOLD,
    DEFAULT_ACTOR,
    NIGHT_END_HOUR,
    NIGHT_START_HOUR,
    WRITE_OPERATIONS,
)
from duebook.sources.scratch import materialize

SAMPLE_PER_STRATUM = 25

# Burst detection computes its running total in slices of 2**_SLICE_BITS microseconds.
_SLICE_BITS = 18


def _actor() -> Column:
    return coalesce("actor", lit(DEFAULT_ACTOR)).alias("actor")


def filter_audited_writes(feed: DataFrame) -> DataFrame:
    """Filter the feed to writes, including attempted ones, on tables containing personal data."""
    is_audited = col("target_table").isin(*AUDITED_TABLES)
    return feed.filter(is_audited & col("operation").isin(*WRITE_OPERATIONS))


def build_audit_log(feed: DataFrame, date_col: str = "changed_at") -> DataFrame:
    """Build one log entry per audited feed row, omitting written values. Supports streaming."""
    return filter_audited_writes(feed).select(
        col("change_id").alias("id"),
        col("changed_at").alias("action_timestamp"),
        "target_table",
        "operation",
        _actor(),
        col(date_col).cast("date").alias("log_date"),
    )


def filter_night_writes(
    feed: DataFrame, start_hour: int = NIGHT_START_HOUR, end_hour: int = NIGHT_END_HOUR
) -> DataFrame:
    """Return audited writes from `start_hour` until `end_hour` (exclusive). Supports streaming."""
    hours_since_start = pmod(hour("changed_at") - start_hour, lit(24))
    return (
        filter_audited_writes(feed)
        .filter(hours_since_start < (end_hour - start_hour) % 24)
        .select(
            "change_id",
            "changed_at",
            _actor(),
            "target_table",
            "operation",
            col("changed_at").cast("date").alias("log_date"),
        )
    )


def filter_profile_updates(feed: DataFrame) -> DataFrame:
    """Return updates to `customers` that have a non-null `customer_id`. Supports streaming."""
    is_update = (col("target_table") == "customers") & (col("operation") == "UPDATE")
    return feed.filter(is_update & col("customer_id").isNotNull()).select(
        "change_id", _actor(), "changed_at", "received_at", "customer_id"
    )


def _filter_burst_candidates(
    updates: DataFrame, window_micros: int, threshold: int
) -> DataFrame:
    """Prune updates that can neither trigger an alert nor count towards one.

    Updates are bucketed into periods of `window_micros`. A trailing window overlaps at most two
    periods, so it can exceed the threshold only if their combined count does, which is rare.
    """
    period = col("period")
    bucketed = updates.withColumn("period", floor_to_multiple("instant", window_micros))
    over_threshold = (
        bucketed.select(
            "actor", explode(array(period, period + window_micros)).alias("period")
        )
        .groupBy("actor", "period")
        .count()
        .filter(col("count") > threshold)
    )
    candidate_keys = over_threshold.select(
        "actor", explode(array(period - window_micros, period)).alias("period")
    )
    return (
        ReusableJoinSide(candidate_keys)
        .prefilter(bucketed, ["actor", "period"])
        .drop("period")
    )


def _window_membership_deltas(updates: DataFrame, window_micros: int) -> DataFrame:
    """Emit a `step` of +1 or -1 whenever a customer enters or leaves an actor's trailing window.

    Time is bucketed into periods of `window_micros`, and the count restarts at zero in each. Within
    a period, a customer is counted until their last update from the previous period expires, and
    from their first update in the current period onwards.
    """
    event_time = col("instant")
    period = floor_to_multiple(event_time, window_micros)
    null_time = lit(None).cast("long")
    events = stack(
        lit(2),
        *(period, event_time, null_time),
        *(period + window_micros, null_time, event_time + window_micros),
    )
    memberships = (
        updates.select(
            "actor", "customer_id", events.alias("period", "enters", "leaves")
        )
        .groupBy("actor", "period", "customer_id")
        .agg(F.min("enters").alias("enters"), F.max("leaves").alias("leaves"))
    )
    entry_time = col("enters")
    exit_time = col("leaves")
    has_gap = coalesce(exit_time < entry_time, lit(True))
    deltas = stack(
        lit(3),
        *(when(exit_time.isNotNull(), col("period")), lit(1)),
        *(when(has_gap, exit_time), lit(-1)),
        *(when(has_gap, entry_time), lit(1)),
    )
    return memberships.select("actor", deltas.alias("instant", "step")).filter(
        event_time.isNotNull()
    )


def detect_update_bursts(
    feed: DataFrame,
    threshold: int = BURST_THRESHOLD,
    window_seconds: int = BURST_SECONDS,
) -> DataFrame:
    """Return updates whose actor changed more than `threshold` customers in the trailing window.

    The distinct count is exact and computed as a running sum, without collecting customer sets.
    """
    if window_seconds < 1:
        raise ValueError("The time span must be at least one second.")
    window_micros = window_seconds * MICROS_PER_SECOND
    timestamped = filter_profile_updates(feed).withColumn(
        "instant", epoch_micros("changed_at")
    )
    updates = materialize(
        _filter_burst_candidates(timestamped, window_micros, threshold).distinct()
    )
    query_points = updates.select("actor", "instant", lit(0).alias("step"))
    timeline = materialize(
        query_points.unionByName(_window_membership_deltas(updates, window_micros))
        .groupBy(
            "actor",
            floor_to_multiple("instant", window_micros).alias("period"),
            "instant",
        )
        .agg(F.sum("step").alias("step"))
    )
    slice_id = shiftright("instant", _SLICE_BITS)
    over_threshold = (
        SlicedGroups.by_value(timeline, ["actor", "period"], ["instant"], slice_id)
        .with_running_total("customers_updated", "step")
        .rows.filter(col("customers_updated") > threshold)
    )
    alerts = lookup(updates, over_threshold, ["instant", "actor"])
    return alerts.select("change_id", "actor", "changed_at", "customers_updated")


def sessionize_alerts(alerts: DataFrame, gap_seconds: int = BURST_SECONDS) -> DataFrame:
    """Group the alerts from `detect_update_bursts` into sessions per actor.

    A session ends after `gap_seconds` without an alert. Alerts are pre-aggregated into periods of
    that length, within which no session can end, so each actor's window partition holds one row
    per period regardless of alert volume.
    """
    gap_micros = gap_seconds * MICROS_PER_SECOND
    periods = alerts.groupBy(
        "actor", floor_to_multiple(epoch_micros("changed_at"), gap_micros)
    ).agg(
        F.min("changed_at").alias("first"),
        F.max("changed_at").alias("last"),
        count("*").alias("alerts"),
        F.max("customers_updated").alias("peak"),
    )
    actor_window = Window.partitionBy("actor").orderBy("first")
    idle_micros = epoch_micros("first") - epoch_micros(lag("last").over(actor_window))
    return (
        periods.withColumn("follows_pause", idle_micros >= gap_micros)
        .withColumn("episode", count_if("follows_pause").over(actor_window))
        .groupBy("actor", "episode")
        .agg(
            F.min("first").alias("revoke_at"),
            F.max("last").alias("last_alert_at"),
            F.sum("alerts").alias("alerted_updates"),
            F.max("peak").alias("peak_customers"),
        )
        .drop("episode")
    )


def check_ticket_coverage(feed: DataFrame, tickets: DataFrame) -> DataFrame:
    """Label each audited write with the first ticket check it fails, or 'covered' if all pass."""
    writes = filter_audited_writes(feed).select(
        "change_id", "changed_at", "target_table", "ticket_id"
    )
    changed_at = col("changed_at")
    finding = (
        when(col("ticket_id").isNull(), "no_ticket")
        .when(col("is_known").isNull(), "unknown_ticket")
        .when(~col("status").eqNullSafe("approved"), "not_approved")
        .when(
            (changed_at < col("valid_from")) | (changed_at >= col("valid_to")),
            "outside_period",
        )
        .when(array_contains("covered_tables", col("target_table")), "covered")
        .otherwise("table_not_covered")
    )
    known_tickets = tickets.withColumn("is_known", lit(True))
    return lookup(writes.distinct(), known_tickets, "ticket_id", "left").select(
        "change_id", "target_table", "ticket_id", finding.alias("finding")
    )


def find_sequence_gaps(df: DataFrame, sequence_col: str) -> DataFrame:
    """Return each range of missing integers between the minimum and maximum of `sequence_col`."""
    runs = find_runs_by_block(df, [], sequence_col).select(inline("runs"))
    ordered_runs = SlicedGroups.by_sampling(runs, [], ["first"]).with_previous(
        "before", "last"
    )
    gap_start = col("before") + 1
    gap_end = col("first") - 1
    return ordered_runs.rows.filter(gap_start < col("first")).select(
        gap_start.alias("first_missing_id"),
        gap_end.alias("last_missing_id"),
        (gap_end - gap_start + 1).alias("missing_count"),
    )


def stratified_sample(
    feed: DataFrame, per_stratum: int = SAMPLE_PER_STRATUM
) -> DataFrame:
    """Sample audited writes per table and operation, and attach sampling weights.

    Selects the writes whose ids have the lowest SHA-256 digests. For small samples, Spark applies
    the window group limit in each task before the shuffle. Larger samples are ranked in slices so
    that no single task has to process a whole stratum.
    """
    strata_cols = ["target_table", "operation"]
    digest = sha2(col("change_id").cast("string"), 256)
    writes = filter_audited_writes(feed).select("change_id", *strata_cols).distinct()
    group_limit = int(
        feed.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if per_stratum <= group_limit:
        digest_window = Window.partitionBy(*strata_cols).orderBy(digest)
        ranked = writes.withColumn("draw", row_number().over(digest_window))
    else:
        sliced = SlicedGroups.by_sampling(
            writes.withColumn("digest", digest), strata_cols, ["digest"]
        )
        ranked = sliced.with_running_total("draw", lit(1)).rows
    sizes = writes.groupBy(*strata_cols).agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return (
        ranked.filter(col("draw") <= per_stratum)
        .join(sizes, strata_cols)
        .select("change_id", *strata_cols, "stratum_size", weight.alias("weight"))
    )
