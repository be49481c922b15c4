"""Change data capture (CDC): extract changes from feeds, reconcile tables and build SCD2 history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    equal_null,
    inline,
    lit,
    struct,
    when,
)

from duebook.operators.joins import union_all
from duebook.operators.ordering import SlicedGroups
from duebook.rules import WRITE_OPERATIONS
from duebook.sources.incremental import (
    DELETED_COLUMN,
    VERSION_COLUMN,
    build_change_columns,
)
from duebook.sources.schemas import CHANGE_FEED, INSTALLMENTS, SCHEMAS
from duebook.sources.scratch import materialize

# The change feed column that holds the row payload for each table.
ROW_COLUMNS = {
    "customers": "customer_row",
    "merchants": "merchant_row",
    "payment_instruments": "instrument_row",
}
TRACKED_COLUMNS = ("credit_limit_usd", "risk_band", "status")


def _is_delete() -> Column:
    return col("operation") == "DELETE"


def _is_write_to(table: str) -> Column:
    return (col("target_table") == table) & col("operation").isin(*WRITE_OPERATIONS)


def _id_columns(table: str) -> list[str]:
    """Return the table's columns outside the row payload: its primary key and any owner key."""
    payload_columns = CHANGE_FEED[ROW_COLUMNS[table]].dataType.names
    return [name for name in SCHEMAS[table].names if name not in payload_columns]


def _rejection_reason(table: str) -> Column:
    """Return the reason a write to the table is rejected, or null if it is valid."""
    key, *owner_keys = _id_columns(table)
    reason = (
        when(col(key).isNull(), "missing_key")
        .when(_is_delete(), None)
        .when(col(ROW_COLUMNS[table]).isNull(), "missing_row")
    )
    for owner_key in owner_keys:
        reason = reason.when(col(owner_key).isNull(), "missing_owner")
    return reason


def extract_table_changes(feed: DataFrame, table: str) -> DataFrame:
    """Return a table's valid writes as rows with `build_change_columns`. Supports streaming."""
    return feed.filter(_is_write_to(table) & _rejection_reason(table).isNull()).select(
        *_id_columns(table),
        f"{ROW_COLUMNS[table]}.*",
        *build_change_columns("change_id", "changed_at", _is_delete()),
    )


def find_rejected_writes(feed: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Return invalid writes with their rejection `reason`, excluding the row payload."""
    reason = coalesce(
        *(when(_is_write_to(table), _rejection_reason(table)) for table in tables)
    )
    return feed.select(
        "change_id",
        "changed_at",
        "actor",
        "target_table",
        "operation",
        reason.alias("reason"),
        col("changed_at").cast("date").alias("log_date"),
    ).filter(col("reason").isNotNull())


def extract_ledger_changes(updates: DataFrame) -> DataFrame:
    """Return ledger updates as installments with `build_change_columns`. Supports streaming."""
    return updates.filter(col("operation").isin(*WRITE_OPERATIONS)).select(
        *INSTALLMENTS.names,
        *build_change_columns("update_id", "posted_at", _is_delete()),
    )


def reconcile_row_counts(
    before: DataFrame, after: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Return one row of key counts: before, added, replaced, removed and after `changes`."""
    sides = {"was": before, "is": after, "written": changes}
    tagged_keys = union_all(
        df.select(key, lit(side).alias("side")) for side, df in sides.items()
    )
    key_flags = tagged_keys.groupBy(key).agg(
        *(bool_or(col("side") == side).alias(side) for side in sides)
    )
    in_before, in_after = col("was"), col("is")
    return key_flags.agg(
        count_if(in_before).alias("rows_before"),
        count_if(~in_before & in_after).alias("rows_added"),
        count_if(in_before & in_after & col("written")).alias("rows_replaced"),
        count_if(in_before & ~in_after).alias("rows_removed"),
        count_if(in_after).alias("rows_after"),
    )


def has_same_rows(
    left: DataFrame, right: DataFrame, repartition_by: str | None = None
) -> bool:
    """Return whether both DataFrames have the same rows, counting duplicates and ignoring order.

    Partial aggregation before the shuffle is wasted on mostly unique rows. For such data, set
    `repartition_by` to a column without skew so that rows are aggregated only after the shuffle.
    """
    aliases = {name: f"column_{index}" for index, name in enumerate(left.columns)}
    signed = union_all(
        df.select(*aliases, lit(sign)).toDF(*aliases.values(), "sign")
        for df, sign in ((left, 1), (right, -1))
    )
    if repartition_by:
        signed = signed.repartition(aliases[repartition_by])
    count_diffs = signed.groupBy(*aliases.values()).agg(F.sum("sign").alias("surplus"))
    return count_diffs.filter(col("surplus") != 0).isEmpty()


def diff_snapshots(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return each changed key with its `operation` and, for updates, its `changed_columns`."""
    value_columns = [name for name in after.columns if name != key]
    old = before.select(key, struct(*value_columns).alias("old"))
    new = after.select(key, struct(*value_columns).alias("new"))
    changed_columns = concat_ws(
        ",",
        *(
            when(~equal_null(f"old.{name}", f"new.{name}"), name)
            for name in value_columns
        ),
    )
    in_both = col("old").isNotNull() & col("new").isNotNull()
    operation = (
        when(in_both, "UPDATE").when(col("old").isNull(), "INSERT").otherwise("DELETE")
    )
    changed_rows = old.join(new, key, "full").filter(~equal_null("old", "new"))
    return changed_rows.select(
        key,
        operation.alias("operation"),
        when(in_both, changed_columns).alias("changed_columns"),
    )


def _versions(
    snapshot: DataFrame, changes: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Order each key's initial row and changes, then pair each version's start and end events."""
    state = struct(
        col(DELETED_COLUMN),
        when(~col(DELETED_COLUMN), struct(*tracked_columns)).alias("values"),
    )
    initial_rows = snapshot.withColumn(DELETED_COLUMN, lit(False))
    # Identical changes cannot be split across slices, so deduplicate them before the shuffle.
    distinct_changes = changes.select(
        key, *tracked_columns, VERSION_COLUMN, DELETED_COLUMN
    ).distinct()
    events = initial_rows.unionByName(
        distinct_changes, allowMissingColumns=True
    ).select(key, VERSION_COLUMN, state.alias("state"))
    has_changed = ~col("state.values").eqNullSafe(col("earlier.values"))
    opens_version = has_changed & col("state.values").isNotNull()
    closes_version = has_changed & col("earlier.values").isNotNull()
    numbered = (
        SlicedGroups.by_sampling(events, [key], [VERSION_COLUMN])
        .with_previous("earlier", "state")
        .with_running_total("opened", opens_version.cast("int"))
        .rows
    )

    def build_boundary(version_no: Column, is_start: bool) -> Column:
        return struct(version_no, lit(is_start)).cast(
            "struct<version_no:int,is_start:boolean>"
        )

    boundaries = array_compact(
        array(
            when(opens_version, build_boundary(col("opened"), True)),
            when(
                closes_version,
                build_boundary(col("opened") - opens_version.cast("int"), False),
            ),
        )
    )
    is_start = col("is_start")
    event_time = col(f"{VERSION_COLUMN}.at")
    return (
        numbered.select("*", inline(boundaries))
        .groupBy(key, "version_no")
        .agg(
            F.max(when(is_start, col("state.values"))).alias("values"),
            F.max(when(is_start, event_time)).alias("valid_from"),
            F.max(when(~is_start, event_time)).alias("valid_to"),
        )
        .select(key, "version_no", "values.*", "valid_from", "valid_to")
    )


def build_scd2_history(
    snapshot: DataFrame,
    changes: DataFrame,
    key: str,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Build SCD2 history of the tracked columns, with `version_no`, `valid_from` and `valid_to`.

    `snapshot` provides the initial versions, whose `valid_from` is null. A change that leaves the
    tracked values unchanged opens no version, and a delete only closes one. Rows without changes,
    usually the majority, bypass the sort.
    """
    initial_rows = snapshot.select(key, *tracked_columns)
    changed_keys = materialize(changes.select(key).distinct())
    unchanged_rows = initial_rows.join(changed_keys, key, "left_anti").withColumn(
        "version_no", lit(1)
    )
    versions = _versions(
        initial_rows.join(changed_keys, key, "left_semi"), changes, key, tracked_columns
    )
    return versions.unionByName(unchanged_rows, allowMissingColumns=True)
