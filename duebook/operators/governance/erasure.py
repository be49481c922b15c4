"""Erase deleted customers' personal data from every table that contains it."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from duebook.operators.governance.changes import extract_table_changes
from duebook.operators.joins import lookup
from duebook.sources.incremental import (
    DELETED_COLUMN,
    VERSION_COLUMN,
    get_latest_changes,
)

# Columns to set to null in each table. An empty tuple means the whole row is deleted.
ERASED_COLUMNS = {
    "customers": (),
    "customers_prior": (),
    "payment_instruments": (),
    "change_feed": ("customer_row", "instrument_row"),
    "review_decisions": ("note",),
}


class IncompleteErasureError(RuntimeError):
    """Raised when stored files still contain an erased customer's data."""


def find_erased_customers(feed: DataFrame) -> DataFrame:
    """Return each `customer_id` whose latest valid change is a delete."""
    changes = extract_table_changes(feed, "customers").select(
        "customer_id", VERSION_COLUMN, DELETED_COLUMN
    )
    return (
        get_latest_changes(changes, ["customer_id"])
        .filter(col(DELETED_COLUMN))
        .select("customer_id")
    )


def _has_personal_data(table: str) -> Column:
    not_null_checks = [col(name).isNotNull() for name in ERASED_COLUMNS[table]]
    return reduce(operator.or_, not_null_checks or [lit(True)])


def count_rows_to_erase(
    df: DataFrame, table: str, erased_customers: DataFrame
) -> DataFrame:
    """Count the rows that `erase_personal_data` would modify or delete for each customer.

    Returns `customer_id`, `table_name` and `rows_erased`.
    """
    affected_rows = lookup(
        df.filter(_has_personal_data(table)),
        erased_customers,
        "customer_id",
        "left_semi",
    )
    return affected_rows.groupBy("customer_id").agg(
        lit(table).alias("table_name"), count("*").alias("rows_erased")
    )


def erase_personal_data(
    df: DataFrame, table: str, erased_customers: DataFrame
) -> DataFrame:
    """Remove the erased customers' personal data, leaving the rest of the table unchanged."""
    if not ERASED_COLUMNS[table]:
        return lookup(df, erased_customers, "customer_id", "left_anti").select(
            df.columns
        )
    flagged = lookup(
        df, erased_customers.withColumn("erased", lit(True)), "customer_id", "left"
    )
    is_retained = col("erased").isNull()
    redacted_columns = {
        name: when(is_retained, col(name)) for name in ERASED_COLUMNS[table]
    }
    return flagged.withColumns(redacted_columns).select(df.columns)
