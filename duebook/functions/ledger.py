"""Column expressions that classify ledger rows."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from duebook.functions import ColumnLike, to_column
from duebook.functions.dates import is_date
from duebook.rules import DEFAULT_STATUSES


def is_default() -> Column:
    """Check whether the installment's status counts as a credit default."""
    return col("status").isin(*DEFAULT_STATUSES)


def is_due(as_of: date) -> Column:
    """Check whether the installment has a valid due date on or before `as_of`.

    Valid date strings sort chronologically, and a string comparison is pushed down to Parquet.
    """
    return (col("due_date") <= as_of.isoformat()) & is_date("due_date")


def is_unpaid() -> Column:
    """Check whether `paid_date` is missing, which the ledger stores as null or an empty string."""
    return col("paid_date").isNull() | (col("paid_date") == "")


def past_due_bucket(days: ColumnLike) -> Column:
    """Return the aging bucket for a number of days past due."""
    days = to_column(days)
    return (
        when(days <= 0, "current")
        .when(days <= 30, "1-30")
        .when(days <= 60, "31-60")
        .when(days <= 90, "61-90")
        .when(days > 90, "91+")
    )
