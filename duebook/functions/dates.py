"""Date strings, month arithmetic and timestamp conversions that ignore the session time zone."""

from string import digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    last_day,
    lit,
    locate,
    make_date,
    month,
    substring,
    when,
    year,
)

from duebook.functions import ColumnLike, to_column

MICROS_PER_SECOND = 1_000_000

_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def matches_date_format(text: ColumnLike) -> Column:
    """Check whether the string matches YYYY-MM-DD exactly, even if it is not a valid date."""
    return to_column(text).rlike(_ISO_DATE_PATTERN)


def parse_validated_date(text: ColumnLike) -> Column:
    """Parse a string that has already passed `is_date`, without revalidating every row."""
    return to_column(text).try_cast("date")


def is_date(text: ColumnLike) -> Column:
    """Check whether the string is a valid date in years 1 to 9999, in strict YYYY-MM-DD format."""
    text = to_column(text)
    # The cast validates the remaining digits, which avoids the much slower `matches_date_format`.
    has_dashes = (locate("-", text) == 5) & (locate("-", text, 6) == 8)
    ends_with_day = substring(text, 10, 2).isin(*digits)
    return (
        (text >= "0001")
        & has_dashes
        & ends_with_day
        & parse_validated_date(text).isNotNull()
    )


def parse_date(text: ColumnLike) -> Column:
    """Parse a date string, returning null if it fails `is_date`."""
    return when(is_date(text), parse_validated_date(text))


def month_label(text: ColumnLike) -> Column:
    """Return the YYYY-MM prefix of a string that has passed `is_date`."""
    return substring(text, 1, 7)


def month_index(date_col: ColumnLike) -> Column:
    """Return the date's sequential month index, so that differences count calendar months."""
    return year(date_col) * 12 + month(date_col) - 1


def month_end(index: ColumnLike) -> Column:
    """Return the last day of the month with the given `month_index`."""
    index = to_column(index)
    return last_day(make_date((index / 12).cast("int"), index % 12 + 1, lit(1)))


def epoch_micros(instant: ColumnLike) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds, treating it as UTC in any session."""
    seconds = (to_column(instant) - expr(_EPOCH)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def from_epoch_seconds(seconds: ColumnLike) -> Column:
    """Convert whole seconds since the Unix epoch to a TIMESTAMP_NTZ."""
    return expr(_EPOCH) + expr("INTERVAL '1' SECOND") * to_column(seconds)
