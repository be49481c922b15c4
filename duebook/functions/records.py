"""Strict parsing of a single CSV record stored in a string column.

Spark's built-in CSV functions repair stray quotes and accept numbers such as 'NaN' or ' 7'. Such
input must be rejected, so records and numbers are validated against strict regular expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType

from duebook.functions import ColumnLike, to_column

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas. Possessive
# quantifiers keep matching linear and prevent stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def _unquote(field: Column) -> Column:
    inner = substring(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def is_well_formed(line: Column) -> Column:
    """Check whether every quote in the line opens a field, closes it or is escaped inside it."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def split_record(line: ColumnLike) -> Column:
    """Split a CSV line into unquoted field values; null if it has a stray or unclosed quote."""
    line = to_column(line)
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    without_quotes = when(~line.contains('"'), split(line, ","))
    return without_quotes.when(is_well_formed(line), transform(fields, _unquote))


def is_number(text: Column, data_type: DataType) -> Column:
    """Check for a plain ASCII number that fits the type. Only doubles may have a decimal point."""
    pattern = (
        _DECIMAL_PATTERN if isinstance(data_type, DoubleType) else _INTEGER_PATTERN
    )
    return text.rlike(pattern) & text.try_cast(data_type).isNotNull()
