"""PII masking functions. Null and empty inputs return null."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, instr, lit, sha2, substr, substring, when

from duebook.functions import ColumnLike, to_column


def blank_to_null(text: ColumnLike) -> Column:
    """Convert empty strings to null. Whitespace-only strings are left unchanged."""
    return when(to_column(text) != "", to_column(text))


def salted_hash(text: ColumnLike, salt: Column | None = None) -> Column:
    """Return the lowercase hex SHA-256 of the value followed by the salt, usable as a join key."""
    value = blank_to_null(text)
    return sha2(value if salt is None else concat(value, salt), 256)


def mask_birth_date(text: ColumnLike) -> Column:
    """Truncate a birth date to January 1 of its year."""
    return concat(substring(blank_to_null(text), 1, 4), lit("-01-01"))


def mask_email(text: ColumnLike) -> Column:
    """Mask an email address, keeping the first character and, if there is an '@', the domain."""
    at_position = instr(text, "@")
    domain = when(at_position > 0, substr(to_column(text), at_position)).otherwise("")
    return concat(substring(blank_to_null(text), 1, 1), lit("***"), domain)
