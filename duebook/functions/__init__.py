"""Column expressions. All use only built-in Spark functions and run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str


def to_column(value: ColumnLike) -> Column:
    """Return a Column given a Column or a column name, both of which Spark's built-ins accept."""
    return col(value) if isinstance(value, str) else value
