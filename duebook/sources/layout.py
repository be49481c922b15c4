"""Parquet file layout and predicate pushdown helpers for data skipping.

Rows are range-partitioned and sorted, so min/max statistics let a lookup skip nearly all files and
row groups. Unlike hash bucketing, range partitioning lets a hot key span many files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

# Push down keys from at most this many rows. More would touch most files anyway.
_MAX_PUSHDOWN_KEYS = 256


def cluster_for_write(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort by `order`. End `order` with a unique column to split hot keys."""
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def build_pushdown_filter(df: DataFrame, key_column: str) -> Column:
    """Build a data-skipping predicate that matches at least the `key_column` values in `df`.

    Uses ORed equalities: Parquet checks each separately, but an IN list only by its min and max.
    """
    keys = df.select(key_column).take(_MAX_PUSHDOWN_KEYS + 1)
    if not 0 < len(keys) <= _MAX_PUSHDOWN_KEYS:
        return lit(bool(keys))
    conditions = [col(key_column) == key for (key,) in set(keys)]
    while len(conditions) > 1:
        conditions = [*conditions[2:], conditions[0] | conditions[1]]
    return conditions[0]
