"""Small DataFrames built from literals, such as the rows of a run summary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame without the Python workers that `createDataFrame` starts on every read."""
    structs = array(*(struct(*map(lit, row)) for row in rows))
    typed_structs = structs.cast(f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(typed_structs))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema).limit(0)
