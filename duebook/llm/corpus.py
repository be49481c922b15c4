"""Corpus reader and column helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    make_valid_utf8,
    sequence,
)

from duebook.session import tune_session

# Rows are replicated in chunks of this size, so no single task generates all copies of a row.
_COPIES_PER_CHUNK = 1 << 12


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `<name>.parquet` from a corpus directory."""
    return tune_session(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def clean_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def explode_copies(df: DataFrame, key: str) -> DataFrame:
    """Replicate each materialized row `copies` times, replacing `copies` with a zero-based `copy`.

    To avoid skew, rows with many copies are first chunked and repartitioned by `key` and offset.
    """
    last_copy = col("copies") - 1
    single_chunk = df.filter(col("copies") <= _COPIES_PER_CHUNK).withColumn(
        "copy", lit(0)
    )
    multi_chunk = (
        df.filter(col("copies") > _COPIES_PER_CHUNK)
        .withColumn(
            "copy", explode(sequence(lit(0), last_copy, lit(_COPIES_PER_CHUNK)))
        )
        .repartition(get_shuffle_partitions(df), key, "copy")
    )
    indices = sequence("copy", least(col("copy") + _COPIES_PER_CHUNK - 1, last_copy))
    return (
        single_chunk.unionByName(multi_chunk)
        .withColumn("copy", explode(indices))
        .drop("copies")
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
