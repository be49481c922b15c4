"""Helpers for running vectorized Arrow and NumPy code on executors in size-limited batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Mapping
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.llm.arrays import bounded_slices
from duebook.llm.corpus import get_shuffle_partitions, clean_text
from duebook.sources import files
from duebook.sources.scratch import new_application_temp_path

Columns = Mapping[str, pa.Array | np.ndarray | list]

# Intermediate arrays use roughly 20 times the memory of the input text.
SLICE_BYTES = 6 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "duebook-sources.zip"
_archive_lock = threading.Lock()


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the Python workers once, and limit the Arrow batch size if unset."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "16m")
    with _archive_lock:
        if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(
                resources.files("duebook"), "duebook"
            ):
                archive.writestr(name, source)
        path = f"{new_application_temp_path(spark)}/{_ARCHIVE_NAME}"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def _make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    prepare_workers(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(
        {n: columns[n] for n in arrow_schema.names}
    ).cast(arrow_schema)


def _iter_slices(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    for chunk in bounded_slices(pc.binary_length(values).to_numpy(), max_bytes):
        yield chunk
        # Arrow's pool would otherwise retain freed memory that NumPy and later jobs cannot use.
        pa.default_memory_pool().release_unused()


def field_ddl(df: DataFrame, name: str) -> str:
    """Return a column's name and type as a DDL fragment."""
    return f"{name} {df.schema[name].dataType.simpleString()}"


def make_struct_udf(
    spark: SparkSession,
    func: Callable[..., Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF that returns a struct.

    The UDF takes a non-null string or binary column, followed by any additional columns.
    """
    build_batch = _make_batch_builder(spark, schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        slices = _iter_slices(columns[0], slice_bytes)
        batches = [
            build_batch(func(*(values[chunk] for values in columns)))
            for chunk in slices
        ]
        return pa.concat_batches(batches).to_struct_array()

    return arrow_udf(process_batch, StructType.fromDDL(schema))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow record batches."""
    build_batch = _make_batch_builder(df.sparkSession, schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_documents(
    docs: DataFrame,
    func: Callable[[pa.Array, pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to batches of document ids and texts, without splitting any document."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in _iter_slices(batch["text"], slice_bytes):
                yield func(batch["doc_id"][chunk], batch["text"][chunk])

    return map_batches(
        docs.select(col("doc_id"), clean_text().alias("text")),
        process_partition,
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group. The caller is responsible for limiting group size."""
    build_batch = _make_batch_builder(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(build_batch(func(pa.concat_batches(group.to_batches()))))

    # Spark would otherwise coalesce partitions by byte size, which underestimates this workload.
    repartitioned = df.repartition(get_shuffle_partitions(df), *keys)
    return repartitioned.groupBy(*keys).applyInArrow(process_group, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by `key` and apply `func` to each group pair, as in `map_groups`."""
    build_batch = _make_batch_builder(left.sparkSession, schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        return pa.table(build_batch(func(left_group, right_group)))

    num_partitions = get_shuffle_partitions(left)
    left_grouped, right_grouped = (
        df.repartition(num_partitions, key).groupBy(key) for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(process_cogroup, schema)
