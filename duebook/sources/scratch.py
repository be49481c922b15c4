"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

A frame that is used twice, or whose plan grows with every pass of a loop, is written there and
read back. Lost executors then cost no more than their running tasks, and the optimizer sees the
true size of the result when it chooses the next join.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from duebook.sources.files import resolve
from duebook.sources.metering import write_parquet

logger = logging.getLogger(__name__)

_scoped_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local mode falls back to a temporary folder."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="duebook-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, or else a temporary path deleted on application exit."""
    if output_dir is not None:
        return str(output_dir).rstrip("/")
    folder = new_application_temp_path(spark)
    logger.info(
        "No output folder was given; %s is kept only until the application ends", folder
    )
    return folder


def new_application_temp_path(spark: SparkSession) -> str:
    """Return a unique temporary path that is deleted on application exit."""
    return f"{_get_application_temp_root(spark.sparkContext, shared_root(spark))}/{uuid.uuid4().hex}"


@cache
def _get_application_temp_root(context: SparkContext, root: str) -> str:
    folder = f"{root}/duebook-scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve(context, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit. Required for long-running streams."""
    folder = new_application_temp_path(spark)
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        file_system, hadoop_path = resolve(spark, folder)
        file_system.delete(hadoop_path, True)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, deleted by the enclosing `scratch_scope` or on application exit."""
    scope_folder = _scoped_folder.get()
    return (
        f"{scope_folder}/{uuid.uuid4().hex}"
        if scope_folder
        else new_application_temp_path(spark)
    )


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write `df` and read it back to truncate its lineage. Reads in `target_session` if given."""
    spark = target_session or df.sparkSession
    path = new_scratch_path(spark)
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)
