"""File utilities built on the Hadoop FileSystem API, supporting any path Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark import SparkContext
from pyspark.sql import SparkSession


def _to_hadoop_path(spark: SparkSession | SparkContext, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def resolve(spark: SparkSession | SparkContext, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = _to_hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = resolve(spark, path)
    file_system.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file; fails if it exists."""
    file_system, hadoop_path = resolve(spark, path)
    overwrite = False
    with closing(file_system.create(hadoop_path, overwrite)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; fails if it exists."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    file_system, hadoop_path = resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so it resolves the same way in every session."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system. `target` must not already exist."""
    file_system, hadoop_path = resolve(spark, source)
    if not file_system.rename(hadoop_path, _to_hadoop_path(spark, target)):
        raise OSError(f"Could not move {source} to {target}")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging directory path that readers of `parent` ignore, and delete it on exit."""
    folder = f"{parent}/_staging-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        file_system, hadoop_path = resolve(spark, folder)
        file_system.delete(hadoop_path, True)
