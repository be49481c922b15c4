"""Helpers for reading a Parquet feed as a stream and processing its micro-batches."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from duebook.sources.book import InputTables
from duebook.sources.schemas import SCHEMAS
from duebook.sources.scratch import materialize, scratch_scope
from duebook.sources.stored import OutputStore


class TriggerConfig(NamedTuple):
    """Maximum files per micro-batch (0 for no limit) and trigger interval (0 for `availableNow`)."""

    files_per_batch: int = 0
    every_seconds: int = 0


AVAILABLE_NOW = TriggerConfig()


def read_feed(
    inputs: InputTables, table: str, trigger: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Read the table as a stream with its declared schema, oldest file first."""
    reader = inputs.spark.readStream.schema(SCHEMAS[table])
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    # The streaming file source rejects a single-file path, but accepts a glob that matches only it.
    return reader.parquet(f"{inputs.folder}/{{{table}.parquet}}")


def consume_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: OutputStore,
    name: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
    mode: str = "append",
) -> None:
    """Pass each micro-batch and its ID to `process_batch`, checkpointing under `progress/<name>`.

    The last batch may be replayed after a restart, so `process_batch` must be idempotent. Each batch
    is materialized for repeated reads and loaded in the caller's session, where adaptive query
    execution is enabled. When `mode` is 'update', a batch contains the aggregate rows that changed.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(output.spark):
            process_batch(materialize(batch, output.spark), batch_id)

    writer = stream.writeStream.outputMode(mode).foreachBatch(run_batch)
    if trigger.every_seconds:
        writer = writer.trigger(processingTime=f"{trigger.every_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.start(checkpointLocation=output.path(f"progress/{name}"))
    try:
        query.awaitTermination()
    finally:
        query.stop()
