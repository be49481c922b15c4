"""Staged loads that collect metrics during the write, so validation needs no extra scan."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, count_if, isnull, length, lit

from duebook.functions.numbers import total
from duebook.sources.stored import StagedWrite, StoredTable


class StagedLoad(NamedTuple):
    """A staged snapshot with its row count, total string length and null counts per column."""

    draft: StagedWrite
    row_count: int
    text_chars: int
    nulls: Mapping[str, int]

    def faults(
        self, expected_row_count: int | None, required_columns: Iterable[str]
    ) -> list[str]:
        """Return validation errors. Messages include counts and column names, never data values."""
        errors = [
            f"{self.nulls[name]} rows lack {name}"
            for name in required_columns
            if self.nulls[name]
        ]
        if expected_row_count not in (None, self.row_count):
            errors.append(
                f"Expected rows {expected_row_count}, loaded {self.row_count}"
            )
        return errors


def stage_load(table: StoredTable, df: DataFrame) -> StagedLoad:
    """Stage `df` as a snapshot of the table, collecting load metrics during the write.

    The metrics are observed in the write stage, where Spark counts only one attempt per task, so
    they stay exact when tasks are retried.
    """
    lengths = [total(length(name)) for name, dtype in df.dtypes if dtype == "string"]
    null_aliases = {name: f"nulls_{index}" for index, name in enumerate(df.columns)}
    observation = Observation()
    observed = df.observe(
        observation,
        count("*").alias("row_count"),
        sum(lengths, lit(0)).alias("text_chars"),
        *(
            count_if(isnull(name)).alias(metric)
            for name, metric in null_aliases.items()
        ),
    )
    staged_write = table.draft(observed)
    metrics = observation.get
    null_counts = {name: metrics[metric] for name, metric in null_aliases.items()}
    return StagedLoad(
        staged_write, metrics["row_count"], metrics["text_chars"], null_counts
    )
