"""Window functions for groups too large for one task.

A standard window shuffles an entire group to one task. This module splits each group into slices,
which are contiguous ranges of the sort order. The window runs within each slice, and one summary
row per slice carries state forward from the preceding slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    floor,
    get,
    lag,
    last,
    lit,
    log1p,
    max_by,
    shiftright,
    signum,
    size,
    sort_array,
    spark_partition_id,
    struct,
    zip_with,
)

from duebook.functions import ColumnLike, to_column
from duebook.operators.joins import lookup
from duebook.sources.scratch import materialize

_SLICE_COLUMN = "slice"

# Number of slices per unit of log score when ranking.
_RANK_RESOLUTION = 2**14

# Integers are grouped in blocks of 2**_BLOCK_BITS consecutive values.
_BLOCK_BITS = 12


@dataclass(frozen=True)
class SlicedGroups:
    """Rows grouped by `keys` and sorted ascending by `order`, which must be unique per group."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def by_sampling(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "SlicedGroups":
        """Range-partition rows into slices of roughly equal size, regardless of skew."""
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
        # Range boundaries are sampled, so materialize to give both query plans the same slices.
        return cls(materialize(partitioned), keys, order)

    @classmethod
    def by_value(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slice_expr: Column,
    ) -> "SlicedGroups":
        """Slice rows by an expression that is non-decreasing in `order` and bounds slice size."""
        return cls(df.withColumn(_SLICE_COLUMN, slice_expr), keys, order)

    def with_running_total(self, output_col: str, value: ColumnLike) -> "SlicedGroups":
        """Add the running total of `value` within each group, including the current row."""
        carryover = self._carry(
            F.sum(value), F.sum("summary").over(self._earlier_slices())
        )
        running_window = self._own_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        slice_results = self.rows.withColumn(
            output_col, F.sum(value).over(running_window)
        )
        return self._combine(
            slice_results,
            carryover,
            output_col,
            col(output_col) + coalesce("carry", lit(0)),
        )

    def with_previous(self, output_col: str, value: ColumnLike) -> "SlicedGroups":
        """Add the lag of `value`, or null for a group's first row. `value` must be non-null."""
        last_value = max_by(value, struct(*self.order))
        carryover = self._carry(
            last_value, last("summary").over(self._earlier_slices())
        )
        slice_results = self.rows.withColumn(
            output_col, lag(value).over(self._own_slice())
        )
        return self._combine(
            slice_results, carryover, output_col, coalesce(output_col, "carry")
        )

    def _own_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(*self.order)

    def _earlier_slices(self) -> WindowSpec:
        window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def _carry(self, summary_expr: Column, carry_expr: Column) -> DataFrame:
        summaries = self.rows.groupBy(*self.keys, _SLICE_COLUMN).agg(
            summary_expr.alias("summary")
        )
        carryover = summaries.select(
            *self.keys, _SLICE_COLUMN, carry_expr.alias("carry")
        )
        return carryover.filter(col("carry").isNotNull())

    def _combine(
        self,
        slice_results: DataFrame,
        carryover: DataFrame,
        output_col: str,
        result_expr: Column,
    ) -> "SlicedGroups":
        joined = slice_results.join(carryover, [*self.keys, _SLICE_COLUMN], "left")
        return replace(
            self, rows=joined.withColumn(output_col, result_expr).drop("carry")
        )


def with_ranks(df: DataFrame, ranks: Mapping[str, str]) -> DataFrame:
    """Add a descending rank for each `rank column: score column` entry in `ranks`.

    A row's rank is 1 plus the number of rows with a higher score. Ties are aggregated first, so
    only distinct scores are sorted.
    """
    df = materialize(df)
    scores = df.unpivot([], list(ranks.values()), "measure", "score")
    score_counts = (
        scores.groupBy("measure", "score")
        .count()
        .withColumn("descending", -col("score"))
    )
    slice_expr = floor(signum("descending") * log1p(F.abs("score")) * _RANK_RESOLUTION)
    sliced = SlicedGroups.by_value(
        score_counts, ["measure"], ["descending"], slice_expr
    )
    cumulative_counts = sliced.with_running_total("at_or_above", "count").rows
    rank = col("at_or_above") - col("count") + 1
    ranked = df
    for rank_col, score_col in ranks.items():
        rank_lookup = cumulative_counts.filter(col("measure") == score_col)
        ranked = lookup(
            ranked,
            rank_lookup.select(col("score").alias(score_col), rank.alias(rank_col)),
            score_col,
        )
    return ranked.select(*df.columns, *ranks)


def find_runs_by_block(
    df: DataFrame, keys: Sequence[str], value: ColumnLike
) -> DataFrame:
    """Find runs of consecutive integers, as a sorted `runs` array of (first, last) per block.

    Each block spans 4,096 integers, which bounds the array size. Values are deduplicated. Runs that
    cross a block boundary are split and must be merged by the caller.
    """
    value = to_column(value).cast("long")
    blocks = df.groupBy(*keys, shiftright(value, _BLOCK_BITS).alias("block")).agg(
        sort_array(collect_set(value)).alias("numbers")
    )
    numbers = col("numbers")
    last_index = size(numbers) - 1
    run_starts = F.filter(
        numbers, lambda n, i: (i == 0) | (get(numbers, i - 1) + 1 != n)
    )
    run_ends = F.filter(
        numbers, lambda n, i: (i == last_index) | (get(numbers, i + 1) - 1 != n)
    )
    runs = zip_with(
        run_starts,
        run_ends,
        lambda start, end: struct(start.alias("first"), end.alias("last")),
    )
    return blocks.select(*keys, runs.alias("runs"))
