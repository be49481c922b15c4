"""Audit how many documents each filter removes under every permutation of the filters.

Whether a document fails a filter is independent of filter order, so the texts are read once.
Documents are then grouped by the filters they fail, and every permutation is derived from that
small aggregate.
"""

import math
from collections.abc import Mapping
from functools import partial
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    from_json,
    inline,
    lit,
    sha2,
    unhex,
    when,
)

from duebook.functions.numbers import total
from duebook.llm import workers
from duebook.llm.byte_transducer import COUNTS, SYMBOLS, compute_text_counts
from duebook.llm.corpus import get_shuffle_partitions, clean_text
from duebook.operators.joins import lookup
from duebook.sources.scratch import materialize

# Each filter's failure condition, as a SQL predicate on the output of `compute_document_metrics`.
FILTERS = {
    "A": "words < 50",
    "B": "100 * distinct_words < 65 * words",
    "C": "100 * capitals > 5 * code_points",
    "D": "symbols > 0",
    "E": "is_copy",
}

# SQL predicates on the labels table that select the documents whose removal is counted.
LOSSES = {"good_lost": "quality = 1", "toxic_lost": "toxic = 1"}

# A slice of this size keeps its hash table in the CPU cache.
_SLICE_BYTES = 1 << 19


def compute_document_metrics(
    docs: DataFrame, group_col: str = "source", symbols: str = SYMBOLS
) -> DataFrame:
    """Return each row's `doc_id`, group key `part`, transducer `COUNTS` and `is_copy` flag.

    A row is a duplicate if a row with a smaller id, in any group, has the same text SHA-256. Rows
    tied for the smallest id and rows with a null id are therefore never duplicates. Null texts and
    group keys become empty strings, as does every `part` if `group_col` is missing.
    """
    count_fn = partial(compute_text_counts, symbols=symbols)
    count_udf = workers.make_struct_udf(
        docs.sparkSession, count_fn, COUNTS, _SLICE_BYTES
    )
    counts_df = docs.select(
        "doc_id",
        (clean_text(group_col) if group_col in docs.columns else lit("")).alias("part"),
        unhex(sha2(clean_text(), 256)).alias("digest"),
        count_udf(clean_text()).alias("counts"),
    )
    metrics_df = materialize(counts_df.select("doc_id", "part", "digest", "counts.*"))
    duplicates_df = (
        metrics_df.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter(col("first_id") < col("last_id"))
    )
    is_copy = coalesce(col("doc_id") > col("first_id"), lit(False))
    flagged_df = lookup(metrics_df, duplicates_df, "digest", "left").withColumn(
        "is_copy", is_copy
    )
    return flagged_df.drop("digest", "first_id", "last_id")


def count_failure_patterns(
    metrics_df: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, str] = FILTERS,
    losses: Mapping[str, str] = LOSSES,
) -> DataFrame:
    """Count `documents`, and those matching each of `losses`, by `part` and `failed` bitmask.

    The bitmask has one bit per filter, starting at the least significant bit. Null predicates count
    as false. A document matches a loss if any of its labels does; unlabelled documents match none.
    """
    predicates = enumerate(filters.values())
    bits = [
        when(expr(predicate), 1 << bit).otherwise(0) for bit, predicate in predicates
    ]
    flags_df = metrics_df.select("doc_id", "part", sum(bits).alias("failed"))
    if losses:
        loss_flags = [
            bool_or(expr(predicate)).alias(name) for name, predicate in losses.items()
        ]
        flags_df = lookup(
            flags_df, labels.groupBy("doc_id").agg(*loss_flags), "doc_id", "left"
        )
    loss_counts = [count_if(name).alias(name) for name in losses]
    return flags_df.groupBy("part", "failed").agg(
        count("*").alias("documents"), *loss_counts
    )


def _permutation_steps(filter_names: str) -> Column:
    """List every step of every permutation, with bitmasks for its `own` and `earlier` filters."""
    filter_bits = {name: 1 << i for i, name in enumerate(filter_names)}
    steps = [
        {
            "filter_order": "".join(order),
            "step": step + 1,
            "own": filter_bits[name],
            "earlier": sum(filter_bits[previous] for previous in order[:step]),
        }
        for order in permutations(filter_names)
        for step, name in enumerate(order)
    ]
    schema = "array<struct<filter_order: string, step: int, own: int, earlier: int>>"
    return from_json(lit(str(steps)), schema)


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, str] = FILTERS,
    losses: Mapping[str, str] = LOSSES,
    group_col: str = "source",
) -> DataFrame:
    """Return document counts for each `part`, `filter_order` and `step`.

    The counts are `kept` (remaining after the step), `removed` (dropped by the step), `redundant`
    (fail its filter but were already dropped), `unique_fails` (fail only its filter), and each of
    `losses` among the removed documents. `shapley` sums the filter's removals over all permutations.

    Filter names must be single characters. Every row of `docs` counts as a document, including
    duplicates; empty input returns no rows. See `compute_document_metrics` and
    `count_failure_patterns` for null and tie handling. Other columns are ignored.
    """
    if not filters or any(len(name) != 1 for name in filters):
        raise ValueError("Name each of at least one filter by a single character.")
    patterns = count_failure_patterns(
        compute_document_metrics(docs, group_col), labels, filters, losses
    )
    failed_mask = col("failed")
    filter_bit = col("own")
    fails_filter = failed_mask.bitwiseAND(filter_bit) != 0
    already_removed = failed_mask.bitwiseAND(col("earlier")) != 0
    # Each filter that a document fails comes first in the same number of permutations.
    n_orders_first = expr(
        f"{math.factorial(len(filters))} div greatest(bit_count(failed), 1)"
    )
    return (
        patterns.repartition(get_shuffle_partitions(docs), "part")
        .select("*", inline(_permutation_steps("".join(filters))))
        .groupBy("part", "filter_order", "step")
        .agg(
            total("documents", ~fails_filter & ~already_removed).alias("kept"),
            total("documents", fails_filter & ~already_removed).alias("removed"),
            total("documents", fails_filter & already_removed).alias("redundant"),
            total("documents", failed_mask == filter_bit).alias("unique_fails"),
            *(
                total(name, fails_filter & ~already_removed).alias(name)
                for name in losses
            ),
            total(col("documents") * n_orders_first, fails_filter).alias("shapley"),
        )
    )
