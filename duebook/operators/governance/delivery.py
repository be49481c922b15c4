"""Validate a CSV delivery: each line is either loaded or rejected with a reason."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, when
from pyspark.sql.types import StringType, StructType

from duebook.functions.masking import blank_to_null
from duebook.functions.records import is_number, split_record
from duebook.operators.governance.quality import OPTIONAL_COLUMNS
from duebook.operators.joins import ReusableJoinSide, lookup
from duebook.sources.schemas import CORE_SCHEMAS
from duebook.sources.scratch import materialize

LOADED = "loaded"


def _record_outcome(schema: StructType) -> Column:
    numeric_checks = []
    for position, field in enumerate(schema):
        if not isinstance(field.dataType, StringType):
            raw_value = get("fields", position)
            is_valid = is_number(raw_value, field.dataType)
            numeric_checks.append(
                (raw_value == "") | is_valid
                if field.name in OPTIONAL_COLUMNS
                else is_valid
            )
    return (
        when(col("line_no") == 1, "header")
        .when(get("fields", len(schema) - 1).isNull(), "malformed")
        .when(reduce(operator.and_, numeric_checks), LOADED)
        .otherwise("bad_number")
    )


def classify_lines(
    lines: DataFrame, existing_keys: DataFrame | None = None
) -> DataFrame:
    """Add `fields`, `row_key` (for parseable lines) and `outcome` to each line.

    The outcome is the first match among unknown_table, header, malformed, bad_number, existing_key
    (its `target_table` and `row_key` are in `existing_keys`), duplicate_key (an earlier line has
    the same key) and loaded. String fields, including dates, are not validated.
    """
    outcome = coalesce(
        *(
            when(col("target_table") == name, _record_outcome(schema))
            for name, schema in CORE_SCHEMAS.items()
        ),
        lit("unknown_table"),
    )
    is_parsed = col("outcome") == LOADED
    parsed = materialize(
        lines.withColumn("fields", split_record("line"))
        .withColumn("outcome", outcome)
        .withColumn("row_key", when(is_parsed, get("fields", 0).try_cast("long")))
    )
    join_keys = ["row_key", "target_table"]
    duplicate_keys = (
        parsed.filter(is_parsed)
        .groupBy(*join_keys)
        .agg(F.min("line_id").alias("first_line"), count("*").alias("lines"))
        .filter(col("lines") > 1)
    )
    classified = lookup(parsed, duplicate_keys, join_keys, "left")
    outcomes = [
        when(col("line_id") > col("first_line"), "duplicate_key"),
        col("outcome"),
    ]
    if existing_keys is not None:
        # A delivery is small relative to the existing keys, so prefilter those before any shuffle.
        incoming_keys = ReusableJoinSide(
            parsed.filter(is_parsed).select(join_keys).distinct()
        )
        min_key, max_key = incoming_keys.rows.agg(
            F.min("row_key"), F.max("row_key")
        ).first()
        keys_in_range = existing_keys.filter(col("row_key").between(min_key, max_key))
        conflicts = incoming_keys.prefilter(keys_in_range, join_keys)
        classified = lookup(
            classified,
            conflicts.withColumn("taken", lit("existing_key")),
            join_keys,
            "left",
        )
        outcomes.insert(0, col("taken"))
    return materialize(
        classified.withColumn("outcome", coalesce(*outcomes)).select(parsed.columns)
    )


def parse_loaded_rows(classified: DataFrame, table: str) -> DataFrame:
    """Cast a table's loaded lines to its schema. Empty optional fields become null."""
    columns = []
    for position, field in enumerate(CORE_SCHEMAS[table]):
        raw_value = get("fields", position)
        value = (
            blank_to_null(raw_value) if field.name in OPTIONAL_COLUMNS else raw_value
        )
        columns.append(value.try_cast(field.dataType).alias(field.name))
    should_load = (col("target_table") == table) & (col("outcome") == LOADED)
    return classified.filter(should_load).select(columns)


def refused_lines(classified: DataFrame) -> DataFrame:
    """Return rejected lines with their source location and `reason`, excluding headers."""
    return classified.filter(~col("outcome").isin(LOADED, "header")).select(
        "line_id",
        "target_table",
        "file_name",
        "line_no",
        col("outcome").alias("reason"),
        "line",
    )
