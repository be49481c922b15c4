"""Read and write the core tables as CSV with a header, minimal quoting and doubled inner quotes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    every,
    from_csv,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from duebook.functions.records import is_well_formed, split_record
from duebook.operators.ordering import SlicedGroups
from duebook.sources import files
from duebook.sources.schemas import CORE_SCHEMAS
from duebook.sources.scratch import materialize

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Fallback file names, keyed by table name.
_TABLE_ALIASES = {"payment_plans": "plans"}


def write_csv(df: DataFrame, folder: str, table: str) -> None:
    """Write the DataFrame to the directory `<table>.csv`; fails if it already exists."""
    df.write.options(**CSV_OPTIONS).csv(f"{folder}/{table}.csv")


def _count_quotes() -> Column:
    return octet_length("value") - octet_length(replace("value", lit('"')))


def _has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside a quoted field. File splits are scanned in parallel."""
    return spark.read.text(path).filter(_count_quotes() % 2 == 1).count() > 0


def _group_by_block(lines: DataFrame) -> SlicedGroups:
    return SlicedGroups.by_value(lines, ["file"], ["arrival"], col("block"))


def _read_lines_with_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with `file`, `line_no`, `value` and the record boundary flags `opens` and `closes`.

    A line ends a record when the running quote count for its file is even.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("arrival"),
        _count_quotes().alias("quotes"),
        "value",
    )
    numbered_lines = _group_by_block(lines).with_running_total("line_no", lit(1))
    with_quote_totals = numbered_lines.with_running_total("so_far", "quotes").rows
    quote_total = col("so_far")
    boundary_flags = {
        "opens": (quote_total - col("quotes")) % 2 == 0,
        "closes": quote_total % 2 == 0,
    }
    return materialize(with_quote_totals.withColumns(boundary_flags))


def _is_well_formed(lines: DataFrame, schema: StructType) -> bool:
    """Return whether every file has the expected header and balanced, correctly escaped quotes."""
    line, quote = col("value"), lit('"')
    requoted = concat(
        when(col("opens"), "").otherwise(quote),
        when(col("closes"), _strip_carriage_return(line)).otherwise(
            concat(line, quote)
        ),
    )
    is_header = split_record(requoted).eqNullSafe(lit(schema.names)) & col("closes")
    is_valid_line = when(col("line_no") == 1, is_header).otherwise(
        is_well_formed(requoted)
    )
    # `from_csv` treats U+FFFF as a line separator.
    is_valid_file = every(is_valid_line & ~line.contains("\uffff")) & (
        F.sum("quotes") % 2 == 0
    )
    return (
        lines.groupBy("file")
        .agg(is_valid_file.alias("fits"))
        .filter(~col("fits"))
        .isEmpty()
    )


def _strip_carriage_return(text: Column) -> Column:
    return regexp_replace(text, r"\r\z", "")


def _parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse the lines of well-formed files into rows. Only multiline records are shuffled."""
    is_single_line = col("opens") & col("closes")
    fragments = _group_by_block(lines.filter(~is_single_line))
    sorted_lines = sort_array(collect_list(struct("line_no", "value")))["value"]
    multiline_records = (
        fragments.with_running_total("record_no", col("opens").cast("int"))
        .rows.groupBy("file", "record_no")
        .agg(array_join(sorted_lines, "\n").alias("value"))
    )
    single_line_records = lines.filter(
        is_single_line & (col("line_no") > 1) & col("value").rlike(r"\S")
    )
    records = single_line_records.select("value").union(
        multiline_records.select("value")
    )
    options = {"escape": CSV_OPTIONS["escape"], "mode": "FAILFAST"}
    row = from_csv(
        _strip_carriage_return(col("value")), schema.toNullable().toDDL(), options
    )
    return records.select(inline(array(row)))


def read_csv(
    spark: SparkSession, folder: str, table: str, multiline: bool | None = None
) -> DataFrame:
    """Read the file or directory `<table>.csv`, failing on the first malformed record.

    Large files are split across tasks, which requires a shuffle for multiline records. If
    `multiline` is None, an extra scan detects them. Malformed quoting makes record boundaries
    ambiguous, so affected tables fall back to one task per file.
    """
    path = f"{folder}/{table}.csv"
    schema = CORE_SCHEMAS[table]
    if table in _TABLE_ALIASES and not files.exists(spark, path):
        path = f"{folder}/{_TABLE_ALIASES[table]}.csv"
    if multiline is None:
        multiline = _has_line_breaks(spark, path)
    if multiline and _is_well_formed(
        lines := _read_lines_with_boundaries(spark, path), schema
    ):
        return _parse_lines(lines, schema)
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(path, mode="FAILFAST", enforceSchema=False, multiLine=multiline)
