"""Ingestion jobs: full loads, individual batch loads, and their validation checks."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from duebook.operators.governance import delivery, quality
from duebook.session import run_concurrently
from duebook.sources.book import InputTables
from duebook.sources.csv_files import read_csv
from duebook.sources.literals import create_literal_df
from duebook.sources.loads import StagedLoad, stage_load
from duebook.sources.schemas import CORE_SCHEMAS
from duebook.sources.stored import OutputStore

logger = logging.getLogger(__name__)

_LOAD_LOG = "table_name string, announced_rows long, row_count long, verdict string, faults string"


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the five core tables.

    Returns one row per table, for reconciliation against the source counts after a load.
    """
    return quality.compute_table_sizes(InputTables(spark, data_dir).tables).select(
        "table_name", "row_count"
    )


def rebuild_book(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    expected_counts: Mapping[str, int] | None = None,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Fully reload the five core tables from the `<table>.csv` files in the input directory.

    Nothing is overwritten if a primary key is null or duplicated, a required numeric value is null,
    or a row count differs from `expected_counts`. Returns the row and character counts per table.
    The output directory can serve as the input directory of other jobs. Set `line_breaks` to True
    or False to skip the scan for multiline values. Large files are split across tasks either way.
    """
    output = OutputStore(spark, output_dir)
    expected = expected_counts or {}
    if unknown_tables := sorted(expected.keys() - CORE_SCHEMAS.keys()):
        raise quality.DataQualityError(
            f"Expected rows of tables that the book lacks: {unknown_tables}"
        )

    def stage_table(table: str) -> StagedLoad:
        return stage_load(
            output.table(table), read_csv(spark, data_dir, table, line_breaks)
        )

    staged_loads = run_concurrently(spark, stage_table, CORE_SCHEMAS)
    quality.validate_primary_keys(
        {table: staged.draft.rows for table, staged in staged_loads.items()}
    )
    for table, staged in staged_loads.items():
        # Skip string columns: CSV cannot distinguish a null from an empty string.
        string_columns = {
            name for name, dtype in staged.draft.rows.dtypes if dtype == "string"
        }
        numeric_columns = [
            name
            for name in quality.required_columns(table)
            if name not in string_columns
        ]
        if errors := staged.faults(expected.get(table), numeric_columns):
            raise quality.DataQualityError(f"{table}: {'; '.join(errors)}")
    for staged in staged_loads.values():
        staged.draft.commit()
    sizes = [
        (table, staged.row_count, staged.text_chars)
        for table, staged in staged_loads.items()
    ]
    return create_literal_df(
        spark, sizes, "table_name string, row_count long, text_chars long"
    )


def reload_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str = "duebook_raw",
    table: str = "customers",
    delivered_as: str | None = None,
    announced_rows: int | None = None,
) -> DataFrame:
    """Overwrite one core table in the output directory and register it in the catalog `database`.

    The source is the input table `delivered_as`, which defaults to `table`. Views over the catalog
    table see the new data immediately, in every session. The load is rejected, keeping the existing
    rows, if its row count differs from `announced_rows`, a required value is missing or a key is
    duplicated.

    Either outcome is appended to `load_log`. Returns that log entry, or raises if rejected.
    """
    output = OutputStore(spark, output_dir)
    source_df = InputTables(spark, data_dir).table(
        delivered_as or table, declared=False
    )
    quality.validate_schemas({table: source_df})
    target_table = output.table(table)
    staged = stage_load(target_table, source_df.select(CORE_SCHEMAS[table].names))
    errors = staged.faults(announced_rows, quality.required_columns(table))
    if not errors and (
        duplicate_counts := quality.count_invalid_primary_keys(
            {table: staged.draft.rows}
        )
    ):
        errors.append(f"{duplicate_counts[table]} keys are repeated")
    if not errors:
        staged.draft.commit()
        target_table.register(database, table)

    status = "refused" if errors else "accepted"
    error_message = "; ".join(errors)
    logger.info(
        "%s: %d rows, %s announced, %s", table, staged.row_count, announced_rows, status
    )
    log_entry = (table, announced_rows, staged.row_count, status, error_message)
    log_entry_df = output.table("load_log").append(
        create_literal_df(spark, [log_entry], _LOAD_LOG)
    )
    if errors:
        raise quality.DataQualityError(f"{table}: {error_message}")
    return log_entry_df


def csv_import(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the valid lines of the `csv_lines` input into five typed tables.

    Unlike `rebuild_book`, which fails on an invalid line, this job quarantines it in
    `refused_lines` with its file, line number and rejection reason. Returns one row per line with
    its `outcome`, so no line is silently dropped.
    """
    output = OutputStore(spark, output_dir)
    classified_df = delivery.classify_lines(
        InputTables(spark, data_dir).table("csv_lines")
    )
    tables = {
        table: delivery.parse_loaded_rows(classified_df, table)
        for table in CORE_SCHEMAS
    }
    tables["refused_lines"] = delivery.refused_lines(classified_df)
    run_concurrently(spark, lambda name: output.publish(name, tables[name]), tables)
    return classified_df.select("line_id", "target_table", "outcome", "row_key")


def csv_append_ledger(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append the installments in the `csv_lines` input to the stored ledger.

    Invalid lines and existing keys are quarantined in `refused_ledger_lines`, so stored rows never
    change and the load is idempotent. Returns the rows that this run appended.
    """
    inputs = InputTables(spark, data_dir)
    output = OutputStore(spark, output_dir)
    table = "installments"
    ledger = output.table(table)
    if not ledger.exists():
        ledger.replace(inputs.installments)
    existing_keys_df = (
        ledger.read()
        .select("installment_id", lit(table))
        .toDF("row_key", "target_table")
    )
    lines_df = inputs.table("csv_lines").filter(col("target_table") == table)
    classified_df = delivery.classify_lines(lines_df, existing_keys_df)
    output.publish("refused_ledger_lines", delivery.refused_lines(classified_df))
    return ledger.append(delivery.parse_loaded_rows(classified_df, table))
