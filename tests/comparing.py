"""Helpers for comparing results with DuckDB and inspecting physical plans and output files."""

import io
import math
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run the query in DuckDB and return its (column name, Spark type) pairs and its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run the query in DuckDB and return its rows."""
    return run_sql(sql, data_dir)[1]


def sort_rows(rows) -> list[tuple]:
    """Convert rows or a DataFrame to tuples, sorted by non-float values first and then by floats."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small float tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            is_close = both_floats and math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-9)
            assert a == b or is_close, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the SQL query."""
    columns, rows = run_sql(sql, data_dir)
    assert result.dtypes == columns, f"got {result.dtypes}, expected {columns}"
    assert_same_rows(result, rows)


def _capture_explain(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its full, final physical plan."""
    df.collect()
    return _capture_explain(df)


def collect_job_plans(job: Callable[[], DataFrame]) -> list[str]:
    """Run the job and return the physical plans of its Parquet writes and its result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(_capture_explain(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        plans.append(get_final_plan(job()))
    return plans


def find_column_scans(plans: list[str], column: str) -> list[str]:
    """Return the descriptions of the file scan nodes that read `column`."""
    nodes = [node for plan in plans for node in plan.split("\n\n")]
    return [node for node in nodes if f"{column}:" in node.partition("ReadSchema")[2]]


def read_folder_text(directory: str) -> str:
    """Return the contents of all files under `directory` as one string, decoding Parquet files."""
    contents = [
        (
            pq.ParquetFile(path).read().to_pylist()
            if path.suffix == ".parquet"
            else path.read_bytes()
        )
        for path in Path(directory).rglob("*")
        if path.is_file()
    ]
    assert contents
    return str(contents)
