"""Publish masked views as persistent catalog views, which can only be defined in SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_distinct, inline, lit, struct

from duebook.functions.masking import mask_birth_date, mask_email, salted_hash
from duebook.operators.governance.privacy import MASKS
from duebook.sources.catalog import quote_identifier
from duebook.sources.schemas import SCHEMAS

_MASK_SQL_TEMPLATES = {
    salted_hash: "sha2(nullif({0}, ''), 256)",
    mask_birth_date: "left(nullif({0}, ''), 4) || '-01-01'",
    mask_email: "left(nullif({0}, ''), 1) || '***' || regexp_extract({0}, '(?s)@.*', 0)",
}


def publish_masked_view(
    spark: SparkSession, database: str, table: str, relation: str
) -> str:
    """Create or replace the masked view for `table`, selecting from the SQL `relation`.

    Returns the view's quoted, qualified name.
    """

    def build_select_expr(name: str) -> str:
        if name not in MASKS:
            return name
        suffix, mask_fn = MASKS[name]
        return f"{_MASK_SQL_TEMPLATES[mask_fn].format(name)} AS {name}_{suffix}"

    columns = ", ".join(map(build_select_expr, SCHEMAS[table].names))
    view = quote_identifier(database, f"masked_{table}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {relation}")
    return view


def profile_view(view: DataFrame, name: str) -> DataFrame:
    """Return row, null and exact distinct counts per column. Raise if a PII column is unmasked."""
    if unmasked_columns := sorted(MASKS.keys() & view.columns):
        raise ValueError(f"The view {name} shows the raw columns {unmasked_columns}.")
    column_stats = [
        struct(
            lit(name).alias("view_name"),
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(column)).alias("null_count"),
            count_distinct(column).alias("distinct_values"),
        )
        for column in view.columns
    ]
    return view.agg(array(*column_stats).alias("lines")).select(inline("lines"))
