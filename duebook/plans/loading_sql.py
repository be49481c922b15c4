"""SQL equivalents of the ingestion jobs."""

from duebook.sources.schemas import CORE_SCHEMAS

_TYPES = {
    table: {field.name: field.dataType.simpleString() for field in schema}
    for table, schema in CORE_SCHEMAS.items()
}


def _table_size_sql(table: str) -> str:
    string_columns = ", ".join(
        name for name, dtype in _TYPES[table].items() if dtype == "string"
    )
    return f"""
SELECT '{table}' AS table_name, count(*) AS row_count,
    CAST(coalesce(sum(length(concat({string_columns}))), 0) AS BIGINT) AS text_chars
FROM {table}
"""


TABLE_SIZES = "UNION ALL".join(map(_table_size_sql, CORE_SCHEMAS))
TABLE_COUNTS = f"SELECT table_name, row_count FROM ({TABLE_SIZES})"


def _valid_numbers_sql(table: str) -> str:
    predicates = []
    for position, (name, dtype) in enumerate(_TYPES[table].items(), start=1):
        if dtype == "double":
            quantifier = "?" if name == "paid_amount_usd" else ""
            predicates.append(
                f"regexp_full_match(f[{position}], '(-?[0-9]+([.][0-9]+)?){quantifier}')"
            )
        elif dtype != "string":
            predicates.append(f"regexp_full_match(f[{position}], '-?[0-9]+')")
            predicates.append(f"TRY_CAST(f[{position}] AS {dtype}) IS NOT NULL")
    return " AND ".join(predicates)


_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_PER_TABLE = " ".join(
    f"""WHEN '{table}' THEN CASE WHEN line_no = 1 THEN 'header'
        WHEN NOT is_well_formed OR len(f) < {len(columns)} THEN 'malformed'
        WHEN NOT ({_valid_numbers_sql(table)}) THEN 'bad_number' END"""
    for table, columns in _TYPES.items()
)

_JUDGED = f"""split AS (
    SELECT *, regexp_full_match(line || ',', '({_FIELD},)*') AS is_well_formed,
        [CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END
            FOR x IN regexp_extract_all(line || ',', '{_FIELD},', 1)] AS f
    FROM csv_lines
), checked AS (
    SELECT *, CASE target_table {_PER_TABLE} ELSE 'unknown_table' END AS fault,
        CASE WHEN fault IS NULL THEN TRY_CAST(f[1] AS BIGINT) END AS row_key
    FROM split
), judged AS (
    SELECT *, coalesce(fault,
        CASE line_id WHEN min(line_id) OVER (PARTITION BY target_table, row_key)
        THEN 'loaded' ELSE 'duplicate_key' END) AS outcome
    FROM checked
)"""

CSV_IMPORT = (
    f"WITH {_JUDGED} SELECT line_id, target_table, outcome, row_key FROM judged"
)

CSV_APPEND_LEDGER = f"""
WITH {_JUDGED}
SELECT row_key AS installment_id, CAST(f[2] AS BIGINT) AS plan_id,
    CAST(f[3] AS INT) AS installment_no, f[4] AS due_date, CAST(f[5] AS DOUBLE) AS amount_due_usd,
    nullif(f[6], '') AS paid_date, CAST(nullif(f[7], '') AS DOUBLE) AS paid_amount_usd,
    CAST(f[8] AS DOUBLE) AS late_fee_usd, f[9] AS status
FROM judged WHERE target_table = 'installments' AND outcome = 'loaded'
    AND row_key NOT IN (SELECT installment_id FROM installments)
"""

RELOAD_TABLE = """
SELECT 'customers' AS table_name, CAST(NULL AS BIGINT) AS announced_rows, count(*) AS row_count,
    'accepted' AS verdict, '' AS faults
FROM customers
"""
