"""SQL equivalents of the data quality checks."""

from collections.abc import Iterable

from duebook.plans.common_sql import BOOK_CTES, LEDGER_CTES, day, money_sql
from duebook.sources.schemas import CORE_SCHEMAS, get_key_column


def _union_all_sql(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(queries)


_KEYS = [(table, "primary", get_key_column(table)) for table in CORE_SCHEMAS] + [
    ("installments", "natural", "plan_id, installment_no"),
    (
        "payment_plans",
        "natural",
        "customer_id, merchant_id, created_at, order_amount_usd",
    ),
    (
        "payment_instruments",
        "natural",
        "customer_id, instrument_type, concat(card_fingerprint), concat(bank_account_fingerprint)",
    ),
]

DQ_KEYS = _union_all_sql(
    f"""SELECT '{table}' AS table_name, '{key_name}' AS key_name,
        CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, count(*) FILTER (n > 1) AS repeated_keys,
        row_count - count(*) AS surplus_rows
    FROM (SELECT count(*) AS n FROM {table} GROUP BY {key_columns})"""
    for table, key_name, key_columns in _KEYS
)

_REQUIRED = {
    "paid_date": "false",
    "paid_amount_usd": "false",
    "card_fingerprint": "instrument_type = 'card'",
    "bank_account_fingerprint": "instrument_type = 'bank'",
}

DQ_REQUIRED = _union_all_sql(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER (is_missing) AS missing_count,
        count(*) FILTER (is_missing AND {_REQUIRED.get(column, "true")}) AS violation_count
    FROM (SELECT *, replace(concat({column}), ' ', '') = '' AS is_missing FROM {table})"""
    for table, schema in CORE_SCHEMAS.items()
    for column in schema.names
)

DQ_FOREIGN_KEYS = _union_all_sql(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {get_key_column(table)} AS row_id,
        {column} AS missing_id
    FROM {table} WHERE {column} NOT IN (SELECT {column} FROM {parent_table})"""
    for table, column, parent_table in [
        ("payment_instruments", "customer_id", "customers"),
        ("payment_plans", "customer_id", "customers"),
        ("payment_plans", "merchant_id", "merchants"),
        ("installments", "plan_id", "payment_plans"),
    ]
)

DQ_ACCEPTED_VALUES = _union_all_sql(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        CAST({column} AS VARCHAR) AS bad_value, count(*) AS row_count
    FROM {table} WHERE NOT regexp_full_match(bad_value, '{accepted_pattern}') GROUP BY bad_value"""
    for table, column, accepted_pattern in [
        ("merchants", "region", "NA|EU|APAC|LATAM"),
        ("customers", "region", "NA|EU|APAC|LATAM"),
        ("customers", "risk_band", "[A-E]"),
        ("customers", "is_confirmed_fraud", "0|1"),
        ("payment_instruments", "instrument_type", "card|bank"),
        ("installments", "status", "scheduled|paid|late|missed|written_off"),
    ]
)

DQ_DATES = _union_all_sql(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {get_key_column(table)} AS row_id,
        CASE WHEN {column} = '' THEN 'empty'
            WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'no_such_day'
            ELSE 'bad_format' END AS problem
    FROM {table} WHERE {day(column)} IS NULL AND ({column} <> '' OR '{column}' <> 'paid_date')"""
    for table, schema in CORE_SCHEMAS.items()
    for column in schema.names
    if column.endswith(("_at", "_date", "dob"))
)

DQ_INSTALLMENT_NUMBERS = """
WITH postings AS (
    SELECT *, count(*) OVER (PARTITION BY plan_id, installment_no) AS copies FROM installments
)
SELECT plan_id, num_installments, count(installment_id) AS ledger_rows,
    greatest(num_installments, 0) - count(DISTINCT installment_no)
        FILTER (installment_no BETWEEN 1 AND num_installments) AS missing_numbers,
    count(*) FILTER (installment_no NOT BETWEEN 1 AND num_installments) AS out_of_range_rows,
    count(DISTINCT installment_no) FILTER (copies > 1) AS repeated_numbers
FROM payment_plans LEFT JOIN postings USING (plan_id) GROUP BY plan_id, num_installments
HAVING missing_numbers + out_of_range_rows + repeated_numbers > 0
"""

_TERM_RULES = {
    "unknown_product": "NOT is_short AND NOT is_monthly",
    "wrong_count": """(is_short OR is_monthly)
        AND split_part(product_type, '_', 3) <> CAST(num_installments AS VARCHAR)""",
    "wrong_apr": "is_short AND apr_bps <> 0 OR is_monthly AND apr_bps = 0",
    "wrong_total": "repayable < principal OR repayable > principal AND apr_bps = 0",
    "schedule_sum": "repayable <> (SELECT sum(amount) FROM ledger WHERE plan_id = terms.plan_id)",
    "first_due": """plan_id IN (
        SELECT plan_id FROM booked WHERE installment_no = 1 AND due_on - created_on <> 30)""",
}

DQ_PLAN_TERMS = f"""
WITH {BOOK_CTES}, terms AS (
    SELECT *, product_type IN ('pay_in_3', 'pay_in_4') AS is_short,
        product_type IN ('pay_monthly_6', 'pay_monthly_12') AS is_monthly,
        {money_sql("order_amount_usd")} AS principal, {money_sql("total_repayable_usd")} AS repayable
    FROM payment_plans
)
""" + _union_all_sql(
    f"SELECT plan_id, '{rule_name}' AS rule_name FROM terms WHERE {predicate}"
    for rule_name, predicate in _TERM_RULES.items()
)

_STATUS_RULES = {
    "paid_without_date": "status = 'paid' AND is_unpaid",
    "amount_without_date": "is_unpaid AND paid_amount_usd IS NOT NULL",
    "date_without_amount": "NOT is_unpaid AND paid_amount_usd IS NULL",
    "paid_in_future": "paid_on > DATE '2026-07-01'",
    "scheduled_but_due": "status = 'scheduled' AND is_due",
    "default_not_due": "is_default AND due_on > DATE '2026-07-01'",
    "fee_without_default": "late_fee_usd > 0 AND NOT is_default",
}

DQ_LEDGER_STATUS = f"WITH {LEDGER_CTES}\n" + _union_all_sql(
    f"SELECT installment_id, '{rule_name}' AS rule_name FROM ledger WHERE {predicate}"
    for rule_name, predicate in _STATUS_RULES.items()
)
