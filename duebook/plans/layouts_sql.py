"""Expected results of the ledger layout jobs, as SQL over the input tables."""

from duebook.plans import repayment_sql
from duebook.plans.common_sql import BOOK_CTES

PLAN_STATEMENTS = f"""
WITH {BOOK_CTES}
SELECT plan_id, customer_id, merchant_id, count(installment_id) AS installment_count,
    count(*) FILTER (is_due) AS due_count, count(*) FILTER (is_due AND is_default) AS due_defaults,
    CAST(coalesce(sum(amount), 0) AS DOUBLE) AS amount_due_usd,
    CAST(coalesce(sum(paid), 0) AS DOUBLE) AS paid_amount_usd
FROM plans LEFT JOIN ledger USING (plan_id) GROUP BY ALL
"""


def _control_total_sql(report_name: str, control_expr: str) -> str:
    return f"""
SELECT '{report_name}' AS report, count(*) AS row_count,
    CAST(coalesce(sum({control_expr}), 0) AS BIGINT) AS control_total
FROM ({getattr(repayment_sql, report_name.upper())})
"""


LAYOUT_BEFORE_AFTER = f"""
SELECT report, unnest(['before', 'after']) AS layout, row_count, control_total FROM (
    {_control_total_sql("vintage_curve", "installments_due")}
    UNION ALL {_control_total_sql("missed_streaks", "longest_missed_streak")}
    UNION ALL {_control_total_sql("rolling_collections", "round(collected_that_day * 100)")}
    UNION ALL {_control_total_sql("delinquency_rank", "seasoned_rank")}
    UNION ALL {_control_total_sql("cohort_delinquency", "total_matured_defaulted")}
)
"""
