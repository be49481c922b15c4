"""SQL equivalents of the model job output columns that can be computed exactly."""

from duebook.plans.common_sql import BOOK_CTES

PLAN_LABELS = f"""
WITH {BOOK_CTES}
SELECT plan_id, max(CAST(is_default AS INT)) FILTER (is_due) AS label, CASE
    WHEN label IS NULL THEN 'unlabelled'
    WHEN created_on < DATE '2026-01-01' THEN 'train' ELSE 'test' END AS data_split
FROM plans LEFT JOIN ledger USING (plan_id)
WHERE created_on IS NOT NULL GROUP BY plan_id, created_on
"""

SCHEDULED_AND_ACTUAL_COLLECTIONS = f"""
WITH {BOOK_CTES}, horizon AS (
    SELECT *, due_on BETWEEN DATE '2026-06-02' AND DATE '2026-07-01'
            AND coalesce(paid_on > DATE '2026-06-01', true) AS is_scheduled,
        paid_on BETWEEN DATE '2026-06-02' AND DATE '2026-07-01' AS came_in
    FROM plans LEFT JOIN ledger USING (plan_id) WHERE created_on <= DATE '2026-06-01'
)
SELECT merchant_id, CAST(coalesce(sum(amount) FILTER (is_scheduled), 0) AS DOUBLE) AS scheduled_usd,
    CAST(coalesce(sum(paid) FILTER (came_in), 0) AS DOUBLE) AS actual_usd
FROM horizon GROUP BY ALL
"""
