"""Reference SQL for the final output of the ledger streaming jobs."""

from duebook.plans.common_sql import (
    BOOKED_CTES,
    CURRENT_INSTALLMENTS_CTES,
    TRAILING_COLLECTIONS_CTES,
    ledger,
    streaks_sql,
)

CURRENT_LEDGER = f"""
WITH {CURRENT_INSTALLMENTS_CTES}
SELECT * REPLACE (nullif(paid_date, '') AS paid_date) FROM current_installments
"""

CURRENT_COLLECTIONS = f"""
WITH {CURRENT_INSTALLMENTS_CTES}, {ledger("current_installments")}, {BOOKED_CTES}, {TRAILING_COLLECTIONS_CTES}
"""

NEW_STREAKS = f"""
WITH {CURRENT_INSTALLMENTS_CTES}
SELECT plan_id, coalesce(max(earlier.streak), 0) AS streak_before, max(later.streak) AS streak_now
FROM ({streaks_sql("current_installments")}) later
LEFT JOIN ({streaks_sql("installments")}) earlier USING (plan_id)
GROUP BY plan_id HAVING streak_before < 3 AND streak_now >= 3
"""
