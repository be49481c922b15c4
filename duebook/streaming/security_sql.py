"""Reference SQL for the final output of the security streaming jobs."""

from duebook.plans.audit_sql import AUDIT_LOG, PROFILE_UPDATES
from duebook.plans.common_sql import AUDITED_CTE

DATED_AUDIT_LOG = (
    f"SELECT *, CAST(action_timestamp AS DATE) AS log_date FROM ({AUDIT_LOG})"
)

OFF_HOURS_ALERTS = f"""
WITH {AUDITED_CTE}
SELECT change_id, changed_at, actor, target_table, operation FROM audited
WHERE hour(changed_at) NOT BETWEEN 6 AND 21
"""

BURST_WINDOWS = f"""
WITH {PROFILE_UPDATES}, windowed AS (
    SELECT actor, customer_id, time_bucket(INTERVAL 10 SECOND, changed_at)
        - to_seconds(unnest([0, 10, 20, 30, 40, 50])) AS window_start
    FROM updates WHERE received_at <= changed_at + INTERVAL 2 MINUTE
)
SELECT actor, window_start, count(DISTINCT customer_id) AS customers_updated
FROM windowed GROUP BY ALL HAVING customers_updated > 50
"""
