"""Reference SQL implementations of the change feed jobs."""

from duebook.plans.common_sql import APPLY_FEED_CTES, AUDITED_CTE
from duebook.sources.schemas import CUSTOMERS

AUDIT_LOG = f"""
WITH {AUDITED_CTE}
SELECT change_id AS id, changed_at AS action_timestamp, target_table, operation, actor FROM audited
"""

AUDIT_LOG_SEALS = f"""
WITH RECURSIVE {AUDITED_CTE}, levels(seal_date, entry_count, nodes) AS (
    SELECT CAST(received_at AS DATE), count(*), list(
        sha256(concat_ws('|', change_id, epoch_us(changed_at), target_table, operation, actor))
        ORDER BY change_id
    )
    FROM audited GROUP BY ALL
    UNION ALL
    SELECT seal_date, entry_count,
        [coalesce(sha256(nodes[i] || nodes[i + 1]), nodes[i]) FOR i IN range(1, len(nodes) + 1, 2)]
    FROM levels WHERE len(nodes) > 1
), days AS (
    SELECT seal_date, entry_count, nodes[1] AS day_digest,
        list(concat_ws('|', seal_date, nodes[1])) OVER (ORDER BY seal_date) AS links
    FROM levels WHERE len(nodes) = 1
)
SELECT seal_date, entry_count, day_digest,
    list_reduce(list_prepend('', links), lambda so_far, link: sha256(so_far || '|' || link))
        AS chain_digest
FROM days
"""

APPLY_CUSTOMER_CHANGES = f"WITH {APPLY_FEED_CTES} SELECT * FROM new_customers"


def _reconciliation_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
    (SELECT count(*) FROM new_{table} ANTI JOIN {table} USING ({key})) AS rows_added,
    (SELECT count(*) FROM winning_{table} SEMI JOIN {table} USING ({key})
        WHERE operation <> 'DELETE') AS rows_replaced,
    (SELECT count(*) FROM {table} ANTI JOIN new_{table} USING ({key})) AS rows_removed,
    (SELECT count(*) FROM new_{table}) AS rows_after, count(*) AS writes_logged,
    count(*) - (SELECT count(*) FROM usable_{table}) AS writes_unusable
FROM audited WHERE target_table = '{table}'
"""


APPLY_CHANGES_AUDITED = f"""
WITH {APPLY_FEED_CTES}
{_reconciliation_sql("customers", "customer_id")}
UNION ALL {_reconciliation_sql("merchants", "merchant_id")}
UNION ALL {_reconciliation_sql("payment_instruments", "instrument_id")}
"""

_DIFFERING = ", ".join(
    f"CASE WHEN a.{c} <> b.{c} THEN '{c}' END" for c in CUSTOMERS.names[1:]
)

SNAPSHOT_DIFF = f"""
SELECT customer_id, 'UPDATE' AS operation, concat_ws(',', {_DIFFERING}) AS changed_columns
FROM customers_prior a JOIN customers b USING (customer_id) WHERE changed_columns <> ''
UNION ALL
SELECT customer_id, 'INSERT', NULL FROM customers ANTI JOIN customers_prior USING (customer_id)
UNION ALL
SELECT customer_id, 'DELETE', NULL FROM customers_prior ANTI JOIN customers USING (customer_id)
"""

CUSTOMER_HISTORY = f"""
WITH {APPLY_FEED_CTES}, events AS (
    SELECT customer_id, NULL AS changed_at, NULL AS change_id, true AS is_live,
        credit_limit_usd, risk_band, status
    FROM customers
    UNION ALL
    SELECT customer_id, changed_at, change_id, operation <> 'DELETE',
        customer_row.credit_limit_usd, customer_row.risk_band, customer_row.status
    FROM usable_customers
), turns AS (
    SELECT * FROM events
    WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST, change_id)
    QUALIFY is_live IS DISTINCT FROM lag(is_live) OVER w
        OR credit_limit_usd IS DISTINCT FROM lag(credit_limit_usd) OVER w
        OR risk_band IS DISTINCT FROM lag(risk_band) OVER w
        OR status IS DISTINCT FROM lag(status) OVER w
)
SELECT customer_id, CAST(count(*) FILTER (is_live) OVER w AS INT) AS version_no,
    credit_limit_usd, risk_band, status,
    changed_at AS valid_from, lead(changed_at) OVER w AS valid_to
FROM turns WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY is_live
"""

PROFILE_UPDATES = f"""{AUDITED_CTE}, updates AS (
    SELECT * FROM audited
    WHERE target_table = 'customers' AND operation = 'UPDATE' AND customer_id IS NOT NULL
)"""

UPDATE_BURST_ALERTS = f"""
WITH {PROFILE_UPDATES}
SELECT a.change_id, a.actor, a.changed_at, count(DISTINCT b.customer_id) AS customers_updated
FROM updates a JOIN updates b ON b.actor = a.actor
    AND b.changed_at > a.changed_at - INTERVAL 60 SECOND AND b.changed_at <= a.changed_at
GROUP BY ALL HAVING customers_updated > 50
"""

BURST_CONTAINMENTS = f"""
WITH alerts AS ({UPDATE_BURST_ALERTS}), starts AS (
    SELECT DISTINCT actor, changed_at AS revoke_at FROM alerts a WHERE NOT EXISTS (
        SELECT 1 FROM alerts b WHERE b.actor = a.actor
            AND b.changed_at > a.changed_at - INTERVAL 60 SECOND AND b.changed_at < a.changed_at
    )
)
SELECT a.actor, revoke_at, max(changed_at) AS last_alert_at, count(*) AS alerted_updates,
    max(customers_updated) AS peak_customers
FROM alerts a ASOF JOIN starts s ON a.actor = s.actor AND changed_at >= revoke_at GROUP BY ALL
"""

AUDIT_TICKET_RECONCILIATION = f"""
WITH {AUDITED_CTE}
SELECT change_id, target_table, a.ticket_id, CASE
    WHEN a.ticket_id IS NULL THEN 'no_ticket'
    WHEN t.ticket_id IS NULL THEN 'unknown_ticket'
    WHEN status <> 'approved' THEN 'not_approved'
    WHEN changed_at < valid_from OR changed_at >= valid_to THEN 'outside_period'
    WHEN NOT coalesce(list_contains(covered_tables, target_table), false) THEN 'table_not_covered'
    ELSE 'covered' END AS finding
FROM audited a LEFT JOIN change_tickets t ON t.ticket_id = a.ticket_id
"""

AUDIT_SEQUENCE_GAPS = """
SELECT change_id + 1 AS first_missing_id, next_id - 1 AS last_missing_id,
    next_id - change_id - 1 AS missing_count
FROM (SELECT change_id, lead(change_id) OVER (ORDER BY change_id) AS next_id FROM change_feed)
WHERE next_id - change_id > 1
"""

AUDIT_REVIEW_SAMPLE = f"""
WITH {AUDITED_CTE}
SELECT change_id, target_table, operation, count(*) OVER stratum AS stratum_size,
    greatest(stratum_size / 25, 1) AS weight
FROM audited WINDOW stratum AS (PARTITION BY target_table, operation)
QUALIFY row_number() OVER (stratum ORDER BY sha256(CAST(change_id AS VARCHAR))) <= 25
"""
