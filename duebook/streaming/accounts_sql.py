"""Reference SQL for the final outputs of the customer streaming jobs."""

from duebook.plans.common_sql import APPLY_FEED_CTES, accounts
from duebook.plans.privacy_sql import masked_customers

CURRENT_MASKED_CUSTOMERS = f"WITH {APPLY_FEED_CTES} {masked_customers('new_customers')}"

MERCHANT_LINK_ALERTS = f"""
WITH {accounts()}, writes AS (
    SELECT * FROM change_feed WHERE operation IN ('INSERT', 'UPDATE') AND customer_id IS NOT NULL
), written AS (
    SELECT *, 'email' AS id_type, customer_row.email AS id_value
    FROM writes WHERE target_table = 'customers'
    UNION ALL SELECT *, 'tax_id', customer_row.tax_id FROM writes WHERE target_table = 'customers'
    UNION ALL SELECT *, 'card', instrument_row.card_fingerprint FROM writes
    WHERE target_table = 'payment_instruments' AND instrument_row.instrument_type = 'card'
)
SELECT customer_id, node_id AS merchant_id, id_type, min(changed_at) AS first_seen_at,
    count(DISTINCT change_id) AS write_count
FROM written JOIN held USING (id_type, id_value) JOIN accounts USING (uid)
WHERE node_type = 'merchant' GROUP BY customer_id, node_id, id_type
"""
