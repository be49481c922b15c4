"""SQL equivalents of the fraud and collusion jobs."""

from duebook.plans.common_sql import (
    BOOK_CTES,
    CLUSTERS_CTES,
    vintage_curves_sql,
    day,
    money_sql,
    ratio_sql,
    rounded_ratio_sql,
)
from duebook.plans.privacy_sql import MASKED_CUSTOMERS, MASKED_MERCHANTS

# `orders`: one row per plan, with the customer's cluster, the due and defaulted installment
# counts, and whether the merchant is in the same cluster.
_ORDERS = f"""{CLUSTERS_CTES}, {BOOK_CTES}, orders AS (
    SELECT p.plan_id, p.customer_id, p.merchant_id, p.order_amount_usd, b.component_id,
        coalesce(b.component_id = s.component_id, false) AS is_inside,
        count(*) FILTER (is_due) AS due, count(*) FILTER (is_due AND is_default) AS defaults
    FROM plans p LEFT JOIN buyers b USING (customer_id) LEFT JOIN shops s USING (merchant_id)
    LEFT JOIN ledger USING (plan_id) GROUP BY ALL
)"""


def _scored_cte(weight_expr: str = "1") -> str:
    """Build the `scored` CTE, rounding the severity score with integer arithmetic.

    Concentration is a / b and the delinquency rate is c / d.
    """
    return f"""{_ORDERS}, fractions AS (
    SELECT component_id, cluster_size,
        coalesce(sum({weight_expr}) FILTER (is_inside), 0) AS a, greatest(sum({weight_expr}), 1) AS b,
        coalesce(sum(defaults), 0) AS c, greatest(sum(due), 1) AS d
    FROM clusters LEFT JOIN orders USING (component_id) GROUP BY component_id, cluster_size
), scored AS (
    SELECT *, (1000 * cluster_size + (20000 * (a * d + c * b) + b * d) // (2 * b * d)) / 100
        AS severity_score
    FROM fractions
)"""


_RANKED = f"""
SELECT component_id, cluster_size, {rounded_ratio_sql("a", "b")} AS concentration_metric,
    {rounded_ratio_sql("c", "d")} AS seasoned_delinquency_rate, severity_score,
    rank() OVER (ORDER BY severity_score DESC) AS rank
FROM scored
"""

_SPENT_CENTS = "CAST(greatest(order_amount_usd, 0) * 100 AS BIGINT)"

CASE_FILE = f"WITH RECURSIVE {_scored_cte()} {_RANKED}"
CASE_FILE_BY_AMOUNT = f"WITH RECURSIVE {_scored_cte(_SPENT_CENTS)} {_RANKED}"

_VERDICTS = """verdicts AS (
    SELECT component_id, decision, decision_id FROM review_decisions JOIN buyers USING (customer_id)
    QUALIFY row_number()
        OVER (PARTITION BY component_id ORDER BY decided_at DESC, decision_id DESC) = 1
)"""

CASE_ESCALATIONS = f"""
WITH RECURSIVE {_scored_cte()}, {_VERDICTS}, leads AS (
    SELECT component_id, merchant_id FROM orders WHERE is_inside GROUP BY component_id, merchant_id
    QUALIFY row_number() OVER (PARTITION BY component_id ORDER BY count(*) DESC, merchant_id) = 1
), dealt AS (
    SELECT component_id, sum({money_sql("order_amount_usd")}) AS principal
    FROM orders WHERE is_inside GROUP BY ALL
)
SELECT component_id, cluster_size, {rounded_ratio_sql("a", "b")} AS concentration_metric,
    {rounded_ratio_sql("c", "d")} AS seasoned_delinquency_rate, severity_score,
    merchant_id AS lead_merchant_id, CAST(principal AS DOUBLE) AS self_dealt_usd
FROM scored JOIN leads USING (component_id) JOIN dealt USING (component_id)
WHERE cluster_size >= 5 AND 5 * a >= 4 * b AND 2 * c >= d
    AND component_id NOT IN (SELECT component_id FROM verdicts WHERE decision = 'false_positive')
"""

LOSS_EXPOSURE_RANKING = f"""
WITH RECURSIVE {_scored_cte()}, losses AS (
    SELECT component_id, CAST(sum(amount) * 100 AS HUGEINT) AS lost
    FROM buyers JOIN booked USING (customer_id)
    WHERE is_unpaid AND is_due AND is_default GROUP BY ALL
), priced AS (
    SELECT *, coalesce(lost, 0) AS cents, greatest(max(lost) OVER (), 100) AS most
    FROM fractions LEFT JOIN losses USING (component_id)
)
SELECT component_id, cluster_size, a / b AS concentration_metric, cents / 100 AS defaulted_usd,
    (1000 * cluster_size + (20000 * (a * most + cents * b) + b * most) // (2 * b * most)) / 100
        AS exposure_score,
    rank() OVER (ORDER BY exposure_score DESC) AS rank
FROM priced
"""

WORST_MERCHANT_CASE = f"""
WITH RECURSIVE {_ORDERS}, worst AS (
    SELECT merchant_id AS suspect, component_id,
        {ratio_sql("count(*) FILTER (is_default)", "count(*) FILTER (is_due)")} AS merchant_rate
    FROM shops JOIN clusters USING (component_id) SEMI JOIN buyers USING (component_id)
    LEFT JOIN booked USING (merchant_id) GROUP BY merchant_id, component_id, cluster_size
    ORDER BY merchant_rate DESC, cluster_size DESC, merchant_id LIMIT 1
)
SELECT suspect AS merchant_id, merchant_rate, component_id, customer_id,
    count(plan_id) AS total_plans, count(*) FILTER (o.merchant_id = suspect) AS plans_at_merchant,
    plans_at_merchant > 0 AND 2 * plans_at_merchant >= total_plans AS self_dealing,
    {ratio_sql("sum(defaults)", "sum(due)")} AS seasoned_default_rate
FROM worst JOIN buyers USING (component_id) LEFT JOIN orders o USING (customer_id, component_id)
GROUP BY suspect, merchant_rate, component_id, customer_id
"""

RING_DETECTION_BACKTEST = f"""
WITH RECURSIVE {BOOK_CTES}, months AS (
    SELECT CAST(unnest(generate_series(DATE '2024-07-01', DATE '2026-07-01', INTERVAL 1 MONTH))
        AS DATE) AS as_of
), known AS (
    SELECT as_of, 'c_' || customer_id AS uid, email, tax_id, '' AS card
    FROM months JOIN customers ON {day("signup_at")} <= as_of
    UNION ALL
    SELECT as_of, 'm_' || merchant_id, owner_email, owner_tax_id, business_card_fingerprint
    FROM months JOIN merchants ON {day("onboarded_at")} <= as_of
), held AS (
    SELECT as_of, uid, unnest(['email', 'tax_id', 'card']) AS kind,
        unnest([email, tax_id, card]) AS value
    FROM known
    UNION ALL
    SELECT as_of, uid, instrument_type, CASE instrument_type
        WHEN 'card' THEN card_fingerprint WHEN 'bank' THEN bank_account_fingerprint END
    FROM known JOIN payment_instruments ON uid = 'c_' || customer_id AND {day("added_at")} <= as_of
), links AS MATERIALIZED (
    SELECT DISTINCT as_of, a.uid, b.uid AS target
    FROM held a JOIN held b USING (as_of, kind, value) WHERE value <> '' AND a.uid <> b.uid
), walks(as_of, uid, label, hops) AS (
    SELECT DISTINCT as_of, uid, uid, 0 FROM links
    UNION ALL
    SELECT as_of, target, min(label), hops + 1 FROM walks JOIN links USING (as_of, uid)
    WHERE hops < 10 GROUP BY as_of, target, hops
), members AS (
    SELECT as_of, uid, min(label) AS component_id,
        count(*) OVER (PARTITION BY as_of, min(label)) AS cluster_size
    FROM walks GROUP BY as_of, uid
), orders AS (
    SELECT b.as_of, b.component_id, b.cluster_size, plan_id, created_on <= b.as_of AS is_known,
        s.component_id = b.component_id AS is_inside, {money_sql("order_amount_usd")} AS principal
    FROM plans JOIN members b ON b.uid = 'c_' || customer_id
    LEFT JOIN members s ON s.uid = 'm_' || merchant_id AND s.as_of = b.as_of
), rates AS (
    SELECT as_of, component_id, avg(IF(paid_on <= due_on, 0, 1)) AS default_rate
    FROM orders JOIN ledger USING (plan_id) WHERE is_known AND due_on <= as_of GROUP BY ALL
)
SELECT as_of, component_id, cluster_size,
    {ratio_sql("count(*) FILTER (is_known AND is_inside)", "count(*) FILTER (is_known)")}
        AS concentration_metric,
    coalesce(any_value(default_rate), 0) AS default_rate,
    CAST(coalesce(sum(principal) FILTER (NOT is_known), 0) AS DOUBLE) AS later_principal_usd
FROM orders LEFT JOIN rates USING (as_of, component_id)
GROUP BY as_of, component_id, cluster_size HAVING cluster_size >= 5 AND concentration_metric > 0.8
"""

CLUSTER_MEMBER_PROFILES = f"""
WITH RECURSIVE {_ORDERS}, profiles AS (
    SELECT 'c_' || customer_id AS uid, region, tax_id_hashed, dob_masked, email_masked
    FROM ({MASKED_CUSTOMERS})
    UNION ALL
    SELECT 'm_' || merchant_id, region, owner_tax_id_hashed, owner_dob_masked, owner_email_masked
    FROM ({MASKED_MERCHANTS})
), trade AS (
    SELECT unnest(['c_' || customer_id, 'm_' || merchant_id]) AS uid, plan_id, is_inside,
        {money_sql("order_amount_usd")} AS amount
    FROM orders
)
SELECT node_type, node_id, component_id, region, tax_id_hashed, dob_masked, email_masked,
    count(plan_id) AS plan_count, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS order_usd,
    CAST(coalesce(sum(amount) FILTER (is_inside), 0) AS DOUBLE) AS inside_order_usd
FROM members JOIN clusters USING (component_id) JOIN profiles USING (uid)
LEFT JOIN trade USING (uid) GROUP BY ALL
"""

CLUSTER_EXPOSURE = f"""
WITH RECURSIVE {CLUSTERS_CTES}, {BOOK_CTES}, limits AS (
    SELECT component_id, sum({money_sql("credit_limit_usd")}) AS granted
    FROM buyers JOIN customers USING (customer_id) GROUP BY ALL
), debts AS (
    SELECT component_id, sum(amount) AS owed, sum(amount) FILTER (is_due AND is_default) AS lost
    FROM buyers JOIN booked USING (customer_id) WHERE is_unpaid GROUP BY ALL
)
SELECT component_id, cluster_size, CAST(coalesce(granted, 0) AS DOUBLE) AS credit_limit_usd,
    CAST(coalesce(owed, 0) AS DOUBLE) AS open_usd,
    CAST(coalesce(lost, 0) AS DOUBLE) AS defaulted_usd
FROM clusters LEFT JOIN limits USING (component_id) LEFT JOIN debts USING (component_id)
"""

CLUSTER_VINTAGE_CURVES = f"""
WITH RECURSIVE {CLUSTERS_CTES}, {BOOK_CTES}, clustered AS (
    SELECT * FROM booked JOIN buyers USING (customer_id) JOIN clusters USING (component_id)
)
{vintage_curves_sql("clustered", "component_id")}
"""

COORDINATED_DEFAULTS = f"""
WITH RECURSIVE {CLUSTERS_CTES}, {BOOK_CTES}, onsets AS (
    SELECT component_id, customer_id, min(due_on) AS onset
    FROM booked JOIN buyers USING (customer_id) WHERE is_due AND is_default GROUP BY ALL
)
SELECT component_id, a.onset AS window_start,
    count(*) FILTER (b.onset BETWEEN a.onset AND a.onset + 29) AS customers_in_window,
    count(*) AS defaulting_customers
FROM (SELECT DISTINCT component_id, onset FROM onsets) a JOIN onsets b USING (component_id)
GROUP BY component_id, a.onset HAVING customers_in_window >= 3
QUALIFY row_number() OVER (PARTITION BY component_id ORDER BY customers_in_window DESC, a.onset) = 1
"""

MERCHANT_CASES_ALL = f"""
WITH RECURSIVE {_ORDERS}, records AS (
    SELECT customer_id, count(*) AS total_plans, CAST(sum(due) AS BIGINT) AS due,
        CAST(sum(defaults) AS BIGINT) AS defaults
    FROM orders GROUP BY ALL
), dealings AS (
    SELECT merchant_id, customer_id, component_id, count(*) AS plans_at_merchant
    FROM orders WHERE is_inside GROUP BY ALL
)
SELECT merchant_id, customer_id, component_id, total_plans, plans_at_merchant,
    {rounded_ratio_sql("plans_at_merchant", "total_plans")} AS order_concentration,
    due AS matured_installments, defaults AS matured_defaults,
    {rounded_ratio_sql("defaults", "due")} AS seasoned_default_rate
FROM dealings JOIN records USING (customer_id) WHERE 2 * plans_at_merchant >= total_plans
"""

MERCHANT_CASE = (
    f"SELECT * EXCLUDE (merchant_id) FROM ({MERCHANT_CASES_ALL}) WHERE merchant_id = 51"
)


def _default_rate_sql(condition: str) -> str:
    return ratio_sql(
        f"sum(defaults) FILTER ({condition})", f"sum(due) FILTER ({condition})"
    )


MERCHANT_WATCHLIST = f"""
WITH RECURSIVE {_ORDERS}, rates AS (
    SELECT merchant_id, {_default_rate_sql("true")} AS seasoned_rate,
        rank() OVER (ORDER BY seasoned_rate DESC) AS seasoned_rank,
        {ratio_sql("count(*) FILTER (is_inside)", "count(plan_id)")} AS insider_share,
        {_default_rate_sql("is_inside")} AS insider_rate,
        {_default_rate_sql("NOT is_inside")} AS outsider_rate
    FROM merchants LEFT JOIN orders USING (merchant_id) GROUP BY merchant_id
)
SELECT * FROM shops JOIN clusters USING (component_id) JOIN rates USING (merchant_id)
"""

FIRST_PAYMENT_DEFAULTS = f"""
WITH {BOOK_CTES}, numbered AS (
    SELECT *, bool_and(is_unpaid) OVER (PARTITION BY customer_id) AS never_paid,
        rank() OVER (PARTITION BY customer_id ORDER BY created_on NULLS LAST, plan_id) AS place
    FROM booked
)
SELECT DISTINCT customer_id, plan_id, merchant_id,
    CAST(created_on - {day("signup_at")} AS INT) AS days_to_first_order, never_paid
FROM numbered JOIN customers USING (customer_id)
WHERE place = 1 AND created_on IS NOT NULL AND installment_no = 1 AND is_due AND is_default
"""

BUST_OUT_CUSTOMERS = f"""
WITH {BOOK_CTES}, due_rows AS (
    SELECT *, min(due_on) FILTER (is_default) OVER (PARTITION BY customer_id) AS break_date
    FROM booked WHERE is_due
)
SELECT customer_id, break_date, count(*) FILTER (due_on < break_date) AS clean_installments,
    count(*) FILTER (due_on >= break_date) AS later_installments,
    count(*) FILTER (is_default) AS later_defaults,
    CAST(sum(amount) FILTER (is_default) AS DOUBLE) AS defaulted_usd
FROM due_rows GROUP BY customer_id, break_date
HAVING clean_installments >= 6 AND break_date - min(due_on) >= 90
    AND later_installments >= 3 AND 5 * later_defaults >= 4 * later_installments
"""

OVER_LIMIT_ORDERS = f"""
WITH {BOOK_CTES}, exposures AS (
    SELECT p.plan_id, p.customer_id, coalesce(sum(amount), 0) AS owed
    FROM plans p LEFT JOIN booked b ON b.customer_id = p.customer_id
        AND (b.created_on < p.created_on OR b.created_on = p.created_on AND b.plan_id <= p.plan_id)
        AND coalesce(b.paid_on >= p.created_on, true)
    WHERE p.created_on IS NOT NULL GROUP BY ALL
), limits AS (
    SELECT customer_id, {money_sql("credit_limit_usd")} AS granted FROM customers
)
SELECT plan_id, customer_id, CAST(owed AS DOUBLE) AS exposure_usd,
    CAST(granted AS DOUBLE) AS credit_limit_usd
FROM exposures JOIN limits USING (customer_id) WHERE owed > granted
"""

REVIEW_QUEUE = f"""
WITH RECURSIVE {_scored_cte()}, {_VERDICTS}
SELECT component_id, cluster_size, severity_score,
    rank() OVER (ORDER BY severity_score DESC) AS queue_rank
FROM scored LEFT JOIN verdicts USING (component_id)
WHERE coalesce(decision, '') NOT IN ('confirm_fraud', 'false_positive')
"""


def _accounts_by_verdict_sql(decision: str) -> str:
    return f"""
WITH RECURSIVE {CLUSTERS_CTES}, {BOOK_CTES}, {_VERDICTS}, unpaid AS (
    SELECT unnest(['c_' || customer_id, 'm_' || merchant_id]) AS uid, amount
    FROM booked WHERE is_unpaid
)
SELECT node_type, node_id, component_id, decision_id,
    CAST(coalesce(sum(amount), 0) AS DOUBLE) AS open_usd
FROM members JOIN verdicts USING (component_id) LEFT JOIN unpaid USING (uid)
WHERE decision = '{decision}' GROUP BY ALL
"""


FREEZE_LIST = _accounts_by_verdict_sql("confirm_fraud")
CLEARED_LIST = _accounts_by_verdict_sql("false_positive")

LINK_KIND_VERDICTS = f"""
WITH RECURSIVE {CLUSTERS_CTES}, {_VERDICTS}, shared AS (
    SELECT DISTINCT component_id, id_type FROM members JOIN held USING (uid)
    GROUP BY component_id, id_type, id_value HAVING count(*) > 1
), kinds AS (
    SELECT component_id, string_agg(id_type, '+' ORDER BY id_type) AS link_kinds
    FROM shared GROUP BY component_id
)
SELECT link_kinds, count(*) AS cluster_count,
    count(*) FILTER (decision = 'confirm_fraud') AS confirmed_clusters,
    count(*) FILTER (decision = 'false_positive') AS cleared_clusters,
    cleared_clusters / nullif(confirmed_clusters + cleared_clusters, 0) AS false_alarm_rate
FROM kinds LEFT JOIN verdicts USING (component_id) GROUP BY link_kinds
"""

_LABELLED = f"""{_scored_cte()}, labelled AS (
    SELECT *, rank() OVER (ORDER BY severity_score DESC) AS place
    FROM scored JOIN (
        SELECT component_id, count(*) FILTER (is_fraud) AS frauds
        FROM members JOIN accounts USING (uid) GROUP BY ALL
    ) USING (component_id)
)"""

SEVERITY_PRECISION = f"""
WITH RECURSIVE {_LABELLED}
SELECT cutoff, count(place) AS flagged_clusters, count(*) FILTER (frauds > 0) AS fraud_clusters,
    {ratio_sql("fraud_clusters", "flagged_clusters")} AS cluster_precision,
    {ratio_sql("sum(frauds)", "(SELECT count(*) FROM accounts WHERE is_fraud)")} AS customer_recall
FROM (SELECT unnest([10, 100, 1000]) AS cutoff) LEFT JOIN labelled ON place <= cutoff
GROUP BY cutoff
"""

# Training examples for `severity_weights_fit`.
SEVERITY_EXAMPLES = f"""
WITH RECURSIVE {_LABELLED}
SELECT ln(cluster_size) AS log_size, a / b AS concentration, c / d AS delinquency,
    frauds > 0 AS has_fraud
FROM labelled
"""
