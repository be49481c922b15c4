"""SQL equivalents of the repayment reports."""

from duebook.plans.common_sql import (
    BOOK_CTES,
    BOOKED_CTES,
    CURRENT_INSTALLMENTS_CTES,
    TRAILING_COLLECTIONS_CTES,
    vintage_curves_sql,
    ledger,
    money_sql,
    ratio_sql,
    rounded_ratio_sql,
    streaks_sql,
)

VINTAGE_CURVE = f"WITH {BOOK_CTES} {vintage_curves_sql('booked', 'cohort_month')}"

VINTAGE_CHART_DATA = f"""
WITH {BOOK_CTES}, both_levels AS (
    SELECT * FROM booked UNION ALL SELECT * REPLACE (NULL AS merchant_id) FROM booked
)
{vintage_curves_sql("both_levels", "merchant_id, cohort_month")}
"""

VINTAGE_CURVE_REFRESH = f"""
WITH {CURRENT_INSTALLMENTS_CTES}, {ledger("current_installments", "2026-07-31")}, {BOOKED_CTES}
{vintage_curves_sql("booked", "cohort_month")}
"""

MISSED_STREAKS = f"""
SELECT DISTINCT ON (plan_id) plan_id, coalesce(streak, 0) AS longest_missed_streak,
    CAST(first_no AS INT) AS streak_start_installment_no,
    CAST(last_no AS INT) AS streak_end_installment_no
FROM payment_plans LEFT JOIN ({streaks_sql("installments")}) USING (plan_id)
ORDER BY plan_id, streak DESC, first_no
"""

ROLLING_COLLECTIONS = f"WITH {BOOK_CTES}, {TRAILING_COLLECTIONS_CTES}"

DAYS_LATE_PERCENTILES = f"""
WITH {BOOK_CTES}, delays AS (
    SELECT product_type, risk_band, CAST(paid_on - due_on AS INT) AS delay
    FROM booked JOIN customers USING (customer_id) WHERE paid_on > due_on
)
SELECT product_type, risk_band, count(*) AS late_payments, max(delay) AS max_days,
    quantile_disc(delay, 0.5) AS p50_days, quantile_disc(delay, 0.9) AS p90_days,
    quantile_disc(delay, 0.99) AS p99_days
FROM delays GROUP BY ALL
"""


def _merchant_ranking_sql(seasoned_predicate: str) -> str:
    return f"""
WITH {BOOK_CTES}, counts AS (
    SELECT merchant_id, name, count(installment_id) AS everything, count(*) FILTER (is_due) AS due,
        count(*) FILTER (is_default) AS defaults, count(*) FILTER ({seasoned_predicate}) AS seasoned
    FROM merchants LEFT JOIN booked USING (merchant_id) GROUP BY ALL
)
SELECT merchant_id, name, {rounded_ratio_sql("defaults", "everything")} AS naive_rate,
    rank() OVER (ORDER BY {ratio_sql("defaults", "everything")} DESC) AS naive_rank,
    {rounded_ratio_sql("seasoned", "due")} AS seasoned_rate,
    rank() OVER (ORDER BY {ratio_sql("seasoned", "due")} DESC) AS seasoned_rank,
    naive_rank - seasoned_rank AS rank_delta
FROM counts
"""


DELINQUENCY_RANK = _merchant_ranking_sql("is_default")
DELINQUENCY_RANK_MATURED = _merchant_ranking_sql("is_default AND is_due")

COHORT_DELINQUENCY = f"""
WITH {BOOK_CTES}, counts AS (
    SELECT cohort_month, count(DISTINCT plan_id) AS plan_count, count(*) FILTER (is_due) AS due,
        count(*) FILTER (is_due AND is_default) AS defaults
    FROM booked WHERE created_on IS NOT NULL GROUP BY ALL
)
SELECT cohort_month || '-01' AS cohort_month, plan_count AS total_plans,
    due AS total_matured_installments, defaults AS total_matured_defaulted,
    CASE WHEN due > 0 THEN {rounded_ratio_sql("defaults", "due")} END AS seasoned_delinquency_rate
FROM counts
"""

DELINQUENCY_BY_SEGMENT = f"""
WITH {BOOK_CTES}
SELECT CAST(grouping(risk_band, c.region, category, product_type) AS INT) AS rolled_up,
    risk_band, c.region, category, product_type, count(*) AS due_installments,
    count(*) FILTER (is_default) AS due_defaults, count(DISTINCT customer_id) AS customer_count,
    due_defaults / due_installments AS seasoned_rate
FROM booked LEFT JOIN customers c USING (customer_id) LEFT JOIN merchants USING (merchant_id)
WHERE is_due GROUP BY CUBE (risk_band, c.region, category, product_type) HAVING count(*) > 0
"""

FIRST_DEFAULT_SURVIVAL = f"""
WITH {BOOK_CTES}, lives AS (
    SELECT plan_id, product_type, risk_band, min(installment_no) FILTER (is_default) AS failed_at,
        coalesce(failed_at, max(installment_no)) AS last_no
    FROM booked JOIN customers USING (customer_id)
    WHERE is_due AND installment_no BETWEEN 1 AND num_installments
    GROUP BY plan_id, product_type, risk_band
), steps AS (
    SELECT product_type, risk_band, CAST(n AS INT) AS installment_no, count(*) AS at_risk,
        count(*) FILTER (failed_at = n) AS first_defaults
    FROM (SELECT *, unnest(generate_series(1, last_no)) AS n FROM lives) GROUP BY ALL
)
SELECT *, product(1 - first_defaults / at_risk)
    OVER (PARTITION BY product_type, risk_band ORDER BY installment_no) AS survival
FROM steps
"""


def _aging_bucket_sql(days: str) -> str:
    return f"""CASE WHEN {days} > 90 THEN '91+' WHEN {days} > 60 THEN '61-90'
        WHEN {days} > 30 THEN '31-60' WHEN {days} > 0 THEN '1-30'
        WHEN {days} <= 0 THEN 'current' ELSE 'settled' END"""


DELINQUENCY_AGING = f"""
WITH {BOOK_CTES}, open_rows AS (
    SELECT *, DATE '2026-07-01' - min(due_on) OVER (PARTITION BY plan_id) AS days_past_due
    FROM booked WHERE is_unpaid AND status <> 'written_off' AND due_on IS NOT NULL
)
SELECT merchant_id, {_aging_bucket_sql("days_past_due")} AS bucket, count(DISTINCT plan_id) AS plan_count,
    CAST(sum(amount) AS DOUBLE) AS open_usd,
    CAST(coalesce(sum(amount) FILTER (due_on < DATE '2026-07-01'), 0) AS DOUBLE) AS overdue_usd
FROM open_rows GROUP BY ALL
"""

# Explode each ledger row into one row per month end since its plan was created.
_AT_MONTH_ENDS = f"""{BOOK_CTES}, months AS (
    SELECT *, unnest(generate_series(
        date_trunc('month', created_on), DATE '2026-06-01', INTERVAL 1 MONTH)) AS month_start
    FROM booked WHERE created_on IS NOT NULL AND due_on IS NOT NULL
), snapshots AS (
    SELECT *, last_day(month_start) AS month_end, coalesce(paid_on > month_end, true) AS is_open
    FROM months
)"""

MONTH_END_BALANCES = f"""
WITH {_AT_MONTH_ENDS}
SELECT merchant_id, month_end, count(DISTINCT plan_id) AS open_plans,
    CAST(sum(amount) AS DOUBLE) AS outstanding_usd,
    CAST(coalesce(sum(amount) FILTER (due_on < month_end), 0) AS DOUBLE) AS overdue_usd
FROM snapshots WHERE is_open GROUP BY ALL
"""

ROLL_RATES = f"""
WITH {_AT_MONTH_ENDS}, arrears AS (
    SELECT plan_id, month_end, max(month_end - due_on) FILTER (is_open) AS days_past_due
    FROM snapshots GROUP BY plan_id, month_end
), states AS (
    SELECT plan_id, month_end, {_aging_bucket_sql("days_past_due")} AS to_state FROM arrears
), moves AS (
    SELECT *, lag(to_state) OVER (PARTITION BY plan_id ORDER BY month_end) AS from_state FROM states
)
SELECT month_end, from_state, to_state, count(*) AS plan_count,
    count(*) / sum(count(*)) OVER (PARTITION BY month_end, from_state) AS roll_rate
FROM moves WHERE from_state <> 'settled' GROUP BY month_end, from_state, to_state
"""

MERCHANT_ECONOMICS = f"""
WITH {BOOK_CTES}, charges AS (
    SELECT plan_id, sum({money_sql("late_fee_usd")}) AS late_fees,
        sum(CASE WHEN status = 'written_off' THEN amount ELSE 0 END) AS written_off
    FROM ledger GROUP BY ALL
)
SELECT merchant_id, left(created_at, 7) AS cohort_month, count(*) AS plan_count,
    CAST(sum({money_sql("order_amount_usd")}) AS DOUBLE) AS principal_usd,
    principal_usd * mdr_bps / 10000 AS merchant_fee_usd,
    CAST(sum({money_sql("total_repayable_usd")} - {money_sql("order_amount_usd")}) AS DOUBLE)
        AS interest_usd,
    CAST(sum(late_fees) AS DOUBLE) AS late_fees_usd,
    CAST(sum(written_off) AS DOUBLE) AS written_off_usd,
    merchant_fee_usd + interest_usd + late_fees_usd - written_off_usd AS margin_usd
FROM plans JOIN charges USING (plan_id) JOIN merchants USING (merchant_id)
WHERE created_on IS NOT NULL GROUP BY merchant_id, mdr_bps, cohort_month
"""

# Exact distinct counts corresponding to the `approx_merchant_customers` estimates.
EXACT_MERCHANT_CUSTOMERS = f"""
WITH {BOOK_CTES}, dated AS (
    SELECT *, left(created_at, 7) AS order_month FROM plans WHERE created_on IS NOT NULL
)
SELECT m.merchant_id, m.order_month, count(*) FILTER (d.order_month = m.order_month) AS plan_count,
    count(DISTINCT customer_id) FILTER (d.order_month = m.order_month) AS customers_in_month,
    count(DISTINCT customer_id) AS customers_to_date
FROM (SELECT DISTINCT merchant_id, order_month FROM dated) m
JOIN dated d ON d.merchant_id = m.merchant_id AND d.order_month <= m.order_month
GROUP BY m.merchant_id, m.order_month
"""
