"""SQL equivalents of the masked views and privacy checks."""


def _hashed(name: str) -> str:
    return f"sha256(nullif({name}, '')) AS {name}_hashed"


def _email_domain_sql(email: str) -> str:
    return f"regexp_extract({email}, '(?s)@.*')"


def _masked_pii_sql(prefix: str = "") -> str:
    dob, email = f"{prefix}dob", f"{prefix}email"
    return f"""{_hashed(f"{prefix}tax_id")}, left(nullif({dob}, ''), 4) || '-01-01' AS {dob}_masked,
    left(nullif({email}, ''), 1) || '***' || {_email_domain_sql(email)} AS {email}_masked"""


def masked_customers(source: str) -> str:
    """Return a query that selects the customers in `source` with their PII masked."""
    return f"""
SELECT customer_id, signup_at, region, risk_band, credit_limit_usd, status, {_masked_pii_sql()},
    is_confirmed_fraud
FROM {source}
"""


MASKED_CUSTOMERS = masked_customers("customers")

MASKED_MERCHANTS = f"""
SELECT merchant_id, name, category, region, mdr_bps, onboarded_at, {_masked_pii_sql("owner_")},
    {_hashed("business_card_fingerprint")}
FROM merchants
"""

MASKED_PAYMENT_INSTRUMENTS = f"""
SELECT instrument_id, customer_id, instrument_type, {_hashed("card_fingerprint")},
    {_hashed("bank_account_fingerprint")}, added_at
FROM payment_instruments
"""

SALTED_IDENTITY_TOKENS = """
SELECT node_type, node_id, sha256(nullif(email, '') || 'demo-salt') AS email_token,
    sha256(nullif(tax_id, '') || 'demo-salt') AS tax_id_token
FROM (
    SELECT 'customer' AS node_type, customer_id AS node_id, email, tax_id FROM customers
    UNION ALL SELECT 'merchant', merchant_id, owner_email, owner_tax_id FROM merchants
)
"""

_RAW_VALUES = """raw_values AS (
    SELECT * FROM (
        SELECT unnest([email, tax_id]) AS value FROM customers
        UNION SELECT unnest([owner_email, owner_tax_id, business_card_fingerprint]) FROM merchants
        UNION SELECT unnest([card_fingerprint, bank_account_fingerprint]) FROM payment_instruments
    ) WHERE value <> ''
)"""


def _unpivot_columns_sql(table: str, key: str, *columns: str) -> str:
    return " UNION ALL ".join(
        f"SELECT 'masked_{table}', '{name}', {key}, {name} FROM {table}"
        for name in columns
    )


_CELLS = f"""cells(view_name, column_name, row_id, body) AS (
    {_unpivot_columns_sql("customers", "customer_id", "signup_at", "region", "risk_band", "status")}
    UNION ALL {_unpivot_columns_sql("merchants", "merchant_id", "name", "category", "region", "onboarded_at")}
    UNION ALL {_unpivot_columns_sql("payment_instruments", "instrument_id", "instrument_type", "added_at")}
)"""

_NOTES = """notes(table_name, row_id, body) AS (
    SELECT 'change_tickets', ticket_id, summary FROM change_tickets
    UNION SELECT 'review_decisions', decision_id, note FROM review_decisions
)"""

PII_LEAK_CHECK = f"""
WITH {_RAW_VALUES}, {_CELLS}
SELECT view_name, column_name, row_id FROM cells JOIN raw_values ON body = value
"""

PII_IN_CASE_NOTES = rf"""
WITH {_RAW_VALUES}, {_NOTES}, words AS (
    SELECT table_name, row_id, unnest(regexp_extract_all(body, '[^ \t\n\r,;()]+')) AS value
    FROM notes
)
SELECT table_name, row_id, count(DISTINCT value) AS leaked_values
FROM words JOIN raw_values USING (value) GROUP BY ALL
"""


def _pii_positions_sql(texts: str) -> str:
    """Return CTEs that find PII character positions in each `body` of `texts` by brute force."""
    return f"""tried AS (
    SELECT body, sought, unnest(range(1, length(body) + 1)) AS begins
    FROM (SELECT DISTINCT body FROM {texts})
    JOIN (SELECT DISTINCT trim(value, ' ') AS sought FROM raw_values) ON contains(body, sought)
    WHERE sought <> ''
), covered AS (
    SELECT DISTINCT body, unnest(range(begins, begins + length(sought))) AS place
    FROM tried WHERE substring(body, begins, length(sought)) = sought
)"""


PII_EMBEDDED_LEAKS = f"""
WITH {_RAW_VALUES}, {_CELLS}, {_pii_positions_sql("cells")}
SELECT view_name, column_name, row_id, CAST(count(*) AS INT) AS leaked_chars
FROM cells JOIN covered USING (body) GROUP BY ALL
"""

REDACTED_CASE_NOTES = f"""
WITH {_RAW_VALUES}, {_NOTES}, {_pii_positions_sql("notes")}, runs AS (
    SELECT body, min(place) AS begins, max(place) + 1 AS ends
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY body ORDER BY place) AS run FROM covered
    )
    GROUP BY body, run
), redacted AS (
    SELECT body, count(*) AS redactions,
        string_agg(substring(body, gap, begins - gap) || '[REDACTED]', '' ORDER BY begins)
            || substring(body, max(ends)) AS shown
    FROM (SELECT *, lag(ends, 1, 1) OVER (PARTITION BY body ORDER BY begins) AS gap FROM runs)
    GROUP BY body
)
SELECT table_name, row_id, coalesce(shown, body) AS redacted_text,
    coalesce(redactions, 0) AS redactions
FROM notes LEFT JOIN redacted USING (body)
"""


def _k_anonymity_sql(field_set: str, quasi_identifiers: str) -> str:
    return f"""
SELECT '{field_set}' AS field_set, count(*) AS group_count,
    count(*) FILTER (n = 1) AS unique_customers,
    CAST(coalesce(sum(n) FILTER (n < 5), 0) AS BIGINT) AS customers_under_5
FROM (SELECT count(*) AS n FROM customers GROUP BY {quasi_identifiers})
"""


_BY_YEAR = "region, left(dob, 4)"
_BY_EMAIL = f"{_BY_YEAR}, left(email, 1), {_email_domain_sql('email')}"

REIDENTIFICATION_RISK = "UNION ALL".join(
    [
        _k_anonymity_sql("region_year", _BY_YEAR),
        _k_anonymity_sql("region_year_email", _BY_EMAIL),
        _k_anonymity_sql("region_year_email_signup", f"{_BY_EMAIL}, signup_at"),
    ]
)


def _profile_sql(view_name: str, rows: str) -> str:
    return f"""SELECT '{view_name}' AS view_name, column_name, counts[1] AS row_count,
    counts[1] - counts[2] AS null_count, counts[3] AS distinct_values
FROM (
    UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM ({rows}))
    ON COLUMNS(*) INTO NAME column_name VALUE counts
)"""


MASKED_VIEWS_CATALOG = f"""
{_profile_sql("masked_customers", MASKED_CUSTOMERS)}
UNION ALL {_profile_sql("masked_merchants", MASKED_MERCHANTS)}
UNION ALL {_profile_sql("masked_payment_instruments", MASKED_PAYMENT_INSTRUMENTS)}
"""

CUSTOMER_ERASURE = """
WITH latest AS (
    SELECT customer_id, operation FROM change_feed
    WHERE target_table = 'customers'
        AND (operation = 'DELETE' OR operation IN ('INSERT', 'UPDATE') AND customer_row IS NOT NULL)
    QUALIFY row_number()
        OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
), personal(customer_id, table_name) AS (
    SELECT customer_id, 'customers' FROM customers
    UNION ALL SELECT customer_id, 'customers_prior' FROM customers_prior
    UNION ALL SELECT customer_id, 'payment_instruments' FROM payment_instruments
    UNION ALL SELECT customer_id, 'review_decisions' FROM review_decisions WHERE note IS NOT NULL
    UNION ALL SELECT customer_id, 'change_feed' FROM change_feed
    WHERE customer_row IS NOT NULL OR instrument_row IS NOT NULL
)
SELECT customer_id, table_name, count(*) AS rows_erased
FROM personal JOIN latest USING (customer_id) WHERE operation = 'DELETE' GROUP BY ALL
"""

CUSTOMER_VERSION_EXPIRY = """
WITH cutoffs(number, cutoff) AS (
    VALUES (0, TIMESTAMP '-infinity'), (1, TIMESTAMP '2026-07-09'), (2, TIMESTAMP '2026-07-16'),
        (3, TIMESTAMP '2026-07-23'), (4, TIMESTAMP 'infinity')
), latest AS (
    SELECT number, customer_id, operation FROM change_feed JOIN cutoffs ON received_at < cutoff
    WHERE target_table = 'customers' AND customer_id IS NOT NULL
        AND (operation = 'DELETE' OR operation IN ('INSERT', 'UPDATE') AND customer_row IS NOT NULL)
    QUALIFY row_number()
        OVER (PARTITION BY number, customer_id ORDER BY changed_at DESC, change_id DESC) = 1
), held AS (
    SELECT number, customer_id FROM latest WHERE operation <> 'DELETE'
    UNION ALL (
        SELECT number, customer_id FROM customers, cutoffs
        EXCEPT SELECT number, customer_id FROM latest
    )
)
SELECT customer_id, max(number) AS last_version,
    CASE WHEN last_version <= 2 THEN last_version + 2 END AS purged_in_run
FROM held GROUP BY customer_id HAVING last_version < 4
"""
