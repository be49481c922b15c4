"""Shared fragments for the reference SQL implementations of the jobs.

The SQL targets DuckDB, over views named after the input tables. It deliberately uses naive
approaches, such as self-joins and explicit pair lists, so it shares no optimizations with the jobs.
"""


def day(expr: str) -> str:
    """Return SQL that parses a strict YYYY-MM-DD string as a date, or yields null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {expr} NOT LIKE '0000%' THEN TRY_CAST({expr} AS DATE) END"""


def money_sql(amount: str) -> str:
    """Return SQL that rounds an amount to cents."""
    return f"CAST(CAST({amount} AS VARCHAR) AS DECIMAL(18, 2))"


def ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio that is 0 when the denominator is 0."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Like `ratio_sql` for two counts, but round half up to four decimals in integer arithmetic."""
    return f"coalesce((20000 * ({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0) / 10000, 0)"


def ledger(source: str = "installments", as_of: str = "2026-07-01") -> str:
    """Return the `ledger` CTE: installments with parsed dates, rounded amounts and status flags."""
    return f"""ledger AS (
    SELECT *, {day("due_date")} AS due_on, {day("paid_date")} AS paid_on,
        coalesce(due_on <= DATE '{as_of}', false) AS is_due,
        status IN ('late', 'missed', 'written_off') AS is_default,
        coalesce(paid_date, '') = '' AS is_unpaid,
        {money_sql("amount_due_usd")} AS amount, {money_sql("paid_amount_usd")} AS paid
    FROM {source}
)"""


LEDGER_CTES = ledger()

# Defines `plans` and `booked`, which joins each ledger row to its payment plan.
BOOKED_CTES = f"""plans AS (
    SELECT *, {day("created_at")} AS created_on FROM payment_plans
), booked AS (
    SELECT l.*, p.customer_id, p.merchant_id, p.product_type, p.num_installments, p.created_on,
        left(p.created_at, 7) AS cohort_month,
        CAST((year(due_on) - year(created_on)) * 12 + month(due_on) - month(created_on) AS INT)
            AS months_on_book
    FROM ledger l JOIN plans p USING (plan_id)
)"""

BOOK_CTES = f"{LEDGER_CTES}, {BOOKED_CTES}"

CURRENT_INSTALLMENTS_CTES = """winning_updates AS (
    SELECT * FROM installment_updates WHERE operation IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number()
        OVER (PARTITION BY installment_id ORDER BY posted_at DESC, update_id DESC) = 1
), current_installments AS (
    SELECT * FROM installments ANTI JOIN winning_updates USING (installment_id)
    UNION ALL
    SELECT * EXCLUDE (update_id, posted_at, received_at, operation)
    FROM winning_updates WHERE operation <> 'DELETE'
)"""

AUDITED_CTE = """audited AS (
    SELECT DISTINCT * REPLACE (coalesce(actor, 'sqlite_session_user') AS actor) FROM change_feed
    WHERE target_table IN ('customers', 'merchants', 'payment_instruments')
        AND operation IN ('INSERT', 'UPDATE', 'DELETE')
)"""


def _apply_feed_ctes(
    table: str, payload_col: str, key_col: str, *owner_cols: str
) -> str:
    not_null_predicate = " AND ".join(
        f"{col_name} IS NOT NULL" for col_name in (payload_col, *owner_cols)
    )
    return f"""usable_{table} AS (
    SELECT * FROM audited WHERE target_table = '{table}' AND {key_col} IS NOT NULL
        AND (operation = 'DELETE' OR {not_null_predicate})
), winning_{table} AS (
    SELECT * FROM usable_{table}
    QUALIFY row_number() OVER (PARTITION BY {key_col} ORDER BY changed_at DESC, change_id DESC) = 1
), new_{table} AS (
    SELECT * FROM {table} ANTI JOIN winning_{table} USING ({key_col})
    UNION ALL
    SELECT {", ".join((key_col, *owner_cols))}, {payload_col}.* FROM winning_{table} WHERE operation <> 'DELETE'
)"""


# Defines `new_<table>` for each of the three account tables, with the change feed applied.
APPLY_FEED_CTES = ", ".join(
    [
        AUDITED_CTE,
        _apply_feed_ctes("customers", "customer_row", "customer_id"),
        _apply_feed_ctes("merchants", "merchant_row", "merchant_id"),
        _apply_feed_ctes(
            "payment_instruments", "instrument_row", "instrument_id", "customer_id"
        ),
    ]
)


def accounts(prefix: str = "") -> str:
    """Return the `accounts` and `held` CTEs, prepending `prefix` to CTE and source table names."""
    return f"""{prefix}accounts AS (
    SELECT 'c_' || customer_id AS uid, 'customer' AS node_type, customer_id AS node_id,
        email, tax_id, dob, region, '' AS card, is_confirmed_fraud = 1 AS is_fraud
    FROM {prefix}customers
    UNION ALL
    SELECT 'm_' || merchant_id, 'merchant', merchant_id,
        owner_email, owner_tax_id, owner_dob, region, business_card_fingerprint, false
    FROM {prefix}merchants
), {prefix}held AS (
    SELECT * FROM (
        SELECT uid, 'email' AS id_type, email AS id_value FROM {prefix}accounts
        UNION SELECT uid, 'tax_id', tax_id FROM {prefix}accounts
        UNION SELECT uid, 'card', card FROM {prefix}accounts
        UNION SELECT 'c_' || customer_id, instrument_type, CASE instrument_type
            WHEN 'card' THEN card_fingerprint WHEN 'bank' THEN bank_account_fingerprint END
        FROM {prefix}payment_instruments SEMI JOIN {prefix}customers USING (customer_id)
    ) WHERE id_value <> ''
)"""


def links(source: str = "held", prefix: str = "") -> str:
    """Return the `links` CTE: account pairs sharing identifiers, with the type count as `kinds`."""
    return f"""{prefix}links AS (
    SELECT a.uid AS source, b.uid AS target, count(DISTINCT id_type) AS kinds
    FROM {source} a JOIN {source} b USING (id_type, id_value) WHERE a.uid <> b.uid GROUP BY ALL
)"""


def cluster_members_ctes(prefix: str = "") -> str:
    """Return recursive CTEs for `distances` up to ten hops and the resulting cluster `members`."""
    return f"""{accounts(prefix)}, {links(prefix + "held", prefix)}, {prefix}walks(origin, uid, hops) AS (
    SELECT uid, uid, 0 FROM {prefix}accounts
    UNION
    SELECT origin, target, hops + 1 FROM {prefix}walks JOIN {prefix}links ON source = uid WHERE hops < 10
), {prefix}distances AS (
    SELECT origin, uid, min(hops) AS hops FROM {prefix}walks GROUP BY ALL
), {prefix}members AS (
    SELECT uid, node_type, node_id, min(origin) AS component_id
    FROM {prefix}distances JOIN {prefix}accounts USING (uid) GROUP BY ALL
)"""


GRAPH_CTES = f"{accounts()}, {links()}"

CLUSTERS_CTES = f"""{cluster_members_ctes()}, clusters AS (
    SELECT component_id, count(*) AS cluster_size FROM members GROUP BY ALL HAVING count(*) > 1
), buyers AS (
    SELECT node_id AS customer_id, component_id FROM members WHERE node_type = 'customer'
), shops AS (
    SELECT node_id AS merchant_id, component_id FROM members WHERE node_type = 'merchant'
)"""


def vintage_curves_sql(source: str, group_cols: str) -> str:
    """Return a query for vintage curves of the `booked` rows in `source`, by `group_cols`."""
    return f"""SELECT {group_cols}, months_on_book, CAST(due AS BIGINT) AS installments_due,
    {rounded_ratio_sql("defaults", "due")} AS cumulative_default_rate
FROM (
    SELECT {group_cols}, months_on_book, sum(count(*)) OVER so_far AS due,
        sum(count(*) FILTER (is_default)) OVER so_far AS defaults
    FROM {source} WHERE is_due AND created_on IS NOT NULL GROUP BY {group_cols}, months_on_book
    WINDOW so_far AS (PARTITION BY {group_cols} ORDER BY months_on_book)
)"""


def streaks_sql(source: str) -> str:
    """Return a query for default streaks in `source`, pairing each start with the next end."""
    return f"""WITH defaulted AS (
    SELECT DISTINCT plan_id, CAST(installment_no AS BIGINT) AS n FROM {source}
    WHERE status IN ('late', 'missed', 'written_off')
), firsts AS (
    SELECT * FROM defaulted EXCEPT SELECT plan_id, n + 1 FROM defaulted
), lasts AS (
    SELECT * FROM defaulted EXCEPT SELECT plan_id, n - 1 FROM defaulted
)
SELECT plan_id, f.n AS first_no, min(l.n) AS last_no, last_no - first_no + 1 AS streak
FROM firsts f JOIN lasts l USING (plan_id) WHERE l.n >= f.n GROUP BY plan_id, f.n"""


TRAILING_COLLECTIONS_CTES = """daily AS (
    SELECT merchant_id, paid_date, paid_on, sum(paid) AS collected
    FROM booked WHERE paid_on IS NOT NULL GROUP BY ALL
)
SELECT d.merchant_id, d.paid_date, CAST(d.collected AS DOUBLE) AS collected_that_day,
    CAST(sum(e.collected) AS DOUBLE) AS rolling_30d_collected
FROM daily d JOIN daily e
    ON e.merchant_id = d.merchant_id AND e.paid_on BETWEEN d.paid_on - 29 AND d.paid_on
GROUP BY ALL"""
