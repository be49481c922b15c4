"""SQL equivalents of the scheduled run summaries."""

from duebook.plans import identity_sql, privacy_sql, repayment_sql, risk_sql


def _row_counts_sql(name_column: str, date_column: str, **queries: str) -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT '{name}' AS {name_column}, DATE '2026-07-01' AS {date_column},
            count(*) AS row_count
        FROM ({query})""" for name, query in queries.items()
    )


REPAYMENT_REPORT_RUN = _row_counts_sql(
    "report",
    "as_of",
    vintage_curve=repayment_sql.VINTAGE_CURVE,
    missed_streaks=repayment_sql.MISSED_STREAKS,
    rolling_collections=repayment_sql.ROLLING_COLLECTIONS,
    delinquency_rank=repayment_sql.DELINQUENCY_RANK,
)

NIGHTLY_RISK_RUN = _row_counts_sql(
    "output_name",
    "run_date",
    identity_components=identity_sql.IDENTITY_COMPONENTS,
    case_file=risk_sql.CASE_FILE,
    masked_customers=privacy_sql.MASKED_CUSTOMERS,
    masked_merchants=privacy_sql.MASKED_MERCHANTS,
    masked_payment_instruments=privacy_sql.MASKED_PAYMENT_INSTRUMENTS,
)
