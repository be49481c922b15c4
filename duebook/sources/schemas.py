"""Declared schemas of the input tables. The first column of each is its key."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_INT = IntegerType()
_MONEY = DoubleType()
_TEXT, _INSTANT = StringType(), TimestampNTZType()


def _columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


MERCHANTS = _columns(
    merchant_id=_ID,
    name=_TEXT,
    category=_TEXT,
    region=_TEXT,
    mdr_bps=_INT,
    onboarded_at=_TEXT,
    owner_tax_id=_TEXT,
    owner_dob=_TEXT,
    owner_email=_TEXT,
    business_card_fingerprint=_TEXT,
)
CUSTOMERS = _columns(
    customer_id=_ID,
    signup_at=_TEXT,
    region=_TEXT,
    risk_band=_TEXT,
    credit_limit_usd=_MONEY,
    status=_TEXT,
    tax_id=_TEXT,
    dob=_TEXT,
    email=_TEXT,
    is_confirmed_fraud=_INT,
)
PAYMENT_INSTRUMENTS = _columns(
    instrument_id=_ID,
    customer_id=_ID,
    instrument_type=_TEXT,
    card_fingerprint=_TEXT,
    bank_account_fingerprint=_TEXT,
    added_at=_TEXT,
)
PAYMENT_PLANS = _columns(
    plan_id=_ID,
    customer_id=_ID,
    merchant_id=_ID,
    product_type=_TEXT,
    num_installments=_INT,
    order_amount_usd=_MONEY,
    total_repayable_usd=_MONEY,
    apr_bps=_INT,
    created_at=_TEXT,
    status=_TEXT,
)
INSTALLMENTS = _columns(
    installment_id=_ID,
    plan_id=_ID,
    installment_no=_INT,
    due_date=_TEXT,
    amount_due_usd=_MONEY,
    paid_date=_TEXT,
    paid_amount_usd=_MONEY,
    late_fee_usd=_MONEY,
    status=_TEXT,
)
INSTALLMENT_UPDATES = StructType(
    _columns(
        update_id=_ID, posted_at=_INSTANT, received_at=_INSTANT, operation=_TEXT
    ).fields
    + INSTALLMENTS.fields
)
CHANGE_FEED = _columns(
    change_id=_ID,
    changed_at=_INSTANT,
    received_at=_INSTANT,
    actor=_TEXT,
    target_table=_TEXT,
    operation=_TEXT,
    customer_id=_ID,
    merchant_id=_ID,
    instrument_id=_ID,
    ticket_id=_ID,
    customer_row=CUSTOMERS[1:],
    merchant_row=MERCHANTS[1:],
    instrument_row=PAYMENT_INSTRUMENTS[2:],
)
CHANGE_TICKETS = _columns(
    ticket_id=_ID,
    kind=_TEXT,
    status=_TEXT,
    valid_from=_INSTANT,
    valid_to=_INSTANT,
    covered_tables=ArrayType(_TEXT),
    summary=_TEXT,
)
REVIEW_DECISIONS = _columns(
    decision_id=_ID,
    decided_at=_INSTANT,
    analyst=_TEXT,
    customer_id=_ID,
    decision=_TEXT,
    note=_TEXT,
)
CSV_LINES = _columns(
    line_id=_ID, target_table=_TEXT, file_name=_TEXT, line_no=_INT, line=_TEXT
)
DEVICE_SIGHTINGS = _columns(
    sighting_id=_ID, node_type=_TEXT, node_id=_ID, signal=_TEXT, value=_TEXT
)
IDENTITY_CHECKS = _columns(
    check_id=_ID,
    checked_at=_INSTANT,
    customer_id=_ID,
    merchant_id=_ID,
    other_customer_id=_ID,
    other_merchant_id=_ID,
    outcome=_TEXT,
)

# The five core tables of the loan book.
CORE_SCHEMAS = {
    "merchants": MERCHANTS,
    "customers": CUSTOMERS,
    "payment_instruments": PAYMENT_INSTRUMENTS,
    "payment_plans": PAYMENT_PLANS,
    "installments": INSTALLMENTS,
}
SCHEMAS = {
    **CORE_SCHEMAS,
    "customers_prior": CUSTOMERS,
    "installment_updates": INSTALLMENT_UPDATES,
    "change_feed": CHANGE_FEED,
    "change_tickets": CHANGE_TICKETS,
    "review_decisions": REVIEW_DECISIONS,
    "csv_lines": CSV_LINES,
    "device_sightings": DEVICE_SIGHTINGS,
    "identity_checks": IDENTITY_CHECKS,
}


def get_key_column(table: str) -> str:
    """Return the name of the table's key column."""
    return SCHEMAS[table].names[0]
