"""Row factories and writers for small test datasets. All names, emails and numbers are synthetic."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from duebook.sources.schemas import SCHEMAS

BASE_TIME = datetime(2026, 7, 2, 12)


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def customer(customer_id, **values):
    return {
        "customer_id": customer_id,
        "signup_at": "2025-01-01",
        "region": "NA",
        "risk_band": "B",
        "credit_limit_usd": 1000.0,
        "status": "active",
        "tax_id": f"TX-C{customer_id}",
        "dob": "1990-05-17",
        "email": f"c{customer_id}@mail.example",
        "is_confirmed_fraud": 0,
    } | values


def merchant(merchant_id, **values):
    return {
        "merchant_id": merchant_id,
        "name": "Shop",
        "category": "Home",
        "region": "EU",
        "mdr_bps": 300,
        "onboarded_at": "2024-01-01",
        "owner_tax_id": f"TX-M{merchant_id}",
        "owner_dob": "1970-02-03",
        "owner_email": f"m{merchant_id}@mail.example",
        "business_card_fingerprint": f"card-m{merchant_id}",
    } | values


def instrument(instrument_id, customer_id, kind, fingerprint, **values):
    return {
        "instrument_id": instrument_id,
        "customer_id": customer_id,
        "instrument_type": kind,
        "card_fingerprint": None if kind == "bank" else fingerprint,
        "bank_account_fingerprint": fingerprint if kind == "bank" else "",
        "added_at": "2025-01-02",
    } | values


def make_instruments(*specs):
    """Build instrument rows from (customer_id, kind, fingerprint) tuples."""
    return [
        instrument(instrument_id, *spec) for instrument_id, spec in enumerate(specs)
    ]


def plan(plan_id, customer_id=1, merchant_id=1, **values):
    return {
        "plan_id": plan_id,
        "customer_id": customer_id,
        "merchant_id": merchant_id,
        "product_type": "pay_in_4",
        "num_installments": 4,
        "order_amount_usd": 40.0,
        "total_repayable_usd": 40.0,
        "apr_bps": 0,
        "created_at": "2026-01-15",
        "status": "active",
    } | values


def installment(plan_id, number, status="paid", due_date="2026-02-14", **values):
    is_paid = status == "paid"
    return {
        "installment_id": plan_id * 100_000 + number,
        "plan_id": plan_id,
        "installment_no": number,
        "due_date": due_date,
        "amount_due_usd": 10.0,
        "paid_date": due_date if is_paid else "",
        "paid_amount_usd": 10.0 if is_paid else None,
        "late_fee_usd": 0.0,
        "status": status,
    } | values


def update(update_id, seconds, row, operation="UPDATE"):
    timestamps = {
        "posted_at": timestamp_at(seconds),
        "received_at": timestamp_at(seconds + 1),
    }
    return {"update_id": update_id, "operation": operation} | timestamps | row


def change(change_id, seconds, customer_id, operation="UPDATE", row=None, **values):
    return {
        "change_id": change_id,
        "changed_at": timestamp_at(seconds),
        "received_at": timestamp_at(seconds + 1),
        "actor": "agent",
        "target_table": "customers",
        "operation": operation,
        "customer_id": customer_id,
        "customer_row": (
            None if operation == "DELETE" else customer(customer_id, **(row or {}))
        ),
    } | values


def csv_lines(table, *lines, first_id=0):
    """Build the `csv_lines` rows for one file: a header followed by the given lines."""
    file_metadata = {"target_table": table, "file_name": f"{table}.csv"}
    return [
        file_metadata
        | {"line_id": first_id + index, "line_no": index + 1, "line": line}
        for index, line in enumerate(["header", *lines])
    ]


def make_customer_chain(ids):
    """Build a chain of customers in which only adjacent ones share an email or tax ID."""
    ids = list(ids)
    return [
        customer(
            key,
            email=f"link{ids[0]}.{n // 2}@x.example",
            tax_id=f"L{ids[0]}.{(n + 1) // 2}",
        )
        for n, key in enumerate(ids)
    ]


def add_file(data_dir, table: str, rows) -> None:
    """Append a Parquet file to the table, setting its mtime so streams read it after earlier files."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{file_index:03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])), path
    )
    os.utime(path, (timestamp_at(file_index).timestamp(),) * 2)


def write_input_tables(data_dir, **tables) -> str:
    """Write all input tables, leaving unspecified ones empty, and return the directory."""
    assert set(tables) <= set(SCHEMAS)
    for table in SCHEMAS:
        add_file(data_dir, table, tables.get(table, []))
    return str(data_dir)
