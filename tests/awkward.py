"""A small random dataset full of edge cases. All values, including invalid ones, are synthetic."""

import random
from datetime import date, datetime, timedelta

from tests import books

EDGE_CASE_DATES = [
    *(
        "",
        " ",
        "2026-02-30",
        "2025-02-29",
        "2024-02-29",
        "0000-01-01",
        "9999-12-31",
        "2026-1-5",
    ),
    *(
        "20260105",
        "01/05/2026",
        "2026-01-05 ",
        "2026-01-05\n",
        "2026-01-05T00:00",
        "２０２６-01-05",
    ),
    *(
        "2026-06-30",
        "2026-07-01",
        "2026-07-02",
        "2026-07-31",
        "2026-08-01",
        "1969-12-31",
    ),
]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "@",
    "@x",
    "a@b@c",
    "no-at-sign",
    "😀@é.x",
    "É@x",
    "é@x",
    " Pad@X ",
    "pad@x",
]
EDGE_CASE_AMOUNTS = [
    0.0,
    -0.0,
    -12.5,
    0.005,
    1.005,
    2.675,
    -1.005,
    0.014999,
    1234567890.12,
]
EDGE_CASE_IDS = [0, -1, -20, 2**40, 2**63 - 1, -(2**63)]
STATUSES = ["paid"] * 6 + ["late", "missed", "written_off", "scheduled"]
OPERATIONS = ["UPDATE"] * 6 + ["INSERT", "INSERT", "DELETE", "READ", "update"]
PRODUCTS = {
    "pay_in_3": 3,
    "pay_in_4": 4,
    "pay_monthly_6": 6,
    "pay_monthly_12": 12,
    "": 2,
}
TABLES = ["customers"] * 4 + [
    "merchants",
    "payment_instruments",
    "payment_plans",
    "Customers",
]


class _RowGenerator(random.Random):
    def __init__(self, seed):
        super().__init__(seed)
        self.customer_ids = [*range(1, 260), *EDGE_CASE_IDS]
        self.merchant_ids = [*range(40, 60), *EDGE_CASE_IDS[:2]]

    def mostly(self, default, edge_cases, probability=0.1):
        return self.choice(edge_cases) if self.random() < probability else default

    def day(self, base_date=date(2026, 1, 1), max_offset_days=200):
        shifted = base_date + timedelta(self.randint(-max_offset_days, max_offset_days))
        return self.mostly(shifted.isoformat(), EDGE_CASE_DATES, 0.05)

    def amount(self):
        return self.mostly(self.randint(500, 20_000) / 100, EDGE_CASE_AMOUNTS)

    def shared(self, default, prefix):
        """Occasionally draw from a small pool so that some accounts share an identifier."""
        pool = [
            variant
            for n in range(25)
            for variant in (f"{prefix}-{n}", f"{prefix.upper()} {n}")
        ]
        return self.mostly(self.mostly(default, pool, 0.2), EDGE_CASE_STRINGS, 0.04)

    def customer(self, key):
        return books.customer(
            key,
            signup_at=self.day(),
            region=self.mostly(self.choice(["NA", "EU"]), ["", "na", "tax-1"]),
            risk_band=self.mostly(self.choice("ABCDE"), ["", "F"]),
            credit_limit_usd=self.mostly(500.0, EDGE_CASE_AMOUNTS, 0.2),
            tax_id=self.shared(f"T{key}", "tax"),
            dob=self.day(date(1990, 1, 1), 900),
            email=self.shared(f"c{key}@mail.example", "mail"),
            is_confirmed_fraud=self.mostly(0, [1, 1, 1, 2, -1], 0.15),
        )

    def merchant(self, key):
        return books.merchant(
            key,
            name=self.mostly(
                "Shop", ['A, "B"', "mail-3", "x" * 3000, *EDGE_CASE_STRINGS], 0.5
            ),
            category=self.choice(["Home", "Travel", ""]),
            onboarded_at=self.day(),
            owner_tax_id=self.shared(f"M{key}", "tax"),
            owner_email=self.shared(f"m{key}@mail.example", "mail"),
            business_card_fingerprint=self.shared(f"print-{key % 25}", "print"),
        )

    def instrument(self, key):
        return books.instrument(
            key,
            self.mostly(self.choice(self.customer_ids), [9999]),
            self.mostly(self.choice(["card", "bank"]), ["CARD", "wallet", ""]),
            None,
            card_fingerprint=self.mostly(self.shared(f"K{key}", "print"), [None]),
            bank_account_fingerprint=self.mostly(
                self.shared(f"B{key}", "print"), [None]
            ),
        )

    def accounts(self):
        """Generate random accounts, a long chain, overlapping clusters and a ring around merchant 51."""
        customers = [self.customer(key) for key in self.customer_ids]
        customers += books.make_customer_chain(self.sample(range(300, 345), 45))
        customers += [
            books.customer(key, email="none@unknown.example") for key in range(400, 425)
        ]
        customers += [books.customer(key, tax_id="TX-M51") for key in range(500, 504)]
        merchants = [books.merchant(51)] + [
            self.merchant(k) for k in self.merchant_ids if k != 51
        ]
        payroll = [
            (key, "bank", "payroll") for key in [*range(415, 425), *range(1, 12), 415]
        ]
        instruments = books.make_instruments(*payroll) + [
            self.instrument(k) for k in range(100, 400)
        ]
        return {
            "customers": customers,
            "merchants": merchants,
            "payment_instruments": instruments,
        }

    def installment(self, key, plan_id, number, due_date):
        status = self.mostly(self.choice(STATUSES), ["LATE", " missed", ""], 0.03)
        is_paid = self.mostly(status in ("paid", "late"), [True, False])
        return books.installment(
            plan_id,
            self.mostly(number, [number - 1, 0, -1, 99], 0.04),
            status,
            self.day(due_date, 0),
            installment_id=key,
            amount_due_usd=self.amount(),
            paid_date=self.day(due_date, 45) if is_paid else self.choice(["", None]),
            paid_amount_usd=self.mostly(
                self.amount() if is_paid else None, [None, 5.0]
            ),
            late_fee_usd=self.mostly(0.0, [7.0, -1.0]),
        )

    def orders(self, customer_ids):
        plans, ledger = [], []
        for key in range(1, 600):
            product = self.choice(list(PRODUCTS))
            created_at = date(2026, 8, 1) - timedelta(key)
            customer_id = self.mostly(
                self.choice(customer_ids), [1, 1, 9999, 500, 501, 502], 0.15
            )
            price = self.amount()
            other_merchant_rate = 0.4 if customer_id // 100 == 5 else 1
            plans.append(
                books.plan(
                    key,
                    customer_id,
                    self.mostly(
                        51, [*self.merchant_ids[1:], 9999], other_merchant_rate
                    ),
                    product_type=product,
                    num_installments=self.mostly(PRODUCTS[product], [0, -3, 5, 120]),
                    order_amount_usd=price,
                    total_repayable_usd=self.mostly(price, [price + 1, price - 1], 0.3),
                    apr_bps=self.choice([0, 1500]),
                    created_at=self.mostly(self.day(created_at, 0), ["2026-01-31"]),
                )
            )
            for number in range(1, self.mostly(PRODUCTS[product], [0]) + 1):
                due_date = created_at + timedelta(30 * number)
                plan_id = self.mostly(key, [0], 0.01)
                ledger.append(self.installment(len(ledger), plan_id, number, due_date))
        for number in range(3900, 4400):
            ledger.append(
                self.installment(len(ledger), 1, number, date(2026, 1 + number % 9, 28))
            )
        return {"payment_plans": plans, "installments": ledger}

    def resent(self, rows):
        return self.sample(rows * 2, len(rows) * 3 // 2)

    def updates(self, ledger):
        rows = []
        for key in range(900):
            old_row = self.choice(ledger[self.choice([0, -40]) :])
            plan_and_number = (
                self.mostly(old_row["plan_id"], [2, 3, 0]),
                old_row["installment_no"],
            )
            installment_id = self.mostly(old_row["installment_id"], range(-30, 0))
            new_row = self.installment(
                installment_id, *plan_and_number, date(2026, self.randint(5, 8), 20)
            )
            rows.append(
                books.update(key, self.randint(0, 30), new_row, self.choice(OPERATIONS))
            )
        return self.resent(rows)

    def change(self, key, changed_at, **values):
        customer_id = self.mostly(
            self.choice(self.customer_ids), [7, 7, 7, 310, 900, None], 0.4
        )
        delay = self.mostly(self.uniform(0, 100), [120, 120.000001, 300_000, -500])
        null_fields = {"risk_band": None, "email": None}
        row = self.customer(customer_id) | self.mostly({}, [null_fields], 0.4)
        return {
            "change_id": key,
            "changed_at": changed_at,
            "received_at": changed_at + timedelta(seconds=delay),
            "actor": self.choice(["agent", "Agent", "", None]),
            "target_table": self.choice(TABLES),
            "operation": self.choice(OPERATIONS),
            "customer_id": customer_id,
            "merchant_id": self.mostly(self.choice(self.merchant_ids), [900, None]),
            "instrument_id": self.mostly(self.randint(0, 450), [None]),
            "ticket_id": self.mostly(self.randint(0, 45), [None]),
            "customer_row": self.mostly(row, [None]),
            "merchant_row": self.mostly(self.merchant(key), [None]),
            "instrument_row": self.mostly(self.instrument(key), [None]),
        } | values

    def feed(self):
        """Generate changes on the hour, plus a burst during New York's daylight saving time gap."""
        keys = [*range(-5, 300), *range(4000, 4300), 5_000_000_000]
        rows = [
            self.change(key, books.timestamp_at(3600 * self.randint(0, 72)))
            for key in keys
        ]
        for key in range(10_000, 10_350):
            offset = timedelta(
                seconds=self.randint(0, 250), microseconds=self.choice([0, 0, 1])
            )
            rows.append(
                self.change(
                    key,
                    datetime(2026, 3, 8, 2, 58) + offset,
                    actor=self.choice([None, "sqlite_session_user"]),
                    target_table="customers",
                    operation="UPDATE",
                    customer_id=self.randint(100, 190),
                )
            )
        return self.resent(rows)

    def note(self):
        words = self.choices(
            ["see", "mail-3", "tax-4", "MAIL-3", "T7.", "T7", "K120", ""], k=5
        )
        return self.mostly(
            "".join(word + self.choice(" \t\n\r,;()") for word in words), [None]
        )

    def ticket(self, key):
        table_lists = [
            None,
            [],
            ["customers", "customers"],
            [None, "merchants"],
            TABLES,
        ]
        return {
            "ticket_id": key,
            "kind": "support_case",
            "status": self.mostly("approved", ["pending", "Approved"], 0.2),
            "valid_from": books.timestamp_at(3600 * self.randint(-5, 30)),
            "valid_to": self.mostly(
                books.timestamp_at(3600 * self.randint(20, 80)), [None], 0.3
            ),
            "covered_tables": self.choice(table_lists),
            "summary": self.note(),
        }

    def decision(self, key, customer_ids):
        return {
            "decision_id": key,
            "decided_at": books.timestamp_at(self.randint(0, 9)),
            "analyst": self.choice(["analyst", None]),
            "customer_id": self.mostly(self.choice(customer_ids), [9999]),
            "decision": self.choice(
                ["confirm_fraud", "false_positive", "needs_info", "CONFIRM"]
            ),
            "note": self.note(),
        }

    def record(self, row):
        fields = ["" if value is None else str(value) for value in row.values()]
        edge_cases = [
            "n/a",
            "NaN",
            "1e3",
            " 7",
            "+7",
            "7.",
            ".5",
            "007",
            "-0",
            "2147483648",
            "9" * 20,
            "",
        ]
        fields = [self.mostly(field, edge_cases, 0.03) for field in fields]
        quoted = [
            '"' + f.replace('"', '""') + '"' if self.random() < 0.3 else f
            for f in fields
        ]
        line = ",".join(quoted)
        malformed = [
            "",
            line[: len(line) // 2],
            f"{line},more",
            f'{line},"x',
            f'{line}"',
            f" {line}",
        ]
        return self.mostly(line, malformed, 0.2)

    def delivery(self, tables):
        lines = []
        for name, rows in {**tables, "plans": tables["payment_plans"]}.items():
            sampled = self.choices(rows[-60:], k=80)
            rekeyed = [
                row | {next(iter(row)): self.randint(-60, 20)} for row in sampled
            ]
            lines += books.csv_lines(
                name, *map(self.record, rekeyed), first_id=len(lines)
            )
        return self.sample(lines, len(lines))

    def sighting(self, key):
        return {
            "sighting_id": key,
            "node_type": self.mostly("customer", ["merchant", "Customer", None], 0.3),
            "node_id": self.randint(1, 520),
            "signal": self.choice(["phone", "device", None]),
            "value": self.mostly(
                str(self.randint(0, 200)), ["public"] * 8 + ["", None], 0.5
            ),
        }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _RowGenerator(seed)
    tables = generator.accounts()
    customer_ids = [row["customer_id"] for row in tables["customers"]]
    tables |= generator.orders(customer_ids)
    prior_customers = [
        generator.mostly(row, [generator.customer(row["customer_id"])])
        for row in tables["customers"]
    ]
    return tables | {
        "customers_prior": [*prior_customers[20:], books.customer(7777)],
        "installment_updates": generator.updates(tables["installments"]),
        "change_feed": generator.feed(),
        "change_tickets": [generator.ticket(key) for key in range(40)],
        "review_decisions": generator.resent(
            [generator.decision(key, customer_ids) for key in range(90)]
        ),
        "csv_lines": generator.delivery(tables),
        "device_sightings": [generator.sighting(key) for key in range(500)],
    }


def write_edge_case_tables(data_dir, seed: int = 1) -> str:
    return books.write_input_tables(data_dir, **generate_edge_case_tables(seed))
