"""Business rules shared by the jobs: parameter defaults and fixed sets of values."""

from datetime import date
from typing import NamedTuple

# Reporting date: an installment is due if its due date is on or before this date.
AS_OF = date(2026, 7, 1)

# Installment statuses that count as a credit default.
DEFAULT_STATUSES = ("late", "missed", "written_off")

# Sales regions, and customer risk bands from best to worst.
REGIONS = ("NA", "EU", "APAC", "LATAM")
RISK_BANDS = ("A", "B", "C", "D", "E")

# Number of installments per product, and days from the order date to the first due date.
INSTALLMENT_COUNTS = {
    "pay_in_3": 3,
    "pay_in_4": 4,
    "pay_monthly_6": 6,
    "pay_monthly_12": 12,
}
FIRST_DUE_DAYS = 30

# Maximum hops in the identity graph, for label propagation or traversal from an account.
MAX_HOPS = 10

# Identifiers shared by more accounts than this are treated as placeholders or shared services.
MAX_HOLDERS = 20

# The merchant under investigation, and the minimum share of a customer's orders to flag a case.
CASE_MERCHANT_ID = 51
CONCENTRATION_THRESHOLD = 0.5

# Tables containing PII, the operations that modify them, and the actor recorded for writes that
# don't specify one.
AUDITED_TABLES = ("customers", "merchants", "payment_instruments")
WRITE_OPERATIONS = ("INSERT", "UPDATE", "DELETE")
DEFAULT_ACTOR = "sqlite_session_user"

# Security alerts: the overnight window, and bursts of over BURST_THRESHOLD profiles within
# BURST_SECONDS.
NIGHT_START_HOUR = 22
NIGHT_END_HOUR = 6
BURST_THRESHOLD = 50
BURST_SECONDS = 60


class SeverityWeights(NamedTuple):
    """Severity score weights for cluster size, concentration and delinquency rate."""

    size: float = 10.0
    concentration: float = 100.0
    delinquency: float = 100.0


SEVERITY_WEIGHTS = SeverityWeights()


class ExposureWeights(NamedTuple):
    """Exposure score weights for size, concentration and loss relative to the largest cluster loss."""

    size: float = 10.0
    concentration: float = 100.0
    loss: float = 100.0


EXPOSURE_WEIGHTS = ExposureWeights()


class EscalationThresholds(NamedTuple):
    """Minimum values that a cluster must meet on every measure to be escalated.

    No single measure indicates fraud: households share identifiers, loyal customers concentrate
    their orders, and anyone can default.
    """

    size: int = 5
    concentration: float = 0.8
    delinquency: float = 0.5


ESCALATION_THRESHOLDS = EscalationThresholds()
