"""Standard reports over a ledger stored in bucketed segments; see `sources.buckets`.

Each plan is co-located with all its installments in one segment. Plan-level computations run per
segment, which avoids a shuffle, and only their results are unioned.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from duebook.operators.joins import union_all
from duebook.operators.repayment import collections, streaks, totals, vintage
from duebook.rules import AS_OF
from duebook.sources.buckets import LedgerSegment


def build_vintage_curves(
    sections: Sequence[LedgerSegment], as_of: date = AS_OF
) -> DataFrame:
    """Compute `vintage.vintage_curves` by cohort over a segmented ledger."""
    cells = union_all(
        vintage.compute_vintage_cells(
            segment.plans, segment.installments, as_of, join=segment.join
        )
        for segment in sections
    )
    return vintage.accumulate_cells(vintage.sum_cells(cells))


def missed_streaks(sections: Sequence[LedgerSegment]) -> DataFrame:
    """Compute `streaks.missed_streaks` over a segmented ledger."""
    return union_all(
        streaks.missed_streaks(segment.plans, segment.installments)
        for segment in sections
    )


def rolling_collections(
    sections: Sequence[LedgerSegment], days: int = collections.ROLLING_DAYS
) -> DataFrame:
    """Return the result of `collections.rolling_collections` for a segmented ledger."""
    payment_metrics = union_all(
        collections.compute_payment_metrics(
            segment.plans, segment.installments, join=segment.join
        )
        for segment in sections
    )
    trailing = collections.with_trailing_total(
        collections.sum_by_merchant_day(payment_metrics), days
    )
    return collections.format_collections_report(trailing, days)


def join_plan_totals(
    sections: Sequence[LedgerSegment], as_of: date = AS_OF
) -> DataFrame:
    """Join plans to `totals.compute_plan_totals`, dropping plans without installments."""
    return union_all(
        segment.join(
            totals.compute_plan_totals(segment.installments, as_of), segment.plans
        )
        for segment in sections
    )


def build_plan_statements(
    sections: Sequence[LedgerSegment], as_of: date = AS_OF
) -> DataFrame:
    """Compute `totals.plan_statements` over a segmented ledger."""
    return union_all(
        totals.plan_statements(segment.plans, segment.installments, as_of)
        for segment in sections
    )
