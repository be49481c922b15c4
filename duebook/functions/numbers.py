"""Money and ratios. Amounts are summed in integer cents, so totals do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, rint, try_divide, when

from duebook.functions import ColumnLike, to_column


def to_cents(dollars: ColumnLike) -> Column:
    """Convert dollars to integer cents, rounding half up; null for NaN and infinities."""
    dollars = to_column(dollars)
    scaled = rint(dollars * 100)
    # Decimal rounding is slow, and only amounts with fractions of a cent need it.
    rounded = when(scaled / 100 == dollars, scaled).otherwise(
        rint(F.round(dollars, 2) * 100)
    )
    return rounded.try_cast("long")


def cents_to_usd(cents: ColumnLike) -> Column:
    """Convert cents to dollars."""
    return to_column(cents) / 100


def total(value: ColumnLike, where: ColumnLike | None = None) -> Column:
    """Sum `value` over the rows that match `where`, returning 0 if there are none."""
    filtered = value if where is None else when(to_column(where), to_column(value))
    return coalesce(F.sum(filtered), lit(0))


def ratio_or_zero(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide `numerator` by `denominator`, returning 0 for a zero denominator or a null input."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_rate(rate: ColumnLike) -> Column:
    """Round a rate half up to the four decimal places used in reports."""
    return F.round(rate, 4)


def floor_to_multiple(value: ColumnLike, step: int) -> Column:
    """Round an integer down to the nearest multiple of `step`."""
    return to_column(value) - pmod(value, lit(step))
