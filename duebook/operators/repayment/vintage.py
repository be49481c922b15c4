"""Vintage curves: the cumulative default rate of a group of plans by months on book."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from duebook.functions.dates import parse_validated_date, month_label, month_index
from duebook.functions.ledger import is_default, is_due
from duebook.functions.numbers import ratio_or_zero, round_rate
from duebook.operators.joins import HotKeys, JoinFunction, union_all
from duebook.operators.repayment.totals import filter_dated_plans
from duebook.rules import AS_OF
from duebook.sources.incremental import get_latest_changes, get_active_rows
from duebook.sources.scratch import materialize


def sum_cells(cells: DataFrame, by: Sequence[str] = ("cohort_month",)) -> DataFrame:
    """Sum the due and default counts per curve and month on book."""
    return cells.groupBy(*by, "months_on_book").agg(
        F.sum("due").alias("due"), F.sum("defaults").alias("defaults")
    )


def compute_vintage_cells(
    plans: DataFrame,
    installments: DataFrame,
    as_of: date = AS_OF,
    by: Sequence[str] = ("cohort_month",),
    weight: Column | int = 1,
    join: JoinFunction | None = None,
) -> DataFrame:
    """Count due installments and defaults per curve and month on book (non-cumulative).

    `by` lists the grouping keys of a curve: `cohort_month` or any columns of `plans`. Each row is
    weighted by `weight`. Pass a custom `join` for tables whose storage layout is optimized for it.
    """
    weighted_installments = installments.filter(is_due(as_of)).select(
        "plan_id",
        month_index(parse_validated_date("due_date")).alias("due_month"),
        lit(weight).alias("due"),
        (is_default().cast("int") * weight).alias("defaults"),
    )
    cohorts = filter_dated_plans(plans).withColumns(
        {
            "cohort_month": month_label("created_at"),
            "created_month": month_index("created_on"),
        }
    )
    joined = (join or HotKeys(installments, "plan_id").lookup)(
        weighted_installments, cohorts
    )
    months_on_book = col("due_month") - col("created_month")
    return sum_cells(joined.withColumn("months_on_book", months_on_book), by)


def accumulate_cells(
    cells: DataFrame, by: Sequence[str] = ("cohort_month",)
) -> DataFrame:
    """Build cumulative curves from the output of `compute_vintage_cells`."""
    cumulative_window = Window.partitionBy(*by).orderBy("months_on_book")
    due = F.sum("due").over(cumulative_window)
    defaults = F.sum("defaults").over(cumulative_window)
    return cells.select(
        *by,
        "months_on_book",
        due.alias("installments_due"),
        round_rate(ratio_or_zero(defaults, due)).alias("cumulative_default_rate"),
    )


def vintage_curves(
    plans: DataFrame,
    installments: DataFrame,
    as_of: date = AS_OF,
    by: Sequence[str] = ("cohort_month",),
) -> DataFrame:
    """Build one curve per `by` group, with a row for each month on book with a due installment."""
    return accumulate_cells(compute_vintage_cells(plans, installments, as_of, by), by)


def build_merchant_curves(
    plans: DataFrame,
    installments: DataFrame,
    as_of: date = AS_OF,
    merchant_id: int | None = None,
) -> DataFrame:
    """Build cohort curves for one merchant, or for all plus a portfolio rollup (null merchant)."""
    by = ["merchant_id", "cohort_month"]
    if merchant_id is not None:
        merchant_plans = plans.filter(col("merchant_id") == merchant_id)
        return vintage_curves(merchant_plans, installments, as_of, by)
    cell_keys = [*by, "months_on_book"]
    cells_with_rollup = (
        compute_vintage_cells(plans, installments, as_of, by)
        .groupingSets([cell_keys, cell_keys[1:]], *cell_keys)
        .agg(F.sum("due").alias("due"), F.sum("defaults").alias("defaults"))
    )
    return accumulate_cells(cells_with_rollup, by)


def roll_cells_forward(
    cells: DataFrame,
    plans: DataFrame,
    installments: DataFrame,
    changes: DataFrame,
    stored_as_of: date,
    as_of: date,
) -> DataFrame:
    """Incrementally update cohort cells computed from `installments` at `stored_as_of` to `as_of`.

    For changed rows, the old version is retracted and the current version is added. Rows that have
    become due since `stored_as_of` are also added. The rest of the ledger is not re-aggregated.
    """
    if as_of < stored_as_of:
        raise ValueError(
            f"Curves stored as of {stored_as_of} cannot be rolled back to {as_of}."
        )
    changed_ids = changes.select("installment_id").distinct()
    weighted_dfs = [
        (installments.filter(col("due_date") > stored_as_of.isoformat()), 1),
        (installments.join(changed_ids, "installment_id", "left_semi"), -1),
        (get_active_rows(get_latest_changes(changes, ["installment_id"])), 1),
    ]
    deltas = materialize(
        union_all(df.withColumn("weight", lit(weight)) for df, weight in weighted_dfs)
        .filter(is_due(as_of))
        .select("plan_id", "due_date", "status", "weight")
    )
    updated_cells = cells.unionByName(
        compute_vintage_cells(plans, deltas, as_of, weight=col("weight"))
    )
    return sum_cells(updated_cells).filter(col("due") > 0)
