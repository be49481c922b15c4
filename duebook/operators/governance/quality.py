"""Data quality checks for the loan book. They report IDs and counts, never personal data.

`tables` maps the names of the five core tables to their DataFrames.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    expr,
    greatest,
    inline,
    isnull,
    length,
    lit,
    shiftright,
    struct,
    trim,
    when,
)

from duebook.functions import ColumnLike
from duebook.functions.dates import matches_date_format, is_date, parse_date
from duebook.functions.ledger import is_default, is_due, is_unpaid
from duebook.functions.masking import blank_to_null
from duebook.functions.numbers import to_cents, total
from duebook.operators.joins import HotKeys, ReusableJoinSide, union_all
from duebook.rules import AS_OF, FIRST_DUE_DAYS, INSTALLMENT_COUNTS, REGIONS, RISK_BANDS
from duebook.sources.schemas import SCHEMAS, get_key_column

Tables = Mapping[str, DataFrame]

# (child, parent) table pairs. The foreign key has the same name as the parent's primary key.
FOREIGN_KEYS = (
    ("payment_instruments", "customers"),
    ("payment_plans", "customers"),
    ("payment_plans", "merchants"),
    ("installments", "payment_plans"),
)
ACCEPTED_VALUES = {
    "merchants": {"region": REGIONS},
    "customers": {
        "region": REGIONS,
        "risk_band": RISK_BANDS,
        "is_confirmed_fraud": (0, 1),
    },
    "payment_instruments": {"instrument_type": ("card", "bank")},
    "installments": {"status": ("scheduled", "paid", "late", "missed", "written_off")},
}
DATE_COLUMNS = {
    "merchants": ("onboarded_at", "owner_dob"),
    "customers": ("signup_at", "dob"),
    "payment_instruments": ("added_at",),
    "payment_plans": ("created_at",),
    "installments": ("due_date", "paid_date"),
}

# Columns that are always optional, and columns required only for one instrument type.
OPTIONAL_COLUMNS = ("paid_date", "paid_amount_usd")
REQUIRED_FOR_TYPE = {"card_fingerprint": "card", "bank_account_fingerprint": "bank"}


class DataQualityError(ValueError):
    """Raised when the data violates a constraint that the jobs rely on."""


def _run_checks(
    df: DataFrame, id_columns: list[ColumnLike], checks: Mapping[str, Column]
) -> DataFrame:
    """Run all checks in one pass, returning a (`check`, `finding`) row per non-null result."""
    results = [check.alias(name) for name, check in checks.items()]
    return df.unpivot(id_columns, results, "check", "finding").filter(
        col("finding").isNotNull()
    )


def _find_rule_violations(
    df: DataFrame, key: str, rules: Mapping[str, Column]
) -> DataFrame:
    violations = _run_checks(df, [key], rules).filter("finding")
    return violations.select(key, col("check").alias("rule_name"))


def _table_name(name: str) -> Column:
    return lit(name).alias("table_name")


def _find_candidate_key_violations(tables: Tables) -> DataFrame:
    """Return `table_name` and `key` for a superset of the rows with null or duplicate primary keys.

    IDs are mostly consecutive, so each block of 64 is shuffled as a single 64-bit mask. Only
    blocks with more rows than set bits need their individual keys checked.
    """
    keys = union_all(
        df.select(_table_name(name), col(get_key_column(name)).alias("key"))
        for name, df in tables.items()
    ).withColumn("block", shiftright(coalesce("key", lit(0)), 6))
    block_columns = ["table_name", "block"]
    distinct_count = expr(
        "bit_count(bit_or(coalesce(shiftleft(1L, int(key & 63)), 0)))"
    )
    blocks = keys.groupBy(block_columns).agg(
        (count("*") > distinct_count).alias("is_faulty")
    )
    return ReusableJoinSide(blocks.filter("is_faulty")).prefilter(keys, block_columns)


def report_duplicate_keys(tables: Tables) -> DataFrame:
    """Count duplicate primary keys, and duplicate natural keys that indicate double postings."""
    natural_keys = {
        "installments": ["plan_id", "installment_no"],
        "payment_plans": [
            "customer_id",
            "merchant_id",
            "created_at",
            "order_amount_usd",
        ],
        "payment_instruments": [
            "customer_id",
            "instrument_type",
            *map(blank_to_null, REQUIRED_FOR_TYPE),
        ],
    }
    candidates = (
        _find_candidate_key_violations(tables).groupBy("table_name", "key").count()
    )
    counts = {
        (name, "primary"): candidates.filter(col("table_name") == name)
        for name in tables
    }
    for name, key_columns in natural_keys.items():
        counts[name, "natural"] = tables[name].groupBy(key_columns).count()
    duplicate_counts = union_all(
        key_counts.agg(
            _table_name(name),
            lit(key_type).alias("key_name"),
            count_if(col("count") > 1).alias("repeated_keys"),
            total(col("count") - 1).alias("surplus_rows"),
        )
        for (name, key_type), key_counts in counts.items()
    )
    return duplicate_counts.join(compute_table_sizes(tables), "table_name").select(
        "table_name", "key_name", "row_count", "repeated_keys", "surplus_rows"
    )


def count_missing_values(tables: Tables) -> DataFrame:
    """Count null or blank values per column, and how many occur where a value is required."""

    def build_column_stats(name: str, dtype: str) -> Column:
        is_missing = isnull(blank_to_null(trim(name)) if dtype == "string" else name)
        if name in REQUIRED_FOR_TYPE:
            is_required = col("instrument_type") == REQUIRED_FOR_TYPE[name]
        else:
            is_required = lit(name not in OPTIONAL_COLUMNS)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(is_missing).alias("missing_count"),
            count_if(is_missing & is_required).alias("violation_count"),
        )

    return union_all(
        df.agg(
            array(*(build_column_stats(*column) for column in df.dtypes)).alias(
                "columns"
            )
        ).select(_table_name(name), inline("columns"))
        for name, df in tables.items()
    )


def find_orphan_rows(tables: Tables) -> DataFrame:
    """Find rows whose foreign key references a nonexistent customer, merchant or plan."""
    return union_all(
        HotKeys(tables[child], get_key_column(parent))
        .lookup(tables[child], tables[parent], "left_anti")
        .select(
            _table_name(child),
            lit(get_key_column(parent)).alias("column_name"),
            col(get_key_column(child)).alias("row_id"),
            col(get_key_column(parent)).alias("missing_id"),
        )
        for child, parent in FOREIGN_KEYS
    )


def find_unaccepted_values(tables: Tables) -> DataFrame:
    """Return each value outside its column's accepted values, with its row count."""

    def check_accepted_values(
        name: str, accepted_by_column: Mapping[str, Sequence[object]]
    ) -> DataFrame:
        checks = {
            column: when(~col(column).isin(*accepted), col(column).cast("string"))
            for column, accepted in accepted_by_column.items()
        }
        return _run_checks(tables[name], [_table_name(name)], checks)

    violations = union_all(
        check_accepted_values(name, accepted)
        for name, accepted in ACCEPTED_VALUES.items()
    )
    violation_counts = violations.groupBy(violations.columns).count()
    return violation_counts.toDF("table_name", "column_name", "bad_value", "row_count")


def find_invalid_dates(tables: Tables) -> DataFrame:
    """Find invalid dates and classify each as 'empty', 'bad_format' or 'no_such_day'."""

    def classify_date_error(name: str) -> Column:
        is_empty = isnull(blank_to_null(name))
        return (
            when(is_empty, None if name in OPTIONAL_COLUMNS else "empty")
            .when(is_date(name), None)
            .when(matches_date_format(name), "no_such_day")
            .otherwise("bad_format")
        )

    return union_all(
        _run_checks(
            tables[name],
            [get_key_column(name)],
            {c: classify_date_error(c) for c in columns},
        )
        .toDF("row_id", "column_name", "problem")
        .select(_table_name(name), "column_name", "row_id", "problem")
        for name, columns in DATE_COLUMNS.items()
    )


def check_installment_numbering(plans: DataFrame, installments: DataFrame) -> DataFrame:
    """Find plans whose installment numbers are not 1 to `num_installments`, each exactly once."""
    terms = plans.select("plan_id", "num_installments")
    is_in_range = col("installment_no").between(1, col("num_installments"))
    ledger_counts = (
        HotKeys(installments, "plan_id")
        .lookup(installments, terms)
        .groupBy("plan_id", "num_installments", "installment_no")
        .count()
        .groupBy("plan_id")
        .agg(
            total("count").alias("ledger_rows"),
            count_if(is_in_range).alias("expected_numbers"),
            total("count", ~is_in_range).alias("out_of_range_rows"),
            count_if(col("count") > 1).alias("repeated_numbers"),
        )
    )
    missing_count = greatest("num_installments", lit(0)) - col("expected_numbers")
    violation_counts = [
        missing_count.alias("missing_numbers"),
        "out_of_range_rows",
        "repeated_numbers",
    ]
    return (
        terms.join(ledger_counts, "plan_id", "left")
        .fillna(0, subset=ledger_counts.columns[1:])
        .filter(greatest(*violation_counts) > 0)
        .select("plan_id", "num_installments", "ledger_rows", *violation_counts)
    )


def check_plan_terms(plans: DataFrame, installments: DataFrame) -> DataFrame:
    """Check each plan's terms against its product and schedule, returning a row per violation."""
    first_due = when(col("installment_no") == 1, parse_date("due_date"))
    schedules = installments.groupBy("plan_id").agg(
        F.sum(to_cents("amount_due_usd")).alias("scheduled"),
        F.min(first_due).alias("earliest_first_due"),
        F.max(first_due).alias("latest_first_due"),
    )
    product = col("product_type")
    expected_count = coalesce(
        *(when(product == name, n) for name, n in INSTALLMENT_COUNTS.items())
    )
    is_interest_free = col("apr_bps") == 0
    principal = to_cents("order_amount_usd")
    repayable = to_cents("total_repayable_usd")
    expected_first_due = date_add(parse_date("created_at"), FIRST_DUE_DAYS)
    rules = {
        "unknown_product": expected_count.isNull(),
        "wrong_count": expected_count != col("num_installments"),
        "wrong_apr": expected_count.isNotNull()
        & (product.startswith("pay_in_") != is_interest_free),
        "wrong_total": (repayable < principal)
        | (is_interest_free & (repayable != principal)),
        "schedule_sum": col("scheduled") != repayable,
        "first_due": (col("earliest_first_due") != expected_first_due)
        | (col("latest_first_due") != expected_first_due),
    }
    return _find_rule_violations(
        plans.join(schedules, "plan_id", "left"), "plan_id", rules
    )


def check_installment_statuses(
    installments: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Return a row per inconsistency between an installment's status, payment and late fee."""

    def is_in_future(name: str) -> Column:
        return (col(name) > as_of.isoformat()) & is_date(name)

    status = col("status")
    has_amount = col("paid_amount_usd").isNotNull()
    rules = {
        "paid_without_date": (status == "paid") & is_unpaid(),
        "amount_without_date": is_unpaid() & has_amount,
        "date_without_amount": ~is_unpaid() & ~has_amount,
        "paid_in_future": is_in_future("paid_date"),
        "scheduled_but_due": (status == "scheduled") & is_due(as_of),
        "default_not_due": is_default() & is_in_future("due_date"),
        "fee_without_default": (col("late_fee_usd") > 0) & ~is_default(),
    }
    return _find_rule_violations(installments, "installment_id", rules)


def compute_table_sizes(tables: Tables) -> DataFrame:
    """Return each table's `row_count` and `text_chars`, the total length of its string values."""

    def compute_size(name: str, df: DataFrame) -> DataFrame:
        lengths = [
            total(length(column)) for column, dtype in df.dtypes if dtype == "string"
        ]
        return df.agg(
            _table_name(name),
            count("*").alias("row_count"),
            sum(lengths).alias("text_chars"),
        )

    return union_all(compute_size(name, df) for name, df in tables.items())


def validate_schemas(tables: Tables) -> None:
    """Raise `DataQualityError` if a declared column is missing or has the wrong type."""
    errors = [
        f"{name}.{field.name} is not {field.dataType.simpleString()}"
        for name, df in tables.items()
        for field in SCHEMAS[name]
        if (field.name, field.dataType.simpleString()) not in df.dtypes
    ]
    if errors:
        raise DataQualityError("Wrong or missing columns: " + "; ".join(errors))


def required_columns(table: str) -> list[str]:
    """Return the table's columns that must never be null."""
    optional = {*OPTIONAL_COLUMNS, *REQUIRED_FOR_TYPE}
    return [name for name in SCHEMAS[table].names if name not in optional]


def count_invalid_primary_keys(tables: Tables) -> dict[str, int]:
    """Count null or duplicate primary key values per table, omitting tables with none."""
    is_invalid = col("key").isNull() | (col("count") > 1)
    invalid_keys = (
        _find_candidate_key_violations(tables)
        .groupBy("table_name", "key")
        .count()
        .filter(is_invalid)
    )
    return dict(invalid_keys.groupBy("table_name").count().collect())


def validate_primary_keys(tables: Tables) -> None:
    """Raise `DataQualityError` if any table has a null or duplicate primary key."""
    if invalid_counts := count_invalid_primary_keys(tables):
        raise DataQualityError(
            f"Missing or repeated primary keys per table: {invalid_counts}"
        )
