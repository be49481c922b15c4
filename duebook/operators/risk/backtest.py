"""Point-in-time backtest of fraud ring detection as of the first day of each month.

All months are labelled in a single graph whose accounts and identifiers are keyed by month. Links
are never removed, so each month's clusters are subsets of the final month's connected components.
Components that are too small or have no merchant are therefore pruned before exploding by month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    last_day,
    left,
    lit,
    sequence,
    substr,
)

from duebook.functions.accounts import (
    account_id,
    customer_uid,
    is_customer,
    merchant_uid,
)
from duebook.functions.dates import parse_validated_date, is_date, parse_date
from duebook.functions.ledger import is_due
from duebook.functions.masking import salted_hash
from duebook.functions.numbers import to_cents, ratio_or_zero, total, cents_to_usd
from duebook.operators.identity.components import compute_exact_labels, hop_labels
from duebook.operators.identity.graph import LinkGraph, digest
from duebook.operators.identity.holdings import extract_instrument_claims
from duebook.operators.joins import ReusableJoinSide, lookup
from duebook.operators.repayment.totals import filter_dated_plans
from duebook.sources.book import AccountTables
from duebook.sources.scratch import materialize

BACKTEST_START_DATE = date(2024, 7, 1)

# For each account table, the column holding the date on which a row became known.
_KNOWN_SINCE_COLUMNS = AccountTables("signup_at", "onboarded_at", "added_at")
_CASE_KEY = ["as_of", "component_id"]


def _ceil_to_month_start(date_col: Column) -> Column:
    """Return the earliest month start on or after the given date."""
    return date_add(last_day(date_sub(date_col, 1)), 1)


def _get_dated_holdings(
    accounts: AccountTables, end_date: date, min_size: int
) -> DataFrame:
    """Return holdings in candidate ring components, with the date each became known as `since`."""
    known_accounts = AccountTables._make(
        df.filter(is_date(date_col) & (col(date_col) <= end_date.isoformat()))
        for df, date_col in zip(accounts, _KNOWN_SINCE_COLUMNS)
    )
    graph = LinkGraph.of_accounts(known_accounts)
    labels = materialize(compute_exact_labels(graph))
    is_candidate = (count("*") >= min_size) & bool_or(~is_customer())
    candidates = (
        labels.groupBy("component_id")
        .agg(is_candidate.alias("possible"))
        .filter("possible")
    )
    members = ReusableJoinSide(
        lookup(labels, candidates, "component_id", "left_semi").select("account")
    )

    opening_dates = known_accounts.customers.select(customer_uid(), "signup_at").union(
        known_accounts.merchants.select(merchant_uid(), "onboarded_at")
    )
    instrument_dates = (
        members.prefilter(
            extract_instrument_claims(known_accounts, "added_at"), "account"
        )
        .groupBy("account", "id_type", salted_hash("id_value").alias("id_hash"))
        .agg(F.min("added_at").alias("added_at"))
    )
    opening_dates = members.lookup(opening_dates.toDF("account", "opened"), "account")
    holdings = lookup(graph.holdings, opening_dates, "account")
    return holdings.join(
        instrument_dates, ["account", "id_type", "id_hash"], "left"
    ).select(
        "account",
        "identifier",
        parse_validated_date(greatest("opened", "added_at")).alias("since"),
    )


def _compute_monthly_members(
    holdings: DataFrame, start_date: date, end_date: date, min_size: int
) -> DataFrame:
    """Return the monthly membership of clusters with at least `min_size` accounts.

    The result has `as_of`, `account`, `component_id` and `cluster_size` columns.
    """
    first_month = _ceil_to_month_start(greatest("since", lit(start_date)))
    months = explode(sequence(first_month, lit(end_date), expr("INTERVAL 1 MONTH")))
    month_prefix = col("as_of").cast("string")
    monthly_holdings = (
        holdings.filter(first_month <= end_date)
        .withColumn("as_of", months)
        .select(concat(month_prefix, "account"), digest(month_prefix, "identifier"))
    )
    labels = hop_labels(
        LinkGraph.of_identifiers(
            materialize(monthly_holdings.toDF("account", "identifier"))
        )
    )
    prefix_length = len(start_date.isoformat())
    members = materialize(
        labels.select(
            left("account", lit(prefix_length)).cast("date").alias("as_of"),
            *(
                substr(name, lit(prefix_length + 1)).alias(name)
                for name in labels.columns
            ),
        )
    )
    sizes = members.groupBy(_CASE_KEY).agg(count("*").alias("cluster_size"))
    return lookup(members, sizes.filter(col("cluster_size") >= min_size), _CASE_KEY)


def _compute_case_delinquency(
    orders: DataFrame, installments: DataFrame, end_date: date
) -> DataFrame:
    """Compute each case's share of installments due by its `as_of` that were not paid on time."""
    orders = ReusableJoinSide(orders.select(*_CASE_KEY, "plan_id"))
    due_on = parse_validated_date("due_date")
    is_paid_on_time = coalesce(parse_date("paid_date") <= due_on, lit(False))
    monthly_counts = (
        orders.sift(installments.filter(is_due(end_date)), "plan_id")
        .groupBy("plan_id", _ceil_to_month_start(due_on).alias("due_by"))
        .agg(count("*").alias("due"), count_if(~is_paid_on_time).alias("defaults"))
    )
    due_counts = orders.rows.join(monthly_counts, "plan_id").filter(
        col("due_by") <= col("as_of")
    )
    return due_counts.groupBy(_CASE_KEY).agg(
        ratio_or_zero(F.sum("defaults"), F.sum("due")).alias("default_rate")
    )


def run_backtest(
    accounts: AccountTables,
    plans: DataFrame,
    installments: DataFrame,
    start_date: date,
    end_date: date,
    min_size: int,
    min_concentration: float,
) -> DataFrame:
    """Return the clusters that would have been flagged in each month.

    A cluster is flagged if it has at least `min_size` accounts and its share of self-dealing orders
    exceeds `min_concentration`.
    """
    if min_concentration < 0:
        raise ValueError("A share of orders cannot be negative.")
    members = materialize(
        _compute_monthly_members(
            _get_dated_holdings(accounts, end_date, min_size),
            start_date,
            end_date,
            min_size,
        )
    )
    customers = members.filter(is_customer()).withColumn("customer_id", account_id())
    merchants = members.filter(~is_customer()).select(
        account_id().alias("merchant_id"), *_CASE_KEY, lit(True).alias("is_inside")
    )
    cluster_plans = filter_dated_plans(plans).join(customers, "customer_id")
    is_known = col("created_on") <= col("as_of")
    concentration = ratio_or_zero(
        count_if(is_known & col("is_inside")), count_if(is_known)
    )
    flagged = materialize(
        lookup(cluster_plans, merchants, ["merchant_id", *_CASE_KEY], "left")
        .groupBy(*_CASE_KEY, "cluster_size")
        .agg(
            concentration.alias("concentration_metric"),
            cents_to_usd(total(to_cents("order_amount_usd"), ~is_known)).alias(
                "later_principal_usd"
            ),
        )
        .filter(col("concentration_metric") > min_concentration)
    )
    flagged_customers = lookup(customers, flagged, _CASE_KEY, "left_semi")
    orders = (
        filter_dated_plans(plans)
        .join(flagged_customers, "customer_id")
        .filter(is_known)
    )
    cases = flagged.join(
        _compute_case_delinquency(orders, installments, end_date), _CASE_KEY, "left"
    ).fillna(0.0)
    return cases.select(*flagged.columns[:-1], "default_rate", "later_principal_usd")
