"""Fraud and collusion detection jobs.

These jobs detect merchant self-dealing: a merchant places orders through customer accounts it
controls, receives the lender's payout and never repays the installments. Jobs that accept
`components_dir` can reuse identity clusters from an earlier run; see `identity_store`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.operators.risk import (
    backtest,
    cases,
    customers,
    escalation,
    merchants,
    review,
)
from duebook.plans.identity_store import IdentityProvider
from duebook.rules import (
    AS_OF,
    CASE_MERCHANT_ID,
    CONCENTRATION_THRESHOLD,
    ESCALATION_THRESHOLDS,
    EXPOSURE_WEIGHTS,
    SEVERITY_WEIGHTS,
    EscalationThresholds,
    ExposureWeights,
    SeverityWeights,
)
from duebook.sources.book import InputTables
from duebook.sources.incremental import AppendOnlyLog
from duebook.sources.stored import OutputStore


def case_file(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    components_dir: str | None = None,
    as_of: date = AS_OF,
    weights: SeverityWeights = SEVERITY_WEIGHTS,
    require_customer: bool = False,
) -> DataFrame:
    """Score and rank every cluster of two or more accounts, and write the result.

    `severity_score` is a weighted sum of cluster size, the share of orders placed with in-cluster
    merchants, and the default rate on due installments. Tied scores share a `rank`. If
    `require_customer` is set, merchant-only clusters are excluded.
    """
    tables = InputTables(spark, data_dir)
    clusters = IdentityProvider(tables, components_dir).clusters
    metrics = cases.compute_cluster_measures(
        clusters, tables.plans, tables.installments, as_of
    )
    if require_customer:
        customer_clusters = clusters.composition.filter(col("num_customers") > 0)
        metrics = metrics.join(customer_clusters, "component_id", "left_semi")
    return OutputStore(spark, output_dir).publish(
        "case_file", cases.case_file(metrics, weights)
    )


def case_file_by_amount(
    spark: SparkSession,
    data_dir: str,
    *,
    components_dir: str | None = None,
    as_of: date = AS_OF,
    weights: SeverityWeights = SEVERITY_WEIGHTS,
) -> DataFrame:
    """Rank clusters like `case_file`, but weight each order by its amount.

    A fraud ring can dilute its in-cluster order share with many small legitimate purchases, which
    barely affect its share of spending. Refunds and zero-amount orders have zero weight.
    """
    tables = InputTables(spark, data_dir)
    clusters = IdentityProvider(tables, components_dir).clusters
    metrics = cases.compute_cluster_measures(
        clusters, tables.plans, tables.installments, as_of, by_amount=True
    )
    return cases.case_file(metrics, weights)


def case_escalations(
    spark: SparkSession,
    data_dir: str,
    *,
    components_dir: str | None = None,
    as_of: date = AS_OF,
    bar: EscalationThresholds = ESCALATION_THRESHOLDS,
) -> DataFrame:
    """Select clusters that meet the size, self-dealing and default rate thresholds.

    Severity is additive, so size alone can rank a legitimate cluster at the top of the case file.
    Freezing a legitimate merchant is costly, so all three thresholds in `bar` must be met. Returns
    one row per qualifying cluster, with its top merchant by order count and the principal paid out
    on in-cluster orders. Excludes clusters cleared by their latest verdict.
    """
    tables = InputTables(spark, data_dir)
    clusters = IdentityProvider(tables, components_dir).clusters
    metrics = cases.compute_cluster_measures(
        clusters, tables.plans, tables.installments, as_of
    )
    verdicts = review.get_latest_verdicts(
        clusters, tables.customers, tables.table("review_decisions")
    )
    cleared_clusters = verdicts.filter(col("decision") == review.CLEARED)
    scored_clusters = cases.with_severity(metrics).join(
        cleared_clusters, "component_id", "left_anti"
    )
    return escalation.find_escalations(clusters, scored_clusters, tables.plans, bar)


def loss_exposure_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    components_dir: str | None = None,
    as_of: date = AS_OF,
    weights: ExposureWeights = EXPOSURE_WEIGHTS,
) -> DataFrame:
    """Rank clusters of two or more accounts by loss exposure, and write the result.

    A default rate does not reflect the amount lost. `exposure_score` uses size and self-dealing
    like `case_file`, but replaces the default rate with the unpaid amount of due defaults,
    normalized by the maximum across clusters (floored at $1). Tied scores share a `rank`.
    """
    tables = InputTables(spark, data_dir)
    store = OutputStore(spark, output_dir)
    clusters = IdentityProvider(tables, components_dir).clusters
    metrics = cases.compute_cluster_measures(
        clusters, tables.plans, tables.installments, as_of, with_losses=True
    )
    return store.publish(
        "loss_exposure_ranking", cases.rank_clusters_by_loss(metrics, weights)
    )


def ring_detection_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first: date = backtest.BACKTEST_START_DATE,
    last: date = AS_OF,
    min_size: int = ESCALATION_THRESHOLDS.size,
    min_concentration: float = ESCALATION_THRESHOLDS.concentration,
) -> DataFrame:
    """Backtest how early each fraud ring was detectable and how much was lent to it afterwards.

    For each month start from `first` through `last`, clusters are built from the accounts,
    instruments and orders as of that date. Writes and returns clusters with at least `min_size`
    accounts and an in-cluster order share above `min_concentration`, partitioned by `as_of`.
    Statuses reflect only the current state, so a default here is an installment not paid by its
    due date.
    """
    tables = InputTables(spark, data_dir)
    flagged_clusters = backtest.run_backtest(
        tables.accounts,
        tables.plans,
        tables.installments,
        first,
        last,
        min_size,
        min_concentration,
    )
    return OutputStore(spark, output_dir).publish(
        "ring_detection_backtest", flagged_clusters, ["as_of"]
    )


def cluster_member_profiles(
    spark: SparkSession, data_dir: str, *, components_dir: str | None = None
) -> DataFrame:
    """Build masked profiles of cluster members for analyst tooltips and case reports.

    Returns one row per account in a cluster of two or more: its masked details, the count and
    total amount of the orders it placed or received, and the portion of that amount from
    in-cluster orders.
    """
    tables = InputTables(spark, data_dir)
    clusters = IdentityProvider(tables, components_dir).clusters
    return escalation.build_member_profiles(
        clusters, tables.customers, tables.merchants, tables.plans
    )


def cluster_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    components_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute the credit exposure of each cluster of two or more accounts.

    Severity measures how suspicious a case is; exposure measures its financial impact. Returns
    each cluster's total customer credit limit, its unpaid balance, and the portion of that balance
    that is due and in default.
    """
    tables = InputTables(spark, data_dir)
    clusters = IdentityProvider(tables, components_dir).clusters
    return cases.compute_exposure(
        clusters, tables.customers, tables.plans, tables.installments, as_of
    )


def cluster_vintage_curves(
    spark: SparkSession,
    data_dir: str,
    *,
    components_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute each cluster's cumulative default rate by months on book.

    A high initial rate suggests no intent to repay, while a late spike suggests bust-out fraud.
    Returns cumulative metrics with one row per cluster of two or more accounts and month on book.
    """
    tables = InputTables(spark, data_dir)
    clusters = IdentityProvider(tables, components_dir).clusters
    return cases.build_cluster_vintage_curves(
        clusters, tables.plans, tables.installments, as_of
    )


def coordinated_defaults(
    spark: SparkSession,
    data_dir: str,
    *,
    components_dir: str | None = None,
    as_of: date = AS_OF,
    days: int = cases.COORDINATED_WINDOW_DAYS,
    min_customers: int = cases.COORDINATED_MIN_CUSTOMERS,
) -> DataFrame:
    """Find clusters whose customers first defaulted within the same time window.

    Near-simultaneous defaults suggest a fraud ring rather than individual hardship. Returns one row
    per cluster in which at least `min_customers` had their first default within `days`, with the
    start of the window containing the most first defaults. The earliest window wins ties.
    """
    tables = InputTables(spark, data_dir)
    clusters = IdentityProvider(tables, components_dir).clusters
    return cases.find_coordinated_defaults(
        clusters, tables.plans, tables.installments, as_of, days, min_customers
    )


def merchant_case(
    spark: SparkSession,
    data_dir: str,
    *,
    components_dir: str | None = None,
    merchant_id: int = CASE_MERCHANT_ID,
    threshold: float = CONCENTRATION_THRESHOLD,
    as_of: date = AS_OF,
) -> DataFrame:
    """Find customers suspected of self-dealing with the given merchant.

    Suspects belong to the merchant's cluster and place at least `threshold` of their orders with
    that merchant. Returns one row per suspect with that share and their default rate across all
    merchants. The result is empty for an unknown merchant.
    """
    tables = InputTables(spark, data_dir)
    clusters = IdentityProvider(tables, components_dir).clusters_near(
        f"m_{merchant_id}"
    )
    return merchants.merchant_case(
        clusters, tables.plans, tables.installments, merchant_id, threshold, as_of
    )


def worst_merchant_case(
    spark: SparkSession,
    data_dir: str,
    *,
    components_dir: str | None = None,
    threshold: float = CONCENTRATION_THRESHOLD,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build a case for the most delinquent merchant that shares a cluster with customers.

    Merchants are ranked by the seasoned rate from `delinquency_rank`, with ties broken by cluster
    size, then ID. Returns one row per customer in that cluster, including those without orders.
    `self_dealing` flags those who placed at least one order, and at least `threshold` of their
    orders, with the merchant.
    """
    tables = InputTables(spark, data_dir)
    clusters = IdentityProvider(tables, components_dir).clusters
    return merchants.worst_merchant_case(
        clusters, tables.plans, tables.installments, threshold, as_of
    )


def merchant_cases_all(
    spark: SparkSession,
    data_dir: str,
    *,
    components_dir: str | None = None,
    threshold: float = CONCENTRATION_THRESHOLD,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the `merchant_case` report for all merchants in one pass.

    This detects small schemes at merchants that are not already under investigation. Returns one
    row per merchant and suspect customer.
    """
    tables = InputTables(spark, data_dir)
    clusters = IdentityProvider(tables, components_dir).clusters
    return merchants.build_all_merchant_cases(
        clusters, tables.plans, tables.installments, threshold, as_of
    )


def merchant_watchlist(
    spark: SparkSession,
    data_dir: str,
    *,
    components_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compare in-cluster and out-of-cluster default rates for each linked merchant.

    A risky customer base raises both rates, while self-dealing raises only the in-cluster rate.
    Returns one row per merchant in a cluster of two or more accounts, with its delinquency rank
    among all merchants.
    """
    tables = InputTables(spark, data_dir)
    clusters = IdentityProvider(tables, components_dir).clusters
    return merchants.build_watchlist(
        clusters, tables.merchants, tables.plans, tables.installments, as_of
    )


def first_payment_defaults(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find customers who defaulted on their first scheduled payment.

    This suggests a gap in onboarding checks rather than hardship. Returns one row per customer with
    the order, the number of days between signup and that order, and whether they have ever made a
    payment.
    """
    tables = InputTables(spark, data_dir)
    return customers.find_first_payment_defaults(
        tables.customers, tables.plans, tables.installments, as_of
    )


def bust_out_customers(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find customers who built a clean payment history and then stopped paying almost entirely.

    Returns one row per customer with their first default date, due installment counts before and
    from that date, and the defaulted amount. `operators.risk.customers` defines the length and
    default rate thresholds for the two phases.
    """
    tables = InputTables(spark, data_dir)
    return customers.find_bust_outs(tables.plans, tables.installments, as_of)


def over_limit_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that left the customer's balance above their credit limit.

    Returns one row per such order, with the balance and the limit. Uses the current credit limit
    because the source data has no limit history.
    """
    tables = InputTables(spark, data_dir)
    return customers.over_limit_orders(
        tables.customers, tables.plans, tables.installments
    )


def review_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    components_dir: str | None = None,
    as_of: date = AS_OF,
    weights: SeverityWeights = SEVERITY_WEIGHTS,
) -> DataFrame:
    """Write the cases pending analyst review, ranked by descending severity.

    A cluster leaves the queue when the latest decision on any of its customers confirms or clears
    it. The stored queue includes the score breakdown, and `review_queue_members` contains the
    masked accounts. Returns one row per pending cluster with its `queue_rank`.
    """
    tables = InputTables(spark, data_dir)
    store = OutputStore(spark, output_dir)
    clusters = IdentityProvider(tables, components_dir).clusters
    metrics = cases.compute_cluster_measures(
        clusters, tables.plans, tables.installments, as_of
    )
    verdicts = review.get_latest_verdicts(
        clusters, tables.customers, tables.table("review_decisions")
    )
    queue = store.publish(
        "review_queue",
        review.get_open_cases(cases.with_severity(metrics, weights), verdicts),
    )
    members = review.get_masked_members(
        clusters, queue, tables.customers, tables.merchants
    )
    store.publish("review_queue_members", members)
    return queue.select("component_id", "cluster_size", "severity_score", "queue_rank")


def _build_verdict_report(
    tables: InputTables, components_dir: str | None, decision: str
) -> DataFrame:
    clusters = IdentityProvider(tables, components_dir).clusters
    verdicts = review.get_latest_verdicts(
        clusters, tables.customers, tables.table("review_decisions")
    )
    accounts = review.get_accounts_by_verdict(clusters, verdicts, decision)
    return review.with_outstanding_balance(accounts, tables.plans, tables.installments)


def freeze_list(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    components_dir: str | None = None,
) -> DataFrame:
    """Write the accounts to freeze: all members of clusters whose latest verdict confirms fraud.

    A score alone never triggers a freeze. Returns one row per account with the review decision and
    its outstanding balance. Each freeze is also appended once to the `freeze_trail` audit log.
    """
    store = OutputStore(spark, output_dir)
    frozen_accounts = store.publish(
        "freeze_list",
        _build_verdict_report(
            InputTables(spark, data_dir), components_dir, review.CONFIRMED
        ),
    )
    audit_log = AppendOnlyLog(
        store, "freeze_trail", ["decision_id", "node_type", "node_id"]
    )
    audit_log.append(
        frozen_accounts.withColumn("log_date", col("decided_at").cast("date"))
    )
    return frozen_accounts.drop("decided_at", "analyst")


def cleared_list(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    components_dir: str | None = None,
) -> DataFrame:
    """Write the cleared accounts: all members of clusters last reviewed as false positives.

    Returns the same columns as `freeze_list`. The outstanding balance is the amount an incorrect
    freeze would have affected.
    """
    cleared_accounts = _build_verdict_report(
        InputTables(spark, data_dir), components_dir, review.CLEARED
    )
    return (
        OutputStore(spark, output_dir)
        .publish("cleared_list", cleared_accounts)
        .drop("decided_at", "analyst")
    )


def link_kind_verdicts(
    spark: SparkSession, data_dir: str, *, components_dir: str | None = None
) -> DataFrame:
    """Report false positives by shared identifier type to help tune the linking rules.

    Returns one row per combination of identifier types linking a cluster, such as `bank+email`,
    with the cluster count and how many were last confirmed or cleared. `false_alarm_rate` is
    cleared / (confirmed + cleared), or null if no cluster has been resolved.
    """
    tables = InputTables(spark, data_dir)
    identities = IdentityProvider(tables, components_dir)
    verdicts = review.get_latest_verdicts(
        identities.clusters, tables.customers, tables.table("review_decisions")
    )
    return review.count_verdicts_by_id_types(identities.inner_graph, verdicts)


def severity_precision(
    spark: SparkSession,
    data_dir: str,
    *,
    components_dir: str | None = None,
    as_of: date = AS_OF,
    weights: SeverityWeights = SEVERITY_WEIGHTS,
) -> DataFrame:
    """Evaluate the case file ranking against fraud labels to help choose a review cutoff.

    Returns one row each for the top 10, 100 and 1,000 ranks, with precision (the share of those
    clusters containing a known fraud) and recall (the share of all known frauds they contain).
    """
    tables = InputTables(spark, data_dir)
    clusters = IdentityProvider(tables, components_dir).clusters
    metrics = cases.compute_cluster_measures(
        clusters, tables.plans, tables.installments, as_of
    )
    fraud_counts = review.count_frauds_per_cluster(clusters, tables.customers)
    return review.evaluate_ranking(cases.case_file(metrics, weights), fraud_counts)
