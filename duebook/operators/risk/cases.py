"""Severity scoring, ranking and exposure metrics for identity clusters."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    min_by,
    rint,
    struct,
    unix_date,
)

from duebook.functions.dates import parse_validated_date
from duebook.functions.ledger import is_default, is_due
from duebook.functions.numbers import (
    to_cents,
    ratio_or_zero,
    round_rate,
    total,
    cents_to_usd,
)
from duebook.operators.identity.clusters import Clusters
from duebook.operators.joins import ReusableJoinSide, lookup
from duebook.operators.ordering import with_ranks
from duebook.operators.repayment.totals import compute_plan_totals, with_plan_totals
from duebook.operators.repayment.vintage import vintage_curves
from duebook.rules import (
    AS_OF,
    EXPOSURE_WEIGHTS,
    SEVERITY_WEIGHTS,
    ExposureWeights,
    SeverityWeights,
)
from duebook.sources.scratch import materialize

# A coordinated default: at least this many customers first default within this many days.
COORDINATED_MIN_CUSTOMERS = 3
COORDINATED_WINDOW_DAYS = 30


def compute_cluster_measures(
    clusters: Clusters,
    plans: DataFrame,
    installments: DataFrame,
    as_of: date = AS_OF,
    by_amount: bool = False,
    with_losses: bool = False,
) -> DataFrame:
    """Compute `cluster_size`, `concentration` and `delinquency` per multi-account cluster.

    Concentration is the share of a cluster's customer orders (or spend, with `by_amount`) placed
    with its own merchants. Delinquency is the default rate of its customers' due installments.
    Neither is rounded. `with_losses` adds `defaulted_usd`, the unpaid amount of those defaults.
    """
    # Round to whole microdollars so that the floating-point sum is independent of row order.
    weight = rint(greatest("order_amount_usd", lit(0.0)) * 1e6) if by_amount else lit(1)
    orders = ReusableJoinSide(
        clusters.orders(plans).select(
            "plan_id", "component_id", "is_inside", weight.alias("stake")
        )
    )
    agg_exprs = [
        ratio_or_zero(total("stake", "is_inside"), total("stake")).alias(
            "concentration"
        ),
        ratio_or_zero(F.sum("due_defaults"), F.sum("due")).alias("delinquency"),
    ]
    if with_losses:
        agg_exprs.append(
            cents_to_usd(F.sum("open_default_cents")).alias("defaulted_usd")
        )
    due_installments = orders.sift(installments.filter(is_due(as_of)), "plan_id")
    stats = (
        with_plan_totals(orders.rows, due_installments, as_of)
        .groupBy("component_id")
        .agg(*agg_exprs)
    )
    measures = clusters.sizes.join(stats, "component_id", "left")
    return measures.fillna(0.0, subset=stats.columns[1:])


def _round_score(points: Column) -> Column:
    # The inner round removes floating-point error, which could otherwise skew exact halves.
    return F.round(F.round(points, 9), 2)


def with_severity(
    measures: DataFrame, weights: SeverityWeights = SEVERITY_WEIGHTS
) -> DataFrame:
    """Add the points for each measure and `severity_score`, their sum rounded to two decimals."""
    points = {
        "size_points": col("cluster_size") * float(weights.size),
        "concentration_points": col("concentration") * weights.concentration,
        "delinquency_points": col("delinquency") * weights.delinquency,
    }
    return measures.withColumns(
        {**points, "severity_score": _round_score(sum(points.values()))}
    )


def case_file(
    measures: DataFrame, weights: SeverityWeights = SEVERITY_WEIGHTS
) -> DataFrame:
    """Score and rank `compute_cluster_measures` output. Equal rounded scores share a rank."""
    return with_ranks(
        with_severity(measures, weights), {"rank": "severity_score"}
    ).select(
        "component_id",
        "cluster_size",
        round_rate("concentration").alias("concentration_metric"),
        round_rate("delinquency").alias("seasoned_delinquency_rate"),
        "severity_score",
        "rank",
    )


def rank_clusters_by_loss(
    measures: DataFrame, weights: ExposureWeights = EXPOSURE_WEIGHTS
) -> DataFrame:
    """Rank clusters by exposure score, normalizing losses by the maximum loss.

    `measures` is the output of `compute_cluster_measures` with `with_losses=True`.
    """
    measures = materialize(measures)
    max_loss = measures.agg(greatest(F.max("defaulted_usd"), lit(1.0))).scalar()
    points = (
        col("cluster_size") * float(weights.size)
        + col("concentration") * weights.concentration
        + col("defaulted_usd") / max_loss * weights.loss
    )
    scored = measures.select(
        "component_id",
        "cluster_size",
        col("concentration").alias("concentration_metric"),
        "defaulted_usd",
        _round_score(points).alias("exposure_score"),
    )
    return with_ranks(scored, {"rank": "exposure_score"})


def compute_exposure(
    clusters: Clusters,
    customers: DataFrame,
    plans: DataFrame,
    installments: DataFrame,
    as_of: date = AS_OF,
) -> DataFrame:
    """Sum credit limits, outstanding balances and defaulted balances per multi-account cluster."""
    limits = (
        clusters.customers.join(customers, "customer_id")
        .groupBy("component_id")
        .agg(
            cents_to_usd(total(to_cents("credit_limit_usd"))).alias("credit_limit_usd")
        )
    )
    balances = (
        lookup(plans, clusters.customers, "customer_id")
        .join(compute_plan_totals(installments, as_of), "plan_id")
        .groupBy("component_id")
        .agg(
            cents_to_usd(F.sum("open_cents")).alias("open_usd"),
            cents_to_usd(F.sum("open_default_cents")).alias("defaulted_usd"),
        )
    )
    sizes_with_limits = clusters.sizes.join(limits, "component_id", "left")
    return sizes_with_limits.join(balances, "component_id", "left").fillna(0.0)


def build_cluster_vintage_curves(
    clusters: Clusters, plans: DataFrame, installments: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Build one vintage curve per multi-account cluster from all its customers' plans."""
    cluster_plans = lookup(plans, clusters.customers, "customer_id")
    curves = vintage_curves(cluster_plans, installments, as_of, by=["component_id"])
    return curves.join(clusters.sizes, "component_id", "left_semi")


def find_coordinated_defaults(
    clusters: Clusters,
    plans: DataFrame,
    installments: DataFrame,
    as_of: date = AS_OF,
    window_days: int = COORDINATED_WINDOW_DAYS,
    min_customers: int = COORDINATED_MIN_CUSTOMERS,
) -> DataFrame:
    """Find clusters where at least `min_customers` customers first default within `window_days`."""
    first_defaults = (
        installments.filter(is_default() & is_due(as_of))
        .groupBy("plan_id")
        .agg(F.min(parse_validated_date("due_date")).alias("onset"))
    )
    daily_counts = (
        first_defaults.join(plans, "plan_id")
        .groupBy("customer_id")
        .agg(F.min("onset").alias("onset"))
        .join(clusters.customers, "customer_id")
        .groupBy("component_id", "onset")
        .agg(count("*").alias("customers"))
    )
    window = Window.partitionBy("component_id").orderBy(unix_date("onset"))
    customers_in_window = F.sum("customers").over(
        window.rangeBetween(Window.currentRow, window_days - 1)
    )
    return (
        daily_counts.withColumn("in_window", customers_in_window)
        .groupBy("component_id")
        .agg(
            min_by("onset", struct(-col("in_window"), "onset")).alias("window_start"),
            F.max("in_window").alias("customers_in_window"),
            F.sum("customers").alias("defaulting_customers"),
        )
        .filter(col("customers_in_window") >= min_customers)
    )
