"""Unsupervised anomaly detection for merchants."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    stddev_pop,
    struct,
    when,
)

from duebook.functions.numbers import ratio_or_zero, total
from duebook.operators.identity.clusters import Clusters
from duebook.operators.joins import lookup
from duebook.operators.ordering import with_ranks
from duebook.operators.repayment.totals import with_plan_totals
from duebook.rules import AS_OF
from duebook.sources.scratch import materialize

# Rate name -> (numerator, denominator, prior weight). The prior weight is a pseudo-count that smooths
# toward the global rate, so a merchant with only a few orders cannot look extreme by chance.
_RATE_SPECS = {
    "default_rate": ("due_defaults", "due", 30),
    "insider_share": ("inside_plans", "plans", 5),
    "repeat_order_share": ("repeat_plans", "plans", 5),
}
SIGNALS = (*_RATE_SPECS, "log_cluster_size")


def _compute_signals(
    clusters: Clusters,
    merchants: DataFrame,
    plans: DataFrame,
    installments: DataFrame,
    as_of: date,
) -> DataFrame:
    counts = (
        clusters.orders(with_plan_totals(plans, installments, as_of), "left")
        .groupBy("merchant_id")
        .agg(
            count("*").alias("plans"),
            count_if("is_inside").alias("inside_plans"),
            (count("*") - count_distinct("customer_id")).alias("repeat_plans"),
            F.sum("due").alias("due"),
            F.sum("due_defaults").alias("due_defaults"),
        )
    )
    merchant_stats = materialize(
        merchants.select("merchant_id")
        .join(counts, "merchant_id", "left")
        .fillna(0, subset=counts.columns[1:])
        .join(
            lookup(clusters.merchants, clusters.sizes, "component_id"),
            "merchant_id",
            "left",
        )
    )
    global_rates = merchant_stats.agg(
        *(
            ratio_or_zero(total(numer), total(denom)).alias(name)
            for name, (numer, denom, _) in _RATE_SPECS.items()
        )
    ).first()
    return merchant_stats.select(
        "merchant_id",
        *(
            (
                (col(numer) + prior_weight * global_rates[name])
                / (col(denom) + prior_weight)
            ).alias(name)
            for name, (numer, denom, prior_weight) in _RATE_SPECS.items()
        ),
        log(coalesce("cluster_size", lit(1))).alias("log_cluster_size"),
    )


def score_merchant_anomalies(
    clusters: Clusters,
    merchants: DataFrame,
    plans: DataFrame,
    installments: DataFrame,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return each merchant's `SIGNALS`, `anomaly_score`, `anomaly_rank` and `main_signal`.

    Each signal is measured in standard deviations above the median, floored at zero. The score sums
    log1p of these values, so several unusual signals outweigh a single extreme one.
    """
    signals = _compute_signals(clusters, merchants, plans, installments, as_of)
    stat_exprs = [
        array(percentile_approx(name, 0.5), stddev_pop(name)) for name in SIGNALS
    ]
    z_scores = {
        name: greatest(ratio_or_zero(col(name) - median, lit(stddev)), lit(0.0))
        for name, (median, stddev) in zip(SIGNALS, signals.agg(*stat_exprs).first())
    }
    signal_structs = [
        struct(z_scores[name].alias("excess"), lit(name).alias("signal"))
        for name in z_scores
    ]
    top_signal = greatest(*signal_structs)
    scored = signals.withColumns(
        {
            "main_signal": when(top_signal.excess > 0, top_signal.signal).otherwise(
                "none"
            ),
            "anomaly_score": F.round(
                sum(log1p(z_score) for z_score in z_scores.values()), 6
            ),
        }
    )
    return with_ranks(scored, {"anomaly_rank": "anomaly_score"})
