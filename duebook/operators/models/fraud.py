"""Customer fraud features and cluster severity weights, based on confirmed fraud labels."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    log1p,
    signum,
    size,
    struct,
    when,
)

from duebook.functions.accounts import account_id, customer_uid, is_customer
from duebook.functions.numbers import to_cents, ratio_or_zero, total
from duebook.operators.identity.clusters import Clusters
from duebook.operators.identity.components import compute_exact_labels
from duebook.operators.identity.graph import LinkGraph, rarity_weight
from duebook.operators.identity.holdings import LINKING_ID_TYPES
from duebook.operators.joins import lookup
from duebook.operators.repayment.totals import with_plan_totals
from duebook.rules import AS_OF
from duebook.sources.book import AccountTables
from duebook.sources.literals import create_literal_df, create_empty_df
from duebook.sources.scratch import materialize

# Customers whose ID is a multiple of this form the holdout set: scored, but never trained on.
HOLDOUT_MODULUS = 5

# Output columns of `build_customer_features` that are not model features.
NOT_FEATURES = ("customer_id", "held_out", "label")

# L2 regularization strength. The penalty on the squared severity weights is half this value.
SEVERITY_REG_PARAM = 0.001


def _clipped_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    return least(greatest(ratio_or_zero(numerator, denominator), lit(0.0)), lit(1.0))


def _build_neighbor_features(
    graph: LinkGraph, customer_stats: DataFrame, train_label: Column
) -> DataFrame:
    """Aggregate features of accounts sharing a customer's identifiers, weighted by rarity."""
    metrics = {
        "known": train_label.isNotNull().cast("int"),
        "frauds": coalesce(train_label, lit(0)),
        **{name: col(name) for name in ("due", "due_defaults")},
    }
    account_metrics = customer_stats.withColumns(metrics).select(
        customer_uid().alias("account"), "customer_id", *metrics
    )
    holdings = lookup(graph.holdings, account_metrics, "account", "left")
    metric_sums = struct(*(F.sum(name).alias(name) for name in metrics)).alias("all")
    identifier_totals = holdings.groupBy("identifier").agg(
        metric_sums, count_if(~is_customer()).alias("merchants")
    )
    neighbor_totals = {name: col("all")[name] - col(name) for name in metrics}
    signals = {
        "tie_strength": lit(1),
        "fraud_ties": ratio_or_zero(
            neighbor_totals["frauds"], neighbor_totals["known"] + 1
        ),
        "default_ties": ratio_or_zero(
            neighbor_totals["due_defaults"], neighbor_totals["due"]
        ),
        "merchant_ties": signum("merchants"),
    }
    return (
        lookup(holdings.filter(is_customer()), identifier_totals, "identifier")
        .groupBy("customer_id")
        .agg(
            size(collect_set("id_type")).alias("kinds_shared"),
            *(
                log1p(F.sum(rarity_weight() * signal)).alias(name)
                for name, signal in signals.items()
            ),
        )
    )


def build_customer_features(
    accounts: AccountTables,
    plans: DataFrame,
    installments: DataFrame,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return `NOT_FEATURES` and link, order, repayment and component features per customer.

    The `circle` features cover the customer's entire connected component, with no filtering of
    common identifiers. To avoid target leakage, fraud rates exclude the customer's own label and
    all holdout labels.
    """
    graph = LinkGraph.of_accounts(accounts)
    components = Clusters(materialize(compute_exact_labels(graph)))
    link_counts = (
        graph.holdings.filter(is_customer())
        .groupBy(account_id().alias("customer_id"))
        .agg(
            *(
                total(col("holders") - 1, col("id_type") == id_type).alias(id_type)
                for id_type in LINKING_ID_TYPES
            )
        )
    )
    sum_cols = [
        "due",
        "due_defaults",
        "scheduled_cents",
        "written_off_cents",
        "open_default_cents",
    ]
    repayment_stats = (
        components.orders(with_plan_totals(plans, installments, as_of), "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("plans"),
            count_if("is_inside").alias("inside_plans"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )
    label = when(col("is_confirmed_fraud").isin(0, 1), col("is_confirmed_fraud"))
    customer_stats = materialize(
        accounts.customers.select(
            "customer_id",
            (col("customer_id") % HOLDOUT_MODULUS == 0).alias("held_out"),
            label.alias("label"),
            to_cents("credit_limit_usd").alias("limit_cents"),
        )
        .join(components.customers, "customer_id", "left")
        .join(link_counts, "customer_id", "left")
        .join(repayment_stats, "customer_id", "left")
        .fillna(0, subset=link_counts.columns[1:] + repayment_stats.columns[1:])
    )

    train_label = when(~col("held_out"), col("label"))
    component_sum_cols = ["plans", "inside_plans", "due", "due_defaults"]
    component_stats = (
        customer_stats.groupBy("component_id")
        .agg(
            count(train_label).alias("circle_known"),
            total(train_label).alias("circle_frauds"),
            *(F.sum(name).alias(f"circle_{name}") for name in component_sum_cols),
        )
        .join(components.composition, "component_id")
    )
    other_fraud_count = col("circle_frauds") - coalesce(train_label, lit(0))
    other_label_count = col("circle_known") - train_label.isNotNull().cast("int")
    features = {
        "default_rate": ratio_or_zero("due_defaults", "due"),
        "written_off_share": _clipped_ratio("written_off_cents", "scheduled_cents"),
        "unpaid_default_share": _clipped_ratio("open_default_cents", "scheduled_cents"),
        "limit_used": _clipped_ratio("scheduled_cents", "limit_cents"),
        "log_plans": log1p("plans"),
        "log_due": log1p("due"),
        "inside_share": ratio_or_zero("inside_plans", "plans"),
        **{f"log_{id_type}_partners": log1p(id_type) for id_type in LINKING_ID_TYPES},
        "log_circle_size": log(coalesce("cnt", lit(1))),
        "circle_has_merchant": signum(coalesce("num_merchants", lit(0))),
        "circle_inside_share": ratio_or_zero("circle_inside_plans", "circle_plans"),
        "circle_default_rate": ratio_or_zero("circle_due_defaults", "circle_due"),
        "circle_fraud_share": ratio_or_zero(other_fraud_count, other_label_count + 1),
    }
    neighbor_features = _build_neighbor_features(graph, customer_stats, train_label)
    neighbor_cols = neighbor_features.columns[1:]
    joined = lookup(customer_stats, component_stats, "component_id", "left").join(
        neighbor_features, "customer_id", "left"
    )
    enriched = joined.fillna(0, subset=neighbor_cols).withColumns(features)
    return enriched.select(*NOT_FEATURES, *features, *neighbor_cols)


def fit_severity_weights(measures: DataFrame, fraud_clusters: DataFrame) -> DataFrame:
    """Fit an L2-regularized logistic regression of fraud on `compute_cluster_measures` output.

    `fraud_clusters` lists the clusters with confirmed fraud. Returns the `weight` of each `term`,
    or an empty DataFrame unless both classes are present.
    """
    feature_cols = ["log_size", "concentration", "delinquency"]
    training_data = materialize(
        measures.join(fraud_clusters, "component_id", "left")
        .withColumn("log_size", log("cluster_size"))
        .groupBy(*feature_cols, col("frauds").isNotNull().cast("double").alias("label"))
        .count()
    )
    spark = training_data.sparkSession
    schema = "term string, weight double"
    if training_data.select("label").distinct().count() < 2:
        return create_empty_df(spark, schema)
    regression = LogisticRegression(
        regParam=SEVERITY_REG_PARAM,
        standardization=False,
        weightCol="count",
        tol=1e-14,
        maxIter=500,
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    model = regression.fit(assembler.transform(training_data))
    weights = [
        ("intercept", model.intercept),
        *zip(feature_cols, model.coefficients.tolist()),
    ]
    return create_literal_df(spark, weights, schema)
