"""Model training and scoring jobs. Evaluation metrics are written alongside the stored scores."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from duebook.operators.models import anomalies, classifier, defaults, forecast, fraud
from duebook.operators.risk import cases, review
from duebook.plans.identity_store import IdentityProvider
from duebook.rules import AS_OF
from duebook.sources.book import InputTables
from duebook.sources.scratch import materialize
from duebook.sources.stored import OutputStore


def _new_model_path(output: OutputStore, name: str) -> str:
    return output.path(f"{name}/model-{uuid.uuid4().hex}")


def fraud_account_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Train on the labelled customers and predict a fraud probability for every customer.

    Fits a logistic regression on each customer's identity links, orders, repayment history and
    that of linked accounts. Every fifth customer is held out, and `fraud_model/quality` compares
    the model with a default-rate baseline on that holdout set. Returns one row per customer, scored
    by the saved model.
    """
    inputs = InputTables(spark, data_dir)
    output = OutputStore(spark, output_dir)
    features_df = materialize(
        fraud.build_customer_features(
            inputs.accounts, inputs.plans, inputs.installments, as_of
        )
    )
    feature_columns = [
        name for name in features_df.columns if name not in fraud.NOT_FEATURES
    ]
    is_labelled = col("label").isNotNull()
    model_path = _new_model_path(output, "fraud_model")
    classifier.train_classifier(
        features_df.filter(is_labelled & ~col("held_out")), feature_columns, model_path
    )
    scored_df = output.publish(
        "fraud_model/scores", classifier.score(features_df, model_path, "fraud_score")
    )
    holdout_df = scored_df.filter(is_labelled & col("held_out"))
    metrics_df = classifier.evaluate_classifier(
        holdout_df, "fraud_score", "default_rate"
    )
    output.publish(
        "fraud_model/quality", metrics_df.withColumn("model_path", lit(model_path))
    )
    return scored_df.select("customer_id", "held_out", "fraud_score")


def plan_default_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    test_from: date = defaults.TEST_START_DATE,
) -> DataFrame:
    """Predict each order's default probability from point-in-time features as of the order date.

    Fits a logistic regression on the plan terms and prior customer and merchant history. Orders
    from `test_from` onward form the test set, on which `default_model/quality` compares the model
    with a risk-band baseline. Returns one row per dated plan, scored by the saved model.
    """
    inputs = InputTables(spark, data_dir)
    output = OutputStore(spark, output_dir)
    features_df = materialize(
        defaults.build_plan_features(
            inputs.customers,
            inputs.merchants,
            inputs.plans,
            inputs.installments,
            as_of,
            test_from,
        )
    )
    feature_columns = [
        name for name in features_df.columns if name not in defaults.NON_FEATURE_COLUMNS
    ]
    split = col("data_split")
    model_path = _new_model_path(output, "default_model")
    classifier.train_classifier(
        features_df.filter(split == "train"), feature_columns, model_path
    )
    scored_df = output.publish(
        "default_model/scores",
        classifier.score(features_df, model_path, "default_score").drop(
            *feature_columns
        ),
    )
    metrics_df = classifier.evaluate_classifier(
        scored_df.filter(split == "test"), "default_score", "band_order"
    )
    output.publish(
        "default_model/quality", metrics_df.withColumn("model_path", lit(model_path))
    )
    return scored_df.drop("band_order")


def severity_weights_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    components_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Fit the weights of the three severity score components to the fraud labels.

    The case file uses manually chosen weights. Returns the intercept and the log size,
    concentration and delinquency coefficients of a ridge logistic regression over clusters, or no
    rows if the clusters are all fraudulent or all non-fraudulent.
    """
    inputs = InputTables(spark, data_dir)
    clusters = IdentityProvider(inputs, components_dir).clusters
    measures_df = cases.compute_cluster_measures(
        clusters, inputs.plans, inputs.installments, as_of
    )
    return fraud.fit_severity_weights(
        measures_df, review.count_frauds_per_cluster(clusters, inputs.customers)
    )


def collections_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: date = forecast.CUTOFF_DATE,
) -> DataFrame:
    """Forecast collections on each merchant's plans for the 30 days after `cutoff`.

    The schedule overstates collections for plans in arrears and omits late payments. Returns one
    row per merchant with the scheduled, actual and forecast amounts, and writes the total errors
    of the schedule and the forecast to `forecast_errors`.
    """
    inputs = InputTables(spark, data_dir)
    output = OutputStore(spark, output_dir)
    forecast_df = output.publish(
        f"collections_forecast/cutoff={cutoff}",
        forecast.forecast_collections(
            inputs.customers, inputs.plans, inputs.installments, cutoff
        ),
    )
    output.publish(
        f"forecast_errors/cutoff={cutoff}",
        forecast.compute_forecast_errors(forecast_df),
    )
    return forecast_df


def merchant_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    components_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rank merchants by an unsupervised score of their deviation from the typical merchant.

    Fraud labels are not used because they only cover previously detected patterns. Returns one row
    per merchant with its default rate, insider share, repeat-order share and cluster size, an
    `anomaly_score`, its rank, and the `main_signal` driving the score.
    """
    inputs = InputTables(spark, data_dir)
    clusters = IdentityProvider(inputs, components_dir).clusters
    return anomalies.score_merchant_anomalies(
        clusters, inputs.merchants, inputs.plans, inputs.installments, as_of
    )
