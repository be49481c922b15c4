"""Train, save and evaluate a logistic regression model on numeric features."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from duebook.sources.literals import create_literal_df

_REG_PARAM = 0.001
_TOLERANCE = 1e-5


def train_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], model_path: str
) -> None:
    """Train a classifier on the binary `label` column and save it to a new directory."""
    columns = ["label", *feature_cols]
    # Add one all-zero row per class so the fit stays finite if the training data lacks a class.
    dummy_rows = create_literal_df(
        train_df.sparkSession,
        [[label] + [0.0] * len(feature_cols) for label in (0.0, 1.0)],
        ", ".join(f"{name} double" for name in columns),
    )
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        LogisticRegression(regParam=_REG_PARAM, tol=_TOLERANCE),
    ]
    Pipeline(stages=stages).fit(train_df.select(columns).union(dummy_rows)).save(
        model_path
    )


def score(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Add the saved model's positive-class probability as `output_col`."""
    predictions = PipelineModel.load(model_path).transform(df)
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def evaluate_classifier(
    holdout_df: DataFrame, model_score_col: str, baseline_score_col: str
) -> DataFrame:
    """Return one row with the class counts and the ROC AUC of the model and baseline scores.

    The AUCs are null unless both classes are present.
    """
    label = col("label")
    class_counts = holdout_df.agg(count_if(label == 1), count_if(label == 0)).first()
    aucs = [
        (
            BinaryClassificationEvaluator(
                rawPredictionCol=score_col, numBins=0
            ).evaluate(holdout_df)
            if all(class_counts)
            else None
        )
        for score_col in (model_score_col, baseline_score_col)
    ]
    schema = "positives bigint, negatives bigint, model_auc double, baseline_auc double"
    return create_literal_df(holdout_df.sparkSession, [[*class_counts, *aucs]], schema)
