"""Binary classification on a `features` array column."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.workspace import collect_aggregates


def with_predicted_probability(
    train_df: DataFrame, df: DataFrame, label_col: str
) -> DataFrame:
    """Fit a logistic regression on the materialized `train_df` and add the positive-class `probability` to `df`."""
    counts = collect_aggregates(
        train_df, all=F.count("*"), positive=F.count_if(label_col)
    )
    if not 0 < counts["positive"] < counts["all"]:
        # Training requires examples of both classes, so fall back to a smoothed base rate.
        return df.withColumn(
            "probability", F.lit((counts["positive"] + 1) / (counts["all"] + 2))
        )
    model_cols = {
        "features": array_to_vector("features"),
        "label": F.col(label_col).cast("double"),
    }
    model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(
        train_df.withColumns(model_cols)
    )
    return model.transform(df.withColumns(model_cols)).withColumn(
        "probability", vector_to_array("probability")[1]
    )


def quality(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return one row of metrics: row count, ROC AUC (0.5 is random, 1 is perfect), and predicted and actual rates."""
    labelled = predictions.withColumn("label", F.col(label_col).cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
    metrics = labelled.agg(
        F.count("*"), F.lit(auc), F.avg("probability"), F.avg("label")
    )
    return metrics.toDF("n_rows", "area_under_roc", "predicted_rate", "actual_rate")
