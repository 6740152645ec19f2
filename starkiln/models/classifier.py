"""Binary classification with logistic regression."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.sources.scratch import scratch_path, stage


def add_probability(
    train_df: DataFrame, inference_df: DataFrame, output_column: str
) -> DataFrame:
    """Fit on ``train_df`` (``features``, boolean ``label``, ``weight``) and score the ``features`` of ``inference_df``.

    If the training data lacks either class, no model is fitted and every row gets the smoothed positive rate.
    """
    train_df = stage(
        train_df.select(
            "features", F.col("label").cast("double"), F.col("weight").cast("double")
        )
    )
    class_totals = dict(train_df.groupBy("label").agg(F.sum("weight")).collect())
    if len(class_totals) < 2:
        return inference_df.withColumn(
            output_column,
            F.lit((class_totals.get(1.0, 0) + 1) / (sum(class_totals.values()) + 2)),
        )
    estimator = LogisticRegression(
        weightCol="weight",
        probabilityCol="_chances",
        regParam=1e-3,
        maxIter=30,
        tol=1e-4,
    )
    # A freshly fitted model references the session in its training summary, and a session that has observed metrics
    # cannot be serialized to executors. Saving and reloading the model drops the summary.
    path = scratch_path(inference_df.sparkSession, "model")
    estimator.fit(train_df).write().session(inference_df.sparkSession).save(path)
    scored = (
        LogisticRegressionModel.read()
        .session(inference_df.sparkSession)
        .load(path)
        .transform(inference_df)
    )
    return scored.select(
        *inference_df.columns, vector_to_array("_chances")[1].alias(output_column)
    )
