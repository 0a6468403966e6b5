"""Metrics for evaluating models on holdout data."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when


def evaluate_against_baseline(
    df: DataFrame, actual_column: str, prediction_column: str, baseline_column: str
) -> DataFrame:
    """Return one row with the total absolute errors of a model and a baseline; a ratio below 1 favours the model."""
    model_error, baseline_error = (
        F.sum(F.abs(col(name) - col(actual_column)))
        for name in (prediction_column, baseline_column)
    )
    return df.agg(
        count("*").alias("test_rows"),
        model_error.alias("model_error"),
        baseline_error.cast("double").alias("baseline_error"),
        try_divide(model_error, baseline_error).alias("error_ratio"),
    )


def evaluate_classifier(
    df: DataFrame, label_column: str, score_column: str
) -> DataFrame:
    """Return one row with the exact ROC AUC, and precision and recall at a threshold of 0.5."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_column, labelCol=label_column, numBins=0
    )
    roc_auc = evaluator.evaluate(
        df.select(score_column, col(label_column).cast("double"))
    )
    positives = count_if(label_column)
    is_predicted_positive = col(score_column) >= 0.5
    true_positives = count_if(is_predicted_positive & col(label_column))
    return df.agg(
        count("*").alias("test_rows"),
        positives.alias("positives"),
        when(positives.between(1, count("*") - 1), roc_auc).alias("roc_auc"),
        try_divide(true_positives, count_if(is_predicted_positive)).alias("precision"),
        try_divide(true_positives, positives).alias("recall"),
    )
