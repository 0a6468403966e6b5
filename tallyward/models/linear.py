"""Scoring with fitted linear models."""

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def linear_predictor(
    model: GeneralizedLinearRegressionModel | LogisticRegressionModel,
    feature_columns: Iterable[str],
) -> Column:
    """Return the model's linear predictor as a column expression, which avoids building a vector per row."""
    feature_weights = zip(
        feature_columns, model.coefficients.toArray().tolist(), strict=True
    )
    return sum(
        (col(name).cast("double") * weight for name, weight in feature_weights),
        lit(model.intercept),
    )
