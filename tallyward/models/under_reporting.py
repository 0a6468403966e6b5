"""Classifier for under-reported breaches, trained on audit labels.

The zero-breach check only detects counts of exactly zero. This model compares every count with the value expected
from the return's other fields and the site's history, and a logistic regression learns from the audit labels how
large a shortfall indicates under-reporting.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, greatest, least, lit, max_by, struct, when

from tallyward.models.breaches import (
    build_breach_features,
    log_share,
    with_expected_share,
)
from tallyward.models.evaluation import evaluate_classifier
from tallyward.models.linear import linear_predictor
from tallyward.plans.lineage import stage

_HOLDOUT_MODULUS = 5
_L2_PENALTY = 1e-3
# Log-scale breakpoints. Shortfalls below the first are normal noise; the effect saturates above the last.
_SHORTFALL_THRESHOLDS = (0.25, 0.6, 2.0)


class UnauditablePanelError(ValueError):
    """Raised when the panel lacks the join key needed to match returns to audits."""


def get_latest_audit_labels(audits: DataFrame) -> DataFrame:
    """Return the latest non-null audit result per return as ``label``, breaking ties by highest audit id."""
    labelled_audits = audits.filter(col("under_reported").isNotNull())
    return labelled_audits.groupBy("row_id").agg(
        max_by("under_reported", struct("audited_at", "audit_id")).alias("label")
    )


def under_reporting_classifier(panel: DataFrame, audits: DataFrame) -> DataFrame:
    """Compute an under-reporting ``score`` from 0 to 1 for every return with Type 1 attendances.

    One in five audited returns has role ``test`` and its label is excluded from training. Unless the ``train`` rows
    contain both classes, the score falls back to the fraction of expected breaches that went unreported.
    """
    if "row_id" not in panel.columns:
        raise UnauditablePanelError(
            "audits name returns by row_id, which a panel prepared from CSV files lacks"
        )
    features_df = build_breach_features(panel.filter(col("att_type1") > 0))
    is_credible = col("over4hr_type1").between(1, col("att_type1"))
    role = (
        when(col("label").isNull(), "unlabelled")
        .when(col("row_id") % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    shortfall = greatest(
        col("expected_log_share") - log_share("over4hr_type1", "att_type1"), lit(0.0)
    )
    returns = stage(
        with_expected_share(features_df, is_credible)
        .join(get_latest_audit_labels(audits), "row_id", "left")
        .select(
            "row_id",
            role.alias("role"),
            "label",
            "over4hr_type1",
            shortfall.alias("shortfall"),
        ),
        "shortfalls",
    )
    return _with_score(returns).select("row_id", "role", "label", "score")


def under_reporting_quality(scores: DataFrame) -> DataFrame:
    """Return one row of classification metrics for the holdout set."""
    return evaluate_classifier(scores.filter(col("role") == "test"), "label", "score")


def _build_features() -> dict[str, Column]:
    capped_shortfalls = {
        f"shortfall_{index}": least("shortfall", lit(threshold))
        for index, threshold in enumerate(_SHORTFALL_THRESHOLDS)
    }
    breaches = col("over4hr_type1")
    return {
        **capped_shortfalls,
        "is_zero": breaches.eqNullSafe(0),
        "is_missing": breaches.isNull(),
    }


def _with_score(returns: DataFrame) -> DataFrame:
    features = _build_features()
    returns = returns.withColumns(features)
    train_df = returns.filter(col("role") == "train").select(
        *features, col("label").cast("double")
    )
    if train_df.select("label").distinct().count() < 2:
        return returns.withColumn("score", 1 - exp(-col("shortfall")))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = LogisticRegression(regParam=_L2_PENALTY).fit(assembler.transform(train_df))
    return returns.withColumn(
        "score", 1 / (1 + exp(-linear_predictor(model, features)))
    )
