"""Train the ML models on the stored panel and publish their predictions and test-set metrics."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, try_divide

from tallyward.jobs.tables import PANEL
from tallyward.models import breaches, forecast, under_reporting
from tallyward.operators.providers import provider_monthly
from tallyward.plans.concurrency import run_concurrently
from tallyward.plans.shapes import combine_summaries, union_by_name
from tallyward.settings import DEFAULTS, Settings
from tallyward.sources.store import Store

MODEL_QUALITY = "model_quality"

# Maps each model name to a function that evaluates its test-set predictions and returns one row of metrics.
QUALITY_MEASURES = {
    "attendance_forecast": forecast.forecast_error,
    "breach_imputation": breaches.imputation_error,
    "under_reporting_classifier": under_reporting.under_reporting_quality,
}


def publish_models(
    store: Store, audits_df: DataFrame, output: Store, settings: Settings = DEFAULTS
) -> None:
    """Overwrite each model's prediction and quality tables in ``output``, and ``MODEL_QUALITY`` (one row per model)."""
    panel = store.read(PANEL)
    trainers = {
        "attendance_forecast": lambda: forecast.attendance_forecast(
            provider_monthly(panel)
        ),
        "breach_imputation": lambda: breaches.breach_imputation(panel, settings),
        "under_reporting_classifier": lambda: under_reporting.under_reporting_classifier(
            panel, audits_df
        ),
    }

    def fit_and_publish(model_name: str) -> None:
        output.publish(model_name, trainers[model_name]())
        publish_quality(output, model_name)

    run_concurrently(
        store.spark, *(partial(fit_and_publish, name) for name in trainers)
    )
    output.publish(
        MODEL_QUALITY,
        union_by_name(_summarize_model_quality(output, name) for name in trainers),
    )


def publish_quality(output: Store, model_name: str) -> str:
    """Evaluate a model's stored predictions, publish the metrics to ``output`` and return the table name."""
    output.publish(
        quality_table_name(model_name),
        QUALITY_MEASURES[model_name](output.read(model_name)),
    )
    return quality_table_name(model_name)


def quality_table_name(model_name: str) -> str:
    return f"{model_name}_quality"


def _summarize_model_quality(output: Store, model_name: str) -> DataFrame:
    """Return a model's primary metric (ROC AUC or mean absolute error) and its baseline."""
    quality_df = output.read(quality_table_name(model_name))
    if "roc_auc" in quality_df.columns:
        metric = "auc"
        value = col("roc_auc")
        baseline = lit(0.5)
    else:
        metric = "mae"
        value, baseline = (
            try_divide(name, "test_rows") for name in ("model_error", "baseline_error")
        )
    return combine_summaries(
        output.read(model_name).agg(count("*").alias("n_predictions")), quality_df
    ).select(
        lit(model_name).alias("model"),
        lit(metric).alias("metric"),
        "n_predictions",
        col("test_rows").alias("n_test"),
        value.alias("value"),
        baseline.alias("baseline"),
    )
