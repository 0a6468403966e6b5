"""Sketch-based approximations, statistical models and machine learning queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.jobs.modelling import MODEL_QUALITY, publish_models, publish_quality
from tallyward.jobs.tables import publish_panel
from tallyward.models import (
    anomalies,
    breaches,
    forecast,
    month_effects,
    peers,
    under_reporting,
)
from tallyward.operators import estimates
from tallyward.operators.national import national_monthly
from tallyward.queries import inputs
from tallyward.sources.tables import read_table


def approx_provider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct provider count per region and financial year."""
    return estimates.approx_provider_counts(inputs.panel(spark, data_dir))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate rate quantiles across major departments for each month."""
    return estimates.approx_rate_quantiles(inputs.panel(spark, data_dir))


def approx_entity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's national rank without a global sort."""
    return estimates.approx_entity_rank(inputs.load_provider_means(spark, data_dir))


def month_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's mean rate, adjusted for month effects in the months it reported."""
    return month_effects.month_adjusted_rates(inputs.provider_months(spark, data_dir))


def attendance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each provider's attendances for the latest quarter from prior months and publish error metrics."""
    forecasts = forecast.attendance_forecast(inputs.provider_months(spark, data_dir))
    return _publish_predictions("attendance_forecast", forecasts)


def breach_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute breaches for non-submissions and holdout returns, and publish the holdout error."""
    imputed = breaches.breach_imputation(inputs.panel(spark, data_dir))
    return _publish_predictions("breach_imputation", imputed).drop("baseline", "date")


def imputed_national_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national monthly rate with and without imputed breaches for non-submissions."""
    panel = inputs.panel(spark, data_dir)
    return breaches.imputed_national_rates(
        breaches.breach_imputation(panel), national_monthly(panel)
    )


def provider_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers into six peer groups by rate, size and long waits."""
    return peers.cluster_providers(inputs.panel(spark, data_dir))


def under_reporting_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on audits, predict each return's probability of under-reported breaches and publish test metrics."""
    audits = read_table(spark, data_dir, "return_audits")
    scores = under_reporting.under_reporting_classifier(
        inputs.panel(spark, data_dir), audits
    )
    return _publish_predictions("under_reporting_classifier", scores)


def return_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each return's deviation from its site's typical values and identify the most anomalous measure."""
    return anomalies.score_return_anomalies(inputs.panel(spark, data_dir))


def model_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and publish the three ML models from the stored panel, and return their holdout and baseline metrics."""
    store = inputs.create_empty_store(spark)
    output = inputs.create_empty_store(spark)
    publish_panel(store, inputs.panel(spark, data_dir))
    publish_models(store, read_table(spark, data_dir, "return_audits"), output)
    return output.read(MODEL_QUALITY)


def _publish_predictions(model_name: str, predictions: DataFrame) -> DataFrame:
    """Store predictions and register their holdout metrics for SQL access as ``<model_name>_quality``."""
    output = inputs.create_empty_store(predictions.sparkSession)
    output.publish(model_name, predictions)
    output.register(publish_quality(output, model_name))
    return output.read(model_name)
