"""Data quality, validation and reconciliation queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators import quality, ranking, sensitivity, validation
from tallyward.queries import inputs
from tallyward.sources.tables import read_table


def quality_check_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the returns flagged by each quality check run during preparation."""
    return quality.quality_check_counts(inputs.load_enriched_returns(spark, data_dir))


def check_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null values for each derived metric."""
    return _count_checks(spark, data_dir, quality.missing_checks())


def check_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative values for each total."""
    return _count_checks(spark, data_dir, quality.negative_checks())


def check_breaches_exceed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returns with more Type 1 breaches than attendances."""
    return _count_checks(spark, data_dir, quality.consistency_checks())


def check_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returns with a rate below the outlier threshold, and those above the valid maximum."""
    return _count_checks(spark, data_dir, quality.outlier_checks())


def check_zero_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returns with zero attendances."""
    return _count_checks(spark, data_dir, quality.activity_checks())


def check_zero_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, attendances and months of suspected non-submissions."""
    return quality.check_zero_breach(inputs.load_enriched_returns(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered list of the data quality issues found during preparation."""
    return quality.quality_summary(inputs.load_enriched_returns(spark, data_dir))


def flagged_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the returns flagged for review, each with the check it failed."""
    flagged = quality.flagged_returns(inputs.load_enriched_returns(spark, data_dir))
    return flagged.select("row_id", "check_name", *quality.EVIDENCE_COLUMNS)


def provider_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each provider's returns are flagged."""
    return quality.provider_quality_scorecard(
        inputs.load_enriched_returns(spark, data_dir)
    )


def renamed_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider codes that appear under more than one name."""
    return validation.renamed_entities(inputs.panel(spark, data_dir))


def validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for the seven independent validation checks on the panel."""
    return validation.validation_counts(inputs.panel(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the panel for invalid values and return both passing and failing results."""
    return validation.quality_gate(inputs.panel(spark, data_dir))


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each quoted figure with its recomputed value and report whether they match."""
    means, national = ranking.aggregate_means_and_national(
        inputs.panel(spark, data_dir)
    )
    return validation.reconcile(
        read_table(spark, data_dir, "quoted_figures"),
        ranking.with_rank(means),
        national,
    )


def zero_breach_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much suspected non-submissions inflate the national mean and shift the focus provider's rank."""
    return sensitivity.zero_breach_sensitivity(inputs.panel(spark, data_dir))


def zero_breach_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report suspected non-submissions by month and how much they inflate the national rate."""
    return sensitivity.zero_breach_by_month(inputs.panel(spark, data_dir))


def zero_breach_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's mean and rank with and without suspected non-submissions."""
    return sensitivity.zero_breach_rank_shift(inputs.panel(spark, data_dir))


def fractional_measure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare national monthly metrics computed with fractional measures and with integers only."""
    return sensitivity.fractional_measure_impact(
        inputs.read_raw_returns(spark, data_dir)
    )


def _count_checks(
    spark: SparkSession, data_dir: str, checks: quality.Checks
) -> DataFrame:
    return quality.count_checks(
        inputs.load_enriched_returns(spark, data_dir), checks
    ).drop("position")
