"""Queries for the full cleaning pipeline, its individual steps and its audit reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.jobs.prepare import QUARANTINE_TABLE, quarantine_rejected
from tallyward.operators import cleaning, intake
from tallyward.queries import inputs
from tallyward.schema import (
    IDENTIFIER_COLUMNS,
    LONG_WAITS,
    MEASURE_COLUMNS,
    RATE,
    TOTAL_COMPONENTS,
)


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed provider-by-month panel used by all reports, including totals and the four-hour rate."""
    return inputs.panel(spark, data_dir)


def drop_summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the file-level total rows from the raw returns."""
    return cleaning.drop_summary_rows(inputs.read_raw_returns(spark, data_dir))


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw measure columns to integers, setting unparseable values to null."""
    return _load_typed_returns(spark, data_dir).select("row_id", *MEASURE_COLUMNS)


def period_to_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed month and row count for each distinct period string."""
    return intake.period_spellings(inputs.read_raw_returns(spark, data_dir))


def drop_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's period into a month and drop rows where parsing fails."""
    parsed = cleaning.period_to_month(inputs.read_raw_returns(spark, data_dir))
    return cleaning.drop_undated(parsed).select("row_id", "period", "date")


def normalise_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase the code, region and name of each raw row."""
    return cleaning.normalise_identifiers(
        inputs.read_raw_returns(spark, data_dir)
    ).select("row_id", *IDENTIFIER_COLUMNS)


def row_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum attendances, breaches and admissions across department types for each raw row."""
    return cleaning.row_totals(_load_typed_returns(spark, data_dir)).select(
        "row_id", *TOTAL_COMPONENTS
    )


def within_target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Type 1 four-hour rate and its underlying counts for each raw row."""
    with_rate = cleaning.within_target_rate(_load_typed_returns(spark, data_dir))
    return with_rate.select("row_id", "att_type1", "over4hr_type1", RATE)


def fill_missing_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's admission waits, filling nulls with 0 for twelve-hour waits only."""
    return cleaning.fill_missing_zero(_load_typed_returns(spark, data_dir)).select(
        "row_id", "wait_4_12hr_dta", LONG_WAITS
    )


def drop_impossible_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep returns with a valid date and a rate that is null or at most 100."""
    valid_returns = cleaning.drop_impossible_rates(
        inputs.load_enriched_returns(spark, data_dir)
    )
    return valid_returns.select("row_id", "org_code", "date", RATE)


def eligible_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the panel to major department rows that meet the minimum volume for league tables."""
    return cleaning.eligible_months(inputs.panel(spark, data_dir))


def rejected_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows dropped during cleaning and return them with their rejection reasons."""
    store = inputs.create_empty_store(spark)
    quarantine_rejected(inputs.read_returns_with_metadata(spark, data_dir), store)
    return store.read(
        QUARANTINE_TABLE, ["row_id", "source_file", "period", "org_code", "reason"]
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning stage."""
    return intake.ingest_audit(inputs.read_returns_with_metadata(spark, data_dir))


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row count, provider count and date range before and after invalid returns are dropped."""
    return intake.coverage_summary(inputs.load_enriched_returns(spark, data_dir))


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values lost when casting each measure from string to numeric."""
    return intake.coercion_losses(inputs.read_raw_returns(spark, data_dir))


def file_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files and measures whose summary row does not match the sum of the provider rows."""
    return intake.file_total_check(inputs.read_returns_with_metadata(spark, data_dir))


def duplicate_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider-months with multiple returns, which the reports count more than once."""
    return intake.duplicate_returns(inputs.panel(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which an active provider has no valid return."""
    return intake.reporting_gaps(inputs.panel(spark, data_dir))


def _load_typed_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.coerce_measures(inputs.read_raw_returns(spark, data_dir))
