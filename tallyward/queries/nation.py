"""Queries for national and regional metrics."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators import breakdowns, national, series
from tallyward.queries import inputs


def national_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute national totals and the national four-hour rate for each month."""
    return inputs.national(spark, data_dir)


def national_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline national means and the gap to target."""
    return national.national_headline(inputs.national(spark, data_dir))


def national_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national attendances, four-hour rate, gap to target and twelve-hour waits by month."""
    return national.national_trend(inputs.national(spark, data_dir))


def fiscal_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise mean attendances, mean rate, long waits and admissions by financial year."""
    return national.fiscal_year_summary(inputs.national(spark, data_dir))


def fiscal_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rate, total attendances and total long waits for each financial year."""
    return national.fiscal_year_totals(inputs.national(spark, data_dir))


def first_and_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national twelve-hour waits for the first month and the peak month."""
    return series.first_and_peak(inputs.national(spark, data_dir))


def best_worst_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months with the highest and lowest national rate."""
    return series.best_worst_month(inputs.national(spark, data_dir))


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to national twelve-hour waits."""
    return series.linear_trend(inputs.national(spark, data_dir))


def target_gap_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the national rate with the target for each month."""
    return series.target_gap_series(inputs.national(spark, data_dir))


def attendance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national monthly attendances, flagging the start of each financial year."""
    return series.attendance_series(inputs.national(spark, data_dir))


def wait_threshold_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national twelve-hour waits, flagging months that exceed the alert threshold."""
    return series.wait_threshold_series(inputs.national(spark, data_dir))


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by the mean rate of their major departments."""
    return breakdowns.regional_performance(inputs.panel(spark, data_dir))


def region_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate totals, provider counts and the pooled rate at every grouping level of region and month."""
    return breakdowns.region_month_rollup(inputs.panel(spark, data_dir))


def department_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national rate by department type for booked and unbooked attendances."""
    return breakdowns.department_type_breakdown(inputs.panel(spark, data_dir))
