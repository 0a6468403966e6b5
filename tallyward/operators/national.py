"""The national table (one row per month) and the reports and extracts derived from it.

Each monthly rate is a ratio of that month's sums. Means across months are unweighted means of the rounded rates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_format, lit

from tallyward.functions.months import (
    financial_year_label,
    financial_year_start,
    month_label,
)
from tallyward.functions.numbers import Ratio, mean_count, to_millions, sum_or_zero
from tallyward.functions.rates import mean_rate, rate_difference, within_target_pct
from tallyward.plans.numbering import global_row_number
from tallyward.schema import LONG_WAITS, NATIONAL_RATE
from tallyward.settings import DEFAULTS, Settings

# Maps each national sum column to its source column in the panel.
SUM_COLUMNS = {
    "total_attendances": "total_attendances",
    "total_over4hr": "total_over4hr",
    "total_emerg_adm": "total_emerg_adm",
    LONG_WAITS: LONG_WAITS,
    "type1_att": "att_type1",
    "type1_over4hr": "over4hr_type1",
}


def activity_sums() -> list[Column]:
    """Build the six sum expressions over the panel. Attendances are included even if the breach count is null."""
    return [sum_or_zero(source).alias(name) for name, source in SUM_COLUMNS.items()]


def pooled_rate() -> Column:
    """Compute the four-hour rate from the ``type1_att`` and ``type1_over4hr`` columns."""
    return within_target_pct(col("type1_att"), col("type1_over4hr"))


def national_monthly(panel: DataFrame) -> DataFrame:
    """Roll the panel up to national sums and the national rate for each month."""
    return (
        panel.groupBy("date")
        .agg(*activity_sums())
        .withColumn(NATIONAL_RATE, pooled_rate())
    )


def merge_national_partials(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates from disjoint subsets of a panel into one national table."""
    monthly_sums = partials.groupBy("date").agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )
    return monthly_sums.withColumn(NATIONAL_RATE, pooled_rate())


def national_mean(national: DataFrame) -> DataFrame:
    """Return one row with ``national_mean``, the mean monthly rate as a packed :class:`Ratio`."""
    return national.agg(mean_rate(col(NATIONAL_RATE)).packed().alias("national_mean"))


def national_headline(national: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row with the mean monthly attendances, the mean rate and its shortfall against target."""
    avg_rate = mean_rate(col(NATIONAL_RATE))
    return national.agg(
        count("*").alias("months"),
        mean_count("total_attendances").whole().alias("mean_attendances"),
        avg_rate.rounded(2).alias("mean_4hr"),
        (Ratio.constant(settings.target) - avg_rate)
        .rounded(1)
        .alias("gap_from_target"),
    )


def national_trend(national: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return attendances, rate, gap to target and twelve-hour waits for each month."""
    return national.select(
        global_row_number("date").alias("position"),
        month_label("date").alias("month"),
        to_millions(col("total_attendances")).alias("attendances_millions"),
        col(NATIONAL_RATE).alias("pct_within_4hr"),
        rate_difference(lit(settings.target), col(NATIONAL_RATE)).alias(
            "gap_from_target"
        ),
        col(LONG_WAITS).alias("twelve_hr_waits"),
    )


def fiscal_year_summary(
    national: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise financial years in order: mean monthly attendances, mean rate, long waits and admissions."""
    metrics = {
        "avg_monthly_att": mean_count("total_attendances").whole(),
        "avg_4hr_pct": mean_rate(col(NATIONAL_RATE)).rounded(1),
        "total_12hr_waits": F.sum(LONG_WAITS),
        "total_emerg_adm": F.sum("total_emerg_adm"),
    }
    yearly_metrics = _aggregate_by_financial_year(national, metrics, settings)
    return yearly_metrics.select(
        global_row_number("start_year").alias("position"), "financial_year", *metrics
    )


def fiscal_year_totals(national: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute mean rate, total attendances and long waits per financial year. Partial years are not annualised."""
    metrics = {
        "mean_4hr": mean_rate(col(NATIONAL_RATE)).rounded(1),
        "total_att": F.sum("total_attendances"),
        "total_12hr": F.sum(LONG_WAITS),
    }
    return _aggregate_by_financial_year(national, metrics, settings).select(
        "financial_year", *metrics
    )


def labelled_month_extract(national: DataFrame) -> DataFrame:
    """Format dates as month labels and add ``sort_order`` for tools that would sort the labels alphabetically."""
    return national.withColumn("sort_order", global_row_number("date")).withColumn(
        "date", month_label("date")
    )


def bi_extract(national: DataFrame) -> DataFrame:
    """Select the subset of monthly columns that the dashboard loads."""
    return national.select(
        global_row_number("date").alias("sort_order"),
        date_format("date", "MMM-yy").alias("month_label"),
        "total_attendances",
        NATIONAL_RATE,
        LONG_WAITS,
        "total_emerg_adm",
    )


def _aggregate_by_financial_year(
    national: DataFrame, metrics: dict[str, Column], settings: Settings
) -> DataFrame:
    return (
        national.groupBy(
            financial_year_start("date", settings.fy_start_month).alias("start_year")
        )
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
        .withColumn("financial_year", financial_year_label(col("start_year")))
    )
