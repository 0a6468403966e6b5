"""Sensitivity of the published figures to suspected non-submissions and to dropping fractional measures.

A missing breach count entered as zero gives a 100% rate for the month. Reports keep such rows as submitted;
these operators compute the metrics with and without them in the same aggregation.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, rint, when

from tallyward.functions.numbers import Ratio, sum_or_zero
from tallyward.functions.rates import mean_rate, rate_difference, within_target_pct
from tallyward.operators import ranking
from tallyward.operators.cleaning import clean_panel
from tallyward.operators.national import activity_sums, national_monthly, pooled_rate
from tallyward.operators.quality import is_zero_breach
from tallyward.plans.joins import join_months
from tallyward.plans.shapes import aggregate_by_each_key, any_of, combine_summaries
from tallyward.schema import MEASURE_COLUMNS, NATIONAL_RATE, RATE
from tallyward.settings import DEFAULTS, Settings


def zero_breach_by_month(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each month's count of zero-breach rows, their attendances, and the national rate with and without them."""
    monthly_df = panel.groupBy("date").agg(*_monthly_sensitivity_aggregates(settings))
    return monthly_df.withColumn(
        "overstatement", rate_difference(col("pct_all"), col("pct_excluding"))
    )


def zero_breach_sensitivity(
    panel: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row with the national mean and the focus provider's rank, with and without zero-breach rows."""
    monthly_df, providers = aggregate_by_each_key(
        panel,
        {
            "date": _monthly_sensitivity_aggregates(settings),
            "org_code": _provider_sensitivity_aggregates(settings),
        },
    )
    national_means = monthly_df.agg(
        sum_or_zero("excluded_rows").alias("excluded_rows"),
        mean_rate(col("pct_all")).rounded(2).alias("mean_all"),
        mean_rate(col("pct_excluding")).rounded(2).alias("mean_excluding"),
    )
    return combine_summaries(
        national_means.withColumn(
            "overstatement", F.round(col("mean_all") - col("mean_excluding"), 2)
        ),
        ranking.compute_provider_rank(
            providers, settings.focus_code, "mean_all", "rank_all"
        ),
        ranking.compute_provider_rank(
            providers, settings.focus_code, "mean_excluding", "rank_excluding"
        ),
    )


def zero_breach_rank_shift(
    panel: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ranked provider's mean and rank, with and without the zero-breach rows of all providers."""
    return (
        panel.filter(col(RATE).isNotNull())
        .groupBy("org_code")
        .agg(*_provider_sensitivity_aggregates(settings))
        .transform(ranking.with_rank, "mean_all", "rank_all")
        .transform(ranking.with_rank, "mean_excluding", "rank_excluding")
        .select(
            "org_code",
            "excluded_rows",
            Ratio.unpack("mean_all").value().alias("mean_all"),
            "rank_all",
            Ratio.unpack("mean_excluding").value().alias("mean_excluding"),
            "rank_excluding",
            (col("rank_excluding") - col("rank_all")).alias("places_lost"),
        )
    )


def fractional_measure_impact(
    raw_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare monthly national metrics that keep fractional measures with the integer-only attendances and rate."""
    fractional_panel, integer_panel = (
        clean_panel(raw_df, replace(settings, fractional_measures=keep_fractional))
        for keep_fractional in (True, False)
    )
    monthly_df = fractional_panel.groupBy("date").agg(
        count("*").alias("n_rows"),
        count_if(any_of(col(name) != rint(name) for name in MEASURE_COLUMNS)).alias(
            "fractional_rows"
        ),
        *activity_sums(),
    )
    baseline_df = national_monthly(integer_panel).select(
        "date", "total_attendances", NATIONAL_RATE
    )
    return join_months(
        monthly_df.withColumn(NATIONAL_RATE, pooled_rate()),
        baseline_df.toDF("date", "default_attendances", "default_pct"),
    )


def _null_if_zero_breach(column: str, settings: Settings) -> Column:
    return when(~is_zero_breach(settings), col(column))


def _monthly_sensitivity_aggregates(settings: Settings) -> list[Column]:
    attendances = sum_or_zero("att_type1")
    included_attendances = sum_or_zero(_null_if_zero_breach("att_type1", settings))
    return [
        count_if(is_zero_breach(settings)).alias("excluded_rows"),
        (attendances - included_attendances).alias("excluded_att"),
        within_target_pct(attendances, sum_or_zero("over4hr_type1")).alias("pct_all"),
        within_target_pct(included_attendances, sum_or_zero("over4hr_type1")).alias(
            "pct_excluding"
        ),
    ]


def _provider_sensitivity_aggregates(settings: Settings) -> list[Column]:
    return [
        count_if(is_zero_breach(settings)).alias("excluded_rows"),
        mean_rate(col(RATE)).packed().alias("mean_all"),
        mean_rate(_null_if_zero_breach(RATE, settings))
        .packed()
        .alias("mean_excluding"),
    ]
