"""Queries for the focus provider, provider rankings and provider history."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators import focus, identity, league, providers, ranking
from tallyward.operators.national import national_monthly
from tallyward.queries import inputs


def entity_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus provider's panel rows, sorted by date."""
    returns = focus.entity_subset(inputs.panel(spark, data_dir))
    return returns.orderBy(*focus.date_sort_columns(returns))


def entity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus provider's activity and rate by month."""
    return focus.entity_trend(focus.entity_subset(inputs.panel(spark, data_dir)))


def entity_vs_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between the focus provider's mean rate and the national mean."""
    return focus.entity_vs_national(*inputs.load_focus_and_national(spark, data_dir))


def entity_vs_national_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the focus provider with national performance for each month it reported."""
    return focus.entity_vs_national_monthly(
        *inputs.load_focus_and_national(spark, data_dir)
    )


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs: national mean, target and focus provider mean."""
    return focus.kpi_cards(*inputs.load_focus_and_national(spark, data_dir))


def entity_rank_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus provider's means, gap to the national mean and position among all ranked providers."""
    return ranking.entity_rank_card(
        *ranking.aggregate_means_and_national(inputs.panel(spark, data_dir))
    )


def entity_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean rate and mean attendances per provider code, over returns with a non-null rate."""
    return ranking.entity_means(inputs.load_provider_means(spark, data_dir))


def latest_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported name for each provider code."""
    return ranking.latest_name(inputs.panel(spark, data_dir))


def attach_latest_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each provider code's means to its latest name."""
    return ranking.attach_latest_name(
        entity_means(spark, data_dir), latest_name(spark, data_dir)
    )


def entity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all providers by mean rate, grouping by code only so that renamed providers are not split."""
    return ranking.entity_ranking(
        ranking.with_rank(
            ranking.filter_rated_providers(inputs.load_standings(spark, data_dir))
        )
    )


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten providers in the overall ranking, formatted for display."""
    return ranking.leaderboard(ranking.get_top_standings(inputs.panel(spark, data_dir)))


def bottom_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten providers with the lowest mean rate among those eligible for league tables."""
    return league.bottom_entities(inputs.panel(spark, data_dir))


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten providers with the highest mean rate among those eligible for league tables."""
    return league.top_entities(inputs.panel(spark, data_dir))


def monthly_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all major departments within each month and include the previous month's rank."""
    return league.monthly_league_table(inputs.provider_months(spark, data_dir))


def rename_split_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how grouping by code and name would split renamed providers and distort their ranks."""
    return ranking.rename_split_impact(inputs.panel(spark, data_dir))


def provider_benchmark_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's rank, gap to the national rate, months above it, and best and worst month."""
    panel = inputs.panel(spark, data_dir)
    return ranking.provider_benchmark_cards(panel, national_monthly(panel))


def provider_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row per provider and month."""
    return inputs.provider_months(spark, data_dir)


def provider_wait_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend and peak of each provider's twelve-hour waits."""
    return providers.provider_wait_trends(inputs.provider_months(spark, data_dir))


def provider_year_on_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's metrics across consecutive financial years."""
    return providers.provider_year_on_year(inputs.provider_months(spark, data_dir))


def rate_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the year-on-year change in the pooled rate into performance and caseload effects per provider."""
    return providers.rate_change_drivers(inputs.provider_months(spark, data_dir))


def rolling_year_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's rate and long waits over a trailing twelve-month window."""
    return providers.rolling_year_performance(inputs.provider_months(spark, data_dir))


def low_performance_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive low-rate months to distinguish sustained underperformance from one-off dips."""
    return providers.low_performance_spells(inputs.provider_months(spark, data_dir))


def provider_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider code's names with their effective date ranges."""
    return identity.provider_name_history(inputs.panel(spark, data_dir))


def provider_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group provider codes that are linked by shared names and may belong to the same organisation."""
    return identity.provider_identity_groups(inputs.panel(spark, data_dir))
