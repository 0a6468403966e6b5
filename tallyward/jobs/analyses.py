"""Analyses beyond the standard reports. They read the stored tables to avoid cleaning the returns again."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from tallyward.jobs.modelling import QUALITY_MEASURES, publish_quality
from tallyward.jobs.tables import NATIONAL, PANEL
from tallyward.models import anomalies, breaches, forecast, month_effects, peers
from tallyward.operators import (
    breakdowns,
    estimates,
    identity,
    intake,
    league,
    providers,
    ranking,
    sensitivity,
)
from tallyward.operators.validation import renamed_entities
from tallyward.plans.lineage import stage
from tallyward.settings import DEFAULTS, Settings
from tallyward.sources.store import Store


class _AnalysisInputs:
    """Shared inputs for the analyses. The provider-month aggregation is expensive, so it is computed only once."""

    def __init__(self, store: Store, settings: Settings) -> None:
        self.panel = store.read(PANEL)
        self.national = store.read(NATIONAL)
        self.settings = settings

    @cached_property
    def provider_months(self) -> DataFrame:
        return stage(providers.provider_monthly(self.panel), "provider-months")


ANALYSES: dict[str, Callable[[_AnalysisInputs], DataFrame]] = {
    "duplicate_returns": lambda ctx: intake.duplicate_returns(ctx.panel),
    "reporting_gaps": lambda ctx: intake.reporting_gaps(ctx.panel),
    "zero_breach_by_month": lambda ctx: sensitivity.zero_breach_by_month(
        ctx.panel, ctx.settings
    ),
    "zero_breach_sensitivity": lambda ctx: sensitivity.zero_breach_sensitivity(
        ctx.panel, ctx.settings
    ),
    "zero_breach_rank_shift": lambda ctx: sensitivity.zero_breach_rank_shift(
        ctx.panel, ctx.settings
    ),
    "region_month_rollup": lambda ctx: breakdowns.region_month_rollup(ctx.panel),
    "department_type_breakdown": lambda ctx: breakdowns.department_type_breakdown(
        ctx.panel
    ),
    "approx_provider_counts": lambda ctx: estimates.approx_provider_counts(
        ctx.panel, ctx.settings
    ),
    "approx_rate_quantiles": lambda ctx: estimates.approx_rate_quantiles(
        ctx.panel, ctx.settings
    ),
    "approx_entity_rank": lambda ctx: estimates.approx_entity_rank(
        ranking.provider_means(ctx.panel)
    ),
    "renamed_entities": lambda ctx: renamed_entities(ctx.panel),
    "rename_split_impact": lambda ctx: ranking.rename_split_impact(ctx.panel),
    "provider_name_history": lambda ctx: identity.provider_name_history(ctx.panel),
    "provider_identity_groups": lambda ctx: identity.provider_identity_groups(
        ctx.panel
    ),
    "provider_benchmark_cards": lambda ctx: ranking.provider_benchmark_cards(
        ctx.panel, ctx.national, ctx.settings
    ),
    "provider_peer_groups": lambda ctx: peers.cluster_providers(ctx.panel),
    "return_anomaly_scores": lambda ctx: anomalies.score_return_anomalies(ctx.panel),
    "provider_monthly": lambda ctx: ctx.provider_months,
    "provider_wait_trends": lambda ctx: providers.provider_wait_trends(
        ctx.provider_months
    ),
    "provider_year_on_year": lambda ctx: providers.provider_year_on_year(
        ctx.provider_months, ctx.settings
    ),
    "rate_change_drivers": lambda ctx: providers.rate_change_drivers(
        ctx.provider_months, ctx.settings
    ),
    "rolling_year_performance": lambda ctx: providers.rolling_year_performance(
        ctx.provider_months
    ),
    "low_performance_spells": lambda ctx: providers.low_performance_spells(
        ctx.provider_months, ctx.settings
    ),
    "monthly_league_table": lambda ctx: league.monthly_league_table(
        ctx.provider_months, ctx.settings
    ),
    "month_adjusted_rates": lambda ctx: month_effects.month_adjusted_rates(
        ctx.provider_months
    ),
    "attendance_forecast": lambda ctx: forecast.attendance_forecast(
        ctx.provider_months
    ),
    "breach_imputation": lambda ctx: breaches.breach_imputation(
        ctx.panel, ctx.settings
    ),
}


def publish_analyses(
    store: Store, output: Store, names: Sequence[str], settings: Settings = DEFAULTS
) -> list[str]:
    """Overwrite the named ``ANALYSES`` and any model quality tables in ``output``, and return the table names."""
    inputs = _AnalysisInputs(store, settings)
    output.publish_all({name: ANALYSES[name](inputs) for name in names})
    return [
        *names,
        *(publish_quality(output, name) for name in names if name in QUALITY_MEASURES),
    ]
