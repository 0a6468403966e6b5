"""Validate the stored tables, recompute the headline metrics, and reconcile them with the quoted figures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, concat_ws, format_string, lit, when

from tallyward.jobs.tables import NATIONAL, PANEL
from tallyward.operators import ranking, validation
from tallyward.operators.national import fiscal_year_totals, national_headline
from tallyward.operators.series import first_and_peak
from tallyward.plans.concurrency import run_concurrently
from tallyward.plans.lineage import checkpoint
from tallyward.settings import DEFAULTS, Settings
from tallyward.sources.store import Store

VERDICTS = "verdicts"
ROLLUP_CHECK = "rollup_check"
FAILURES = "failures"

# Tables published by a validation run, in presentation order.
VALIDATION_REPORTS = (
    "validation_counts",
    "national_headline",
    "first_and_peak",
    "fiscal_year_totals",
    "entity_rank_card",
    "leaderboard",
    "entity_ranking",
    VERDICTS,
)


def validate(
    store: Store, figures: DataFrame, output: Store, settings: Settings = DEFAULTS
) -> None:
    """Publish the ``VALIDATION_REPORTS``, then raise on an impossible value, a stale month or a mismatched figure."""
    publish_validation(store, figures, output, settings)
    raise_on_validation_failures(output)


def publish_validation(
    store: Store, figures: DataFrame, output: Store, settings: Settings = DEFAULTS
) -> None:
    """Overwrite the ``VALIDATION_REPORTS`` and ``ROLLUP_CHECK``, then overwrite ``FAILURES`` with their failed checks.

    Only the focus provider's figures are reconciled.
    """
    panel = store.read(PANEL)
    national = store.read(NATIONAL)
    counts, ranked = run_concurrently(
        store.spark,
        lambda: checkpoint(validation.validation_counts(panel, settings)),
        lambda: ranking.with_rank(ranking.provider_standings(panel)),
    )
    focus_figures = figures.filter(col("org_code") == settings.focus_code)
    output.publish_all(
        {
            "validation_counts": counts,
            "national_headline": national_headline(national, settings),
            "first_and_peak": first_and_peak(national),
            "fiscal_year_totals": fiscal_year_totals(national, settings),
            "entity_rank_card": ranking.entity_rank_card(ranked, national, settings),
            "leaderboard": ranking.leaderboard(ranked, settings),
            "entity_ranking": ranking.entity_ranking(ranked),
            ROLLUP_CHECK: validation.rollup_check(panel, national),
            VERDICTS: _build_verdicts(
                counts, validation.reconcile(focus_figures, ranked, national, settings)
            ),
        }
    )
    output.publish(FAILURES, _read_failures(output))


def raise_on_validation_failures(output: Store) -> None:
    """Raise ``ValidationError`` listing any failed verdicts and any months that are out of sync with the panel."""
    validation.raise_on_failures(
        output.read(FAILURES).withColumn("passed", lit(False)),
        "validation",
        col("fault"),
    )


def _read_failures(output: Store) -> DataFrame:
    figure_label = concat(lit("(figure "), "figure_id", lit(")"))
    check_label = concat_ws(" ", "stage", "item", figure_label)
    verdict_message = format_string(
        "%s: expected %s, found %s", check_label, "expected", "actual"
    )
    rollup_message = format_string(
        "national month %s: differs from the panel", col("date").cast("string")
    )
    verdicts = output.read(VERDICTS).select("passed", verdict_message.alias("fault"))
    rollup_results = output.read(ROLLUP_CHECK).select(
        "passed", rollup_message.alias("fault")
    )
    return verdicts.unionByName(rollup_results).filter(~col("passed")).select("fault")


def _build_verdicts(counts: DataFrame, reconciled: DataFrame) -> DataFrame:
    expected = when(col("check_name").isin(*validation.GATED_CHECKS), 0.0)
    checks = counts.select(
        lit("check").alias("stage"),
        col("check_name").alias("item"),
        lit(None).cast("bigint").alias("figure_id"),
        expected.alias("expected"),
        col("n").cast("double").alias("actual"),
        (col("n") == expected).alias("passed"),
    )
    figures = reconciled.withColumns({"stage": lit("reconcile"), "item": col("metric")})
    return checks.unionByName(figures.select(*checks.columns))
