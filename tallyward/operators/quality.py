"""Data quality checks run during preparation. They report on the enriched returns without modifying them.

Each check maps a name to a predicate; a row is not flagged if the predicate evaluates to null. All checks are
counted in a single pass, and callers can add their own by extending the mapping.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    format_string,
    lit,
    sort_array,
    when,
)

from tallyward.functions.months import month_label
from tallyward.functions.numbers import percentage, sum_or_zero
from tallyward.plans.lineage import checkpoint
from tallyward.plans.numbering import global_row_number
from tallyward.plans.shapes import any_of, explode_rows
from tallyward.schema import DERIVED_METRICS, RATE, TOTAL_COMPONENTS
from tallyward.settings import DEFAULTS, Settings

Checks = Mapping[str, Column]

# The columns that show why a return was flagged.
EVIDENCE_COLUMNS = ("org_code", "date", "att_type1", "over4hr_type1", RATE)


def missing_checks() -> Checks:
    """Build checks for null derived metrics."""
    return {f"missing_{name}": col(name).isNull() for name in DERIVED_METRICS}


def negative_checks() -> Checks:
    """Build checks for negative patient totals."""
    return {f"negative_{name}": col(name) < 0 for name in TOTAL_COMPONENTS}


def consistency_checks() -> Checks:
    """Build a check for Type 1 four-hour breaches exceeding Type 1 attendances."""
    return {"breaches_exceed": col("over4hr_type1") > col("att_type1")}


def outlier_checks(settings: Settings = DEFAULTS) -> Checks:
    """Build checks for unusually low rates at high-volume departments and impossibly high rates at any volume."""
    return {
        "low_rate": (col(RATE) < settings.low_rate)
        & (col("att_type1") > settings.min_volume),
        "high_rate": col(RATE) > settings.high_rate,
    }


def activity_checks() -> Checks:
    """Build a check for zero attendances. Informational only, as this is normal for specialist providers."""
    return {"zero_activity": col("total_attendances") == 0}


def is_zero_breach(settings: Settings = DEFAULTS) -> Column:
    """Flag high-volume major departments reporting zero breaches, most likely a non-submission. Never null."""
    is_suspect = (col("att_type1") > settings.min_volume) & (col("over4hr_type1") == 0)
    return coalesce(is_suspect, lit(False))


def review_checks(settings: Settings = DEFAULTS) -> Checks:
    """Build the checks that flag an individual return for review."""
    return {
        **negative_checks(),
        **consistency_checks(),
        **outlier_checks(settings),
        "zero_breach": is_zero_breach(settings),
    }


def preparation_checks(settings: Settings = DEFAULTS) -> Checks:
    """Build all checks run during preparation, in reporting order."""
    return {
        **missing_checks(),
        **negative_checks(),
        **consistency_checks(),
        **outlier_checks(settings),
        **activity_checks(),
        "zero_breach": is_zero_breach(settings),
    }


def count_checks(df: DataFrame, checks: Checks) -> DataFrame:
    """Return one row per check, in order, with the count and percentage of rows it flags."""
    return _build_check_counts(df.agg(*check_count_aggregates(checks)), checks)


def quality_check_counts(
    enriched: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the count and percentage of returns flagged by each preparation check."""
    return count_checks(enriched, preparation_checks(settings))


def check_zero_breach(enriched: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarise suspected non-submissions in one row: count, attendances and alphabetically sorted months."""
    return _build_zero_breach_summary(
        _aggregate_quality_metrics(enriched.filter(is_zero_breach(settings)), settings)
    )


def quality_summary(enriched: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return a numbered list of issues, with a message for each failed check."""
    return _build_issue_summary(
        _aggregate_quality_metrics(enriched, settings), settings
    )


def quality_reports(
    enriched: DataFrame, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Build the three quality reports, keyed by name, in a single pass over the returns."""
    metrics = checkpoint(_aggregate_quality_metrics(enriched, settings))
    return {
        "quality_check_counts": _build_check_counts(
            metrics, preparation_checks(settings)
        ),
        "check_zero_breach": _build_zero_breach_summary(metrics),
        "quality_summary": _build_issue_summary(metrics, settings),
    }


def flagged_returns(enriched: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Explode flagged returns into one row per failed review check, identified by ``check_name``."""
    checks = review_checks(settings)
    failed_check_names = array(
        *(when(condition, name) for name, condition in checks.items())
    )
    return (
        enriched.filter(any_of(checks.values()))
        .withColumn("check_name", explode(failed_check_names))
        .filter(col("check_name").isNotNull())
    )


def provider_quality_scorecard(
    enriched: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each provider's review check failure counts, percentage of returns flagged and last flagged month."""
    checks = review_checks(settings)
    is_flagged = any_of(checks.values())
    return enriched.groupBy("org_code").agg(
        count("*").alias("n_rows"),
        count_if(any_of(negative_checks().values())).alias("negative_rows"),
        count_if(checks["breaches_exceed"]).alias("exceed_rows"),
        count_if(checks["low_rate"]).alias("low_rows"),
        count_if(checks["high_rate"]).alias("high_rows"),
        count_if(checks["zero_breach"]).alias("zero_breach_rows"),
        count_if(is_flagged).alias("flagged_rows"),
        percentage(count_if(is_flagged), count("*")).alias("flagged_pct"),
        F.max(when(is_flagged, col("date"))).alias("last_flagged"),
    )


def check_count_aggregates(checks: Checks) -> list[Column]:
    """Build aggregate expressions for ``all_rows`` and each check's flagged row count, aliased to the check name."""
    counts = (count_if(condition).alias(name) for name, condition in checks.items())
    return [count("*").alias("all_rows"), *counts]


def _aggregate_quality_metrics(enriched: DataFrame, settings: Settings) -> DataFrame:
    checks = preparation_checks(settings)
    zero_breach_attendances = F.sum(
        when(checks["zero_breach"], col("att_type1"))
    ).alias("zero_breach_attendances")
    monthly_metrics = enriched.groupBy("date").agg(
        *check_count_aggregates(checks), zero_breach_attendances
    )
    return monthly_metrics.agg(
        *(
            sum_or_zero(name).alias(name)
            for name in ("all_rows", *checks, "zero_breach_attendances")
        ),
        collect_set(when(col("zero_breach") > 0, month_label("date"))).alias(
            "zero_breach_months"
        ),
    )


def _build_check_counts(metrics: DataFrame, checks: Checks) -> DataFrame:
    counts = explode_rows(
        {
            "position": lit(position).cast("bigint"),
            "check_name": lit(name),
            "n_rows": col(name),
        }
        for position, name in enumerate(checks, start=1)
    )
    flagged_pct = percentage(col("n_rows"), col("all_rows"))
    return (
        metrics.select(counts, "all_rows")
        .withColumn("pct", flagged_pct)
        .drop("all_rows")
    )


def _build_zero_breach_summary(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        col("zero_breach").alias("n_rows"),
        col("zero_breach_attendances").alias("attendances"),
        array_join(sort_array("zero_breach_months"), ", ").alias("months"),
    )


def _build_issue_summary(metrics: DataFrame, settings: Settings) -> DataFrame:
    # printf-style templates, formatted with the issue's row count and the zero-breach attendances.
    message_templates = {
        **{
            f"missing_{name}": f"Missing values in {name}: %d rows"
            for name in DERIVED_METRICS
        },
        **{
            f"negative_{name}": f"Negative values in {name}: %d rows"
            for name in TOTAL_COMPONENTS
        },
        "breaches_exceed": "Breach count exceeds attendance count: %d rows",
        "low_rate": f"Low 4hr performance outliers (< {settings.low_rate:g}%%): %d trust-months",
        "high_rate": f"Performance > {settings.high_rate:g}%% (impossible): %d rows — flagged for review",
        "zero_breach": (
            "Zero-breach non-submissions: %d trust-months (%,d attendances) reporting an implausible 100%%"
        ),
    }
    issues = explode_rows(
        {
            "place": lit(position),
            "check_name": lit(name),
            "n_rows": col(name),
            "message": format_string(
                template, name, F.round("zero_breach_attendances").try_cast("bigint")
            ),
        }
        for position, (name, template) in enumerate(message_templates.items())
    )
    failed_checks = metrics.select(issues).filter(col("n_rows") > 0)
    return failed_checks.select(
        global_row_number("place").alias("issue_no"), "check_name", "n_rows", "message"
    )
