"""Independent checks on the stored tables, and reconciliation of the figures quoted from them.

The conditions here intentionally differ from those used in preparation: they cover all departments combined
and have no minimum volume. Operators return results as rows; only ``raise_on_failures`` and ``enforce_*`` raise.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    struct,
    when,
)

from tallyward.functions.numbers import Ratio, percentage, sum_or_zero
from tallyward.operators.national import national_mean, national_monthly
from tallyward.operators.quality import (
    Checks,
    count_checks,
    is_zero_breach,
    check_count_aggregates,
)
from tallyward.plans.joins import salted_join
from tallyward.schema import RATE
from tallyward.settings import DEFAULTS, Settings

# Checks for impossible values. Any matching row fails the quality gate.
GATED_CHECKS = ("negative_values", "breaches_exceed_att", "pct_above_100")

_MAX_FAILURES_IN_MESSAGE = 10_000


class ValidationError(RuntimeError):
    """Raised when checks fail. ``failures`` holds all failed rows, each described in its ``fault`` column."""

    def __init__(self, message: str, failures: DataFrame) -> None:
        super().__init__(message)
        self.failures = failures

    def faults(self) -> Iterator[str]:
        """Iterate over all failure messages in sorted order, fetching one partition at a time."""
        return (
            row.fault
            for row in self.failures.select("fault").orderBy("fault").toLocalIterator()
        )


def validation_checks(settings: Settings = DEFAULTS) -> Checks:
    """Return the row-level checks for the stored panel."""
    attendances = col("total_attendances")
    breaches = col("total_over4hr")
    rate = col(RATE)
    return {
        "missing_type1_pct": rate.isNull(),
        "negative_values": (attendances < 0) | (breaches < 0),
        "breaches_exceed_att": breaches > attendances,
        "pct_above_100": rate > settings.high_rate,
        "pct_below_50": rate < settings.low_rate,
        "zero_breach": is_zero_breach(settings),
    }


def renamed_entities(panel: DataFrame) -> DataFrame:
    """Return the codes that appear under more than one name. Null counts as a distinct name."""
    distinct_names = panel.select("org_code", "org_name").distinct()
    return (
        distinct_names.groupBy("org_code")
        .agg(count("*").alias("n_names"))
        .filter(col("n_names") > 1)
    )


def validation_counts(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the rows flagged by each validation check, and the renamed codes, in a single scan."""
    checks = validation_checks(settings)
    sum_exprs = [sum_or_zero(name).alias(name) for name in ("all_rows", *checks)]
    per_name = panel.groupBy("org_code", "org_name").agg(
        *check_count_aggregates(checks)
    )
    per_code = per_name.groupBy("org_code").agg(*sum_exprs, count("*").alias("n_names"))
    totals = per_code.agg(
        *sum_exprs, count_if(col("n_names") > 1).alias("renamed_orgs")
    )
    missing_pct = when(
        col("check_name") == "missing_type1_pct", percentage(col("n"), col("all_rows"))
    )
    counts = totals.unpivot("all_rows", [*checks, "renamed_orgs"], "check_name", "n")
    return counts.select("check_name", "n", missing_pct.alias("pct"))


def quality_gate(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the result of each gated check and of the quality gate overall. An empty panel passes."""
    checks = validation_checks(settings)
    passed = col("n_rows") == 0
    return count_checks(panel, {name: checks[name] for name in GATED_CHECKS}).select(
        "check_name",
        col("n_rows").alias("n"),
        passed.alias("passed"),
        bool_and(passed).over(Window.partitionBy()).alias("gate_passed"),
    )


def rollup_check(panel: DataFrame, national: DataFrame) -> DataFrame:
    """Check that the national table exactly matches the aggregated panel, for each month in either table."""
    recomputed_df = national_monthly(panel)
    row_struct = struct(*recomputed_df.columns)
    joined_df = recomputed_df.select("date", row_struct.alias("fresh")).join(
        national.select("date", row_struct.alias("stored")), "date", "full"
    )
    return joined_df.select(
        "date", col("fresh").eqNullSafe(col("stored")).alias("passed")
    )


def reconcile(
    quoted_figures: DataFrame,
    ranked_standings: DataFrame,
    national: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare each quoted figure with its recomputed value and flag whether they match within tolerance.

    ``ranked_standings`` holds all providers, rated or not, with their ranks. A figure that cannot be
    recomputed, such as an unknown metric or an unranked provider, is a mismatch.
    """
    provider_metrics = ranked_standings.filter(col("org_code").isNotNull()).select(
        "org_code",
        Ratio.unpack("mean_rate").rounded(2).alias("focus_4hr"),
        col("rank").alias("focus_rank"),
    )
    global_metrics = {
        "rows": ranked_standings.agg(sum_or_zero("n_rows")).scalar(),
        "providers": ranked_standings.agg(count("*")).scalar(),
        "ranked_orgs": ranked_standings.agg(count("rank")).scalar(),
        "nat_4hr": national_mean(national)
        .select(Ratio.unpack("national_mean").rounded(2))
        .scalar(),
    }
    recomputed = {
        **global_metrics,
        "focus_4hr": col("focus_4hr"),
        "focus_rank": col("focus_rank"),
    }
    actual = coalesce(
        *(
            when(col("metric") == metric, value.cast("double"))
            for metric, value in recomputed.items()
        )
    )
    return (
        salted_join(quoted_figures, provider_metrics, ["org_code"], ["figure_id"])
        .select("figure_id", "report_id", "metric", "expected", actual.alias("actual"))
        .withColumn(
            "passed",
            _is_within_tolerance(col("expected"), col("actual"), settings.tolerance),
        )
    )


def raise_on_failures(
    check_results: DataFrame, subject: str, description: Column
) -> None:
    """Raise :class:`ValidationError` with the ``description`` of every row whose ``passed`` is false."""
    failures = check_results.filter(~col("passed")).withColumn("fault", description)
    messages = [
        row.fault
        for row in failures.select("fault")
        .orderBy("fault")
        .take(_MAX_FAILURES_IN_MESSAGE + 1)
    ]
    if len(messages) > _MAX_FAILURES_IN_MESSAGE:
        messages[-1] = (
            f"and {failures.count() - _MAX_FAILURES_IN_MESSAGE} more; this error's faults() names them all"
        )
    if messages:
        raise ValidationError("\n  ".join([f"{subject} failed:", *messages]), failures)


def enforce_quality_gate(check_results: DataFrame) -> None:
    """Fail the run if :func:`quality_gate` found impossible values, listing each failed check."""
    raise_on_failures(
        check_results,
        "the quality gate",
        format_string("%s: %d rows", "check_name", "n"),
    )


def enforce_reconciliation(reconciled_df: DataFrame, report_id: int) -> None:
    """Fail the run if :func:`reconcile` found mismatches in the given report, listing each mismatched figure."""
    mismatch_message = format_string(
        "%s (figure %d): quoted %s, recomputed %s",
        "metric",
        "figure_id",
        "expected",
        "actual",
    )
    raise_on_failures(
        reconciled_df.filter(col("report_id") == report_id),
        f"report {report_id}",
        mismatch_message,
    )


def _is_within_tolerance(expected: Column, actual: Column, tolerance: float) -> Column:
    magnitude = F.abs(expected)
    max_diff = when(magnitude > tolerance, magnitude * tolerance).otherwise(tolerance)
    # Spark orders NaN above infinity, so this one comparison rules out both.
    is_finite = magnitude < float("inf")
    return coalesce(is_finite & (F.abs(expected - actual) <= max_diff), lit(False))
