"""Anomaly scoring of returns against each site's historical profile.

Mistyped digits and swapped columns pass rule-based checks as long as the values are in range. To detect them, each
measure is log-transformed, adjusted for the national month effect, and compared with the site's profile. Profiles
exclude the site's minimum and maximum, so that an outlier cannot mask itself by skewing its own baseline. They need
only sums and extremes, which support partial aggregation regardless of how many returns a site has.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    exp,
    expm1,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    signum,
    sqrt,
    struct,
    transform,
    when,
)

from tallyward.functions.codegen import isolate_codegen
from tallyward.models.sites import site_key
from tallyward.plans.joins import join_months, salted_join
from tallyward.plans.lineage import checkpoint, stage
from tallyward.schema import MEASURE_COLUMNS, row_key_columns

# Minimum expected month-to-month standard deviation (log scale), even for large, stable counts.
_BASELINE_SPREAD = 0.08
# Cap on a site's spread, as a multiple of the expected spread. Anything higher implies more errors in its history.
_MAX_SPREAD = 3

# Aggregation levels for profiles, in fallback order.
_PROFILE_LEVELS = ("site", "code", "all")
# Summary statistics needed per measure, and the functions that merge them from sites into coarser levels.
_MOMENTS = {
    "n": "count({})",
    "sums": "sum({})",
    "squares": "sum({0} * {0})",
    "highest": "max({})",
    "lowest": "min({})",
}
_MOMENT_MERGE_FUNCTIONS = {
    "n": "sum",
    "sums": "sum",
    "squares": "sum",
    "highest": "max",
    "lowest": "min",
}


def score_return_anomalies(panel: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Compute each return's anomaly ``score``: the maximum absolute z-score across its measures.

    ``measure`` names the top-scoring measure, with its ``reported`` and ``usual`` value. ``profile`` is the baseline
    used: ``site``, falling back to ``code`` and then ``all`` with fewer than three values (e.g. after a rename).
    Scores are null only when the panel has fewer than three returns.
    """
    id_columns = [*row_key_columns(panel), "org_code", "date"]
    returns = stage(
        panel.select(*id_columns, site_key().alias("site"), *MEASURE_COLUMNS),
        "measures",
    )
    month_effects = checkpoint(_estimate_month_effects(returns))
    returns = returns.select(
        *id_columns, "site", array(*MEASURE_COLUMNS).alias("counts")
    )
    profiled = salted_join(
        returns,
        _build_site_profiles(join_months(returns, month_effects)),
        ["site"],
        row_key_columns(panel),
    )
    z_scores = _per_measure(
        lambda index: f"abs({_adjusted_log_count_sql(index)} - centres[{index}]) / spreads[{index}]"
    )

    def get_at_max_score(measure_array: Column | str) -> Column:
        return get(measure_array, "worst")

    score = get_at_max_score("departures")
    centre = get_at_max_score("centres")
    return (
        join_months(profiled, month_effects)
        .withColumn("departures", z_scores)
        .withColumn(
            "worst",
            array_position("departures", array_max("departures")).cast("int") - 1,
        )
        .select(
            *id_columns,
            score.alias("score"),
            (score > threshold).alias("is_anomaly"),
            get_at_max_score(lit(list(MEASURE_COLUMNS))).alias("measure"),
            get_at_max_score("counts").alias("reported"),
            (signum(centre) * expm1(F.abs(centre) + get_at_max_score("effects"))).alias(
                "usual"
            ),
            get_at_max_score("profiles").alias("profile"),
        )
    )


def _per_measure(build_sql: Callable[[int], str]) -> Column:
    """Build an array column with one SQL expression per measure, generated from the measure's index."""
    return array(
        *(
            isolate_codegen(expr(build_sql(index)))
            for index in range(len(MEASURE_COLUMNS))
        )
    )


def _adjusted_log_count_sql(index: int) -> str:
    """Return SQL for a month-adjusted signed log count. Zero maps to zero, and negative counts are symmetric."""
    return f"(signum(counts[{index}]) * (ln(1 + abs(double(counts[{index}]))) - effects[{index}]))"


def _estimate_month_effects(returns: DataFrame) -> DataFrame:
    """Estimate monthly ``effects``: each measure's mean log of positive counts, minus its mean across months."""
    monthly_means = returns.groupBy("date").agg(
        *(
            avg(when(col(name) > 0, log(col(name) + 1.0))).alias(name)
            for name in MEASURE_COLUMNS
        )
    )
    effects = (
        coalesce(col(name) - avg(name).over(Window.partitionBy()), lit(0.0))
        for name in MEASURE_COLUMNS
    )
    return monthly_means.select("date", array(*effects).alias("effects"))


def _build_site_profiles(returns: DataFrame) -> DataFrame:
    """Compute ``centres`` and ``spreads`` per site and measure, at the first of ``_PROFILE_LEVELS`` with enough data."""
    log_counts = returns.selectExpr(
        "site",
        "org_code",
        *(
            f"{_adjusted_log_count_sql(index)} AS {name}"
            for index, name in enumerate(MEASURE_COLUMNS)
        ),
    )
    moments = (
        _per_measure(lambda index: template.format(MEASURE_COLUMNS[index])).alias(name)
        for name, template in _MOMENTS.items()
    )
    site_moments = stage(
        log_counts.groupBy("site", "org_code").agg(*moments), "site-moments"
    )
    merged_moments = [
        _per_measure(lambda index: f"{merge_func}({name}[{index}])").alias(name)
        for name, merge_func in _MOMENT_MERGE_FUNCTIONS.items()
    ]
    code_profiles = (
        site_moments.groupBy("org_code")
        .agg(*merged_moments)
        .select("org_code", _trimmed_profile().alias("of_code"))
    )
    global_profile = (
        site_moments.agg(*merged_moments).select(_trimmed_profile()).scalar()
    )

    site_profiles = site_moments.select(
        "site", "org_code", _trimmed_profile(_MAX_SPREAD).alias("of_site")
    )
    candidates = salted_join(
        site_profiles, code_profiles, ["org_code"], ["site"]
    ).withColumn("of_all", global_profile)

    def coalesce_profiles(value_template: str) -> Column:
        cases = (
            f"WHEN of_{level}[at] IS NOT NULL THEN {value_template.format(level)}"
            for level in _PROFILE_LEVELS
        )
        return expr(f"transform(of_site, (own, at) -> CASE {' '.join(cases)} END)")

    return candidates.select(
        "site",
        coalesce_profiles("of_{}[at].centre").alias("centres"),
        coalesce_profiles("of_{}[at].spread").alias("spreads"),
        coalesce_profiles("'{}'").alias("profiles"),
    )


def _trimmed_profile(max_spread_ratio: float = float("inf")) -> Column:
    """Compute each measure's ``centre`` and ``spread`` from ``_MOMENTS``, excluding min and max; null if n <= 2."""

    def compute_trimmed_stats(n: Column, index: Column) -> Column:
        total, sum_squares, max_value, min_value = (
            get(name, index) for name in ("sums", "squares", "highest", "lowest")
        )
        centre = (total - max_value - min_value) / (n - 2)
        observed_std = sqrt(
            greatest(
                (sum_squares - max_value**2 - min_value**2) / (n - 2) - centre**2,
                lit(0.0),
            )
        )
        # Allow for Poisson noise in small counts: the log-scale variance is about 1 / count.
        expected_std = sqrt(_BASELINE_SPREAD**2 + exp(-F.abs(centre)))
        spread = least(
            greatest(observed_std, expected_std), max_spread_ratio * expected_std
        )
        return when(n > 2, struct(centre.alias("centre"), spread.alias("spread")))

    return transform("n", compute_trimmed_stats)
