"""Per-provider time series.

All reports build on :func:`provider_monthly`, which yields one row per provider and month regardless of how many
sites share a code. The size of each provider's window partition is therefore bounded by the number of months.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    regr_intercept,
    regr_slope,
    row_number,
    when,
    zeroifnull,
)

from tallyward.functions.months import (
    financial_year_label,
    financial_year_start,
    month_index,
    month_of_max,
)
from tallyward.functions.numbers import sum_or_zero
from tallyward.functions.rates import mean_rate, rate_difference
from tallyward.operators.cleaning import drop_missing_org_codes
from tallyward.operators.national import pooled_rate
from tallyward.plans.lineage import checkpoint
from tallyward.schema import LONG_WAITS, RATE
from tallyward.settings import DEFAULTS, Settings


def provider_monthly(panel: DataFrame) -> DataFrame:
    """Aggregate to one row per provider and month. Returns with a null rate are excluded from the pooled rate."""
    has_rate = col(RATE).isNotNull()
    return (
        drop_missing_org_codes(panel)
        .groupBy("org_code", "date")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.sum(name).alias(name)
                for name in ("total_attendances", "total_emerg_adm", LONG_WAITS)
            ),
            sum_or_zero(when(has_rate, col("att_type1"))).alias("type1_att"),
            sum_or_zero(when(has_rate, col("over4hr_type1"))).alias("type1_over4hr"),
        )
        .withColumn("pct_4hr", pooled_rate())
    )


def provider_wait_trends(provider_months: DataFrame) -> DataFrame:
    """Compute each provider's first and peak twelve-hour waits and a least-squares trend over its reported months."""
    return (
        provider_months.withColumn("position", _provider_month_number() - 1)
        .groupBy("org_code")
        .agg(
            F.count("*").alias("months"),
            min_by(LONG_WAITS, "date").alias("first_waits"),
            F.max(LONG_WAITS).alias("peak_waits"),
            month_of_max(col(LONG_WAITS)).alias("peak_date"),
            regr_slope(LONG_WAITS, "position").alias("slope"),
            regr_intercept(LONG_WAITS, "position").alias("intercept"),
        )
    )


def provider_year_on_year(
    provider_months: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate by provider and financial year, with year-on-year changes (null if the prior year is missing)."""
    start_year = financial_year_start("date", settings.fy_start_month).alias(
        "start_year"
    )
    provider_years = provider_months.groupBy("org_code", start_year).agg(
        F.count("*").alias("months"),
        F.sum("total_attendances").alias("total_att"),
        F.sum(LONG_WAITS).alias("total_12hr"),
        mean_rate(col("pct_4hr")).rounded(1).alias("mean_4hr"),
    )
    prior_year_window = (
        Window.partitionBy("org_code").orderBy("start_year").rangeBetween(-1, -1)
    )
    return provider_years.select(
        "org_code",
        financial_year_label(col("start_year")).alias("financial_year"),
        "months",
        "total_att",
        "total_12hr",
        "mean_4hr",
        (col("total_att") - F.max("total_att").over(prior_year_window)).alias(
            "att_change"
        ),
        (col("total_12hr") - F.max("total_12hr").over(prior_year_window)).alias(
            "waits_change"
        ),
        rate_difference(
            col("mean_4hr"), F.max("mean_4hr").over(prior_year_window)
        ).alias("rate_change"),
    )


def rate_change_drivers(
    provider_months: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose the change in the pooled rate between consecutive financial years into provider contributions.

    ``performance_effect`` reflects the change in a provider's rate, and ``mix_effect`` the change in its share of
    attendances, including openings and closures. Each year's effects sum to the change in the pooled rate.
    """
    start_year = financial_year_start("date", settings.fy_start_month)
    counts = {
        "att": col("type1_att"),
        "within": col("type1_att") - col("type1_over4hr"),
    }
    offsets = {"before": 1, "after": 0}
    sums = {
        f"{name}_{period}": F.sum(when(col("years_back") == years_back, count))
        for period, years_back in offsets.items()
        for name, count in counts.items()
    }
    # Explode each month into two rows: one for its own year and one as the baseline for the following year.
    provider_years = checkpoint(
        provider_months.filter(col("type1_att") > 0)
        .withColumn("years_back", explode(lit(list(offsets.values()))))
        .groupBy("org_code", (start_year + col("years_back")).alias("start_year"))
        .agg(*(expr.alias(name) for name, expr in sums.items()))
    )
    totals = (
        provider_years.groupBy("start_year")
        .agg(*(F.sum(name).alias(f"all_{name}") for name in sums))
        .dropna()
    )

    before, after = (
        col(f"within_{period}") / col(f"att_{period}") * 100 for period in offsets
    )
    share_before, share_after = (
        zeroifnull(f"att_{period}") / col(f"all_att_{period}") for period in offsets
    )
    gap = (
        coalesce((before + after) / 2, before, after)
        - col("all_within_before") / col("all_att_before") * 100
    )
    return provider_years.join(broadcast(totals), "start_year").select(
        financial_year_label(col("start_year")).alias("financial_year"),
        "org_code",
        before.alias("rate_before"),
        after.alias("rate_after"),
        zeroifnull((share_before + share_after) / 2 * (after - before)).alias(
            "performance_effect"
        ),
        ((share_after - share_before) * gap).alias("mix_effect"),
    )


def rolling_year_performance(provider_months: DataFrame) -> DataFrame:
    """Compute each provider's pooled rate and long waits over a trailing window of twelve calendar months."""
    rolling_window = (
        Window.partitionBy("org_code").orderBy("month_no").rangeBetween(-11, 0)
    )
    return (
        provider_months.withColumn("month_no", month_index("date"))
        .select(
            "org_code",
            "date",
            F.count("*").over(rolling_window).alias("months"),
            *(
                F.sum(name).over(rolling_window).alias(name)
                for name in ("type1_att", "type1_over4hr", LONG_WAITS)
            ),
        )
        .withColumn("pct_4hr", pooled_rate())
    )


def low_performance_spells(
    provider_months: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find runs of consecutive months with a provider's rate below ``low_rate`` and volume above ``min_volume``."""
    is_low = (col("pct_4hr") < settings.low_rate) & (
        col("type1_att") > settings.min_volume
    )
    # Gaps and islands: month index minus row number is constant within a run, so it serves as the group key.
    return (
        provider_months.filter(is_low)
        .withColumn("spell", month_index("date") - _provider_month_number())
        .groupBy("org_code", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("months"),
            F.min("pct_4hr").alias("worst_pct"),
            F.sum("type1_over4hr").alias("breaches"),
        )
        .drop("spell")
    )


def _provider_month_number() -> Column:
    return row_number().over(Window.partitionBy("org_code").orderBy("date"))
