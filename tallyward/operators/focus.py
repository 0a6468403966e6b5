"""Reports on the focus provider's returns and comparisons with national performance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tallyward.functions.months import month_label
from tallyward.functions.numbers import Ratio, mean_count
from tallyward.functions.rates import mean_rate, rate_difference
from tallyward.operators.national import (
    activity_sums,
    merge_national_partials,
    national_mean,
)
from tallyward.plans.joins import join_months
from tallyward.plans.lineage import checkpoint
from tallyward.plans.numbering import number_rows
from tallyward.plans.shapes import combine_summaries
from tallyward.schema import (
    LOAD_ORDER_COLUMNS,
    LONG_WAITS,
    NATIONAL_RATE,
    RATE,
    row_key_columns,
)
from tallyward.settings import DEFAULTS, Settings


def entity_subset(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter the panel to the focus provider. The result may be empty."""
    return panel.filter(col("org_code") == settings.focus_code)


def date_sort_columns(returns: DataFrame) -> list[str]:
    """Return the sort keys: ``date``, followed by any load order columns that are present."""
    return ["date", *(name for name in LOAD_ORDER_COLUMNS if name in returns.columns)]


def aggregate_focus_and_national(
    panel: DataFrame, settings: Settings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Build the focus and national comparison inputs in one scan by grouping each focus return separately."""
    focus_struct = struct(
        *row_key_columns(panel), "date", "org_code", RATE, "total_attendances"
    )
    focus_key = when(col("org_code") == settings.focus_code, focus_struct).alias("own")
    partials = checkpoint(panel.groupBy("date", focus_key).agg(*activity_sums()))
    return partials.filter(col("own").isNotNull()).select(
        "own.*"
    ), merge_national_partials(partials)


def entity_trend(focus: DataFrame) -> DataFrame:
    """Number the provider's returns in month order. Multiple returns for a month remain separate rows."""
    sort_columns = date_sort_columns(focus)
    output_columns = {
        "month": month_label("date"),
        "total_attendances": col("total_attendances"),
        "type1_attendances": col("att_type1"),
        "pct_4hr": col(RATE),
        "twelve_hr_waits": col(LONG_WAITS),
        "emergency_admissions": col("total_emerg_adm"),
    }
    # Range partitioning reads its input twice, so checkpoint to avoid a second scan of the panel.
    returns = checkpoint(
        focus.select(
            *sort_columns, *(expr.alias(name) for name, expr in output_columns.items())
        )
    )
    return number_rows(returns, sort_columns, "position").select(
        "position", *output_columns
    )


def meets_national_rate() -> Column:
    """Check whether a return's rate is at least the national rate for its month. False if either is null."""
    return coalesce(col(RATE) >= col(NATIONAL_RATE), lit(False))


def entity_vs_national_monthly(focus: DataFrame, national: DataFrame) -> DataFrame:
    """Compare each of the provider's returns with the national rate for the same month."""
    return join_months(focus, national.select("date", NATIONAL_RATE)).select(
        *row_key_columns(focus),
        "date",
        RATE,
        NATIONAL_RATE,
        rate_difference(col(RATE), col(NATIONAL_RATE)).alias("gap"),
        meets_national_rate().alias("outperforms"),
    )


def entity_vs_national(focus: DataFrame, national: DataFrame) -> DataFrame:
    """Compute the gap between the provider's mean rate and the national mean. Ties are labelled ``below``.

    The result is empty if the provider has no returns.
    """
    focus_rate = Ratio.unpack("focus_mean")
    national_rate = Ratio.unpack("national_mean")
    rate_gap = focus_rate - national_rate
    return (
        _focus_and_national_means(focus, national)
        .filter(col("n_rows") > 0)
        .select(
            "org_code",
            "mean_att",
            focus_rate.rounded(1).alias("mean_4hr"),
            national_rate.rounded(1).alias("national_4hr"),
            F.abs(rate_gap.rounded(1)).alias("gap"),
            when(rate_gap.numerator > 0, "above").otherwise("below").alias("direction"),
        )
    )


def kpi_cards(
    focus: DataFrame, national: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row of dashboard KPIs: the national mean, the target and the provider's mean."""
    return _focus_and_national_means(focus, national).select(
        Ratio.unpack("national_mean").rounded(2).alias("national_4hr"),
        lit(float(settings.target)).alias("target"),
        Ratio.unpack("focus_mean").rounded(1).alias("focus_4hr"),
    )


def _focus_and_national_means(focus: DataFrame, national: DataFrame) -> DataFrame:
    focus_summary = focus.agg(
        count("*").alias("n_rows"),
        F.max("org_code").alias("org_code"),
        mean_count("total_attendances").whole().alias("mean_att"),
        mean_rate(col(RATE)).packed().alias("focus_mean"),
    )
    return combine_summaries(focus_summary, national_mean(national))
