"""League tables of major departments that meet the minimum attendance volume."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, lag, when

from tallyward.functions.rates import mean_rate
from tallyward.operators.cleaning import eligible_months
from tallyward.plans.joins import join_months
from tallyward.plans.numbering import number_rows, global_row_number
from tallyward.schema import RATE
from tallyward.settings import DEFAULTS, Settings

# A provider that changes name or region starts a new group, which may fall below the min_months threshold.
DEFAULT_GROUP_KEYS = ("org_code", "org_name", "region")


def bottom_entities(
    panel: DataFrame,
    settings: Settings = DEFAULTS,
    group_by: Sequence[str] = DEFAULT_GROUP_KEYS,
) -> DataFrame:
    """Return the eligible providers with the lowest rounded mean rates, including their worst monthly rate."""
    return _build_league_table(panel, col("avg_4hr_pct").asc(), group_by, settings)


def top_entities(
    panel: DataFrame,
    settings: Settings = DEFAULTS,
    group_by: Sequence[str] = DEFAULT_GROUP_KEYS,
) -> DataFrame:
    """Return the eligible providers with the highest rounded mean rates."""
    return _build_league_table(
        panel, col("avg_4hr_pct").desc(), group_by, settings
    ).drop("worst_month_pct")


def monthly_league_table(
    provider_months: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank major departments within each month and add their rank from the previous calendar month.

    A window partitioned by month would process a whole month in one task. Rows are numbered globally instead,
    and each rank is derived from the offset to the month's first row number.
    """
    eligible = provider_months.filter(col("type1_att") >= settings.min_volume)
    numbered = number_rows(
        eligible.select("date", "org_code", "pct_4hr"),
        ["date", col("pct_4hr").desc(), "org_code"],
        "place",
    )
    month_stats = numbered.groupBy("date").agg(
        F.min("place").alias("first"), count("*").alias("ranked_orgs")
    )
    ranked = join_months(numbered, month_stats).select(
        "date",
        "org_code",
        "pct_4hr",
        (col("place") - col("first") + 1).alias("rank"),
        "ranked_orgs",
    )
    provider_window = Window.partitionBy("org_code").orderBy("date")
    ranked_last_month = lag("date").over(provider_window) == add_months("date", -1)
    return ranked.withColumn(
        "previous_rank", when(ranked_last_month, lag("rank").over(provider_window))
    )


def _build_league_table(
    panel: DataFrame, rate_order: Column, group_by: Sequence[str], settings: Settings
) -> DataFrame:
    sort_columns = [rate_order, *(col(name).asc_nulls_last() for name in group_by)]
    return (
        eligible_months(panel, settings)
        .withColumnRenamed("parent_org", "region")
        .groupBy(*group_by)
        .agg(
            count("*").alias("months_reported"),
            mean_rate(col(RATE)).rounded(1).alias("avg_4hr_pct"),
            F.min(RATE).alias("worst_month_pct"),
            F.sum("att_type1").alias("total_type1_att"),
        )
        .filter(col("months_reported") >= settings.min_months)
        .orderBy(*sort_columns)
        .limit(settings.table_size)
        .select(global_row_number(*sort_columns).alias("position"), "*")
    )
