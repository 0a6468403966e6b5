"""Data feeds for the four charts. Rendering is left to downstream tools.

Each feed is a time series of ``value`` by ``date``. ``comparison`` holds a second series, and ``marked`` flags
the points to highlight.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit

from tallyward.functions.months import month_of_max, month_of_min
from tallyward.jobs.tables import FOCUS, NATIONAL
from tallyward.operators import series
from tallyward.operators.focus import entity_vs_national_monthly
from tallyward.plans.shapes import union_by_name
from tallyward.schema import LONG_WAITS, NATIONAL_RATE, RATE
from tallyward.settings import DEFAULTS, Settings
from tallyward.sources.store import Store

# Maps each chart name to its feed table.
CHARTS = {
    chart: f"chart_{chart}"
    for chart in ("attendances", "performance", "focus", "waits")
}


def build_chart_feeds(
    national: DataFrame, focus: DataFrame, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Build the feed for each chart, keyed by chart name."""
    rate = col(NATIONAL_RATE)
    global_window = Window.partitionBy()
    is_extreme = col("date").isin(
        month_of_max(rate).over(global_window), month_of_min(rate).over(global_window)
    )
    attendances_df = series.attendance_series(national, settings)
    performance_df = series.target_gap_series(national, settings)
    comparison_df = entity_vs_national_monthly(focus, national)
    waits_df = series.linear_trend(national)
    return {
        "attendances": _build_feed(
            attendances_df, "total_attendances", lit(None), col("starts_financial_year")
        ),
        "performance": _build_feed(
            performance_df, NATIONAL_RATE, col("target"), is_extreme
        ),
        "focus": _build_feed(
            comparison_df, RATE, col(NATIONAL_RATE), col("outperforms")
        ),
        "waits": _build_feed(
            waits_df, LONG_WAITS, col("fitted"), series.exceeds_wait_threshold(settings)
        ),
    }


def publish_chart_feeds(
    store: Store, output: Store, settings: Settings = DEFAULTS
) -> None:
    """Overwrite each chart's feed table in ``output``."""
    feeds = build_chart_feeds(store.read(NATIONAL), store.read(FOCUS), settings)
    output.publish_all({CHARTS[chart]: feed_df for chart, feed_df in feeds.items()})


def read_chart_points(output: Store) -> DataFrame:
    """Union all published chart feeds into one DataFrame."""
    return union_by_name(
        output.read(table).select(lit(chart).alias("chart"), "*")
        for chart, table in CHARTS.items()
    )


def _build_feed(
    df: DataFrame, value_col: str, comparison: Column, is_marked: Column
) -> DataFrame:
    return df.select(
        "date",
        col(value_col).cast("double").alias("value"),
        comparison.cast("double").alias("comparison"),
        coalesce(is_marked, lit(False)).alias("marked"),
    )
