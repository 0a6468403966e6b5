"""National time series for charts: extremes, thresholds, target line and trend."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    month,
    regr_intercept,
    regr_slope,
    when,
)

from tallyward.functions.months import month_of_max, month_of_min
from tallyward.functions.numbers import to_millions
from tallyward.functions.rates import rate_difference
from tallyward.plans.numbering import global_row_number
from tallyward.schema import LONG_WAITS, NATIONAL_RATE
from tallyward.settings import DEFAULTS, Settings


def first_and_peak(national: DataFrame, column: str = LONG_WAITS) -> DataFrame:
    """Return one row with the waits in the first month and the peak month. Ties go to the earliest month."""
    return national.agg(
        F.min("date").alias("first_date"),
        min_by(column, "date").alias("first_waits"),
        month_of_max(col(column)).alias("peak_date"),
        F.max(column).alias("peak_waits"),
    )


def best_worst_month(national: DataFrame, column: str = NATIONAL_RATE) -> DataFrame:
    """Return one row with the highest and lowest rates and their months. Ties go to the earliest month."""
    return national.agg(
        month_of_max(col(column)).alias("best_date"),
        F.max(column).alias("best_pct"),
        month_of_min(col(column)).alias("worst_date"),
        F.min(column).alias("worst_pct"),
    )


def linear_trend(national: DataFrame, column: str = LONG_WAITS) -> DataFrame:
    """Fit a least-squares line to a monthly series and return its coefficients and each month's fitted value.

    The line is fitted on the zero-based row index, so a month with no data leaves no gap.
    """
    global_window = Window.partitionBy()
    return (
        national.select(
            "date", (global_row_number("date") - 1).alias("position"), column
        )
        .withColumns(
            {
                "slope": regr_slope(column, "position").over(global_window),
                "intercept": regr_intercept(column, "position").over(global_window),
            }
        )
        .withColumn("fitted", col("intercept") + col("slope") * col("position"))
    )


def target_gap_series(national: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare each month's rate with the target, returning the gap both signed and floored at zero."""
    rate = col(NATIONAL_RATE)
    target = lit(float(settings.target))
    # least() skips nulls, so it would replace a null rate with the target.
    capped_rate = when(rate > target, target).otherwise(rate)
    return national.select(
        "date",
        rate,
        target.alias("target"),
        capped_rate.alias("capped_pct"),
        rate_difference(target, capped_rate).alias("shortfall"),
        rate_difference(target, rate).alias("signed_gap"),
    )


def exceeds_wait_threshold(settings: Settings = DEFAULTS) -> Column:
    """Return whether a month's national twelve-hour waits exceed the alert threshold."""
    return col(LONG_WAITS) > settings.wait_threshold


def wait_threshold_series(
    national: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly twelve-hour waits, flagging the months that exceed the alert threshold."""
    return national.select(
        "date", LONG_WAITS, exceeds_wait_threshold(settings).alias("is_high")
    )


def attendance_series(national: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return monthly attendances, flagging the first month of each financial year."""
    return national.select(
        "date",
        "total_attendances",
        to_millions(col("total_attendances")).alias("attendances_millions"),
        (month("date") == settings.fy_start_month).alias("starts_financial_year"),
    )
