"""Forecasts of each provider's monthly attendances, backtested on the latest months.

Log attendances are modelled as a global trend and seasonality, plus a per-provider level and trend. The global
component is fitted on monthly means; the per-provider component is a weighted linear regression, fitted for
all providers in a single aggregation.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    element_at,
    expm1,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    log1p,
    max_by,
    month,
    try_divide,
    when,
)

from tallyward.functions.months import month_index
from tallyward.models.evaluation import evaluate_against_baseline
from tallyward.plans.lineage import stage

# A month this far (log scale) outside its neighbours' range is a double-counted or mistyped return, not real demand.
_SPIKE_THRESHOLD = 0.3
# A level shift this large (log scale) indicates a department opening or closing.
_LEVEL_SHIFT_THRESHOLD = 0.5
# Exponential decay of the weights per month of age, so that the fit tracks gradual change.
_DECAY_FACTOR = 0.95
# Shrinks the trend of a short or stale series towards the global growth rate.
_TREND_PENALTY = 100.0


def attendance_forecast(
    provider_months: DataFrame, horizon: int = 3, min_history: int = 12
) -> DataFrame:
    """Forecast the last ``horizon`` months from the earlier ones, for providers with enough history.

    Each row has the ``actual`` attendances, the ``forecast``, and a naive ``baseline``: the last value in the history.
    """
    series = stage(
        provider_months.select("org_code", "date", "total_attendances"), "attendances"
    )
    test_months = (
        series.select(month_index("date").alias("month"))
        .distinct()
        .orderBy(desc("month"))
        .take(horizon)
    )
    series = series.withColumn(
        "time", month_index("date") - (test_months[-1].month if test_months else 0)
    )

    history = stage(_mask_history_outliers(series.filter(col("time") < 0)), "history")
    global_component = _fit_trend_and_seasonality(history)
    provider_trends = _fit_provider_trends(
        history.withColumn("own", col("log_att") - global_component)
    )
    log_forecast = global_component + col("level") + col("trend") * col("time")
    return (
        series.filter(col("time") >= 0)
        .join(provider_trends.filter(col("months") >= min_history), "org_code")
        .select(
            "org_code",
            "date",
            col("total_attendances").alias("actual"),
            "baseline",
            greatest(expm1(log_forecast), lit(0.0)).alias("forecast"),
        )
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Return one row comparing the total absolute error of the forecasts and the baseline."""
    return evaluate_against_baseline(forecasts, "actual", "forecast", "baseline")


def _mask_history_outliers(history: DataFrame) -> DataFrame:
    """Add ``log_att`` and its ``deviation`` from the provider's mean, both null in months that would bias the fit.

    Masks spikes, detected against the two nearest months, and all months before the latest level shift.
    """
    provider_window = Window.partitionBy("org_code")
    ordered_window = provider_window.orderBy("time")
    value, time = col("log_att"), col("time")
    prev_value = coalesce(
        lag(value).over(ordered_window), lead(value, 2).over(ordered_window), value
    )
    next_value = coalesce(
        lead(value).over(ordered_window), lag(value, 2).over(ordered_window), value
    )
    is_inlier = value.between(
        least(prev_value, next_value) - _SPIKE_THRESHOLD,
        greatest(prev_value, next_value) + _SPIKE_THRESHOLD,
    )
    last_inlier = last(value, ignorenulls=True).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_current_segment = time >= coalesce(
        F.max("step_time").over(provider_window), time
    )
    positive_value = when(value > 0, value)
    return (
        history.withColumn("log_att", log1p(greatest("total_attendances", lit(0))))
        .withColumn("log_att", when(is_inlier, value))
        .withColumn(
            "step_time", when(F.abs(value - last_inlier) > _LEVEL_SHIFT_THRESHOLD, time)
        )
        .withColumn("log_att", when(is_current_segment, value))
        .withColumn(
            "deviation", positive_value - avg(positive_value).over(provider_window)
        )
        .drop("step_time")
    )


def _fit_trend_and_seasonality(history: DataFrame) -> Column:
    """Fit the global log-scale trend and seasonality, returned as an expression of ``time`` and ``date``."""
    monthly_stats = (
        history.filter(col("deviation").isNotNull())
        .groupBy("time", month("date"))
        .agg(count("*"), avg("deviation"))
        .collect()
    )
    if not monthly_stats:
        return lit(0.0)
    time, calendar_month, provider_counts, deviation = np.array(sorted(monthly_stats)).T
    design_matrix = np.column_stack(
        [(time - time.mean()) / 12, np.eye(12)[calendar_month.astype(int) - 1]]
    )
    weights = np.sqrt(provider_counts)
    yearly_growth, *seasonal_effects = np.linalg.lstsq(
        design_matrix * weights[:, None], deviation * weights
    )[0].tolist()
    return yearly_growth * col("time") / 12 + element_at(
        lit(seasonal_effects), month("date")
    )


def _fit_provider_trends(history: DataFrame) -> DataFrame:
    time, residual = col("time"), col("own")
    weight = when(residual.isNotNull(), F.pow(lit(_DECAY_FACTOR), -time))

    def weighted_mean(values: Column) -> Column:
        return try_divide(F.sum(weight * values), F.sum(weight))

    covariance = weighted_mean(time * residual) - weighted_mean(time) * weighted_mean(
        residual
    )
    variance = weighted_mean(time**2) - weighted_mean(time) ** 2
    trend = F.sum(weight) * covariance / (F.sum(weight) * variance + _TREND_PENALTY)
    return history.groupBy("org_code").agg(
        count("*").alias("months"),
        max_by("total_attendances", "time").alias("baseline"),
        trend.alias("trend"),
        (weighted_mean(residual) - trend * weighted_mean(time)).alias("level"),
    )
