"""Provider performance adjusted for the months in which each provider reported.

Rates are fitted by least squares with provider and month fixed effects. Given the month effects, a provider's level is
its mean rate minus the mean effect of its months. Substituting that leaves one equation per month. The system is solved
by the conjugate gradient method, collecting only vectors of one value per month to the driver.
"""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from tallyward.functions.codegen import array_literal
from tallyward.functions.months import month_index
from tallyward.functions.rates import mean_rate
from tallyward.plans.components import connected_components
from tallyward.plans.concurrency import run_concurrently
from tallyward.plans.lineage import checkpoint

# The fit has converged when every month's mean residual is within this many percentage points of zero.
_RESIDUAL_TOLERANCE = 1e-9
_MAX_ITERATIONS_PER_MONTH = 10


def month_adjusted_rates(provider_months: DataFrame) -> DataFrame:
    """Return each provider's mean rate, both unadjusted and adjusted for month effects.

    The effects sum to zero within each connected component of months linked by shared providers.
    """
    rates = collect_list(struct(month_index("date").alias("month"), "pct_4hr"))
    providers = checkpoint(
        provider_months.where(col("pct_4hr").isNotNull())
        .groupBy("org_code")
        .agg(
            count("*").alias("months"),
            mean_rate(col("pct_4hr")).value().alias("mean_4hr"),
            sort_array(rates).alias("rates"),
        )
    )
    adjusted_rate = col("mean_4hr") - _mean_effect(
        col("rates.month"), _estimate_month_effects(providers)
    )
    return providers.select(
        "org_code", "months", "mean_4hr", adjusted_rate.alias("adjusted_4hr")
    )


def _estimate_month_effects(providers: DataFrame) -> pd.Series:
    totals = (
        providers.select(inline("rates"), "mean_4hr")
        .groupBy("month")
        .agg(count("*"), F.sum(col("pct_4hr") - col("mean_4hr")))
        .collect()
    )
    if not totals:
        return pd.Series([0.0])
    monthly_stats = pd.DataFrame(
        sorted(totals), columns=["month", "providers", "surplus"]
    ).set_index("month")
    # Group by reporting pattern: providers that reported in the same months contribute identical terms.
    patterns = checkpoint(
        providers.groupBy(col("rates.month").alias("reported")).count()
    )

    def matvec(effects: pd.Series) -> pd.Series:
        terms = col("count") * (
            _lookup_effect(col("month"), effects) - col("mean_effect")
        )
        pattern_means = patterns.withColumn(
            "mean_effect", _mean_effect(col("reported"), effects)
        )
        sums = (
            pattern_means.withColumn("month", explode("reported"))
            .groupBy("month")
            .agg(F.sum(terms))
        )
        return pd.Series(dict(sums.collect()), index=monthly_stats.index)

    edges = patterns.select(get("reported", 0), explode("reported"))
    effects, component_by_month = run_concurrently(
        providers.sparkSession,
        lambda: _solve_conjugate_gradient(
            matvec, monthly_stats.surplus, monthly_stats.providers
        ),
        lambda: dict(connected_components(edges).collect()),
    )
    return effects - effects.groupby(
        lambda month: component_by_month.get(month, month)
    ).transform("mean")


def _lookup_effect(month: Column, effects: pd.Series) -> Column:
    first_month = int(effects.index[0])
    last_month = int(effects.index[-1])
    dense_effects = effects.reindex(range(first_month, last_month + 1), fill_value=0.0)
    return get(array_literal(dense_effects.tolist(), "double"), month - first_month)


def _mean_effect(months: Column, effects: pd.Series) -> Column:
    return aggregate(
        months, lit(0.0), lambda acc, month: acc + _lookup_effect(month, effects)
    ) / size(months)


def _solve_conjugate_gradient(
    matvec: Callable[[pd.Series], pd.Series], rhs: pd.Series, preconditioner: pd.Series
) -> pd.Series:
    """Solve a consistent positive semi-definite system by the preconditioned conjugate gradient method.

    The diagonal preconditioner holds provider counts, so that small and large months are solved to the same accuracy.
    """
    solution, residual = rhs * 0.0, rhs
    direction = scaled_residual = residual / preconditioner
    for _ in range(_MAX_ITERATIONS_PER_MONTH * len(rhs)):
        if scaled_residual.abs().max() <= _RESIDUAL_TOLERANCE:
            return solution
        product = matvec(direction)
        residual_dot = residual @ scaled_residual
        step_size = residual_dot / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        scaled_residual = residual / preconditioner
        direction = (
            scaled_residual + (residual @ scaled_residual) / residual_dot * direction
        )
    raise ArithmeticError("the month effects did not converge")
