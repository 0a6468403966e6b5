"""National activity broken down by region and by department type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    explode_outer,
    grouping,
    lit,
    make_date,
    sequence,
    when,
    year,
)

from tallyward.functions.numbers import to_millions, sum_or_zero
from tallyward.functions.rates import mean_rate, within_target_pct
from tallyward.operators.cleaning import eligible_months
from tallyward.operators.national import SUM_COLUMNS, activity_sums, pooled_rate
from tallyward.plans.numbering import global_row_number
from tallyward.plans.shapes import explode_rows, union_by_name
from tallyward.schema import RATE
from tallyward.settings import DEFAULTS, Settings

_DEPARTMENT_TYPES = ("type1", "type2", "other")


def regional_performance(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Rank regions by the mean rate of their high-volume major departments, best first, excluding subtotal rows."""
    return (
        eligible_months(panel, settings)
        .filter(~col("parent_org").contains(settings.summary_code))
        .groupBy(col("parent_org").alias("region"))
        .agg(
            mean_rate(col(RATE)).rounded(1).alias("avg_4hr_pct"),
            to_millions(F.sum("total_attendances")).alias("total_att_millions"),
            count_distinct("org_code").alias("num_trusts"),
        )
        .select(
            global_row_number(col("avg_4hr_pct").desc(), "region").alias("position"),
            "*",
        )
    )


def region_month_rollup(panel: DataFrame) -> DataFrame:
    """Compute sums, exact provider counts and the pooled rate per region and month, region, month, and overall."""
    returns = panel.withColumnRenamed("parent_org", "region")
    sums = [sum_or_zero(name).alias(name) for name in SUM_COLUMNS]
    activity = (
        returns.groupBy("region", "date")
        .agg(*activity_sums())
        .cube("region", "date")
        .agg(_rollup_level("date").alias("level"), *sums)
    )
    # Emit the grand total row even when the input is empty.
    grand_total = panel.sparkSession.range(1).select(lit("all").alias("level"))
    return (
        union_by_name([activity, _count_distinct_providers(returns), grand_total])
        .groupBy("level", "region", "date")
        .agg(sum_or_zero("providers").alias("providers"), *sums)
        .withColumn("pct_4hr", pooled_rate())
    )


def department_type_breakdown(panel: DataFrame) -> DataFrame:
    """Compute monthly attendances, breaches and rate by department type and booking status."""
    breakdown_rows = explode_rows(
        {
            "department": lit(department),
            "booked": lit(booked),
            "attendances": sum_or_zero(f"att_{prefix}{department}"),
            "breaches": sum_or_zero(f"over4hr_{prefix}{department}"),
        }
        for department in _DEPARTMENT_TYPES
        for booked, prefix in ((False, ""), (True, "booked_"))
    )
    rate = within_target_pct(col("attendances"), col("breaches"))
    return panel.groupBy("date").agg(breakdown_rows).withColumn("pct_4hr", rate)


def _rollup_level(time_column: str) -> Column:
    all_regions = grouping("region") == 1
    all_months = grouping(time_column) == 1
    return (
        when(all_regions & all_months, "all")
        .when(all_regions, "month")
        .when(all_months, "region")
        .otherwise("region_month")
    )


def _count_distinct_providers(returns: DataFrame) -> DataFrame:
    """Count distinct provider codes at each level of the rollup.

    A distinct count over the cube would shuffle nearly every return twice. Pre-aggregating each year's months into
    a bitmask leaves a twelfth of the rows.
    """
    month_bit = call_function("shiftleft", lit(1), F.month("date"))
    yearly_bitmasks = (
        returns.filter(col("org_code").isNotNull())
        .groupBy("org_code", "region", year("date").alias("year"))
        .agg(bit_or(month_bit).alias("months"))
    )
    grouping_sets = [
        ("org_code", "region", "year"),
        ("org_code", "region"),
        ("org_code", "year"),
        ("org_code",),
    ]
    reported_months = F.filter(
        sequence(lit(1), lit(12)), lambda month: bit_get("months", month) == 1
    )
    return (
        yearly_bitmasks.groupingSets(grouping_sets, "org_code", "region", "year")
        .agg(_rollup_level("year").alias("level"), bit_or("months").alias("months"))
        .withColumn(
            "month", explode_outer(when(col("year").isNotNull(), reported_months))
        )
        .groupBy("level", "region", make_date("year", "month", lit(1)).alias("date"))
        .agg(count("*").alias("providers"))
    )
