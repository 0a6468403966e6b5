"""Approximate aggregations using mergeable sketches, whose shuffle size per group is independent of its row count."""

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tallyward.functions.codegen import array_literal
from tallyward.functions.months import financial_year_label, financial_year_start
from tallyward.operators.cleaning import eligible_months
from tallyward.operators.ranking import entity_means
from tallyward.plans.lineage import checkpoint
from tallyward.schema import RATE
from tallyward.settings import DEFAULTS, Settings

# 2**14 HyperLogLog registers give a standard error below 1 percent, and small groups are counted almost exactly.
_LOG2_REGISTERS = 14
_PERCENTILES = (10, 25, 50, 75, 90)
_QUANTILE_ACCURACY = 10_000
_RANK_BANDS = 500


def approx_provider_counts(
    panel: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the exact row count and approximate distinct provider count per region and financial year."""
    # Hash the codes because the sketch skips empty strings, which must count as a code here.
    code_hash = when(col("org_code").isNotNull(), xxhash64("org_code"))
    start_year = financial_year_start("date", settings.fy_start_month)
    return (
        panel.groupBy(
            col("parent_org").alias("region"), start_year.alias("financial_year")
        )
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_estimate(hll_sketch_agg(code_hash, _LOG2_REGISTERS)).alias(
                "approx_providers"
            ),
        )
        .withColumn("financial_year", financial_year_label(col("financial_year")))
    )


def approx_rate_quantiles(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimate five rate percentiles per month over high-volume major departments, without interpolation."""
    quantiles = percentile_approx(
        RATE, [p / 100 for p in _PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        eligible_months(panel, settings)
        .groupBy("date")
        .agg(
            count("*").alias("n_rows"),
            *(quantiles[index].alias(f"p{p}") for index, p in enumerate(_PERCENTILES)),
        )
    )


def approx_entity_rank(standings: DataFrame) -> DataFrame:
    """Estimate every rated provider's rank to within a fraction of a percent, without a global sort.

    A quantile sketch splits the means into equal-frequency buckets, and a provider's rank is derived from the number
    of boundaries above its mean. Providers in the same bucket share a rank.
    """
    means = checkpoint(entity_means(standings).select("org_code", "mean_4hr"))
    probabilities = lit((np.arange(_RANK_BANDS) + 0.5) / _RANK_BANDS)
    quantiles = percentile_approx("mean_4hr", probabilities, _QUANTILE_ACCURACY)
    provider_count, boundaries = means.agg(count("*"), quantiles).first()
    boundaries = np.array(boundaries or [0.0])

    lower_bounds = np.concatenate([[-np.inf], np.unique(boundaries)])
    fraction_above = 1 - np.searchsorted(boundaries, lower_bounds, side="right") / len(
        boundaries
    )
    ranks = np.minimum(
        1 + np.rint(fraction_above * provider_count), provider_count
    ).astype(np.int64)
    bucketizer = Bucketizer(
        splits=[*lower_bounds, np.inf], inputCol="mean_4hr", outputCol="band"
    )
    return bucketizer.transform(means).select(
        "org_code",
        "mean_4hr",
        lit(provider_count).cast("bigint").alias("ranked_orgs"),
        get(array_literal(ranks.tolist(), "bigint"), col("band").cast("int")).alias(
            "approx_rank"
        ),
    )
