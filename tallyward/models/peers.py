"""Peer groups of providers with similar performance, size and long waits."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, log1p

from tallyward.functions.numbers import mean_count
from tallyward.functions.rates import mean_rate
from tallyward.operators.cleaning import drop_missing_org_codes
from tallyward.plans.concurrency import run_concurrently
from tallyward.plans.lineage import checkpoint
from tallyward.schema import LONG_WAITS, RATE

FEATURES = ("mean_4hr", "log_att", "log_waits")

# Clustering stops once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01
_MAX_ITERATIONS = 100
# k-means can converge to a poor local optimum, so keep the lowest-cost model of several runs.
_NUM_INITIALIZATIONS = 3


def cluster_providers(
    panel: DataFrame, num_clusters: int = 6, seed: int = 7
) -> DataFrame:
    """Return each rated provider's three features and 1-based ``peer_group``, by k-means on standardised features."""
    providers = checkpoint(
        drop_missing_org_codes(panel)
        .filter(col(RATE).isNotNull())
        .groupBy("org_code")
        .agg(
            mean_rate(col(RATE)).value().alias("mean_4hr"),
            _log_mean("total_attendances").alias("log_att"),
            _log_mean(LONG_WAITS).alias("log_waits"),
        )
    )
    if len(providers.select(*FEATURES).distinct().take(2)) < 2:
        return providers.withColumn("peer_group", lit(1).cast("bigint"))
    features_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="unscaled"
    ).transform(providers)
    features_df = (
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True)
        .fit(features_df)
        .transform(features_df)
    )
    estimators = (
        KMeans(
            k=num_clusters,
            seed=seed + offset,
            tol=_CONVERGENCE_TOLERANCE,
            maxIter=_MAX_ITERATIONS,
        )
        for offset in range(_NUM_INITIALIZATIONS)
    )
    models = run_concurrently(
        panel.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators)
    )
    clustered_df = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
    return clustered_df.select(
        "org_code",
        *FEATURES,
        (col("prediction") + 1).cast("bigint").alias("peer_group")
    )


def _log_mean(name: str) -> Column:
    return log1p(greatest(mean_count(name).value(), lit(0.0)))
