"""Estimation of a return's four-hour breaches from its other fields.

Long waits for admission and breaches among booked patients correlate with Type 1 breaches, and are usually
populated when those are missing. A linear regression predicts the log breach share from these features and the
monthly mean. A per-site bias correction is then added, based on the residuals of the site's credible returns.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    least,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
)

from tallyward.functions.rates import rate_difference, within_target_pct
from tallyward.models.evaluation import evaluate_against_baseline
from tallyward.models.linear import linear_predictor
from tallyward.models.sites import site_key
from tallyward.plans.joins import join_months, salted_join
from tallyward.plans.lineage import checkpoint, stage
from tallyward.schema import LONG_WAITS, NATIONAL_RATE, row_key_columns
from tallyward.settings import DEFAULTS, Settings

# Log-share features, each defined as (count column, attendances column).
_SIGNALS = {
    "admission_waits": ("wait_4_12hr_dta", "att_type1"),
    "long_waits": (LONG_WAITS, "att_type1"),
    "booked_breaches": ("over4hr_booked_type1", "att_booked_type1"),
    "admissions": ("emerg_adm_type1", "att_type1"),
}
# Keeps the regression solvable when a feature is constant or always missing.
_L2_PENALTY = 1e-4
# Shrinks each site's correction towards zero, as if it had this many extra returns with zero residual.
_PRIOR_RETURNS = 1.0
_HOLDOUT_MODULUS = 10


def log_share(count_column: str, attendances_column: str) -> Column:
    """Return the log ratio of a count to attendances, smoothed to handle zeros; null if either is unusable."""
    return log(try_divide(col(count_column) + 0.5, col(attendances_column) + 1.0))


def build_breach_features(returns: DataFrame, *extra_columns: str) -> DataFrame:
    """Build a narrow feature table, staged because :func:`with_expected_share` scans it several times."""
    features = (
        log_share(*source_columns).alias(name)
        for name, source_columns in _SIGNALS.items()
    )
    columns = (
        *row_key_columns(returns),
        "date",
        site_key().alias("site"),
        "att_type1",
        "over4hr_type1",
        *features,
        *extra_columns,
    )
    return stage(returns.select(*columns), "breach-evidence")


def with_expected_share(features_df: DataFrame, is_training: Column) -> DataFrame:
    """Add ``expected_log_share``, fitted only on the training rows' breach counts; null if there are none."""
    df = features_df.withColumn(
        "target", when(is_training, log_share("over4hr_type1", "att_type1"))
    )
    has_target = col("target").isNotNull()
    monthly_means = checkpoint(
        df.filter(has_target).groupBy("date").agg(avg("target").alias("month_level"))
    )
    mean_month_level = monthly_means.agg(avg("month_level")).first()[0]
    if mean_month_level is None:
        return features_df.withColumn("expected_log_share", lit(None).cast("double"))

    features = {
        "month_level": coalesce("month_level", lit(mean_month_level)),
        **{f"{name}_or_zero": coalesce(name, lit(0.0)) for name in _SIGNALS},
        **{f"{name}_missing": col(name).isNull() for name in _SIGNALS},
    }
    df = join_months(df, monthly_means).withColumns(features)
    train_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(df.filter(has_target))
    model = GeneralizedLinearRegression(labelCol="target", regParam=_L2_PENALTY).fit(
        train_df
    )
    df = df.withColumn("prediction", linear_predictor(model, features))

    correction = F.sum(col("target") - col("prediction")) / (
        count("*") + _PRIOR_RETURNS
    )
    site_corrections = (
        df.filter(has_target).groupBy("site").agg(correction.alias("correction"))
    )
    expected = least(col("prediction") + coalesce("correction", lit(0.0)), lit(0.0))
    joined_df = salted_join(
        df, site_corrections, ["site"], row_key_columns(features_df)
    )
    return joined_df.select(*features_df.columns, expected.alias("expected_log_share"))


def breach_imputation(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimate breaches for high-volume departments whose reported count is zero or null (role ``impute``).

    One in ten credible returns is held out and estimated in the same way (role ``test``). ``baseline`` is
    the estimate from the training rows' pooled breach share. Reported counts are not modified.
    """
    attendances = col("att_type1")
    breaches = col("over4hr_type1")
    key_columns = row_key_columns(panel)
    split_key = coalesce(
        *{"row_id"}.intersection(key_columns),
        xxhash64(*key_columns, "org_code", "date"),
    )
    role = when(coalesce(breaches, lit(0)) == 0, "impute").when(
        breaches.between(1, attendances),
        when(split_key % _HOLDOUT_MODULUS == 0, "test").otherwise("train"),
    )
    high_volume_df = panel.filter(attendances > settings.min_volume).withColumn(
        "role", role
    )
    features_df = build_breach_features(
        high_volume_df.filter(col("role").isNotNull()), "role"
    )
    is_training = col("role") == "train"
    pooled_share = (
        features_df.filter(is_training)
        .agg(F.sum(breaches) / F.sum(attendances))
        .scalar()
    )
    return (
        with_expected_share(features_df, is_training)
        .filter(~is_training)
        .select(
            *key_columns,
            "role",
            attendances,
            breaches,
            coalesce(attendances * exp("expected_log_share"), lit(0.0)).alias(
                "estimate"
            ),
            (attendances * pooled_share).alias("baseline"),
            "date",
        )
    )


def imputation_error(estimates: DataFrame) -> DataFrame:
    """Return one row comparing the total absolute error of the model and the baseline on the holdout set."""
    test_df = estimates.filter(col("role") == "test")
    return evaluate_against_baseline(test_df, "over4hr_type1", "estimate", "baseline")


def imputed_national_rates(estimates: DataFrame, national: DataFrame) -> DataFrame:
    """Return each month's national rate, both as reported and with the imputed breaches added."""
    imputed_totals = (
        estimates.filter(col("role") == "impute")
        .groupBy("date")
        .agg(
            count("*").alias("imputed_rows"),
            F.sum(F.round("estimate").cast("bigint")).alias("imputed_breaches"),
        )
    )
    imputed_rate = within_target_pct(
        col("type1_att"), col("type1_over4hr") + col("imputed_breaches")
    )
    return (
        join_months(national, imputed_totals)
        .fillna(0, subset=["imputed_rows", "imputed_breaches"])
        .select(
            "date",
            "imputed_rows",
            "imputed_breaches",
            col(NATIONAL_RATE).alias("pct_reported"),
            imputed_rate.alias("pct_imputed"),
            rate_difference(col(NATIONAL_RATE), imputed_rate).alias("overstatement"),
        )
    )
