"""Test estimates and models against exact results, on holdout data, and for data leakage."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tallyward.jobs import modelling
from tallyward.jobs.tables import PANEL, publish_panel
from tallyward.models import (
    anomalies,
    breaches,
    forecast,
    month_effects,
    peers,
    under_reporting,
)
from tallyward.operators import estimates, ranking
from tallyward.operators.national import national_monthly
from tallyward.operators.providers import provider_monthly
from tallyward.plans.lineage import stage
from tallyward.queries import inputs
from tallyward.schema import INPUT_SCHEMAS
from tallyward.sources.tables import read_table
from tests.builders import parse_utc_timestamp, make_return, month, make_panel, table
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def panel(spark, data_root):
    return stage(inputs.panel(spark, str(data_root / "sf0.01")), "panel")


def to_pandas(df, *index_cols):
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(list(index_cols)).sort_index() if index_cols else pdf


def test_approx_provider_counts_are_within_tolerance(panel):
    panel_pdf = to_pandas(panel.select("parent_org", "date", "org_code"))
    fy_start_year = panel_pdf.date.map(lambda date: date.year - (date.month < 4))
    exact_counts = panel_pdf.groupby(
        [panel_pdf.parent_org.fillna("?"), fy_start_year]
    ).org_code.agg(["size", "nunique"])
    result = estimates.approx_provider_counts(panel).collect()
    assert len(result) == len(exact_counts)
    for region, year, n_rows, estimate in result:
        expected_rows, expected_providers = exact_counts.loc[
            "?" if region is None else region, int(year[:4])
        ]
        assert (
            n_rows == expected_rows
            and abs(estimate - expected_providers) <= 0.02 * expected_providers
        )


def test_provider_counts_include_empty_string_but_exclude_null(spark):
    returns_df = make_panel(
        spark,
        make_return(None, parent_org=None),
        make_return(" "),
        make_return("AAA"),
        make_return("aaa"),
    )
    assert collect_sorted_rows(estimates.approx_provider_counts(returns_df)) == [
        ("NORTH", "2023-24", 3, 2),
        (None, "2023-24", 1, 0),
    ]


def test_approx_quantiles_are_observed_rates_within_rank_tolerance(panel):
    high_volume = to_pandas(
        panel.where("att_type1 >= 500").select("date", "type1_4hr_pct").dropna()
    )
    rates_by_month = high_volume.groupby("date").type1_4hr_pct
    for date, n_rows, *quantiles in estimates.approx_rate_quantiles(panel).collect():
        values = rates_by_month.get_group(date)
        assert n_rows == len(values) and set(quantiles) <= set(values)
        for probability, estimate in zip(
            (0.1, 0.25, 0.5, 0.75, 0.9), quantiles, strict=True
        ):
            assert (
                (values < estimate).mean() - 0.005
                <= probability
                <= (values <= estimate).mean() + 0.005
            )


@pytest.mark.parametrize("providers", [1, 3, 90, 40_000])
def test_approx_ranks_are_monotonic_and_within_tolerance_with_many_ties(
    spark, providers
):
    rate = when(col("id") % 3 == 1, 100.0).otherwise(F.hash("id") % 1000 / 10)
    returns_df = spark.range(providers).select(
        col("id").alias("row_id"),
        col("id").cast("string").alias("org_code"),
        lit("X").alias("org_name"),
        lit(month(0)).alias("date"),
        lit(1).alias("total_attendances"),
        rate.alias("type1_4hr_pct"),
    )
    result = to_pandas(
        estimates.approx_entity_rank(ranking.provider_standings(returns_df))
    ).sort_values("mean_4hr")
    assert (
        set(result.ranked_orgs) == {providers}
        and result.approx_rank.between(1, providers).all()
    )
    assert result.approx_rank.is_monotonic_decreasing
    assert (
        result.approx_rank - result.mean_4hr.rank(ascending=False, method="min")
    ).abs().max() <= 0.003 * providers


def test_month_adjustment_matches_least_squares_on_disconnected_months(spark):
    rng = random.Random(2)
    months_by_provider = {
        f"P{n}": rng.sample(range(8), rng.randint(1, 8)) for n in range(40)
    }
    months_by_provider |= {f"CHAIN{n}": [20 + n, 21 + n] for n in range(6)} | {
        "ALONE": [40]
    }
    rates = [
        (code, offset, rng.randint(-200, 1000) / 10)
        for code, months in months_by_provider.items()
        for offset in months
    ]
    code_dummies = pd.get_dummies([row[0] for row in rates])
    month_dummies = pd.get_dummies([row[1] for row in rates])
    zero_sum_constraints = [
        [0] * code_dummies.shape[1]
        + [offset // 20 == component for offset in month_dummies]
        for component in range(3)
    ]
    design_matrix = np.vstack(
        [np.hstack([code_dummies, month_dummies]), zero_sum_constraints]
    ).astype(float)
    solution = np.linalg.lstsq(design_matrix, [row[2] for row in rates] + [0, 0, 0])[0]

    rows = [
        (code, month(offset), rate)
        for code, offset, rate in [*rates, ("P0", 30, None), ("UNRATED", 0, None)]
    ]
    result_df = month_effects.month_adjusted_rates(
        table(spark, "org_code string, date date, pct_4hr double", rows)
    )
    assert dict(
        collect_sorted_rows(result_df, "org_code", "adjusted_4hr")
    ) == pytest.approx(dict(zip(code_dummies, solution)), abs=1e-7)


def test_month_adjustment_fits_sparse_months_as_accurately_as_dense_months(spark):
    dense_df = spark.range(400_000).selectExpr(
        "string(id DIV 2) AS org_code",
        "add_months('2023-04-01', id % 2) AS date",
        "50D + 20 * (id % 2) AS pct_4hr",
    )
    sparse_df = table(
        spark,
        "org_code string, date date, pct_4hr double",
        [("X", month(1), 80.0), ("X", month(9), 10.0)],
    )
    result_df = month_effects.month_adjusted_rates(
        dense_df.unionByName(sparse_df)
    ).where("org_code IN ('0', 'X')")
    assert dict(
        collect_sorted_rows(result_df, "org_code", "adjusted_4hr")
    ) == pytest.approx({"0": 40, "X": 50}, abs=1e-8)


def test_forecast_beats_last_value_baseline_without_holdout_leakage(panel):
    monthly_df = provider_monthly(panel)
    result = to_pandas(forecast.attendance_forecast(monthly_df), "org_code", "date")
    series = to_pandas(monthly_df, "org_code", "date").total_attendances
    holdout_start = sorted(set(series.index.get_level_values("date")))[-3]
    is_training = series.index.get_level_values("date") < holdout_start
    history = (
        series[is_training]
        .groupby("org_code")
        .agg(["size", "last"])
        .query("size >= 12")
    )
    expected = series[~is_training].to_frame().join(history, how="inner")
    assert result.index.equals(expected.index)
    assert (result.actual == expected.total_attendances).all() and (
        result.baseline == expected["last"]
    ).all()
    assert (result.forecast - result.actual).abs().sum() < 0.5 * (
        result.baseline - result.actual
    ).abs().sum()

    perturbed_col = when(
        col("date") < holdout_start, col("total_attendances")
    ).otherwise(7)
    perturbed_result = to_pandas(
        forecast.attendance_forecast(
            monthly_df.withColumn("total_attendances", perturbed_col)
        ),
        "org_code",
        "date",
    )
    np.testing.assert_allclose(
        perturbed_result.forecast, result.forecast, rtol=1e-9, atol=1e-9
    )


def test_forecast_handles_edge_case_series(spark):
    series = {
        "IDLE": [0] * 27,
        "NEGATIVE": [-50] * 27,
        "TYPO": [1000] * 23 + [10_000] + [1000] * 3,
        "OPENED": [0] * 18 + [1000] * 9,
        "CLOSED": [1000] * 18 + [0] * 9,
        **{f"STEADY{n}": [1000] * 27 for n in range(20)},
    }
    rows = [
        (code, month(offset), value)
        for code, values in series.items()
        for offset, value in enumerate(values)
    ]
    monthly_df = table(
        spark, "org_code string, date date, total_attendances bigint", rows
    )
    result = to_pandas(forecast.attendance_forecast(monthly_df))
    assert len(result) == 3 * len(series) and (result.forecast >= 0).all()
    assert (result.forecast - result.actual.clip(lower=0)).abs().max() < 200


def test_imputation_beats_pooled_rate_baseline_without_holdout_leakage(panel):
    imputed_df = breaches.breach_imputation(panel)
    result = to_pandas(imputed_df, "row_id")
    high_volume = to_pandas(panel.where("att_type1 > 500"), "row_id")
    valid = high_volume[high_volume.over4hr_type1.between(1, high_volume.att_type1)]
    test = valid[valid.index % 10 == 0]
    training = valid[valid.index % 10 != 0]
    assert result[result.role == "test"].index.equals(test.index)
    assert result[result.role == "impute"].index.equals(
        high_volume[high_volume.over4hr_type1.fillna(0) == 0].index
    )
    assert result.estimate.between(0, result.att_type1).all()

    baseline = test.att_type1 * training.over4hr_type1.sum() / training.att_type1.sum()
    expected_ratio = (result.estimate - test.over4hr_type1).abs().sum() / (
        baseline - test.over4hr_type1
    ).abs().sum()
    assert (
        breaches.imputation_error(imputed_df).first().error_ratio
        == pytest.approx(expected_ratio)
        and expected_ratio < 0.4
    )

    is_test = expr("row_id % 10 = 0 AND over4hr_type1 BETWEEN 1 AND att_type1")
    perturbed_df = panel.withColumn(
        "over4hr_type1", when(is_test, 1).otherwise(col("over4hr_type1"))
    )
    perturbed_result_df = breaches.breach_imputation(
        perturbed_df.drop("total_over4hr", "type1_4hr_pct")
    )
    np.testing.assert_allclose(
        to_pandas(perturbed_result_df, "row_id").estimate, result.estimate, rtol=1e-8
    )


@pytest.mark.parametrize(
    "history, expected",
    [([], 0), ([make_return()], 250), ([make_return(), make_return(when=1)], 250)],
)
def test_imputation_with_minimal_history(spark, history, expected):
    incomplete_return = make_return(
        None, 9, over=None, org_name=None, wait_4_12hr_dta=-3, att_booked_type1=-1
    )
    (row,) = breaches.breach_imputation(
        make_panel(spark, *history, incomplete_return)
    ).collect()
    assert row.estimate == pytest.approx(expected, abs=1)


def test_imputation_lowers_rates_only_in_months_with_non_submissions(spark):
    returns_df = make_panel(
        spark,
        make_return(),
        make_return(when=1, over=0),
        make_return(when=1, over=None),
        make_return(None, 2, att=0, over=0),
    )
    rates_df = breaches.imputed_national_rates(
        breaches.breach_imputation(returns_df), national_monthly(returns_df)
    )
    assert collect_sorted_rows(rates_df) == [
        (month(0), 0, 0, 75.0, 75.0, 0.0),
        (month(1), 2, 500, 100.0, 75.0, 25.0),
        (month(2), 0, 0, None, None, None),
    ]


def test_classifier_meets_auc_threshold_without_holdout_leakage(
    spark, data_root, panel
):
    audits_df = read_table(spark, str(data_root / "sf0.01"), "return_audits")
    scores_df = under_reporting.under_reporting_classifier(panel, audits_df)
    result = to_pandas(scores_df, "row_id")
    assert (
        len(result) == panel.where("att_type1 > 0").count()
        and result.score.between(0, 1).all()
    )

    test = result[result.role == "test"].astype({"label": bool})
    pairwise_signs = np.sign(
        np.subtract.outer(
            test.score[test.label].to_numpy(), test.score[~test.label].to_numpy()
        )
    )
    expected_auc = (pairwise_signs.mean() + 1) / 2
    assert (
        under_reporting.under_reporting_quality(scores_df).first().roc_auc
        == pytest.approx(expected_auc)
        and expected_auc > 0.9
    )

    perturbed_df = audits_df.withColumn(
        "under_reported", expr("IF(row_id % 5 = 0, NOT under_reported, under_reported)")
    )
    perturbed_result = to_pandas(
        under_reporting.under_reporting_classifier(panel, perturbed_df), "row_id"
    )
    np.testing.assert_allclose(perturbed_result.score, result.score, rtol=1e-7)


def test_classifier_uses_latest_non_null_label_and_skips_training_on_single_label(
    spark,
):
    earlier = parse_utc_timestamp("2025-01-01")
    later = parse_utc_timestamp("2025-02-01")
    audit_rows = [
        (9, 1, earlier, True),
        (2, 1, later, True),
        (3, 1, later, False),
        (4, 1, later, None),
        (5, 99, later, True),
    ]
    returns_df = make_panel(
        spark,
        make_return(),
        make_return(over=0),
        make_return(over=None),
        make_return(att=0),
    )
    scores_df = under_reporting.under_reporting_classifier(
        returns_df, table(spark, INPUT_SCHEMAS["return_audits"], audit_rows)
    )
    assert collect_sorted_rows(scores_df.withColumn("score", F.round("score"))) == [
        (1, "train", False, 0),
        (2, "unlabelled", None, 1),
        (3, "unlabelled", None, 0),
    ]


def test_peer_clustering_converges_to_compact_clusters(panel):
    result = to_pandas(peers.cluster_providers(panel))
    features = result[list(peers.FEATURES)]
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(result.peer_group).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert (squared_distances.argmin(axis=1) + 1 == result.peer_group).mean() > 0.98
    assert (
        squared_distances[result.index, result.peer_group - 1].sum()
        < 0.4 * (scaled**2).to_numpy().sum()
    )


@pytest.mark.parametrize("overs, groups", [([250], 1), ([250, 250, 900], 2)])
def test_peer_clustering_with_constant_features_and_few_providers(spark, overs, groups):
    returns_df = make_panel(
        spark,
        *(
            make_return(f"P{n}", over=breach_count, wait_12hr_plus_dta=-4)
            for n, breach_count in enumerate(overs)
        ),
    )
    result = to_pandas(peers.cluster_providers(returns_df))
    assert result.peer_group.nunique() == groups and set(result.log_waits) == {0}


def test_injected_anomalies_are_detected_and_attributed_to_correct_measure(panel):
    # Inject synthetic extra-digit errors by multiplying selected values by 10.
    should_corrupt = expr("row_id % 97 = 0 AND emerg_adm_type1 > 500")
    original_values = to_pandas(panel.where(should_corrupt), "row_id").emerg_adm_type1
    corrupted_df = panel.withColumn(
        "emerg_adm_type1",
        col("emerg_adm_type1") * when(should_corrupt, 10).otherwise(1),
    )
    result = to_pandas(anomalies.score_return_anomalies(corrupted_df), "row_id")
    detected = result.loc[original_values.index].query(
        "is_anomaly and measure == 'emerg_adm_type1'"
    )
    assert len(result) == panel.count() and np.isfinite(result.score).all()
    assert len(detected) > 0.9 * len(original_values)
    assert (detected.usual / original_values[detected.index] - 1).abs().median() < 0.1
    assert result.drop(original_values.index).is_anomaly.mean() < 0.06


def test_short_history_falls_back_to_org_code_then_global_profile(spark):
    normal_returns = [
        make_return(f"P{n}", offset, att=800 + 20 * n)
        for n in range(30)
        for offset in range(6)
    ]
    # Inject a synthetic extra-digit error: 8200 instead of 820.
    renamed_provider = make_return("P1", 5, att=8200, org_name="RENAMED")
    new_provider = make_return(None, 5, org_name=None)
    result_df = anomalies.score_return_anomalies(
        make_panel(spark, renamed_provider, new_provider, *normal_returns)
    ).where("row_id <= 3")
    predictions = collect_sorted_rows(result_df, "row_id", "is_anomaly", "profile")
    assert predictions == [(1, True, "code"), (2, False, "all"), (3, False, "site")]
    assert result_df.where("row_id = 1").first().measure == "att_type1"


def test_all_models_are_published_with_quality_metrics(
    spark, data_root, panel, store, output
):
    publish_panel(store, panel)
    modelling.publish_models(
        store, read_table(spark, str(data_root / "sf0.01"), "return_audits"), output
    )
    metrics = to_pandas(output.read(modelling.MODEL_QUALITY), "model")
    for model, row in metrics.iterrows():
        assert row.n_predictions == output.read(model).count()
        assert (
            row.n_test
            == output.read(modelling.quality_table_name(model)).first().test_rows
            > 0
        )
        assert (
            row.value > 0.9 if row.metric == "auc" else row.value < 0.5 * row.baseline
        )
    forecasts = to_pandas(output.read("attendance_forecast"))
    assert metrics.value["attendance_forecast"] == pytest.approx(
        (forecasts.forecast - forecasts.actual).abs().mean()
    )
    assert len(metrics) == 3 and store.version(PANEL) == 1
