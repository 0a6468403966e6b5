import pytest
from pyspark.sql.functions import col, lit

from tallyward import Settings
from tallyward.operators import quality, ranking, validation
from tallyward.operators.cleaning import enrich_returns
from tallyward.operators.national import national_monthly
from tallyward.schema import INPUT_SCHEMAS
from tests.builders import make_return, make_panel, make_raw_returns, table
from tests.comparing import collect_sorted_rows


def build_enriched_returns(spark, *rows):
    return enrich_returns(make_raw_returns(spark, *rows))


def run_reconciliation(spark, figures):
    panel = make_panel(
        spark,
        make_return("RTF", over=250),
        make_return("BBB", over=100),
        make_return(None, att=0, over=0),
    )
    ranked = ranking.with_rank(ranking.provider_standings(panel))
    return validation.reconcile(
        table(spark, INPUT_SCHEMAS["quoted_figures"], figures),
        ranked,
        national_monthly(panel),
    )


def test_preparation_checks_apply_only_above_min_volume(spark):
    returns = build_enriched_returns(
        spark,
        make_return(att=500, over=0),
        make_return(att=501, over=0),
        make_return(att=500, over=300),
        make_return(over=501),
    )
    assert collect_sorted_rows(
        quality.flagged_returns(returns), "row_id", "check_name"
    ) == [(2, "zero_breach"), (4, "low_rate")]
    assert quality.flagged_returns(returns, Settings(min_volume=499)).count() == 4


def test_validation_counts_low_rates_at_any_volume(spark):
    counts = dict(
        collect_sorted_rows(
            validation.validation_counts(
                make_panel(spark, make_return(att=10, over=6))
            ),
            "check_name",
            "n",
        )
    )
    assert counts["pct_below_50"] == 1


def test_quality_summary_numbers_issues_and_formats_messages(spark):
    returns = build_enriched_returns(
        spark,
        make_return(att=0, over=0),
        make_return(att=1_234_000, over=0),
        make_return(when=4, att=567, over=0),
    )
    assert collect_sorted_rows(
        quality.quality_summary(returns), "issue_no", "message"
    ) == [
        (1, "Missing values in type1_4hr_pct: 1 rows"),
        (
            2,
            "Zero-breach non-submissions: 2 trust-months (1,234,567 attendances) reporting an implausible 100%",
        ),
    ]


def test_zero_breach_months_are_listed_alphabetically(spark):
    returns = build_enriched_returns(
        spark,
        *(make_return(when=month_offset, over=0) for month_offset in (1, 4, 4, 12)),
    )
    assert collect_sorted_rows(quality.check_zero_breach(returns)) == [
        (4, 4000, "Apr 2024, Aug 2023, May 2023")
    ]


def test_valid_returns_have_no_quality_issues(spark):
    reports = quality.quality_reports(build_enriched_returns(spark, make_return()))
    assert collect_sorted_rows(reports["quality_summary"]) == []
    assert collect_sorted_rows(reports["check_zero_breach"]) == [(0, 0, "")]
    assert (
        collect_sorted_rows(reports["quality_check_counts"], "n_rows", "pct")
        == [(0, 0.0)] * 12
    )


def test_count_checks_accepts_custom_checks(spark):
    checks = {"huge": col("att_type1") > 10**6}
    assert collect_sorted_rows(
        quality.count_checks(
            build_enriched_returns(spark, make_return(), make_return(att=10**7)), checks
        )
    ) == [(1, "huge", 1, 50.0)]


def test_quality_gate_accepts_valid_panel(spark):
    validation.enforce_quality_gate(
        validation.quality_gate(
            make_panel(spark, make_return(), make_return(att=None, over=None))
        )
    )


def test_quality_gate_reports_every_failed_check(spark):
    with pytest.raises(validation.ValidationError) as exc_info:
        validation.enforce_quality_gate(
            validation.quality_gate(
                make_panel(
                    spark, make_return(att=10000, over=-1), make_return(over=1500)
                )
            )
        )
    assert "negative_values: 1 rows" in str(exc_info.value)
    assert "breaches_exceed_att: 1 rows" in str(exc_info.value)
    assert "pct_above_100" not in str(exc_info.value)


def test_reconciliation_is_enforced_per_report(spark):
    matching = {
        "rows": 3,
        "providers": 3,
        "nat_4hr": 82.5,
        "focus_4hr": 75.00007,
        "focus_rank": 2,
        "ranked_orgs": 2,
    }
    mismatched = {
        "rows": None,
        "providers": float("nan"),
        "nat_4hr": float("inf"),
        "focus_4hr": 75.0001,
        "beds": 1,
    }
    figures = [(10 + n, 1, "RTF", *figure) for n, figure in enumerate(matching.items())]
    figures += [
        (20 + n, 2, "RTF", *figure)
        for n, figure in enumerate([*mismatched.items(), ("focus_rank", 2)])
    ]
    results_df = run_reconciliation(spark, figures)

    validation.enforce_reconciliation(results_df, 1)
    with pytest.raises(validation.ValidationError) as exc_info:
        validation.enforce_reconciliation(results_df, 2)
    assert [line.split()[0] for line in str(exc_info.value).splitlines()[1:]] == sorted(
        mismatched
    )


def test_validation_error_exposes_all_failures_when_message_is_truncated(spark):
    results_df = spark.range(10_005).withColumn("passed", lit(False))
    with pytest.raises(validation.ValidationError, match="and 5 more") as exc_info:
        validation.raise_on_failures(results_df, "the check", col("id").cast("string"))
    assert exc_info.value.failures.count() == 10_005
