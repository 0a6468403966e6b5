"""Check results against hand-calculated or published figures, independently of the SQL definitions."""

import pytest
from pyspark.errors import SparkRuntimeException

from tallyward.operators import national, providers, ranking, sensitivity, series
from tests.builders import make_return, month, make_panel, make_raw_returns, table
from tests.comparing import assert_same_rows, collect_sorted_rows

# England's published monthly four-hour rates and twelve-hour waits, April 2023 to March 2025.
RATES = [65.5, 65.0, 59.8, 60.6, 58.8, 57.3, 55.6, 55.0, 54.3, 55.1, 56.1, 60.6]
RATES += [60.1, 59.4, 60.2, 61.2, 62.2, 59.5, 57.7, 56.7, 55.0, 57.3, 58.0, 60.6]
WAITS = [
    26492,
    31498,
    26488,
    23396,
    27710,
    32228,
    43534,
    42503,
    43858,
    54312,
    44420,
    42972,
]
WAITS += [
    42078,
    42555,
    38106,
    36806,
    28494,
    38880,
    49616,
    45791,
    54207,
    61529,
    47623,
    46766,
]


def test_national_metrics_match_published_figures(spark):
    schema = "date date, national_4hr_pct double, wait_12hr_plus_dta bigint, total_attendances bigint"
    monthly_df = table(
        spark,
        schema,
        [(month(n), *metrics, 0) for n, metrics in enumerate(zip(RATES, WAITS))],
    )
    assert national.national_headline(monthly_df).first().mean_4hr == 58.82
    assert set(series.first_and_peak(monthly_df).first()) == {
        month(0),
        26492,
        month(21),
        61529,
    }
    assert set(series.best_worst_month(monthly_df).first()) == {
        month(0),
        65.5,
        month(8),
        54.3,
    }
    fiscal_years_df = national.fiscal_year_totals(monthly_df).drop("total_att")
    assert collect_sorted_rows(fiscal_years_df) == [
        ("2023-24", 58.6, 439_411),
        ("2024-25", 59.0, 532_451),
    ]
    trend = series.linear_trend(monthly_df).first()
    assert (round(trend.slope, 2), round(trend.intercept, 2)) == (946.78, 29_606.28)
    assert collect_sorted_rows(
        series.wait_threshold_series(monthly_df).filter("is_high"), "date"
    ) == [(month(n),) for n in (9, 20, 21)]


def test_benchmark_cards(spark):
    # The national rates are 80, 70 and 70, with a mean of 73.33.
    breaches_by_provider = {"AAA": (40, 400, 40), "BBB": (360, 200, 560)}
    panel_df = make_panel(
        spark,
        *(
            make_return(code, n, over=breaches)
            for code in breaches_by_provider
            for n, breaches in enumerate(breaches_by_provider[code])
        ),
    )
    assert_same_rows(
        ranking.provider_benchmark_cards(
            panel_df, national.national_monthly(panel_df)
        ).collect(),
        [
            ("AAA", "AAA HOSPITAL", 1, 3, 84.0, 10.7, 2, 2, month(0), month(1)),
            ("BBB", "BBB HOSPITAL", 2, 3, 188 / 3, -10.7, 1, 0, month(1), month(2)),
        ],
    )


def test_rename_split_ranks_same_provider_first_and_last(spark):
    panel_df = make_panel(
        spark,
        make_return(over=100, org_name="OLD"),
        make_return(when=1, over=500, org_name="NEW"),
        make_return("BBB"),
    )
    assert collect_sorted_rows(ranking.rename_split_impact(panel_df)) == [
        ("AAA", "NEW", 1, 50.0, 3, 2),
        ("AAA", "OLD", 1, 90.0, 1, 2),
    ]


def test_zero_breach_returns_inflate_provider_ranking(spark):
    panel_df = make_panel(
        spark,
        make_return(over=0),
        make_return(when=1, over=400),
        make_return("BBB"),
        make_return("CCC", over=0),
    )
    assert collect_sorted_rows(sensitivity.zero_breach_rank_shift(panel_df)) == [
        ("AAA", 1, 80.0, 2, 60.0, 2, 0),
        ("BBB", 0, 75.0, 3, 75.0, 1, -2),
        ("CCC", 1, 100.0, 1, None, None, None),
    ]


def test_wait_trend_uses_reported_months_not_elapsed_months(spark):
    panel_df = make_panel(
        spark,
        *(
            make_return(when=month_offset, wait_12hr_plus_dta=waits)
            for month_offset, waits in [(0, 10), (1, 40), (9, 40)]
        ),
    )
    trends_df = providers.provider_wait_trends(providers.provider_monthly(panel_df))
    assert_same_rows(trends_df.collect(), [("AAA", 3, 10, 40, month(1), 15.0, 15.0)])


def test_rate_change_drivers_decompose_drop_from_70_to_60(spark):
    returns = [
        make_return(over=200),
        make_return("SHUT", over=400),
        make_return(when=12, over=100),
        make_return("OPEN", 12, att=3000, over=1500),
    ]
    drivers_df = providers.rate_change_drivers(
        providers.provider_monthly(make_panel(spark, *returns, make_return(when=36)))
    )
    assert_same_rows(
        drivers_df.collect(),
        [
            ("2024-25", "AAA", 80.0, 90.0, 3.75, -3.75),
            ("2024-25", "OPEN", None, 50.0, 0.0, -15.0),
            ("2024-25", "SHUT", 60.0, None, 0.0, 5.0),
        ],
    )


def test_fractional_measures_contribute_to_totals_only_when_retained(spark):
    raw_df = make_raw_returns(
        spark,
        make_return(att=" 12.5", over="2.5e0"),
        make_return(att=50, over=10, att_other="12d"),
        make_return(over="-1.5"),
    )
    assert collect_sorted_rows(sensitivity.fractional_measure_impact(raw_df)) == [
        (month(0), 2, 1, 62.5, 12.5, 0.0, 0.0, 62.5, 12.5, 80.0, 1050, 99.0)
    ]


def test_extreme_breach_counts_rank_last_without_error(spark):
    panel_df = make_panel(
        spark,
        make_return(att=1, over=10**17),
        make_return("BBB"),
        make_return("CCC", att=1, over=2**63 - 1),
    )
    leaderboard_rows = collect_sorted_rows(
        ranking.leaderboard(ranking.provider_standings(panel_df)),
        "rank",
        "org_code",
        "mean_4hr",
    )
    assert_same_rows(
        leaderboard_rows,
        [(1, "BBB", 75.0), (2, "AAA", -1e19), (3, "CCC", -100 * 2.0**63)],
    )


def test_overflow_error_identifies_row_and_is_raised_only_for_final_total(spark):
    assert (
        make_panel(spark, make_return(att=2**63 - 1, att_type2=1, att_other=-5))
        .first()
        .total_attendances
        == 2**63 - 5
    )
    with pytest.raises(
        SparkRuntimeException,
        match='total_attendances does not fit.*"row_id":2,"org_code":"BBB"',
    ):
        make_panel(
            spark, make_return(), make_return("BBB", att=2**63 - 1, att_type2=1)
        ).collect()
