"""Test the most error-prone reporting rules, each with a minimal dataset."""

import pytest

from tallyward import Settings
from tallyward.operators import (
    breakdowns,
    focus,
    identity,
    league,
    national,
    providers,
    ranking,
    sensitivity,
    series,
)
from tests.builders import make_return, month, make_panel
from tests.comparing import collect_sorted_rows


def build_national_monthly(spark, *records):
    return national.national_monthly(make_panel(spark, *records))


def build_entity_ranking(panel):
    return ranking.entity_ranking(ranking.with_rank(ranking.provider_standings(panel)))


def test_monthly_rate_is_pooled_but_headline_is_unweighted_mean_of_months(spark):
    monthly_df = build_national_monthly(
        spark,
        make_return(att=9000, over=900),
        make_return(att=1000, over=None),
        make_return(when=1, att=10, over=5),
    )
    assert collect_sorted_rows(monthly_df, "date", "national_4hr_pct") == [
        (month(0), 91.0),
        (month(1), 50.0),
    ]
    assert collect_sorted_rows(national.national_headline(monthly_df)) == [
        (2, 5005, 70.5, 24.5)
    ]


def test_ties_are_broken_by_earliest_month(spark):
    monthly_df = build_national_monthly(
        spark,
        *(
            make_return(when=n, over=100 * (n % 2), wait_12hr_plus_dta=n % 2)
            for n in range(4)
        )
    )
    assert collect_sorted_rows(series.best_worst_month(monthly_df)) == [
        (month(0), 100.0, month(1), 90.0)
    ]
    assert collect_sorted_rows(series.first_and_peak(monthly_df)) == [
        (month(0), 0, month(1), 1)
    ]


def test_linear_trend_uses_row_position_not_calendar_time(spark):
    monthly_df = build_national_monthly(
        spark,
        *(
            make_return(when=offset, wait_12hr_plus_dta=n)
            for offset, n in ((0, 10), (1, 20), (5, 30))
        )
    )
    assert collect_sorted_rows(series.linear_trend(monthly_df), "slope", "fitted") == [
        (10, 10),
        (10, 20),
        (10, 30),
    ]


def test_linear_trend_is_null_for_single_month(spark):
    assert collect_sorted_rows(
        series.linear_trend(build_national_monthly(spark, make_return())),
        "slope",
        "intercept",
        "fitted",
    ) == [(None,) * 3]


def test_target_gap_handles_above_target_and_null_rates(spark):
    gaps_df = series.target_gap_series(
        build_national_monthly(
            spark, make_return(over=23), make_return(when=1, att=0, over=0)
        )
    )
    assert collect_sorted_rows(gaps_df, "capped_pct", "shortfall", "signed_gap") == [
        (95.0, 0.0, -2.7),
        (None, None, None),
    ]


def test_financial_year_start_month_is_configurable(spark):
    yearly_df = national.fiscal_year_totals(
        build_national_monthly(spark, make_return(when=2), make_return(when=3)),
        Settings(fy_start_month=7),
    )
    assert collect_sorted_rows(yearly_df, "financial_year", "total_att") == [
        ("2022-23", 1000),
        ("2023-24", 1000),
    ]


def test_tie_with_national_rate_counts_as_below_overall_but_outperforming_monthly(
    spark,
):
    panel = make_panel(spark, make_return("RTF"))
    focus_df = focus.entity_subset(panel)
    national_df = national.national_monthly(panel)
    assert collect_sorted_rows(
        focus.entity_vs_national(focus_df, national_df), "gap", "direction"
    ) == [(0.0, "below")]
    assert collect_sorted_rows(
        focus.entity_vs_national_monthly(focus_df, national_df), "gap", "outperforms"
    ) == [(0.0, True)]


def test_focus_provider_with_null_rate_is_compared_but_not_ranked(spark):
    panel = make_panel(spark, make_return("RTF", att=0, over=0), make_return("BBB"))
    focus_df = focus.entity_subset(panel)
    national_df = national.national_monthly(panel)
    assert collect_sorted_rows(focus.entity_vs_national(focus_df, national_df)) == [
        ("RTF", 0, None, 75.0, None, "below")
    ]
    assert (
        collect_sorted_rows(
            ranking.entity_rank_card(ranking.provider_standings(panel), national_df)
        )
        == []
    )


def test_renamed_provider_is_split_in_league_table_but_not_in_ranking(spark):
    renamed_returns = (
        make_return("AAA", offset, org_name="OLD" if offset < 12 else "NEW")
        for offset in range(24)
    )
    panel = make_panel(
        spark,
        *renamed_returns,
        *(make_return("B17", n) for n in range(17)),
        *(make_return("B18", n) for n in range(18))
    )
    assert collect_sorted_rows(league.top_entities(panel), "org_code") == [("B18",)]
    by_code_df = league.top_entities(panel, group_by=["org_code"])
    assert collect_sorted_rows(by_code_df, "position", "org_code") == [
        (1, "AAA"),
        (2, "B18"),
    ]
    assert collect_sorted_rows(
        build_entity_ranking(panel), "rank", "org_name", "months"
    )[0] == (1, "NEW", 24)


@pytest.mark.parametrize("code, rank", [("", 1), ("A", 2), ("Z", 3), ("É", 4)])
def test_equal_means_rank_by_code_with_nulls_last(spark, code, rank):
    # With doubles, 0.1 + 0.2 + 0.3 depends on summation order; with integer tenths, all five means are equal.
    breaches_by_code = {
        "Z": (999, 998, 997),
        None: (998,),
        "É": (997, 998, 999),
        "A": (998, 998),
        "": (999, 997),
    }
    panel = make_panel(
        spark,
        *(
            make_return(org_code, over=count)
            for org_code, counts in breaches_by_code.items()
            for count in counts
        )
    )
    assert (
        dict(collect_sorted_rows(build_entity_ranking(panel), "org_code", "rank"))[code]
        == rank
    )
    assert collect_sorted_rows(
        ranking.compute_provider_rank(ranking.provider_standings(panel), code)
    ) == [(rank,)]


def test_latest_name_skips_nulls_and_breaks_ties_by_load_order(spark):
    names = [(1, "ZULU"), (1, "ALPHA"), (2, None), (0, "OLD")]
    panel = make_panel(
        spark, *(make_return(None, offset, org_name=name) for offset, name in names)
    )
    assert collect_sorted_rows(ranking.latest_name(panel)) == [(None, "ZULU", month(1))]


def test_non_submissions_inflate_national_and_provider_performance(spark):
    panel = make_panel(
        spark,
        make_return("RTF", over=200),
        make_return("BBB", over=0),
        make_return("BBB", over=300),
    )
    assert collect_sorted_rows(sensitivity.zero_breach_sensitivity(panel)) == [
        (1, 83.3, 75.0, 8.3, 2, 1)
    ]


def test_subtotals_and_null_regions_are_not_ranked(spark):
    panel = make_panel(
        spark,
        *(
            make_return(att=500, parent_org=region)
            for region in ("Subtotal", None, "", "North")
        )
    )
    assert collect_sorted_rows(
        breakdowns.regional_performance(panel), "position", "region"
    ) == [(1, ""), (2, "NORTH")]


def test_provider_series_use_calendar_time_across_missing_months(spark):
    monthly_df = providers.provider_monthly(
        make_panel(
            spark, *(make_return(when=offset, over=600) for offset in (0, 1, 3, 12, 36))
        )
    )
    spells_df = providers.low_performance_spells(monthly_df)
    assert collect_sorted_rows(spells_df, "start_date", "months")[:2] == [
        (month(0), 2),
        (month(3), 1),
    ]
    assert [
        n
        for _, n in collect_sorted_rows(
            providers.rolling_year_performance(monthly_df), "date", "months"
        )
    ] == [1, 2, 3, 3, 1]
    assert collect_sorted_rows(
        providers.provider_year_on_year(monthly_df), "financial_year", "att_change"
    ) == [
        ("2023-24", None),
        ("2024-25", -2000),
        ("2026-27", None),
    ]
    assert [
        n
        for _, n in collect_sorted_rows(
            league.monthly_league_table(monthly_df), "date", "previous_rank"
        )
    ][:3] == [None, 1, None]


def test_reverting_to_previous_name_starts_new_validity_period(spark):
    names = {0: "A", 2: "A", 3: "B", 4: "A"}
    panel = make_panel(
        spark,
        *(make_return(when=offset, org_name=name) for offset, name in names.items())
    )
    assert collect_sorted_rows(
        identity.provider_name_history(panel),
        "valid_from",
        "valid_to",
        "org_name",
        "months",
    ) == [
        (month(0), month(3), "A", 2),
        (month(3), month(4), "B", 1),
        (month(4), None, "A", 1),
    ]
