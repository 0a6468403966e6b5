import pytest

from tallyward import Settings
from tallyward.operators import cleaning, intake
from tallyward.schema import FILE_HEADERS, MEASURE_COLUMNS, RATE
from tests.builders import (
    make_csv_text,
    make_return,
    month,
    make_panel,
    make_raw_returns,
    write_files,
)
from tests.comparing import collect_sorted_rows


def test_computes_rates_and_drops_rows_above_100_percent(spark):
    expected_rates = {
        (1000, 250): 75.0,
        (2000, 11): 99.4,
        (2000, 721): 64.0,
        (0, 0): None,
        (-10, 5): None,
        (None, None): None,
        (700, None): None,
        (100, 150): -50.0,
        (10000, -1): 100.0,
    }
    panel = make_panel(
        spark,
        *(
            make_return(att=att, over=over)
            for att, over in [*expected_rates, (100, -10)]
        ),
    )
    assert {
        (att, over): rate
        for att, over, rate in collect_sorted_rows(
            panel, "att_type1", "over4hr_type1", RATE
        )
    } == expected_rates


def test_only_unpadded_total_code_marks_summary_row(spark):
    panel = make_panel(
        spark,
        make_return("TOTAL"),
        make_return("Total"),
        make_return("TOTAL "),
        make_return(None),
    )
    assert collect_sorted_rows(panel, "row_id", "org_code") == [(3, "TOTAL"), (4, None)]


def test_totals_treat_nulls_as_zero_and_exclude_booked_patients(spark):
    panel = make_panel(
        spark,
        make_return(**dict.fromkeys(MEASURE_COLUMNS)),
        make_return(**dict.fromkeys(MEASURE_COLUMNS, 1)),
    )
    columns = (
        "total_attendances",
        "total_over4hr",
        "total_emerg_adm",
        "wait_12hr_plus_dta",
        "wait_4_12hr_dta",
    )
    assert collect_sorted_rows(panel, *columns) == [(0, 0, 0, 0, None), (3, 3, 4, 1, 1)]


def test_clean_panel_accepts_raw_file_headers(spark, tmp_path):
    headers = [*(f" {header}\t" for header in reversed(FILE_HEADERS)), "Beds (no.)"]
    folder = write_files(
        tmp_path,
        {
            "a.csv": make_csv_text(
                make_return(" aaa", **{"Beds (no.)": "7.0"}), headers=headers
            )
        },
    )
    panel = cleaning.clean_panel(spark.read.csv(folder, header=True))
    assert collect_sorted_rows(panel, "org_code", "date", RATE, "`Beds (no.)`") == [
        ("AAA", month(0), 75.0, 7)
    ]


def test_rejected_rows_preserve_raw_values_and_report_first_reason(spark):
    raw = make_raw_returns(
        spark,
        make_return("total", period=None),
        make_return("TOTAL ", period="TOTAL", over=-500),
        make_return(" a ", over=" -500"),
        make_return(),
    )
    assert collect_sorted_rows(
        cleaning.rejected_returns(raw), "row_id", "org_code", "over4hr_type1", "reason"
    ) == [
        (1, "total", "250", "summary_row"),
        (2, "TOTAL ", "-500", "undated"),
        (3, " a ", " -500", "rate_above_100"),
    ]
    assert collect_sorted_rows(intake.ingest_audit(raw)) == [(1, 4, 3, 1, 2, 1, 1)]


def test_file_total_check_uses_last_summary_row(spark):
    raw = make_raw_returns(
        spark,
        make_return(),
        make_return(),
        make_return("TOTAL", att=5),
        make_return(" total", att=2001, over="n/a"),
    )
    assert collect_sorted_rows(
        intake.file_total_check(raw), "measure", "stated", "summed", "difference"
    ) == [
        ("att_type1", 2001, 2000, 1),
        ("over4hr_type1", None, 500, None),
    ]


def test_reporting_gaps_ignore_months_with_no_returns(spark):
    panel = make_panel(
        spark,
        make_return("AAA", 0),
        make_return("AAA", 3),
        make_return(None, 1),
        make_return("BBB", 4),
    )
    assert collect_sorted_rows(intake.reporting_gaps(panel)) == [
        ("AAA", month(1), month(0), month(3))
    ]


@pytest.mark.parametrize(
    "bad", [{"focus_code": "rtf"}, {"summary_code": " TOTAL"}, {"fy_start_month": 13}]
)
def test_rejects_invalid_settings(bad):
    with pytest.raises(ValueError):
        Settings(**bad)
