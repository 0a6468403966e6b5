import json

import pytest

from tallyward.cli import main
from tallyward.jobs.tables import publish_tables
from tallyward.queries import build_catalogue
from tallyward.schema import FILE_HEADERS
from tallyward.sources.tables import table_path
from tests.builders import (
    make_csv_text,
    make_return,
    make_panel,
    write_files,
    write_input_tables,
)
from tests.comparing import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_end_to_end_ingest_update_and_validation_failure(tmp_path, capsys):
    store_args = ["--store", str(tmp_path / "store")]
    output_args = ["--output", str(tmp_path / "output")]
    focus_args = ["--focus-code", "BBB"]
    input_dir = write_files(
        tmp_path / "drop",
        {"a.csv": make_csv_text(make_return("AAA", over=0), make_return("BBB"))},
    )
    tables_dir = write_input_tables(
        tmp_path / "tables",
        monthly_returns=[make_return("BBB", 1, att=30, over=3, row_id=1)],
        return_revisions=[make_return("BBB", 0, att=4000, revision_id=1)],
        quoted_figures=[(1, 1, "BBB", "focus_rank", 1.0)],
    )

    assert main(["prepare", "--input", input_dir, *store_args, *focus_args]) == 0
    assert "Zero-breach non-submissions: 1 trust-months" in capsys.readouterr().out
    assert (
        main(
            [
                "load",
                "--returns",
                table_path(tables_dir, "monthly_returns"),
                "--load-name",
                "may",
                *store_args,
                *focus_args,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "revise",
                "--revisions",
                table_path(tables_dir, "return_revisions"),
                *store_args,
                *focus_args,
            ]
        )
        == 0
    )
    assert main(["compact", *store_args]) == 0
    assert "panel/_data/write_id=" in capsys.readouterr().out
    assert main(["sql", "SELECT sum(att_type1) FROM focus", *store_args]) == 0
    assert "4030" in capsys.readouterr().out
    assert (
        main(
            [
                "validate",
                "--figures",
                table_path(tables_dir, "quoted_figures"),
                *store_args,
                *output_args,
                *focus_args,
            ]
        )
        == 1
    )
    assert "focus_rank (figure 1): expected 1.0, found 2.0" in capsys.readouterr().err


def test_rerun_skips_completed_stages_and_other_commands_reuse_store(tmp_path, capsys):
    path_args = [
        "--store",
        str(tmp_path / "store"),
        "--output",
        str(tmp_path / "output"),
    ]
    input_dir = write_files(
        tmp_path / "drop",
        {
            "a.csv": make_csv_text(
                make_return("RTF", 0), make_return("RTF", 2), make_return("BBB", 1)
            )
        },
    )
    figures_path = table_path(write_input_tables(tmp_path / "tables"), "quoted_figures")
    for expect_reports in (True, False):
        assert (
            main(["run", "--input", input_dir, "--figures", figures_path, *path_args])
            == 0
        )
        assert ("national_trend" in capsys.readouterr().out) == expect_reports
    for command in (["charts"], ["dashboard"], ["analyse", "reporting_gaps"]):
        assert main([*command, *path_args]) == 0
    assert "RTF|2023-05-01" in capsys.readouterr().out
    assert (tmp_path / "output" / "bi_extract.csv").exists()


def test_missing_store_fails_without_traceback(tmp_path, capsys):
    assert (
        main(
            [
                "reports",
                "--store",
                str(tmp_path / "nowhere"),
                "--output",
                str(tmp_path / "output"),
            ]
        )
        == 1
    )
    assert "cannot read table 'panel'" in capsys.readouterr().err


def test_query_command_saves_result(data_root, store):
    assert (
        main(
            [
                "query",
                "national_headline",
                "--data",
                str(data_root / "sf0.001"),
                "--save-to",
                str(store.root),
            ]
        )
        == 0
    )
    assert store.read("national_headline").count() == 1


def test_queries_command_lists_all_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        list(descriptions) == list(build_catalogue())
        and "None" not in descriptions.values()
    )


def test_validate_reports_every_mismatch_in_large_figures_file(
    store, output, tmp_path, capsys
):
    path_args = ["--store", str(store.root), "--output", str(output.root)]
    publish_tables(store, make_panel(store.spark, make_return("RTF")))
    figures = (
        json.dumps({"figure_id": n, "org_code": "RTF", "metric": "rows", "expected": 2})
        for n in range(10_050)
    )
    write_files(tmp_path, {"figures.json": "\n".join(figures)})
    assert (
        main(["validate", "--figures", str(tmp_path / "figures.json"), *path_args]) == 1
    )
    assert (
        capsys.readouterr().err.count("expected 2.0, found 1.0")
        == output.read("failures").count()
        == 10_050
    )


def test_preserves_fractional_measures_and_saves_untruncated_result(
    store, output, tmp_path
):
    long_name = "X\n" * 200 + "X"
    returns = make_return(
        "RTF", att=1000.5, over=0, org_name=long_name, Beds="2.5"
    ), make_return(att="1.25E+01")
    input_dir = write_files(
        tmp_path / "drop",
        {"a.csv": make_csv_text(*returns, headers=[*FILE_HEADERS, "Beds"])},
    )
    assert (
        main(
            [
                "prepare",
                "--input",
                input_dir,
                "--store",
                str(store.root),
                "--fractional-measures",
            ]
        )
        == 0
    )
    save_args = ["--store", str(store.root), "--save-to", str(output.root)]
    assert (
        main(["sql", "SELECT org_name, total_attendances, Beds FROM focus", *save_args])
        == 0
    )
    assert collect_sorted_rows(output.read("result")) == [(long_name, 1000.5, 2.5)]
    assert (
        main(["sql", "INSERT OVERWRITE national SELECT * FROM national", *save_args])
        == 1
    )


def test_models_report_error_ratio_on_screened_store(tmp_path, capsys):
    store_args = ["--store", str(tmp_path / "store")]
    output_args = ["--output", str(tmp_path / "output")]
    input_dir = write_files(
        tmp_path / "drop",
        {
            "a.csv": make_csv_text(
                *(make_return(when=n) for n in range(20)), make_return("BBB", over=0)
            )
        },
    )
    assert (
        main(
            [
                "screen",
                "--input",
                input_dir,
                "--quarantine",
                str(tmp_path / "refused"),
                *store_args,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "analyse",
                "attendance_forecast",
                "breach_imputation",
                *store_args,
                *output_args,
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert stdout.count("error_ratio") == 2 and "impute" in stdout
    audits_path = table_path(write_input_tables(tmp_path / "tables"), "return_audits")
    assert main(["models", "--audits", audits_path, *store_args, *output_args]) == 1
    assert "audits name returns by row_id" in capsys.readouterr().err
