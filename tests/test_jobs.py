import csv
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyward import Settings
from tallyward.jobs import (
    analyses,
    charts,
    dashboard,
    prepare,
    reports,
    screening,
    validate,
)
from tallyward.jobs.full_run import STAGES, FullRun, StageOrderError
from tallyward.jobs.tables import NATIONAL, PANEL, publish_panel, publish_tables
from tallyward.operators.validation import ValidationError
from tallyward.queries import whole_jobs
from tallyward.schema import INPUT_SCHEMAS
from tallyward.sources.csv_export import read_export
from tallyward.sources.store import MissingTableError, Store
from tallyward.sources.tables import table_path
from tests.builders import (
    make_csv_text,
    parse_utc_timestamp,
    make_return,
    add_sequential_ids,
    make_panel,
    table,
    write_files,
    write_input_tables,
)
from tests.comparing import collect_sorted_rows
from tests.plain_csv import read_archived_files, read_records


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def records_dir(sample_dir, tmp_path_factory):
    """Parse the archived files in Python and write them as a returns table for the SQL definitions to query."""
    records = read_records(read_archived_files(sample_dir))
    return_rows = (
        {
            **row,
            "source_file": row["file_name"],
            "received_at": parse_utc_timestamp("2025-01-01"),
        }
        for row in records
    )
    return write_input_tables(
        tmp_path_factory.mktemp("records"),
        monthly_returns=add_sequential_ids(return_rows, "row_id"),
        quoted_figures=pq.read_table(
            table_path(sample_dir, "quoted_figures")
        ).to_pylist(),
    )


@pytest.fixture(scope="module")
def sample_run(spark, sample_dir, tmp_path_factory):
    """Run the full pipeline on the archived files without interruption."""
    run = create_full_run(
        spark,
        tmp_path_factory.mktemp("run"),
        read_archived_files(sample_dir),
        sample_dir,
    )
    run.advance()
    return run


@pytest.fixture
def small_run(spark, tmp_path):
    files = {
        "a.csv": make_csv_text(
            make_return("RTF"),
            make_return("BBB", over=100),
            make_return("TOTAL", att=2000, over=350),
        )
    }
    figures = [
        (1, 1, "RTF", "focus_rank", 2.0),
        (2, 1, "RTF", "rows", 2.0),
        (3, 2, "BBB", "rows", 99.0),
    ]
    return create_full_run(
        spark,
        tmp_path,
        files,
        write_input_tables(tmp_path / "tables", quoted_figures=figures),
    )


def create_full_run(spark, folder, files, figures_dir):
    stores = (Store(spark, str(folder / name)) for name in ("store", "output"))
    return FullRun(
        write_files(folder / "drop", files),
        table_path(figures_dir, "quoted_figures"),
        *stores,
    )


def snapshot_files(folder):
    root = Path(str(folder).removeprefix("file:"))
    return {
        path.relative_to(root): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def test_ingest_audit_row_counts_reconcile(sample_run, sample_dir):
    files = read_archived_files(sample_dir)
    audit = sample_run.store.read("ingest_audit").first()
    assert (audit.files, audit.rows_loaded) == (len(files), len(read_records(files)))
    assert sample_run.store.read(PANEL).count() == audit.final_rows
    assert (
        sample_run.store.read(prepare.QUARANTINE_TABLE).count()
        == audit.rows_loaded - audit.final_rows
    )


def test_unknown_columns_are_preserved_in_panel_and_clean_csv(spark, sample_run):
    panel = sample_run.store.read(PANEL)
    assert dict(panel.dtypes)["Sites reporting"] == "bigint"
    assert panel.filter("`Sites reporting` > 0").count() > 0
    exported_df = read_export(
        spark, prepare.clean_csv_folder(sample_run.store), panel.schema
    )
    assert collect_sorted_rows(exported_df) == collect_sorted_rows(
        panel.replace("", None)
    )


def test_restarted_run_matches_uninterrupted_run_output_counts(
    spark, sample_run, sample_dir
):
    counts = collect_sorted_rows(whole_jobs.full_run_with_restart(spark, sample_dir))
    assert len(counts) == 12
    assert counts == collect_sorted_rows(sample_run.output_counts())


def test_reports_leave_store_unchanged(sample_run, output):
    before = snapshot_files(sample_run.store.root)
    reports.publish_reports(sample_run.store, output)
    assert snapshot_files(sample_run.store.root) == before


def test_dashboard_export_is_idempotent_and_sorted_by_month(sample_run, tmp_path):
    dashboard.publish_dashboard(sample_run.store, str(tmp_path))
    first_snapshot = snapshot_files(tmp_path)
    dashboard.publish_dashboard(sample_run.store, str(tmp_path))
    assert snapshot_files(tmp_path) == first_snapshot
    assert len(list(tmp_path.glob("[!.]*"))) == 5
    dates = [
        row["date"]
        for row in csv.DictReader(
            (tmp_path / "national_monthly.csv").read_text().splitlines()
        )
    ]
    assert dates == [
        str(date)
        for (date,) in collect_sorted_rows(sample_run.store.read(NATIONAL), "date")
    ]


def test_resume_reruns_failed_stage_and_skips_completed_stages(small_run, monkeypatch):
    original_publish = Store.publish

    def fail_on_waits_chart(store, name, *args, **kwargs):
        if name == charts.CHARTS["waits"]:
            raise OSError("made-up failure")
        original_publish(store, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Store, "publish", fail_on_waits_chart)
        small_run.run()
    assert small_run.finished() == ["prepare", "reports"]
    assert small_run.advance() == ["charts", "validate"]
    small_run.run()

    assert (
        small_run.advance(["prepare"], redo=True) == small_run.finished() == ["prepare"]
    )


def test_changed_settings_reset_progress_and_figure_mismatch_fails_run(small_run):
    small_run.advance(["prepare"])
    reconfigured_run = replace(small_run, settings=Settings(focus_code="BBB"))
    with pytest.raises(StageOrderError):
        reconfigured_run.advance(["reports"])
    for _ in range(2):
        with pytest.raises(
            ValidationError, match=r"rows \(figure 3\): expected 99.0, found 2.0"
        ):
            reconfigured_run.run()
    assert reconfigured_run.finished() == list(STAGES)


def test_validation_reports_failed_checks_and_stale_months_together(
    spark, store, output
):
    publish_tables(
        store,
        make_panel(
            spark,
            make_return(when=0),
            make_return(when=1),
            make_return(when=2, att=0, over=0),
        ),
    )
    publish_panel(
        store,
        make_panel(
            spark, make_return(when=0, over=1500), make_return(when=2, att=0, over=0)
        ),
    )
    with pytest.raises(ValidationError) as exc_info:
        validate.validate(
            store, table(spark, INPUT_SCHEMAS["quoted_figures"], []), output
        )
    assert [line.strip() for line in str(exc_info.value).splitlines()[1:]] == [
        "check breaches_exceed_att: expected 0.0, found 1.0",
        "national month 2023-04-01: differs from the panel",
        "national month 2023-05-01: differs from the panel",
    ]


def test_screening_ingests_valid_files_and_quarantines_rejected_files_unchanged(
    spark, store, tmp_path
):
    valid_csv = make_csv_text(
        make_return("RTF"), make_return("RTF"), make_return("TOTAL")
    )
    invalid_csv = make_csv_text(make_return(), make_return(over=1500))
    files = {
        "z first.csv": valid_csv,
        "a copy.csv": valid_csv,
        "bad.csv": invalid_csv,
        "bad again.csv": invalid_csv,
    }
    files |= {
        "empty.csv": "",
        "also empty.csv": "",
        "total.csv": make_csv_text(make_return("TOTAL")),
        "notes.txt": valid_csv,
    }
    arrival_rows = [
        (name, parse_utc_timestamp(f"2025-01-0{day}"))
        for day, name in enumerate(files, start=1)
    ]
    arrivals_df = table(spark, "file_name string, received_at timestamp", arrival_rows)
    landing_dir = write_files(tmp_path / "drop", files)
    quarantine_dir = tmp_path / "quarantine"
    before = snapshot_files(landing_dir)
    screening.screen_files(landing_dir, store, str(quarantine_dir), arrivals_df)

    summary = collect_sorted_rows(screening.summarize_screening(store))
    assert summary == [
        ("a copy.csv", "copy", 3, 2, 0, 0, 0),
        ("also empty.csv", "no_returns", 0, 0, 0, 0, 0),
        ("bad again.csv", "copy", 2, 2, 1, 0, 0),
        ("bad.csv", "impossible_values", 2, 2, 1, 0, 0),
        ("empty.csv", "no_returns", 0, 0, 0, 0, 0),
        ("total.csv", "no_returns", 1, 0, 0, 0, 0),
        ("z first.csv", "accepted", 3, 2, 0, 2, 2000),
    ]
    assert snapshot_files(quarantine_dir) == {
        Path(status, name): files[name].encode() for name, status, *_ in summary[:-1]
    }
    assert snapshot_files(landing_dir) == before and collect_sorted_rows(
        store.read(NATIONAL), "total_attendances"
    ) == [(2000,)]


def test_validation_on_empty_store_raises_missing_table_error(spark, store, output):
    with pytest.raises(MissingTableError, match="does not exist"):
        validate.validate(store, spark.range(0), output)
