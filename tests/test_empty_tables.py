"""Check that every query runs on empty input tables and returns only its fixed summary rows."""

import pytest

from tallyward.queries import build_catalogue
from tests.builders import write_input_tables

EMPTY_INPUT_ROW_COUNTS = {
    "best_worst_month": 1,
    "check_breaches_exceed": 1,
    "check_missing": 4,
    "check_negative": 3,
    "check_rate_outliers": 2,
    "check_zero_activity": 1,
    "check_zero_breach": 1,
    "coercion_losses": 18,
    "coverage_summary": 2,
    "dashboard_feed_job": 3,
    "first_and_peak": 1,
    "full_run_with_restart": 12,
    "ingest_audit": 1,
    "kpi_cards": 1,
    "model_quality_job": 3,
    "national_headline": 1,
    "quality_check_counts": 12,
    "quality_gate": 3,
    "region_month_rollup": 1,
    "validation_counts": 7,
    "validation_job": 7,
    "zero_breach_sensitivity": 1,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", build_catalogue())
def test_query_handles_empty_input(spark, empty_dir, name):
    assert len(
        build_catalogue()[name](spark, empty_dir).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
