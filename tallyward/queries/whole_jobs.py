"""Queries that run jobs end to end, from inputs to stored outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyward.jobs import charts, dashboard, prepare, reports, screening, validate
from tallyward.jobs.full_run import FullRun
from tallyward.jobs.tables import FOCUS, NATIONAL, PANEL
from tallyward.plans.joins import join_months
from tallyward.plans.lineage import scratch_folder
from tallyward.queries import inputs
from tallyward.sources.tables import read_table, table_path


def prepare_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the archived CSV files and return the national monthly table with panel and focus row counts."""
    store = inputs.create_empty_store(spark)
    prepare.prepare_returns(inputs.create_landing_folder(spark, data_dir), store)
    months = store.read(NATIONAL)
    for table in (PANEL, FOCUS):
        counts = (
            store.read(table).groupBy("date").agg(count("*").alias(f"{table}_rows"))
        )
        months = join_months(months, counts).fillna(0, subset=[f"{table}_rows"])
    return months


def file_screening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid archived files, quarantine the rest, and summarise each file's status and stored data."""
    store = inputs.create_empty_store(spark)
    archived_files = read_table(spark, data_dir, "return_files")
    screening.screen_files(
        inputs.create_landing_folder(spark, data_dir),
        store,
        scratch_folder(spark, "quarantine"),
        archived_files,
    )
    return screening.summarize_screening(store)


def sql_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six standard reports from the stored tables and return all their metrics."""
    output = inputs.create_empty_store(spark)
    reports.publish_reports(inputs.create_published_store(spark, data_dir), output)
    return reports.read_report_figures(output)


def validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored tables, reconcile the focus provider's figures and return all pass/fail results."""
    output = inputs.create_empty_store(spark)
    figures = read_table(spark, data_dir, "quoted_figures")
    validate.publish_validation(
        inputs.create_published_store(spark, data_dir), figures, output
    )
    return output.read(validate.VERDICTS)


def chart_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four chart datasets and return each data point with its reference line and highlight."""
    output = inputs.create_empty_store(spark)
    charts.publish_chart_feeds(inputs.create_published_store(spark, data_dir), output)
    return charts.read_chart_points(output)


def dashboard_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's CSV files from the stored tables and return all displayed values."""
    store = inputs.create_published_store(spark, data_dir)
    return dashboard.publish_dashboard(store, scratch_folder(spark, "dashboard"))


def full_run_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the archived files, stopping and resuming after the reports, and return output row counts."""
    run = FullRun(
        input_folder=inputs.create_landing_folder(spark, data_dir),
        figures_path=table_path(data_dir, "quoted_figures"),
        store=inputs.create_empty_store(spark),
        output=inputs.create_empty_store(spark),
    )
    run.advance(["prepare", "reports"])
    run.advance()
    return run.output_counts()
