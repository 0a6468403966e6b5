"""File ingestion, table storage and export queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyward.jobs import own_sql
from tallyward.jobs.tables import PANEL, TABLES, publish_tables
from tallyward.operators import intake, national
from tallyward.plans.lineage import scratch_folder
from tallyward.plans.shapes import union_by_name
from tallyward.queries import inputs
from tallyward.schema import KEY_METRICS
from tallyward.sources import csv_folder, figures
from tallyward.sources.csv_export import (
    export_csv,
    export_csv_file,
    read_csv_file,
    read_export,
)
from tallyward.sources.tables import read_table

BELOW_NATIONAL_RATE_SQL = """
    SELECT row_id, org_code, org_name, date, type1_4hr_pct, national_4hr_pct
    FROM panel JOIN national USING (date)
    WHERE type1_4hr_pct < national_4hr_pct
"""


def csv_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the archived files to a folder and read all records as strings, aligned by header name."""
    records = csv_folder.csv_folder_scan(
        spark, inputs.create_landing_folder(spark, data_dir)
    )
    return records.drop("record_no", csv_folder.UNKNOWN_CELLS)


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each archived CSV file's header and the expected header."""
    return csv_folder.header_drift_report(_read_archived_files(spark, data_dir))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived CSV files that duplicate an earlier file and would be double-counted in reports."""
    return intake.duplicate_files(_read_archived_files(spark, data_dir))


def standardise_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the raw headers of each archived CSV file to standard column names."""
    return csv_folder.header_columns(_read_archived_files(spark, data_dir))


def union_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the loaded returns, revisions and archived file records by column name."""
    records = csv_folder.parse_file_records(_read_archived_files(spark, data_dir)).drop(
        csv_folder.UNKNOWN_CELLS
    )
    revisions = read_table(spark, data_dir, "return_revisions").drop("submitted_at")
    return union_by_name([inputs.read_raw_returns(spark, data_dir), revisions, records])


def table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the three published tables and return their monthly row counts and attendances."""
    store = inputs.create_published_store(spark, data_dir)
    publish_tables(store, store.read(PANEL))
    return union_by_name(
        spark.table(name)
        .groupBy(lit(name).alias("table_name"), "date")
        .agg(
            count("*").alias("n_rows"),
            F.sum("total_attendances").alias("total_attendances"),
        )
        for name in TABLES
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the panel and read back only the columns that validation needs."""
    store = inputs.create_empty_store(spark)
    store.publish(PANEL, inputs.panel(spark, data_dir))
    return store.read(PANEL, ["row_id", "date", "org_code", "org_name", *KEY_METRICS])


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the panel as CSV and read it back with the same schema."""
    panel = inputs.panel(spark, data_dir)
    folder = scratch_folder(spark, "export")
    export_csv(panel, folder)
    return read_export(spark, folder, panel.schema)


def labelled_month_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the national table with month labels and a sort order to a single CSV file and read it back."""
    return _round_trip_csv(
        national.labelled_month_extract(inputs.national(spark, data_dir))
    )


def bi_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard's narrow monthly table to a single CSV file and read it back."""
    return _round_trip_csv(national.bi_extract(inputs.national(spark, data_dir)))


def quoted_figures_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the quoted figures as CSV and JSON, then load both with the reader used for validation."""
    quoted_figures = read_table(spark, data_dir, "quoted_figures")
    folder = scratch_folder(spark, "figures")
    for file_format in figures.FORMATS:
        figures.export_figures(quoted_figures, f"{folder}/{file_format}", file_format)
    return union_by_name(
        figures.read_figures(spark, f"{folder}/{file_format}").select(
            lit(file_format).alias("format"), "*"
        )
        for file_format in figures.FORMATS
    )


def sql_result_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the stored tables with SQL for returns below the national rate and save the full result."""
    output = inputs.create_empty_store(spark)
    own_sql.save_result(
        inputs.create_published_store(spark, data_dir), BELOW_NATIONAL_RATE_SQL, output
    )
    return output.read(own_sql.RESULT_TABLE)


def _read_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_folder.filter_csv_files(read_table(spark, data_dir, "return_files"))


def _round_trip_csv(df: DataFrame) -> DataFrame:
    path = f"{scratch_folder(df.sparkSession, 'extract')}/extract.csv"
    export_csv_file(df, path, ["sort_order"])
    return read_csv_file(df.sparkSession, path, df.schema)
