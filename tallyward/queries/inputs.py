"""Input loaders and setup helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.jobs.tables import publish_tables
from tallyward.operators import cleaning, focus
from tallyward.operators.national import national_monthly
from tallyward.operators.providers import provider_monthly
from tallyward.operators.ranking import provider_means, provider_standings
from tallyward.plans.lineage import scratch_folder
from tallyward.schema import RETURN_COLUMNS
from tallyward.sources.archive import extract_files
from tallyward.sources.store import Store
from tallyward.sources.tables import read_table


def read_returns_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw returns with their source file and arrival timestamp."""
    return read_table(spark, data_dir, "monthly_returns")


def read_raw_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw returns, selecting only ``row_id`` and the source columns."""
    return read_returns_with_metadata(spark, data_dir).select("row_id", *RETURN_COLUMNS)


def load_enriched_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.enrich_returns(read_raw_returns(spark, data_dir))


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_panel(read_raw_returns(spark, data_dir))


def load_panel_with_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_panel(read_returns_with_metadata(spark, data_dir))


def national(spark: SparkSession, data_dir: str) -> DataFrame:
    return national_monthly(panel(spark, data_dir))


def load_focus_and_national(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return focus.aggregate_focus_and_national(panel(spark, data_dir))


def load_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider_standings(panel(spark, data_dir))


def load_provider_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider_means(panel(spark, data_dir))


def provider_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider_monthly(panel(spark, data_dir))


def create_empty_store(spark: SparkSession) -> Store:
    return Store(spark, scratch_folder(spark, "store"))


def create_published_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a temporary store containing the panel, national and focus tables."""
    store = create_empty_store(spark)
    publish_tables(store, panel(spark, data_dir))
    return store


def create_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Extract all archived files to a temporary landing folder and return its path."""
    folder = scratch_folder(spark, "drop")
    extract_files(read_table(spark, data_dir, "return_files"), folder)
    return folder
