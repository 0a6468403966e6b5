"""Read the Parquet input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.schema import INPUT_SCHEMAS


def read_input(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Read a Parquet file or folder with the table's schema from ``INPUT_SCHEMAS``."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(path)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_input(spark, table_name, table_path(data_dir, table_name))
