"""SparkSession helpers for the CLI and tests. The library itself works with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_COMMON_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Opening and listing files is much faster on local disk than on the remote storage that Spark's defaults assume.
_LOCAL_CONFIG = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
}


def build_session(
    app_name: str = "tallyward", master: str | None = None, **config: str
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_COMMON_CONFIG, **config}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_single_node(spark):
        cores = str(spark.sparkContext.defaultParallelism)
        for key, value in {
            **_LOCAL_CONFIG,
            "spark.sql.shuffle.partitions": cores,
        }.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    return spark


@contextmanager
def configured(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    """Override Spark config within a ``with`` block and restore the previous values on exit."""
    previous_config = {key: spark.conf.get(key, None) for key in config}
    for key, value in config.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_config.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_single_node(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all executors share this machine and its disks."""
    return spark.sparkContext.master.startswith("local")


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks per stage needed to fully utilise the cluster."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(int(shuffle_partitions), spark.sparkContext.defaultParallelism)
