"""Temporary tables for the intermediate results of multi-step operators."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyward.paths import HadoopPath
from tallyward.plans.lineage import get_checkpoint_dir
from tallyward.session import configured

# Every step is materialized as a table, so its shuffle files can be deleted without waiting for garbage collection.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


class Workspace:
    """A folder below ``spark.checkpoint.dir``. What is written there survives the loss of any executor."""

    def __init__(self, folder: HadoopPath) -> None:
        self._folder = folder

    def new_path(self) -> str:
        return str(self._folder / uuid.uuid4().hex)

    def table(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Eagerly materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = self.new_path()
        df.write.partitionBy(*partition_by).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Create a workspace that is deleted, along with all its tables, when the ``with`` block exits."""
    folder = (
        HadoopPath(spark, get_checkpoint_dir(spark)) / f"{purpose}-{uuid.uuid4().hex}"
    ).make_new_folder()
    try:
        with configured(spark, _STEP_SETTINGS):
            yield Workspace(folder)
    finally:
        folder.remove()
