"""Checkpoint and stage intermediate results on shared storage, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyward.paths import HadoopPath
from tallyward.session import is_single_node

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not is_single_node(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        local_dir = (
            HadoopPath(spark, Path(tempfile.gettempdir()).as_uri())
            / f"tallyward-{uuid.uuid4().hex}"
        )
        local_dir.make_temporary_folder()
        folder = str(local_dir)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage that is deleted on application exit."""
    folder = _make_unique_path(spark, purpose)
    folder.make_temporary_folder()
    return str(folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate their lineage, preserving partitioning and order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``rows`` as a temporary Parquet table. Use for large results that benefit from column pruning."""
    return _materialise_as_parquet(
        rows, scratch_folder(rows.sparkSession, purpose), rows.sparkSession
    )


@contextmanager
def staged(
    rows: DataFrame, purpose: str, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like :func:`stage`, but scoped to a ``with`` block. Pass ``reader`` to read the table in another session."""
    folder = _make_unique_path(rows.sparkSession, purpose).make_new_folder()
    try:
        yield _materialise_as_parquet(rows, str(folder), reader or rows.sparkSession)
    finally:
        folder.remove()


def _make_unique_path(spark: SparkSession, purpose: str) -> HadoopPath:
    return (
        HadoopPath(spark, get_checkpoint_dir(spark)) / f"{purpose}-{uuid.uuid4().hex}"
    )


def _materialise_as_parquet(
    rows: DataFrame, folder: str, reader: SparkSession
) -> DataFrame:
    rows.write.parquet(folder, mode="append")
    return reader.read.schema(rows.schema).parquet(folder)
