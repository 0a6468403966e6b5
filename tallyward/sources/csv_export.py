"""CSV exports for spreadsheets and dashboards: UTF-8, a header in every file, doubled quotes, nulls as empty cells.

An export is written to a staging folder and then replaces the previous export file by file. File names are stable
across runs, and other files in the target folder are left untouched.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyward.paths import HadoopPath
from tallyward.plans.concurrency import run_concurrently

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV is not splittable, so cap each file at a size that one task can read quickly.
_MAX_RECORDS_PER_FILE = 1_000_000
_PART_FILE_GLOB = "rows-[0-9][0-9][0-9][0-9][0-9]*.csv"
_STATUS_FILE = "_export.json"


class IncompleteExportError(LookupError):
    """Raised when a folder's export is missing or incomplete."""


def export_csv(rows: DataFrame, folder: str) -> None:
    """Write a table of any size as ``rows-NNNNN.csv`` files, replacing the folder's previous export.

    If the previous export had more part files, the extra ones are overwritten with header-only files.
    """
    target = HadoopPath(rows.sparkSession, folder)
    status_path = target / _STATUS_FILE
    with _stage_part_files(rows, target) as staged_parts:
        parts = [
            target / f"rows-{i:05d}.csv"
            for i in range(max(len(staged_parts), target.count(_PART_FILE_GLOB)))
        ]
        status_path.write_json({"complete": False})
        run_concurrently(
            rows.sparkSession,
            *(partial(src.rename_onto, dst) for src, dst in zip(staged_parts, parts)),
        )
    if len(parts) > len(staged_parts):
        with _stage_part_files(rows.limit(0), target) as (header_only_part,):
            header = header_only_part.read_bytes()
        for part in parts[len(staged_parts) :]:
            part.write_bytes(header)
    status_path.write_json({"complete": True})


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`export_csv` with the given schema. Empty strings are read as null."""
    status = (HadoopPath(spark, folder) / _STATUS_FILE).read_json()
    if not (status and status["complete"]):
        raise IncompleteExportError(f"{folder} holds no finished CSV export")
    return spark.read.csv(
        folder, schema, multiLine=True, pathGlobFilter=_PART_FILE_GLOB, **_CSV_OPTIONS
    )


def export_csv_file(rows: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write a table as one sorted file. Runs in a single task, so use it for small (monthly or top-k) tables."""
    target = HadoopPath(rows.sparkSession, path)
    with _stage_part_files(
        rows.repartition(1).sortWithinPartitions(*order), target.parent
    ) as (staged_part,):
        staged_part.rename_onto(target)


def read_csv_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`export_csv_file` with the given schema."""
    return spark.read.csv(path, schema, multiLine=True, **_CSV_OPTIONS)


@contextmanager
def _stage_part_files(
    rows: DataFrame, target: HadoopPath
) -> Iterator[list[HadoopPath]]:
    staging_dir = target.hidden_child().make_new_folder()
    try:
        rows.write.option("maxRecordsPerFile", _MAX_RECORDS_PER_FILE).csv(
            str(staging_dir), "append", **_CSV_OPTIONS
        )
        yield [staging_dir / name for name in staging_dir.names("part-*")]
    finally:
        staging_dir.remove()
