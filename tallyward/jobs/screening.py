"""Validate each file in a landing folder so that only valid files are loaded into the stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from tallyward.jobs.prepare import with_unknown_measures
from tallyward.jobs.tables import PANEL, repartition_by_month, publish_tables
from tallyward.operators import cleaning, intake, validation
from tallyward.plans.concurrency import run_concurrently
from tallyward.plans.joins import salted_join
from tallyward.plans.lineage import stage, staged
from tallyward.plans.shapes import any_of
from tallyward.settings import DEFAULTS, Settings
from tallyward.sources.archive import copy_files, read_csv_metadata
from tallyward.sources.csv_folder import csv_folder_scan
from tallyward.sources.store import Store

FILE_VERDICTS = "file_verdicts"
ACCEPTED = "accepted"


def screen_files(
    input_folder: str,
    store: Store,
    quarantine: str,
    arrivals: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> None:
    """Rebuild the three tables from accepted files only, and overwrite ``FILE_VERDICTS`` with one row per file.

    An entire file is rejected if it has no returns, duplicates an earlier arrival, or contains a value that would fail
    the quality gate. It is then copied unchanged to ``<quarantine>/<verdict>/``; the input folder is never modified.
    ``arrivals`` supplies ``received_at`` by ``file_name``, overriding those files' modification times.
    """
    spark = store.spark
    files = read_csv_metadata(spark, input_folder)
    if arrivals is not None:
        earliest = arrivals.groupBy("file_name").agg(
            F.min("received_at").alias("stated")
        )
        files = files.join(earliest, "file_name", "left").withColumn(
            "received_at", coalesce("stated", "received_at")
        )

    with staged(
        cleaning.parse_and_flag_returns(csv_folder_scan(spark, input_folder), settings),
        "triaged",
    ) as flagged:
        verdicts = stage(
            _build_file_verdicts(stage(files, "files"), flagged, settings), "verdicts"
        )
        is_accepted = col("verdict") == ACCEPTED
        clean_rows = flagged.filter(col("reason").isNull()).drop(
            "reason", "as_received"
        )
        accepted_files = verdicts.filter(is_accepted).select("file_name")
        accepted = salted_join(
            clean_rows, accepted_files, ["file_name"], ["record_no"], "left_semi"
        )
        rejected_files = verdicts.filter(~is_accepted).withColumnRenamed(
            "verdict", "subfolder"
        )
        run_concurrently(
            spark,
            lambda: publish_tables(
                store,
                repartition_by_month(with_unknown_measures(accepted, settings)),
                settings,
            ),
            lambda: copy_files(rejected_files, input_folder, quarantine),
        )
    store.publish(FILE_VERDICTS, verdicts)


def summarize_screening(store: Store) -> DataFrame:
    """Return each file's verdict and counts, along with its row count and total attendances in the stored panel."""
    aggregates = {
        "stored_rows": F.count("*"),
        "stored_attendances": F.sum("total_attendances"),
    }
    stored = (
        store.read(PANEL)
        .groupBy("file_name")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    return (
        store.read(FILE_VERDICTS)
        .join(stored, "file_name", "left")
        .fillna(0, subset=list(aggregates))
    )


def _build_file_verdicts(
    files: DataFrame, flagged: DataFrame, settings: Settings
) -> DataFrame:
    checks = validation.validation_checks(settings)
    is_clean = col("reason").isNull()
    counts = {
        "n_records": F.count("*"),
        "panel_rows": count_if(is_clean),
        "impossible_rows": count_if(
            is_clean & any_of(checks[name] for name in validation.GATED_CHECKS)
        ),
    }
    verdict = (
        when(col("panel_rows") == 0, "no_returns")
        .when(col("original").isNotNull(), "copy")
        .when(col("impossible_rows") > 0, "impossible_values")
        .otherwise(ACCEPTED)
    )
    file_counts = flagged.groupBy("file_name").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return (
        files.join(file_counts, "file_name", "left")
        .join(intake.find_duplicates_by_digest(files), "file_name", "left")
        .fillna(0, subset=list(counts))
        .select("file_name", verdict.alias("verdict"), *counts)
    )
