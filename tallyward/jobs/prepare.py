"""Ingest a folder of monthly CSV returns and publish the stored tables, a clean CSV export and the run reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyward.jobs.tables import (
    FOCUS,
    NATIONAL,
    PANEL,
    repartition_by_month,
    publish_tables,
)
from tallyward.operators import cleaning, intake
from tallyward.operators.focus import entity_vs_national
from tallyward.operators.national import national_headline
from tallyward.operators.quality import quality_reports
from tallyward.paths import HadoopPath
from tallyward.plans.concurrency import run_concurrently
from tallyward.plans.lineage import staged
from tallyward.settings import DEFAULTS, Settings
from tallyward.sources.csv_export import export_csv
from tallyward.sources.csv_folder import CSV_GLOB, csv_folder_scan, expand_unknown_cells
from tallyward.sources.store import Store

QUARANTINE_TABLE = "rejected_returns"

# Audit and summary tables published by each run, in presentation order.
RUN_REPORTS = (
    "ingest_audit",
    "coverage_summary",
    "quality_check_counts",
    "check_zero_breach",
    "quality_summary",
    "national_headline",
    "entity_vs_national",
)


def prepare_returns(
    input_folder: str, store: Store, settings: Settings = DEFAULTS
) -> None:
    """Overwrite the panel, national and focus tables, the clean CSV, ``QUARANTINE_TABLE`` and the ``RUN_REPORTS``.

    The files are parsed once. Data quality issues are reported but never fail the job.
    """
    spark = store.spark
    records = csv_folder_scan(spark, input_folder)
    n_files = HadoopPath(spark, input_folder).count(CSV_GLOB)
    with staged(
        cleaning.parse_and_flag_returns(records, settings), "triaged"
    ) as flagged:
        accepted = flagged.filter(col("reason").isNull()).drop("reason", "as_received")
        run_concurrently(
            spark,
            lambda: store.publish_all(
                _build_intake_reports(flagged, n_files, settings)
            ),
            lambda: publish_tables(
                store,
                repartition_by_month(with_unknown_measures(accepted, settings)),
                settings,
            ),
        )
    run_concurrently(
        spark,
        lambda: store.publish_all(_build_headline_reports(store, settings)),
        lambda: export_csv(store.read(PANEL), clean_csv_folder(store)),
    )


def quarantine_rejected(
    raw: DataFrame, store: Store, settings: Settings = DEFAULTS
) -> None:
    """Overwrite ``QUARANTINE_TABLE`` with the unmodified rows rejected by cleaning and their rejection reasons."""
    store.publish(
        QUARANTINE_TABLE, cleaning.rejected_returns(raw, settings).hint("rebalance")
    )


def with_unknown_measures(
    returns: DataFrame, settings: Settings = DEFAULTS, existing: Sequence[str] = ()
) -> DataFrame:
    """Expand values under unrecognised CSV headers into separate columns and parse them as measures."""
    return cleaning.coerce_measures(
        expand_unknown_cells(returns, existing),
        read=cleaning.get_measure_parser(settings),
    )


def clean_csv_folder(store: Store) -> str:
    """Return the folder that :func:`prepare_returns` exports the panel to."""
    return str(store.root / "clean_csv")


def _build_intake_reports(
    flagged: DataFrame, n_files: int, settings: Settings
) -> dict[str, DataFrame]:
    enriched = flagged.filter(
        col("reason").isNull() | (col("reason") == cleaning.IMPOSSIBLE_RATE)
    )
    return {
        "ingest_audit": flagged.agg(
            lit(n_files).cast("bigint").alias("files"), *intake.stage_count_aggregates()
        ),
        "coverage_summary": intake.coverage_summary(enriched, settings),
        **quality_reports(enriched, settings),
        QUARANTINE_TABLE: flagged.filter(col("reason").isNotNull())
        .select("as_received.*", "reason")
        .hint("rebalance"),
    }


def _build_headline_reports(store: Store, settings: Settings) -> dict[str, DataFrame]:
    national = store.read(NATIONAL)
    return {
        "national_headline": national_headline(national, settings),
        "entity_vs_national": entity_vs_national(store.read(FOCUS), national),
    }
