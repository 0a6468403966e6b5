"""Streaming queries. Each produces the same table as its batch operator, regardless of batch boundaries and order.

Late returns and revisions are always included, so no stream has a watermark. Spark may replay a micro-batch
after a restart, so every sink here is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tallyward.jobs.updates import LATEST_REVISIONS, load_files, record_revisions
from tallyward.operators import cleaning, intake, national, quality, ranking, revisions
from tallyward.sources.csv_folder import raise_on_skipped_files
from tallyward.sources.store import Store
from tallyward.streaming.runner import (
    Feed,
    Stream,
    calendar_state_config,
    provider_state_config,
)

DAILY_INTAKE = "daily_intake"
QUALITY_ALERTS = "quality_alerts"
STANDING_CHANGES = "standing_changes"
STREAMED_NATIONAL = "streamed_national"


def ingest_files(feed: Feed) -> StreamingQuery:
    """Load new CSV files from a drop folder into the stored panel and update the national monthly totals.

    The stream carries only file names, at most ``files_per_batch`` at a time. The executors read the files.
    """

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        load_files(
            feed.store,
            feed.inbox,
            [row.file_name for row in batch_df.collect()],
            feed.settings,
        )

    raise_on_skipped_files(feed.store.spark, feed.inbox)
    return feed.start(
        "file_ingest", feed.csv_arrivals().writeStream.foreachBatch(load_batch)
    )


def track_national_months(feed: Feed) -> StreamingQuery:
    """Maintain ``streamed_national`` from a feed of raw returns. The panel's ``national`` table is not modified."""
    panel = cleaning.clean_panel(feed.read("monthly_returns"), feed.settings)
    return _start_overwrite_stream(
        feed, STREAMED_NATIONAL, national.national_monthly(panel)
    )


def track_daily_intake(feed: Feed) -> StreamingQuery:
    """Maintain the ``daily_intake`` table from a feed of raw returns."""
    return _start_overwrite_stream(
        feed,
        DAILY_INTAKE,
        intake.daily_intake(feed.read("monthly_returns"), feed.settings),
    )


def raise_quality_alerts(feed: Feed) -> StreamingQuery:
    """Append an alert for each quality check an incoming return triggers. Read them with :func:`read_alerts`."""
    enriched = cleaning.enrich_returns(feed.read("monthly_returns"), feed.settings)
    alerts = quality.flagged_returns(enriched, feed.settings)
    writer = alerts.select(
        "row_id", "check_name", "source_file", *quality.EVIDENCE_COLUMNS
    ).writeStream
    return feed.start(
        QUALITY_ALERTS,
        writer.format("parquet").option("path", _alerts_folder(feed.store)),
    )


def read_alerts(store: Store) -> DataFrame:
    """Read the alerts raised so far. Spark's file sink metadata log excludes uncommitted batches."""
    return store.spark.read.parquet(_alerts_folder(store))


def track_latest_revisions(feed: Feed) -> StreamingQuery:
    """Maintain each provider-month's latest revision and revision count in ``latest_revisions``.

    Duplicates can arrive at any time, so every id must be retained indefinitely. Deduplication uses a stored history
    to avoid unbounded streaming state.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        record_revisions(feed.store, batch_df)

    valid_revisions = revisions.usable_revisions(
        feed.read("return_revisions"), feed.settings
    )
    return feed.start(
        LATEST_REVISIONS, valid_revisions.writeStream.foreachBatch(write_batch)
    )


def track_provider_standings(feed: Feed, compact_every: int = 32) -> StreamingQuery:
    """Maintain each rated provider's means and current name. Read them with :func:`read_standings`.

    Each micro-batch appends only the changed providers to ``standing_changes``. Every ``compact_every`` commits, the
    table is compacted to remove superseded rows.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store = feed.store.pinned(STANDING_CHANGES)
        commit = store.version(STANDING_CHANGES) + 1
        store.append(STANDING_CHANGES, batch_df.withColumn("commit", lit(commit)))
        if commit % compact_every == 0:
            store.publish(
                STANDING_CHANGES,
                read_standings(store).withColumn("commit", lit(commit)),
            )

    panel = cleaning.clean_panel(feed.read("monthly_returns"), feed.settings)
    standings = ranking.entity_means(ranking.provider_standings(panel))
    writer = standings.writeStream.outputMode("update").foreachBatch(write_batch)
    return feed.start(STANDING_CHANGES, writer, provider_state_config(feed.store.spark))


def read_standings(store: Store) -> DataFrame:
    """Return the latest streamed standing for each provider."""
    latest_standing = max_by(
        struct("months", "mean_4hr", "mean_att", "org_name"), "commit"
    ).alias("standing")
    return (
        store.read(STANDING_CHANGES)
        .groupBy("org_code")
        .agg(latest_standing)
        .select("org_code", "standing.*")
    )


STREAMS: dict[str, Stream] = {
    "files": ingest_files,
    "national": track_national_months,
    "intake": track_daily_intake,
    "alerts": raise_quality_alerts,
    "revisions": track_latest_revisions,
    "standings": track_provider_standings,
}


def _start_overwrite_stream(
    feed: Feed, table: str, calendar_aggregates: DataFrame
) -> StreamingQuery:
    def overwrite_table(batch_df: DataFrame, _batch_id: int) -> None:
        feed.store.publish(table, batch_df)

    return feed.start(
        table,
        calendar_aggregates.writeStream.outputMode("complete").foreachBatch(
            overwrite_table
        ),
        calendar_state_config(),
    )


def _alerts_folder(store: Store) -> str:
    return str(store.root / QUALITY_ALERTS)
