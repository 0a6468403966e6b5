"""Queries that replay a full input table through a streaming job in batches, restarting the job between them."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.jobs.tables import PANEL
from tallyward.jobs.updates import load_files
from tallyward.plans.lineage import scratch_folder
from tallyward.queries import inputs
from tallyward.schema import KEY_METRICS
from tallyward.sources.store import Store
from tallyward.sources.tables import read_table
from tallyward.streaming import streams
from tallyward.streaming.replay import replay_files, replay_rows
from tallyward.streaming.runner import Feed, Stream


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived CSV files from a landing folder and return the stored panel (empty if no files arrive)."""
    feed = _create_feed(spark)
    replay_files(
        read_table(spark, data_dir, "return_files"), streams.ingest_files, feed
    )
    if not feed.store.has(PANEL):
        load_files(feed.store, feed.inbox, [])
    return feed.store.read(
        PANEL, ["file_name", "org_code", "date", "parent_org", "org_name", *KEY_METRICS]
    )


def stream_national_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the national monthly table from the returns stream."""
    store = _replay_table(
        spark, data_dir, "monthly_returns", streams.track_national_months
    )
    return store.read(streams.STREAMED_NATIONAL)


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate data quality alerts from the returns stream."""
    return streams.read_alerts(
        _replay_table(spark, data_dir, "monthly_returns", streams.raise_quality_alerts)
    )


def stream_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision per provider-month from a stream with duplicate and out-of-order records."""
    store = _replay_table(
        spark, data_dir, "return_revisions", streams.track_latest_revisions
    )
    return store.read(streams.LATEST_REVISIONS)


def stream_provider_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each provider's running means and latest name from the returns stream."""
    return streams.read_standings(
        _replay_table(
            spark, data_dir, "monthly_returns", streams.track_provider_standings
        )
    )


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily counts of received, rejected, accepted and late rows from the returns stream."""
    store = _replay_table(
        spark, data_dir, "monthly_returns", streams.track_daily_intake
    )
    return store.read(streams.DAILY_INTAKE)


def _create_feed(spark: SparkSession) -> Feed:
    return Feed(scratch_folder(spark, "inbox"), inputs.create_empty_store(spark))


def _replay_table(
    spark: SparkSession, data_dir: str, table: str, stream: Stream
) -> Store:
    feed = _create_feed(spark)
    replay_rows(read_table(spark, data_dir, table), stream, feed)
    return feed.store
