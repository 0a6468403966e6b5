from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyward.jobs.tables import NATIONAL, PANEL, publish_tables
from tallyward.operators import cleaning, intake, national, quality, ranking
from tallyward.queries.streams import stream_file_ingest
from tallyward.schema import FILE_HEADERS, INPUT_SCHEMAS, RETURN_COLUMNS
from tallyward.sources.store import Store
from tallyward.streaming import streams
from tallyward.streaming.runner import Feed
from tests.builders import (
    make_arrow_table,
    make_csv_text,
    parse_utc_timestamp,
    make_return,
    month,
    add_sequential_ids,
    make_panel,
    make_raw_returns,
    table,
    write_files,
)
from tests.comparing import collect_sorted_rows
from tests.plain_csv import read_archived_files, read_records

# The later month arrives first; the last two rows are late-arriving returns with the provider's old name.
RETURNS = add_sequential_ids(
    [
        make_return(when=5, att=0, over=0, org_name="NEW"),
        make_return(None, 5, over=0),
        make_return("TOTAL"),
        make_return(over=-9),
        make_return(over=600),
    ],
    "row_id",
)


@pytest.fixture
def feed(store, tmp_path):
    (tmp_path / "inbox").mkdir()
    return Feed(str(tmp_path / "inbox"), store)


def write_to_inbox(feed, table_name, rows):
    inbox = Path(feed.inbox)
    pq.write_table(
        make_arrow_table(INPUT_SCHEMAS[table_name], rows),
        inbox / f"{len(list(inbox.iterdir()))}.parquet",
    )


def simulate_crash_before_last_commit(start_stream, feed):
    """Run the stream, then delete its last checkpoint commit to simulate a crash between sink write and commit."""
    start_stream(
        Feed(feed.inbox, Store(feed.store.spark, str(feed.store.root)))
    ).awaitTermination()
    (commits_dir,) = Path(str(feed.store.root).removeprefix("file:")).glob(
        "_streams/*/commits"
    )
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def run_stream_twice(start_stream, feed, table_name, first_batch, second_batch):
    write_to_inbox(feed, table_name, first_batch)
    simulate_crash_before_last_commit(start_stream, feed)
    write_to_inbox(feed, table_name, second_batch)
    start_stream(feed).awaitTermination()


def run_returns_stream(start_stream, feed):
    run_stream_twice(start_stream, feed, "monthly_returns", RETURNS[:3], RETURNS[3:])
    return make_raw_returns(feed.store.spark, *RETURNS)


def test_national_stream_recovers_from_crash_and_leaves_batch_table_unchanged(
    spark, feed
):
    publish_tables(
        feed.store, make_panel(spark, make_return(when=20), make_return(when=21))
    )
    raw_df = run_returns_stream(streams.track_national_months, feed)
    expected_df = national.national_monthly(cleaning.clean_panel(raw_df))
    assert collect_sorted_rows(
        feed.store.read(streams.STREAMED_NATIONAL)
    ) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(feed.store.read(NATIONAL), "date") == [
        (month(20),),
        (month(21),),
    ]


def test_daily_intake_recovers_from_crash(feed):
    raw_df = run_returns_stream(streams.track_daily_intake, feed)
    assert collect_sorted_rows(
        feed.store.read(streams.DAILY_INTAKE)
    ) == collect_sorted_rows(intake.daily_intake(raw_df))


def test_alerts_are_not_lost_or_duplicated_after_crash(feed):
    raw_df = run_returns_stream(streams.raise_quality_alerts, feed)
    alerts_df = streams.read_alerts(feed.store)
    assert collect_sorted_rows(alerts_df) == collect_sorted_rows(
        quality.flagged_returns(cleaning.enrich_returns(raw_df)), *alerts_df.columns
    )
    assert collect_sorted_rows(alerts_df, "row_id", "check_name") == [
        (2, "zero_breach"),
        (4, "high_rate"),
        (4, "negative_total_over4hr"),
        (5, "low_rate"),
    ]


def test_late_arriving_return_does_not_revert_provider_name(feed):
    raw_df = run_returns_stream(streams.track_provider_standings, feed)
    expected_df = ranking.entity_means(
        ranking.provider_standings(cleaning.clean_panel(raw_df))
    )
    assert collect_sorted_rows(
        streams.read_standings(feed.store), *expected_df.columns
    ) == collect_sorted_rows(expected_df)
    assert ("AAA", "NEW") in collect_sorted_rows(expected_df, "org_code", "org_name")


def test_micro_batch_writes_only_changed_standings(feed):
    row_counts = []
    for batch in (
        [make_return(f"P{n}") for n in range(40)],
        [make_return("P1", 1)],
        [make_return("P1", 2)],
    ):
        write_to_inbox(feed, "monthly_returns", add_sequential_ids(batch, "row_id"))
        streams.track_provider_standings(feed, compact_every=3).awaitTermination()
        row_counts.append(feed.store.read(streams.STANDING_CHANGES).count())
    assert row_counts == [40, 41, 40]
    assert collect_sorted_rows(
        streams.read_standings(feed.store).filter("months > 1"), "org_code", "months"
    ) == [("P1", 3)]


def test_older_revision_is_counted_but_does_not_overwrite_latest(feed):
    newer = make_return(
        att=None, revision_id=1, submitted_at=parse_utc_timestamp("2025-03-01")
    )
    older = make_return(
        att=900, revision_id=2, submitted_at=parse_utc_timestamp("2024-01-01")
    )
    run_stream_twice(
        streams.track_latest_revisions,
        feed,
        "return_revisions",
        [newer, newer],
        [older, newer],
    )
    latest_df = feed.store.read(streams.LATEST_REVISIONS)
    assert collect_sorted_rows(
        latest_df, "revision_id", "n_revisions", "att_type1"
    ) == [(1, 2, None)]


def test_files_are_ingested_exactly_once_despite_crash(feed):
    content = make_csv_text(make_return(), make_return(), make_return("TOTAL"))
    write_files(Path(feed.inbox), {"a[1] +.csv": content, "a.csv.bak": content})
    simulate_crash_before_last_commit(streams.ingest_files, feed)
    reordered_content = make_csv_text(
        make_return("BBB", Beds="4"), headers=["Beds", *reversed(FILE_HEADERS)]
    )
    write_files(Path(feed.inbox), {"copy.csv": content, "b.csv": reordered_content})
    streams.ingest_files(feed).awaitTermination()

    assert collect_sorted_rows(
        feed.store.read(PANEL), "file_name", "org_code", "Beds"
    ) == sorted(
        [("a[1] +.csv", "AAA", None), ("copy.csv", "AAA", None)] * 2
        + [("b.csv", "BBB", 4)]
    )
    assert collect_sorted_rows(feed.store.read(NATIONAL), "total_attendances") == [
        (5000,)
    ]


def test_stream_with_trigger_interval_keeps_running_and_preserves_session_config(
    spark, feed
):
    original_conf = spark.conf.getAll
    query = streams.track_national_months(
        Feed(feed.inbox, feed.store, interval="100 milliseconds")
    )
    try:
        assert spark.conf.getAll == original_conf
        for expected_total in (1000, 2000):
            write_to_inbox(feed, "monthly_returns", RETURNS[-1:])
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted_rows(
                feed.store.read(streams.STREAMED_NATIONAL), "total_attendances"
            ) == [(expected_total,)]
    finally:
        query.stop()


def test_streamed_archive_matches_batch_cleaned_records(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    schema = ", ".join(f"{name} string" for name in ("file_name", *RETURN_COLUMNS))
    expected_df = cleaning.clean_panel(
        table(spark, schema, read_records(read_archived_files(data_dir)))
    )
    streamed_df = stream_file_ingest(spark, data_dir)
    assert collect_sorted_rows(streamed_df) == collect_sorted_rows(
        expected_df, *streamed_df.columns
    )
