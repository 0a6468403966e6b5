import time
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from tallyward.operators import cleaning, intake, national, quality, ranking
from tallyward.streaming import replay, streams
from tallyward.streaming.runner import Feed
from tests.builders import make_return, make_raw_returns
from tests.comparing import collect_sorted_rows


@pytest.fixture
def replayed(spark, store, tmp_path, monkeypatch):
    """Replay returns from a source that fails unless all three batch files are created before it is exhausted."""
    staging_dir = str(tmp_path / "waiting")
    monkeypatch.setattr(replay, "scratch_folder", lambda *_: staging_dir)
    base_df = make_raw_returns(
        spark,
        make_return(),
        make_return("BBB", 1, over=0),
        make_return("TOTAL"),
        make_return(None, 2),
    )
    replicated_df = base_df.withColumn("copy", explode(sequence(lit(0), lit(5999))))
    raw_df = (
        replicated_df.withColumn("row_id", col("row_id") + 4 * col("copy"))
        .drop("copy")
        .coalesce(1)
    )

    def yield_then_wait_for_files(batches):
        yield from batches
        deadline = time.monotonic() + 30
        while len(list(Path(staging_dir).rglob("part-*"))) < 3:
            if time.monotonic() > deadline:
                raise TimeoutError("the task is holding its rows back")
            time.sleep(0.05)

    def run_replay(stream):
        replay.replay_rows(
            raw_df.mapInArrow(yield_then_wait_for_files, raw_df.schema),
            stream,
            Feed(str(tmp_path / "inbox"), store),
        )
        return raw_df

    return run_replay


def test_national_months_are_replayed_without_buffering_all_rows(replayed, store):
    expected_df = national.national_monthly(
        cleaning.clean_panel(replayed(streams.track_national_months))
    )
    assert collect_sorted_rows(
        store.read(streams.STREAMED_NATIONAL)
    ) == collect_sorted_rows(expected_df)


def test_daily_intake_is_replayed_without_buffering_all_rows(replayed, store):
    expected_df = intake.daily_intake(replayed(streams.track_daily_intake))
    assert collect_sorted_rows(store.read(streams.DAILY_INTAKE)) == collect_sorted_rows(
        expected_df
    )


def test_alerts_are_replayed_without_buffering_all_rows(replayed, store):
    expected_df = quality.flagged_returns(
        cleaning.enrich_returns(replayed(streams.raise_quality_alerts))
    )
    alerts_df = streams.read_alerts(store)
    assert (
        collect_sorted_rows(alerts_df)
        == collect_sorted_rows(expected_df, *alerts_df.columns)
        != []
    )


def test_standings_are_replayed_without_buffering_all_rows(replayed, store):
    standings_df = ranking.provider_standings(
        cleaning.clean_panel(replayed(streams.track_provider_standings))
    )
    expected_df = ranking.entity_means(standings_df)
    assert collect_sorted_rows(
        streams.read_standings(store), *expected_df.columns
    ) == collect_sorted_rows(expected_df)
