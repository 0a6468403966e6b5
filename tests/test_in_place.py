from functools import partial

import pytest
from pyspark.sql.functions import add_months, col, lit

from tallyward.jobs.tables import PANEL, repartition_by_month, publish_panel
from tallyward.plans import in_place
from tallyward.plans.lineage import stage
from tallyward.session import configured
from tests.builders import month
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize("broadcast", [True, False])
def test_filtering_by_row_location_matches_anti_join(
    spark, monkeypatch, capsys, broadcast
):
    if not broadcast:
        monkeypatch.setattr(in_place, "_MOST_BROADCAST_BITMAPS", 0)
    source_df = spark.range(0, 9000, numPartitions=3).selectExpr(
        "nullif(id % 701, 0) AS key", "id % 2 AS figure"
    )
    staged_df = stage(source_df, "rows")
    lookup_df = spark.range(0, 900, 3).toDF("key")
    scanned_df = in_place.with_row_location(staged_df)
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "2k",
        },
    ):
        unmatched_df = in_place.get_unmatched_rows(
            scanned_df, partial(scanned_df.join, lookup_df, "key")
        ).drop(*in_place.PLACE)
        unmatched_df.explain()
        assert collect_sorted_rows(unmatched_df) == collect_sorted_rows(
            staged_df.join(lookup_df, "key", "left_anti")
        )
    assert ("hashpartitioning" not in capsys.readouterr().out) == broadcast


def test_publish_panel_writes_without_repartitioning(spark, store):
    date_col = add_months(lit(month(0)), (col("id") % 2).cast("int"))
    panel = spark.range(0, 60, numPartitions=3).withColumn("date", date_col)
    for df, expected_file_count in ((panel, 6), (repartition_by_month(panel), 2)):
        publish_panel(store, df)
        assert len(store.read(PANEL).inputFiles()) == expected_file_count
        assert collect_sorted_rows(store.read(PANEL)) == collect_sorted_rows(panel)


def test_write_partitioned_handles_more_partition_values_than_open_file_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(in_place, "_MOST_OPEN_FILES", 3)
    df = spark.range(0, 50, numPartitions=1).withColumn("part", col("id") % 7)
    original_conf = spark.conf.getAll
    in_place.write_partitioned(df, str(tmp_path), "part")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path))
    ) == collect_sorted_rows(df)
    assert spark.conf.getAll == original_conf
