"""Test distributed primitives against brute-force results and check the physical plans that scalability depends on."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tallyward.operators import ranking
from tallyward.plans import components, lineage
from tallyward.plans.components import connected_components
from tallyward.plans.joins import salted_join
from tallyward.plans.numbering import number_rows
from tallyward.queries import build_catalogue, inputs
from tallyward.session import configured
from tests.builders import table
from tests.comparing import assert_same_rows, collect_sorted_rows

JIT_HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def many_partitions(spark):
    """Force multi-partition shuffles on small data by disabling partition coalescing and automatic broadcast joins."""
    config = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, config):
        yield


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query_name, mode="simple"):
        with configured(
            spark,
            {
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.maxMetadataStringLength": "1000",
            },
        ):
            build_catalogue()[query_name](spark, str(data_root / "sf0.001")).explain(
                mode=mode
            )
        return capsys.readouterr().out

    return explain


def count_rows_per_partition(df):
    return Counter(row[0] for row in df.select(spark_partition_id()).collect())


def test_number_rows_distributes_skewed_sort_key_across_partitions(
    spark, many_partitions
):
    df = spark.range(6000).withColumn(
        "score", when(col("id") % 10 < 8, 5).otherwise(F.hash("id") % 50)
    )
    numbered_df = number_rows(df, [col("score").desc(), "id"], "place")
    sorted_rows = sorted(df.collect(), key=lambda row: (-row.score, row.id))
    assert_same_rows(
        numbered_df.collect(),
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)],
    )
    assert max(count_rows_per_partition(numbered_df).values()) < 1000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_null_safe_join(spark, many_partitions, how):
    df = table(
        spark,
        "id bigint, key string",
        [(n, [None, "hot", f"k{n % 90}"][n % 3]) for n in range(900)],
    )
    lookup_df = table(
        spark,
        "key string, value bigint",
        [(None, 1), ("hot", 2), ("k2", 3), ("unused", 4)],
    )
    expected_df = df.join(lookup_df, df.key.eqNullSafe(lookup_df.key), how).drop(
        lookup_df.key
    )
    assert collect_sorted_rows(
        salted_join(df, lookup_df, ["key"], ["id"], how)
    ) == collect_sorted_rows(expected_df)


def test_salted_join_distributes_hot_key_across_partitions(spark, many_partitions):
    df = spark.range(12_000).withColumn(
        "key", when(col("id") % 4 > 0, -1).otherwise(col("id"))
    )
    lookup_df = spark.range(-1, 12_000).select(
        col("id").alias("key"), lit(1).alias("value")
    )
    assert (
        max(
            count_rows_per_partition(
                salted_join(df, lookup_df, ["key"], ["id"], "inner")
            ).values()
        )
        < 3000
    )


def test_connected_components_match_brute_force(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2500, n) for n in range(2000, 2400)),
        (7000, 7000),
        (1000, 1000),
    ]
    edges += [(rng.randrange(400), rng.randrange(400)) for _ in range(220)]
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    result_df = connected_components(table(spark, "a bigint, b bigint", edges))
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if len(component) > 1
    )


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert lineage.get_checkpoint_dir(spark).removeprefix(
        "file:"
    ) in lineage.scratch_folder(spark, "probe")


def test_missing_checkpoint_dir_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lineage.get_checkpoint_dir(spark)


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("clean_panel", 0),
        ("csv_folder_scan", 0),
        ("flagged_returns", 0),
        ("national_monthly", 1),
        ("quality_check_counts", 1),
        ("file_total_check", 1),
        ("leaderboard", 1),
        ("top_entities", 1),
        ("low_performance_spells", 2),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize(
    "name", ["entity_vs_national", "entity_rank_card", "reconcile", "reporting_gaps"]
)
def test_aggregates_are_combined_without_cross_join(plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(name))


@pytest.mark.parametrize(
    "standings",
    [ranking.provider_standings, ranking.provider_means, ranking.latest_name],
)
def test_panel_scan_stage_uses_hash_aggregate_without_sort(
    spark, data_root, capsys, standings
):
    standings(inputs.panel(spark, str(data_root / "sf0.001"))).explain()
    scan_stage = capsys.readouterr().out.rpartition("Exchange")[2]
    assert " HashAggregate" in scan_stage and "Sort" not in scan_stage


def test_cleaning_preserves_column_pruning(plan_of):
    read_schema = re.search("ReadSchema: struct<(.*)>", plan_of("renamed_entities"))[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "period",
        "org_code",
        "org_name",
        "att_type1",
        "over4hr_type1",
    ]


def test_parsing_is_not_inlined_into_filters(plan_of):
    filters = [
        line
        for line in plan_of("top_entities").splitlines()
        if re.search(r"\bFilter\b", line)
    ]
    assert filters and not any("try_cast" in line for line in filters)


@pytest.mark.parametrize("name", ["clean_panel", "national_monthly", "csv_folder_scan"])
def test_generated_methods_stay_below_jit_size_limit(plan_of, name):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(name, "codegen"))
    assert max(map(int, method_sizes)) < JIT_HUGE_METHOD_LIMIT


def test_dense_component_is_sparsified_before_adding_reverse_edges(spark, monkeypatch):
    edge_counts = []
    original_both_ways = components._both_ways

    def record_edge_count(edges_df):
        edge_counts.append(edges_df.count())
        return original_both_ways(edges_df)

    monkeypatch.setattr(components, "_both_ways", record_edge_count)
    rng = random.Random(1)
    edges = [(node, hub) for node in range(10, 500) for hub in rng.sample(range(10), 6)]
    result_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert_same_rows(result_df.collect(), [(node, 0) for node in range(500)])
    assert max(edge_counts) < 550
