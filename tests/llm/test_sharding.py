import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyward.llm.sharding import assign_shards, write_shards
from tallyward.session import configured
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_edge_case_rows, documents, generate_text

ADDED_COLUMNS = ["size", "shard", "slot"]


def collect_and_validate_shards(sharded_df):
    shards = defaultdict(list)
    for row in sharded_df.collect():
        assert row.size == len((row.text or "").encode()) + 1
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


@pytest.mark.parametrize("n_shards", [1, 8, 13])
def test_shards_are_balanced_by_bytes_despite_duplicates(spark, n_shards):
    rng = random.Random(1)
    rows = [
        (n, generate_text(30, 0) if n % 3 == 0 else generate_text(rng.randrange(60), n))
        for n in range(3000)
    ]
    shards = collect_and_validate_shards(
        assign_shards(documents(spark, rows), n_shards)
    )
    shard_sizes = [sum(row.size for row in shards[shard]) for shard in range(n_shards)]
    max_doc_size = max(len(text.encode()) + 1 for _, text in rows)
    assert sum(map(len, shards.values())) == 3000
    assert all(
        abs(size - sum(shard_sizes) / n_shards) <= max_doc_size for size in shard_sizes
    )


@pytest.mark.parametrize("copied", [None, generate_text(30, 0)])
def test_large_duplicate_group_does_not_skew_partitions(spark, copied):
    docs = documents(
        spark, [(n, generate_text(30, n) if n % 2 else copied) for n in range(3000)]
    )
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, many_partitions_conf):
        rows_per_partition = Counter(
            partition_id
            for partition_id, _ in assign_shards(docs, 2)
            .select(spark_partition_id(), "slot")
            .collect()
        )
    assert max(rows_per_partition.values()) < 400


def test_small_duplicate_groups_are_colocated_regardless_of_partitioning(spark):
    docs = documents(
        spark,
        [(n, generate_text(10, n // 3)) for n in range(900)]
        + [(900, generate_text(60, 900))],
    )
    sharded_df = assign_shards(docs, 8)
    assert sharded_df.select("text", "shard").distinct().count() == 301
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(
        assign_shards(docs.repartition(7), 8)
    )


def test_write_shards_preserves_edge_case_rows_and_columns(spark, tmp_path):
    docs = documents(spark, make_edge_case_rows())
    write_shards(docs, str(tmp_path / "shards"), 8)
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_and_validate_shards(stored_df).keys() <= set(range(8))
    assert collect_sorted_rows(stored_df.drop(*ADDED_COLUMNS)) == collect_sorted_rows(
        docs.drop(*ADDED_COLUMNS)
    )


def test_assign_shards_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 8).isEmpty()
