import csv
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tallyward.paths import HadoopPath
from tallyward.sources.csv_export import (
    IncompleteExportError,
    export_csv,
    export_csv_file,
    read_export,
)
from tallyward.sources.store import ConcurrentWriteError, MissingTableError, Store
from tests.builders import month, table
from tests.comparing import collect_sorted_rows


def create_monthly_df(spark, *rows):
    return table(
        spark,
        "date date, code string, n bigint",
        [(month(month_offset), *values) for month_offset, *values in rows],
    )


def inject_failure(df):
    return df.repartition(2).withColumn(
        "n", when(col("n") > 0, raise_error("made-up failure")).otherwise(0)
    )


def read_csv_with_stdlib(path):
    with Path(path).open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def test_missing_store_or_table_raises_descriptive_error(spark, store):
    with pytest.raises(MissingTableError, match="'panel'.*does not exist"):
        store.read("panel")
    store.publish("other", spark.range(1))
    with pytest.raises(MissingTableError, match="'panel'.*no such table"):
        store.read("panel")


def test_publish_rejects_path_traversal_in_table_name(spark, store):
    with pytest.raises(ValueError):
        store.publish("../outside", spark.range(1))


def test_publish_overwrites_data_and_schema(spark, store):
    store.publish(
        "t", create_monthly_df(spark, (0, "a", 1), (1, "b", 2)), partition_by="date"
    )
    store.publish("t", create_monthly_df(spark, (1, "", None)).drop("date"))
    store.register()
    assert collect_sorted_rows(spark.sql("SELECT * FROM t")) == [("", None)]


@pytest.mark.parametrize("schema", [None, "id bigint"])
def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, store, schema):
    for _ in range(2):
        Store(spark, str(store.root)).publish("t", spark.range(2))
    with pytest.raises(Exception, match="README.txt"):
        spark.read.load(str(store.root / "t"), "parquet", schema).collect()


def test_stale_writer_fails_without_losing_committed_rows(spark, store):
    store.append("t", spark.range(0, 1))
    stale_writer = Store(spark, str(store.root)).pinned("t")
    store.append("t", spark.range(10, 11))
    with pytest.raises(ConcurrentWriteError, match="'t'"):
        stale_writer.append("t", spark.range(20, 21))
    assert collect_sorted_rows(store.read("t")) == [
        (0,),
        (10,),
    ] and not store.superseded("t")


def test_concurrent_appends_either_commit_or_raise_conflict(spark, store):
    store.publish("t", spark.range(0))
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                Store(spark, str(store.root)).append, "t", spark.range(n, n + 1)
            )
            for n in range(6)
        ]
    assert all(
        isinstance(future.exception(), ConcurrentWriteError | None)
        for future in futures
    )
    assert (
        collect_sorted_rows(store.read("t"))
        == [(n,) for n, future in enumerate(futures) if not future.exception()]
        != []
    )


def test_empty_partitioned_table_preserves_schema(spark, store):
    store.publish("t", create_monthly_df(spark), partition_by="date")
    assert store.read("t").dtypes == create_monthly_df(spark).dtypes
    store.append("t", create_monthly_df(spark, (0, "a", 1)), "date")
    assert collect_sorted_rows(store.read("t", ["n", "date"])) == [(1, month(0))]


def test_failed_write_leaves_table_unchanged(spark, store):
    store.publish("t", create_monthly_df(spark, (0, "a", 1)))
    with pytest.raises(Exception, match="made-up failure"):
        store.publish(
            "t", inject_failure(create_monthly_df(spark, (0, "b", 0), (0, "c", 1)))
        )
    assert collect_sorted_rows(store.read("t"), "code") == [("a",)]


def test_upsert_rewrites_only_affected_partitions(spark, store):
    store.upsert(
        "t",
        create_monthly_df(spark, (0, "a", 1), (1, None, 2), (1, "b", 3)),
        ["date", "code"],
        "date",
    )
    files_before = set(store.read("t").inputFiles())
    store.upsert(
        "t",
        create_monthly_df(spark, (1, None, 20), (2, "c", 4)),
        ["date", "code"],
        "date",
    )
    assert collect_sorted_rows(store.read("t"), "n") == [(1,), (3,), (4,), (20,)]
    assert {
        Path(file).parent.name
        for file in files_before & set(store.read("t").inputFiles())
    } == {f"date={month(0)}"}


def test_append_allows_new_columns_but_rejects_type_or_partitioning_changes(
    spark, store
):
    store.publish("t", create_monthly_df(spark, (0, "a", 1)), partition_by="date")
    store.append(
        "t",
        create_monthly_df(spark, (0, "b", 2)).withColumnRenamed("n", "Beds (no.)"),
        "date",
    )
    assert collect_sorted_rows(store.read("t", ["code", "n", "Beds (no.)"])) == [
        ("a", 1, None),
        ("b", None, 2),
    ]
    with pytest.raises(TypeError, match="'n'"):
        store.append(
            "t",
            create_monthly_df(spark, (0, "c", 3)).withColumn("n", lit("text")),
            "date",
        )
    with pytest.raises(ValueError, match="partitioned by date"):
        store.append("t", create_monthly_df(spark, (0, "c", 3)))


def test_read_returns_latest_version(spark, store):
    for expected_count in range(1, 11):
        store.append("t", spark.range(1))
        assert store.read("t").count() == expected_count


def test_run_cleans_up_only_its_own_superseded_writes(spark, store):
    Store(spark, str(store.root)).publish("t", spark.range(1))
    previous_run_df = store.read("t")
    for size in (2, 3, 4):
        store.publish("t", spark.range(size))
    assert (
        previous_run_df.count(),
        store.read("t").count(),
        len(store.superseded("t")),
    ) == (1, 4, 2)


def test_preexisting_directory_cannot_be_removed(spark, tmp_path):
    with pytest.raises(FileExistsError):
        HadoopPath(spark, str(tmp_path)).make_new_folder()
    with pytest.raises(PermissionError):
        HadoopPath(spark, str(tmp_path)).remove()


def test_csv_export_round_trips_with_spark_and_stdlib_readers(spark, tmp_path):
    # Synthetic strings covering CSV quoting, escaping and parsing edge cases.
    edge_cases = [
        " padded\t",
        'a, "b"',
        '"',
        "two\nlines",
        "two\r\nlines",
        "back\\",
        '\\"',
        "#1",
        "NULL",
        "é",
        " ",
    ]
    df = create_monthly_df(
        spark, *((0, text, n) for n, text in enumerate(edge_cases)), (0, None, None)
    ).coalesce(1)
    export_csv(df, str(tmp_path))
    assert collect_sorted_rows(
        read_export(spark, str(tmp_path), df.schema)
    ) == collect_sorted_rows(df)
    assert read_csv_with_stdlib(tmp_path / "rows-00000.csv") == [
        ["date", "code", "n"],
        *(["2023-04-01", text, str(n)] for n, text in enumerate(edge_cases)),
        ["2023-04-01", "", ""],
    ]


def test_smaller_export_overwrites_larger_export_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.csv").write_text("keep\nme\n")
    export_csv(spark.range(0, 9, numPartitions=3), str(tmp_path))
    export_csv(spark.range(20, 22, numPartitions=1), str(tmp_path))
    assert collect_sorted_rows(
        read_export(spark, str(tmp_path), spark.range(0).schema)
    ) == [(20,), (21,)]
    assert (tmp_path / "notes.csv").read_text() == "keep\nme\n"


def test_read_export_rejects_incomplete_export(spark, tmp_path, monkeypatch):
    df = spark.range(0, 9, numPartitions=3)
    original_rename = HadoopPath.rename_onto
    export_csv(df, str(tmp_path))

    def fail_on_second_part_file(path, target):
        if str(target).endswith("rows-00001.csv"):
            raise OSError("made-up failure")
        original_rename(path, target)

    monkeypatch.setattr(HadoopPath, "rename_onto", fail_on_second_part_file)
    with pytest.raises(OSError):
        export_csv(df, str(tmp_path))
    with pytest.raises(IncompleteExportError):
        read_export(spark, str(tmp_path), df.schema)


@pytest.mark.parametrize("size", [0, 12])
def test_single_file_export_is_sorted_and_always_has_header(spark, tmp_path, size):
    export_csv_file(spark.range(size).repartition(3), str(tmp_path / "one.csv"), ["id"])
    assert read_csv_with_stdlib(tmp_path / "one.csv") == [
        ["id"],
        *([str(n)] for n in range(size)),
    ]
