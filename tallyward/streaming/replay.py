"""Replay a stored table through a stream in several batches, for backfills or testing.

The stream stops after each batch and resumes from its checkpoint for the next.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod

from tallyward.paths import HadoopPath
from tallyward.plans.in_place import write_partitioned
from tallyward.plans.lineage import scratch_folder
from tallyward.session import configured, parallelism
from tallyward.sources.archive import extract_files
from tallyward.streaming.runner import Feed, Stream


def replay_rows(
    rows: DataFrame, stream: Stream, feed: Feed, num_batches: int = 3
) -> None:
    """Replay rows through the feed's inbox, split round-robin so that every month and provider spans the batches.

    The inbox must be on the same file system as ``spark.checkpoint.dir``.
    """
    spark = rows.sparkSession
    staging_dir = HadoopPath(spark, scratch_folder(spark, "deliveries"))
    inbox = HadoopPath(spark, feed.inbox)
    batched_rows = rows.withColumn(
        "delivery", monotonically_increasing_id() % num_batches
    )
    write_partitioned(batched_rows, str(staging_dir), "delivery")
    if not staging_dir.count("delivery=*"):
        rows.write.parquet(str(staging_dir / "delivery=0"))
    inbox.make_folder()
    for batch_index, partition in enumerate(
        staging_dir.names("delivery=*"), start=inbox.count("*")
    ):
        (staging_dir / partition).rename_onto(inbox / f"delivery-{batch_index}")
        stream(feed).awaitTermination()


def replay_files(
    files: DataFrame, stream: Stream, feed: Feed, num_batches: int = 3
) -> None:
    """Extract rows of ``file_name`` and ``content`` into the feed's inbox in batches, running the stream after each."""
    spark = files.sparkSession
    # Cap listing parallelism: by default, Spark launches one task per file of a large batch just to look up its size.
    with configured(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                parallelism(spark)
            )
        },
    ):
        for batch_index in range(num_batches):
            extract_files(
                files.filter(
                    pmod(F.hash("file_name"), lit(num_batches)) == batch_index
                ),
                feed.inbox,
            )
            stream(feed).awaitTermination()
