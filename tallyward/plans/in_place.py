"""Map-side filtering and writing of wide rows, to avoid shuffling or sorting them."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    expr,
    get,
    when,
    xxhash64,
)

from tallyward.plans.lineage import checkpoint
from tallyward.session import configured

_FILE, _ROW = PLACE = ("_place_file", "_place_row")

# Each bitmap covers 1,024 rows of a file and takes about 200 bytes in a broadcast.
_WORD_BITS, _BITMAP_WORDS = 64, 16
_MOST_BROADCAST_BITMAPS = 1_000_000

# Every open file buffers a row group in memory, so row groups are kept small.
_MOST_OPEN_FILES = 128
_ROW_GROUP_BYTES = 8 * 1024 * 1024


def with_row_location(scan_df: DataFrame) -> DataFrame:
    """Add the ``PLACE`` columns (file path hash, row index) to a plain Parquet scan. No-op without input files."""
    if not scan_df.inputFiles():
        return scan_df
    return scan_df.withColumns(
        {_FILE: xxhash64("_metadata.file_path"), _ROW: col("_metadata.row_index")}
    )


def get_unmatched_rows(
    rows: DataFrame, join_fn: Callable[[str], DataFrame]
) -> DataFrame:
    """Return the equivalent of ``join_fn("left_anti")``, where ``join_fn`` takes a join type and has ``rows`` on the left.

    For rows from :func:`with_row_location`, only the join keys and locations are shuffled. Matches are broadcast
    as bitmaps with one bit per row. Beyond about a billion rows these are too large, and the full rows are shuffled.
    """
    if _ROW not in rows.columns:
        return join_fn("left_anti")
    block_index = expr(f"{_ROW} div {_WORD_BITS * _BITMAP_WORDS}")
    word_index = expr(f"int({_ROW} div {_WORD_BITS} % {_BITMAP_WORDS})")
    bit_mask = expr(f"shiftleft(1L, int({_ROW} % {_WORD_BITS}))")
    bitmap_words = array(
        *(
            bit_or(when(word_index == index, bit_mask).otherwise(0))
            for index in range(_BITMAP_WORDS)
        )
    )
    matches_by_block = join_fn("left_semi").groupBy(
        col(_FILE).alias("_file"), block_index.alias("_block")
    )
    bitmaps = checkpoint(matches_by_block.agg(bitmap_words.alias("_words")))
    if bitmaps.count() <= _MOST_BROADCAST_BITMAPS:
        bitmaps = broadcast(bitmaps)
    is_set = get("_words", word_index).bitwiseAND(bit_mask) != 0
    return rows.join(
        bitmaps,
        [col(_FILE) == col("_file"), block_index == col("_block"), is_set],
        "left_anti",
    )


def write_partitioned(rows: DataFrame, folder: str, partition_by: str) -> None:
    """Append Parquet files to a directory, one per task and ``partition_by`` value.

    By default, Spark sorts each task's rows by the partition column, which spills several times their stored size.
    With concurrent writers, a task keeps one file open per value and only sorts its remaining rows at the writer limit.
    """
    writer = rows.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    with configured(
        rows.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(_MOST_OPEN_FILES)},
    ):
        writer.parquet(folder, "append", partition_by, "zstd")
