"""Numbering rows in sort order."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    get,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from tallyward.functions.codegen import array_literal
from tallyward.plans.lineage import checkpoint

# monotonically_increasing_id stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_BITS = 33


def global_row_number(*sort_order: Column | str) -> Column:
    """Return the 1-based row number, computed in a single partition. Use only for months, regions and top-k results."""
    return row_number().over(Window.orderBy(*sort_order)).cast("bigint")


def number_rows(
    df: DataFrame, sort_order: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add the 1-based row number as ``output_column``, for tables of any size.

    Rows are range-partitioned on the full ``sort_order``, so even a heavily skewed first column is spread over
    many tasks. Each task numbers its own partition, and only the partition sizes are collected. Range bounds
    are sampled and could change on recomputation, so the sorted rows are checkpointed before being counted.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(*sort_order)
        .sortWithinPartitions(*sort_order)
        .withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    partition_starts = array_literal(
        list(accumulate(preceding_sizes, initial=1)), "bigint"
    )
    row_offset = col("_place") % 2**_ROW_OFFSET_BITS
    return sorted_df.withColumn(
        output_column, get(partition_starts, partition_id) + row_offset
    ).drop("_place")
