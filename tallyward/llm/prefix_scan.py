"""Compute running aggregates over numbered rows without moving them all into a single partition."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, greatest, lit

_COMBINE = {F.sum: lambda left, right: left + right, F.max: greatest}


def with_exclusive_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, tuple[Callable[[str], Column], str]],
    stretch: int = 4096,
) -> DataFrame:
    """For each ``name: (F.sum or F.max, column)``, add that aggregate over the preceding rows with the same ``keys``.

    The result is 0 if no rows precede; values must be non-negative. The first ``order_by`` column is a counter used to
    split rows into blocks of width ``stretch``. Blocks are scanned independently; only their totals are scanned together.
    """

    def aggregate_preceding(
        aggregate: Callable[[str], Column],
        column: str,
        partition_keys: Sequence[str],
        sort_keys: Sequence[str],
    ) -> Column:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(aggregate(column).over(window), lit(0))

    block_keys = [*keys, "stretch"]
    df = df.withColumn("stretch", floor(col(order_by[0]) / stretch))
    block_totals = df.groupBy(*block_keys).agg(
        *(aggregate(column).alias(name) for name, (aggregate, column) in scans.items())
    )
    block_prefixes = {
        name: aggregate_preceding(aggregate, name, keys, ["stretch"])
        for name, (aggregate, _) in scans.items()
    }
    scan_columns = {
        name: _COMBINE[aggregate](
            col(name), aggregate_preceding(aggregate, column, block_keys, order_by)
        )
        for name, (aggregate, column) in scans.items()
    }
    return (
        df.join(block_totals.withColumns(block_prefixes), block_keys)
        .withColumns(scan_columns)
        .drop("stretch")
    )
