"""Split a corpus into shards of near-equal byte size using histogram sort (Kale and Krishnan, 1993).

Documents are ordered by a pseudo-random key: a hash of the text, then a hash of the id. Each pass counts the exact
bytes between evenly spaced probe keys, and the next pass refines only the intervals with an unresolved shard boundary.
These passes read only each document's key and size; the full documents are shuffled once, at the end.
"""

from bisect import bisect_right
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    get,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyward.functions.codegen import array_literal
from tallyward.llm.columns import packed, text_or_empty
from tallyward.llm.workspace import workspace
from tallyward.session import parallelism

_TEXT_BITS, _ID_BITS = 42, 20
_KEY_BITS = _TEXT_BITS + _ID_BITS
_PROBE_BITS = 8
# Per-row overhead in bytes, so that rows with empty text still count toward a task's load.
_ROW_OVERHEAD = 256


class Probe(NamedTuple):
    """A candidate boundary, with the exact byte and row counts of all documents that have a smaller key."""

    key: int
    bytes: int
    rows: int


def assign_shards(
    docs: DataFrame, n_shards: int, tolerance: float = 0.001, seed: int = 0
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``shard`` and ``slot`` (consecutive from 0 in each shard) to the documents.

    Each boundary deviates from its target by at most ``tolerance`` times the mean shard size, or half the largest
    document, whichever is greater. Duplicate texts get adjacent slots in one shard unless that bound requires a split
    between them, so a very large group of duplicates is split like any other rows.

    Null text is treated as empty. Rows with the same id and text, including null ids, stay together in consecutive
    slots. Shards may be empty if there are few documents or a very long one; empty input returns no rows. Other
    columns are preserved, and existing ``size``, ``shard`` and ``slot`` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    size = (octet_length(text_or_empty()).cast("bigint") + 1).alias("size")
    key = _sort_key(seed).alias("key")
    bin_bits = _KEY_BITS - (32 * parallelism(docs.sparkSession)).bit_length()
    with workspace(docs.sparkSession, "sharding") as work:
        sizes_df = work.table(docs.select(key, size))
        [bin_edges] = _refine_probes(
            sizes_df, [Probe(0, 0, 0)], _KEY_BITS, bin_bits
        ).values()
        shard_splitters = _find_splitters(
            sizes_df, bin_edges, bin_bits, n_shards, tolerance
        )
        # The first pass cannot subdivide a large group of duplicates. A second search splits such groups across tasks.
        task_splitters = _find_splitters(
            sizes_df,
            bin_edges,
            bin_bits,
            2 * parallelism(docs.sparkSession),
            0.25,
            _ROW_OVERHEAD,
        )

    # Number rows between adjacent probes, whose row counts are known, so that no task sorts a whole shard.
    range_bounds = sorted({*bin_edges, *task_splitters})
    index_in_range = (
        row_number().over(
            Window.partitionBy("range").orderBy("key", "row.doc_id", "row.text")
        )
        - 1
    )
    assigned_df = (
        packed(docs, key, size)
        .withColumns(
            {
                "range": _find_probe_index(range_bounds),
                "shard": _find_probe_index(shard_splitters),
            }
        )
        .withColumn(
            "slot",
            _rows_below(range_bounds, "range")
            + index_in_range
            - _rows_below(shard_splitters, "shard"),
        )
    )
    row = col("row")
    for name in ("size", "shard", "slot"):
        row = row.withField(name, col(name))
    return assigned_df.select(row.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame, folder: str, n_shards: int, tolerance: float = 0.001, seed: int = 0
) -> None:
    """Write the output of :func:`assign_shards` to a new ``folder`` as Parquet, partitioned by ``shard``."""
    sharded_df = assign_shards(docs, n_shards, tolerance, seed)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _sort_key(seed: int) -> Column:
    text_hash = shiftrightunsigned(
        xxhash64(lit(seed), text_or_empty()), 64 - _TEXT_BITS
    )
    id_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _ID_BITS)
    return shiftleft(text_hash, _ID_BITS) + id_hash


def _find_probe_index(probes: list[Probe]) -> Column:
    """Binary search the sorted ``probes`` for the index of the last one whose key is at most the row's key."""
    keys = array_literal([probe.key for probe in probes], "bigint")
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(probes).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(keys, index + step) <= col("key"), index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)


def _rows_below(probes: list[Probe], index_col: str) -> Column:
    return get(array_literal([probe.rows for probe in probes], "bigint"), index_col)


def _find_splitters(
    sizes_df: DataFrame,
    bin_edges: list[Probe],
    bits: int,
    n_partitions: int,
    tolerance: float,
    row_overhead: int = 0,
) -> list[Probe]:
    """Return the first probe of each load-balanced partition. ``bin_edges`` cover all keys, ``2**bits`` apart."""

    def cumulative_load(probe: Probe) -> int:
        return probe.bytes + row_overhead * probe.rows

    mean_load = cumulative_load(bin_edges[-1]) / n_partitions
    max_row_load = (sizes_df.agg(F.max("size")).first()[0] or 0) + row_overhead
    unresolved = dict.fromkeys(range(1, n_partitions), bin_edges)
    splitters = bin_edges[:1]
    while True:
        # Probes finer than _ID_BITS would split duplicates of one text, so allow a larger error to avoid that.
        max_error = max(
            tolerance * mean_load, max_row_load / 2 if bits <= _ID_BITS else 0
        )
        interval_starts = {}
        for partition, probes in unresolved.items():
            target = partition * mean_load
            lower_index = bisect_right(probes, target, key=cumulative_load) - 1
            nearest = min(
                probes[lower_index : lower_index + 2],
                key=lambda probe: abs(cumulative_load(probe) - target),
            )
            if abs(cumulative_load(nearest) - target) <= max_error or not bits:
                splitters.append(nearest)
            else:
                interval_starts[partition] = probes[lower_index]
        if not interval_starts:
            return sorted(splitters)
        step_bits = max(bits - _PROBE_BITS, _ID_BITS if bits > _ID_BITS else 0)
        refined = _refine_probes(
            sizes_df, list(set(interval_starts.values())), bits, step_bits
        )
        unresolved = {
            partition: refined[start] for partition, start in interval_starts.items()
        }
        bits = step_bits


def _refine_probes(
    sizes_df: DataFrame, interval_starts: list[Probe], bits: int, step_bits: int
) -> dict[Probe, list[Probe]]:
    """Subdivide each interval of ``2**bits`` keys with probes ``2**step_bits`` apart, in a single pass."""
    in_range_df = sizes_df.filter(
        shiftright("key", bits).isin([start.key >> bits for start in interval_starts])
    )
    histogram = in_range_df.groupBy(shiftright("key", step_bits)).agg(
        F.sum("size"), count("*")
    )
    bin_totals = defaultdict(
        lambda: (0, 0),
        {bin_id: (size, n_rows) for bin_id, size, n_rows in histogram.collect()},
    )
    refined = {start: [start] for start in interval_starts}
    for probes in refined.values():
        for _ in range(1 << bits - step_bits):
            last = probes[-1]
            size, n_rows = bin_totals[last.key >> step_bits]
            probes.append(
                Probe(
                    last.key + (1 << step_bits), last.bytes + size, last.rows + n_rows
                )
            )
    return refined
