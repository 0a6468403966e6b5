"""Extend the 64-byte matches from the suffix index to full windows by comparing their bytes.

A *piece* is a run of windows around one anchor, with their bytes as its ``context``. Equal windows are always in
pieces of the same ``group``, at the same offset from the anchor. As in a multi-key quicksort, all pieces of a group
are compared with one pivot. Windows within the matching bytes are repeats. The others can only equal windows that
diverge at the same offset with the same byte, and these form the next, smaller groups. No pairs are generated.

Oversized groups are split this way in distributed passes until tasks can finish them in memory. A single piece is a
poor pivot for such a group: wherever it has a rare byte, all the others diverge together and must be compared again.
The pivot is therefore the group's consensus, the most frequent byte at each offset. Pieces that diverge from it
together are a minority, so each pass reduces a group to about half its size at worst.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    struct,
    substring,
    transform,
    xxhash64,
)

from tallyward.llm.arrays import (
    Batches,
    as_bytes,
    binary_array,
    merge_ranges,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    iter_runs,
    rebatch_by_group,
)
from tallyward.llm.columns import (
    IDENTITY_COLUMNS,
    broadcast_if_small,
    bind_once,
    collect_merged_spans,
)
from tallyward.llm.suffix_index import HEAD_BYTES, LOCATION_COLUMNS
from tallyward.llm.workspace import Workspace
from tallyward.plans.shapes import explode_rows, union_by_name

WINDOW_COLUMNS = [*IDENTITY_COLUMNS, "first", "last"]

# Tasks return resolved windows as rows with a null context.
_NUMERIC_COLUMNS = ["group", *LOCATION_COLUMNS]
_PIECE_SCHEMA = (
    ", ".join(f"{name} long" for name in _NUMERIC_COLUMNS) + ", context binary"
)

# In memory, ``at`` is the offset of a piece's anchor in the concatenated context buffer.
_PIECE_DTYPE = np.dtype([(name, np.int64) for name in (*_NUMERIC_COLUMNS, "at")])

# Approximate number of pieces sampled per consensus. Any pivot gives the same repeats; a good one only saves passes.
_CONSENSUS_SAMPLE_SIZE = 64


def find_repeated_windows(
    texts: DataFrame, matches: DataFrame, length: int, crowd: int, work: Workspace
) -> DataFrame:
    """Return the ranges of window starts, ``first`` to ``last``, whose ``length`` bytes also occur elsewhere.

    No task collects a group of more than ``crowd`` pieces.
    """
    pieces = _numbered(_pieces(texts, matches, length), work)
    pivot_matches, small_groups = [], []
    while True:
        widest = max_by("serial", col("last") - col("first")).alias("widest")
        large_groups = work.table(
            pieces.groupBy("group")
            .agg(count("*").alias("n"), widest)
            .filter(col("n") > crowd)
        )
        if not (n_large_groups := large_groups.count()):
            break
        large_groups = broadcast_if_small(large_groups, 32 * n_large_groups)
        small_groups.append(pieces.join(large_groups, "group", "left_anti"))
        pivots = work.table(_build_pivots(pieces.join(large_groups, "group"), length))
        pieces_with_pivots = pieces.join(
            broadcast_if_small(pivots, (2 * length + 64) * n_large_groups), "group"
        )
        split_pieces = _numbered(
            pieces_with_pivots.mapInArrow(
                partial(_split_once, length=length), _PIECE_SCHEMA
            ),
            work,
        )
        pivot_matches.append(
            split_pieces.filter(col("context").isNull()).withColumn(
                "depth", lit(len(pivot_matches))
            )
        )
        pieces = split_pieces.filter(col("context").isNotNull())

    grouped = (
        union_by_name([*small_groups, pieces])
        .drop("serial")
        .repartition("group")
        .sortWithinPartitions("group")
    )
    repeats = grouped.mapInArrow(
        partial(_split_fully, length=length), _PIECE_SCHEMA
    ).select(*WINDOW_COLUMNS)
    return (
        repeats.unionByName(_find_shared_windows(union_by_name(pivot_matches), work))
        if pivot_matches
        else repeats
    )


def _pieces(texts: DataFrame, matches: DataFrame, length: int) -> DataFrame:
    locations = matches.groupBy(*IDENTITY_COLUMNS).agg(
        collect_set(struct("anchor", "first", "last")).alias("places")
    )

    def build_piece(data: Column, location: Column) -> Column:
        return struct(
            xxhash64(substring(data, location.anchor + 1, HEAD_BYTES)).alias("group"),
            *(
                location[name].cast("bigint").alias(name)
                for name in ("anchor", "first", "last")
            ),
            substring(
                data, location.first + 1, location.last - location.first + length
            ).alias("context"),
        )

    pieces = bind_once(
        col("text").cast("binary"),
        lambda data: transform("places", lambda location: build_piece(data, location)),
    )
    return texts.join(locations.hint("shuffle_hash"), IDENTITY_COLUMNS).select(
        *IDENTITY_COLUMNS, inline(pieces)
    )


def _numbered(pieces: DataFrame, work: Workspace) -> DataFrame:
    return work.table(pieces.withColumn("serial", monotonically_increasing_id()))


def _build_pivots(large_group_pieces: DataFrame, length: int) -> DataFrame:
    """Build a consensus pivot per group of ``n`` pieces. The ``widest`` is always sampled, so every group gets one."""
    is_sampled = pmod(xxhash64("serial"), col("n")) < _CONSENSUS_SAMPLE_SIZE
    sample = large_group_pieces.filter(
        is_sampled | (col("serial") == col("widest"))
    ).select(*_NUMERIC_COLUMNS, "context")
    grouped = sample.repartition("group").sortWithinPartitions("group")
    return grouped.mapInArrow(
        partial(_build_consensus_pieces, length=length), _PIECE_SCHEMA
    ).select("group", struct("*").alias("pivot"))


def _find_shared_windows(pivot_matches: DataFrame, work: Workspace) -> DataFrame:
    """Keep the consensus matches shared by two or more pieces, since the consensus itself may not occur in any text."""
    group_keys = ["depth", "group"]
    anchor = col("anchor")
    events = ((col("first"), 1), (col("last") + 1, -1))
    sweep_window = Window.partitionBy(*group_keys).orderBy("start")
    shared_spans = work.table(
        pivot_matches.select(
            *group_keys,
            explode_rows(
                {"start": offset - anchor, "step": lit(delta)}
                for offset, delta in events
            ),
        )
        .groupBy(*group_keys, "start")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "end": lead("start").over(sweep_window),
                "n": F.sum("step").over(sweep_window),
            }
        )
        .filter(col("n") > 1)
        .groupBy(*group_keys)
        .agg(collect_merged_spans("start", "end").alias("spans"))
        .select(*group_keys, inline("spans"))
    )
    first = greatest("first", anchor + col("start"))
    last = least("last", anchor + col("end") - 1)
    overlaps = pivot_matches.join(
        broadcast_if_small(shared_spans, 64 * shared_spans.count()), group_keys
    ).filter(first <= last)
    return overlaps.select(*IDENTITY_COLUMNS, first.alias("first"), last.alias("last"))


def _build_consensus_pieces(batches: Batches, length: int) -> Batches:
    """Yield one piece per group, with the most frequent byte at each of ``length`` offsets either side of the anchor."""
    for batch in rebatch_by_group(batches, "group"):
        data, pieces = _load_pieces(batch, length)
        contexts = np.stack(
            [
                _consensus(data, pieces[start:stop], length)
                for start, stop in iter_runs(pieces["group"])
            ]
        )
        pivots = pieces[run_start_mask(pieces["group"])]
        pivots["first"], pivots["anchor"], pivots["last"] = 0, length, length
        yield _rows(
            pivots, binary_array(contexts, np.arange(len(pivots) + 1) * 2 * length)
        )


def _consensus(data: np.ndarray, pieces: np.ndarray, length: int) -> np.ndarray:
    starts = pieces["first"] - pieces["anchor"]
    sizes = pieces["last"] - pieces["first"] + length
    bin_indices = (
        concat_ranges(length + starts, sizes) * 256
        + data[concat_ranges(pieces["at"] + starts, sizes)]
    )
    return (
        np.bincount(bin_indices, minlength=2 * length * 256)
        .reshape(-1, 256)
        .argmax(axis=1)
        .astype(np.uint8)
    )


def _split_once(batches: Batches, length: int) -> Batches:
    columns = [*_NUMERIC_COLUMNS, "context"]
    for batch in filter(len, batches):
        pieces_and_pivots = {
            name: pa.concat_arrays([batch[name], batch["pivot"].field(name)])
            for name in columns
        }
        data, pieces = _load_pieces(pa.record_batch(pieces_and_pivots), length)
        matched, _, unmatched = _compare_to_pivots(
            data, pieces[: len(batch)], pieces[len(batch) :], length
        )
        yield _rows(matched, pa.nulls(len(matched), pa.binary()))
        sizes = unmatched["last"] - unmatched["first"] + length
        contexts = data[
            concat_ranges(
                unmatched["at"] - unmatched["anchor"] + unmatched["first"], sizes
            )
        ]
        yield _rows(unmatched, binary_array(contexts, lengths_to_offsets(sizes)))


def _split_fully(batches: Batches, length: int) -> Batches:
    for batch in rebatch_by_group(batches, "group"):
        data, pieces = _load_pieces(batch, length)
        all_repeats = []
        while len(pieces):
            pieces = pieces[
                np.lexsort([pieces["first"] - pieces["last"], pieces["group"]])
            ]
            is_pivot = run_start_mask(pieces["group"])
            pivots = pieces[is_pivot][np.cumsum(is_pivot) - 1]
            *repeats, pieces = _compare_to_pivots(
                data, pieces[~is_pivot], pivots[~is_pivot], length
            )
            all_repeats += repeats
        yield _merge_repeat_ranges(np.concatenate(all_repeats))


def _compare_to_pivots(
    data: np.ndarray, pieces: np.ndarray, pivots: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the matching piece windows, the corresponding pivot windows, and the regrouped unmatched piece windows."""
    windows = sliding_window_view(data, length)
    buffer_offset, anchor, first, last = (
        pieces[name] for name in ("at", "anchor", "first", "last")
    )
    left_length = _common_prefix_length(
        (windows[buffer_offset - length] == windows[pivots["at"] - length])[:, ::-1]
    )
    left_length = np.minimum(left_length, pivots["anchor"] - pivots["first"])
    right_length = _common_prefix_length(
        windows[buffer_offset] == windows[pivots["at"]]
    )
    right_length = np.minimum(right_length, pivots["last"] + length - pivots["anchor"])
    match_first = np.maximum(first, anchor - left_length)
    match_last = np.minimum(last, anchor + right_length - length)

    def regroup_by_mismatch(mismatch_offset: np.ndarray) -> np.ndarray:
        regrouped = pieces.copy()
        regrouped["group"] = mix64(
            pieces["group"]
            + mismatch_offset * 256
            + data[buffer_offset + mismatch_offset]
        ).view(np.int64)
        return regrouped

    shift = pivots["anchor"] - anchor
    unmatched = [
        _narrow_pieces(
            regroup_by_mismatch(-left_length - 1),
            first,
            np.minimum(last, match_first - 1),
        ),
        _narrow_pieces(
            regroup_by_mismatch(right_length),
            np.maximum(match_first, match_last + 1),
            last,
        ),
    ]
    return (
        _narrow_pieces(pieces, match_first, match_last),
        _narrow_pieces(pivots, match_first + shift, match_last + shift),
        np.concatenate(unmatched),
    )


def _common_prefix_length(is_equal: np.ndarray) -> np.ndarray:
    return np.where(is_equal.all(axis=1), is_equal.shape[1], is_equal.argmin(axis=1))


def _narrow_pieces(
    pieces: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    is_nonempty = first <= last
    narrowed = pieces[is_nonempty]
    narrowed["first"], narrowed["last"] = first[is_nonempty], last[is_nonempty]
    return narrowed


def _load_pieces(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the context buffer, padded to allow reading ``length`` bytes either side of any anchor, and the pieces."""
    data, offsets = as_bytes(batch["context"])
    pieces = np.empty(len(batch), _PIECE_DTYPE)
    for name in _NUMERIC_COLUMNS:
        pieces[name] = batch[name].to_numpy()
    pieces["at"] = length + offsets[:-1] + pieces["anchor"] - pieces["first"]
    return np.pad(data, length), pieces


def _merge_repeat_ranges(repeats: np.ndarray) -> pa.RecordBatch:
    """Merge repeat ranges within each document, so that a pivot is reported once rather than once per match."""
    repeats = repeats[np.lexsort([repeats[name] for name in IDENTITY_COLUMNS])]
    is_doc_start = run_start_mask(*(repeats[name] for name in IDENTITY_COLUMNS))
    doc_index, start, end = merge_ranges(
        np.cumsum(is_doc_start) - 1, repeats["first"], repeats["last"] + 1
    )
    return _rows(
        _narrow_pieces(repeats[is_doc_start][doc_index], start, end - 1),
        pa.nulls(len(doc_index), pa.binary()),
    )


def _rows(pieces: np.ndarray, contexts: pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.ascontiguousarray(pieces[name]) for name in _NUMERIC_COLUMNS}
        | {"context": contexts}
    )
