"""An incremental suffix array index of a corpus, organized in levels by the logarithmic method (Bentley and Saxe, 1980).

Each batch of documents gets a suffix array, which is merge-joined against every existing level and then becomes a
level itself. Two levels with the same number of batches are merged, so ``n`` batches produce at most ``log2(n) + 1``
levels and each suffix is rewritten at most that many times.

The arrays are sparse and sorted on the first 64 bytes of each suffix. Every window of the repeat length selects one
*anchor* (its minimizer): the offset of its 64-byte substring with the smallest hash. Identical windows select the same
offset, so indexing only the suffixes at anchors, about one in 170 for 400-byte windows, misses no repeats.

A level is a table bucketed and sorted by suffix bytes. Scans and merges are therefore streaming merge joins,
bucket by bucket, without a shuffle.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    octet_length,
    struct,
    when,
    xxhash64,
)

from tallyward.llm.arrays import (
    GOLDEN_GAMMA,
    Batches,
    as_bytes,
    binary_array,
    merge_ranges,
    run_start_mask,
    iter_runs,
    slice_text_batches,
)
from tallyward.llm.columns import IDENTITY_COLUMNS
from tallyward.paths import HadoopPath
from tallyward.plans.shapes import union_by_name
from tallyward.session import configured, parallelism

HEAD_BYTES = 64

# A suffix starts at byte ``anchor`` of its document and represents the windows starting from ``first`` to ``last``.
LOCATION_COLUMNS = [*IDENTITY_COLUMNS, "anchor", "first", "last"]
_LOCATION_SCHEMA = "id long, version long, anchor int, first int, last int"

_BLOCK_BYTES = 1 << 20
_MAX_CHUNK_WINDOWS = 1 << 15
_OFFSET_BITS = 24


def sample_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """Return the location and ``head`` (first 64 bytes) of the anchor suffixes for all windows of ``length`` bytes.

    ``texts`` has the identity columns and ``text``, which may be binary. Text that repeats with a short period would
    produce an anchor in every period. Its windows are known repeats, and are returned as rows with a null head.
    """
    if not HEAD_BYTES <= length <= _MAX_CHUNK_WINDOWS:
        raise ValueError(
            f"the repeat length must be between {HEAD_BYTES} and {_MAX_CHUNK_WINDOWS} bytes"
        )
    eligible_df = texts.filter(octet_length("text") >= length)
    return eligible_df.mapInArrow(
        partial(_sample_suffix_batches, length=length),
        f"{_LOCATION_SCHEMA}, head binary",
    )


class SuffixIndex:
    """An initially empty suffix index stored in ``folder``. Concurrent writers are not supported.

    A level has one row per distinct head, so even a very common passage causes no bucket skew. The row stores the
    suffix's location while its head is unique; once the head is duplicated, the locations are stored as matches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        self._spark = spark
        self._folder = HadoopPath(spark, folder)
        self._manifest = self._folder / "manifest.json"
        initial_state = {
            "buckets": buckets or parallelism(spark),
            "levels": [],
            "matches": [],
        }
        self._state = self._manifest.read_json() or initial_state
        self._made: dict[str, HadoopPath] = {}

    def level_sizes(self) -> list[int]:
        """Return the number of batches in each level, oldest first."""
        return [size for _, size in self._state["levels"]]

    def matches(self) -> DataFrame:
        """Return the location of every indexed suffix that shares its head with another."""
        paths = [str(self._folder / name) for name in self._state["matches"]]
        return self._spark.read.schema(_LOCATION_SCHEMA).parquet(*paths)

    def add(self, suffixes: DataFrame) -> None:
        """Add a materialized batch from :func:`sample_suffixes`. An interrupted add leaves the index unchanged."""
        settings = {
            "spark.sql.shuffle.partitions": str(self._state["buckets"]),
            "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
        }
        suffixes = suffixes.filter(col("head").isNotNull())
        levels = list(self._state["levels"])
        matches_dir = f"matches_{uuid.uuid4().hex}"
        with configured(self._spark, settings), ExitStack() as stack:
            level_dfs = [stack.enter_context(self._opened(name)) for name, _ in levels]
            name, size = self._write_level(_build_suffix_array(suffixes)), 1
            suffix_array = stack.enter_context(self._opened(name))
            match_dfs = [
                _match_within_batch(suffixes, suffix_array),
                *(_merge_scan(suffix_array, level) for level in level_dfs),
            ]
            union_by_name(match_dfs).write.parquet(str(self._folder / matches_dir))
            while levels and levels[-1][1] == size:
                name, size = (
                    self._write_level(_merge(suffix_array, level_dfs.pop())),
                    size + levels.pop()[1],
                )
                suffix_array = stack.enter_context(self._opened(name))

        state = self._state | {
            "levels": [*levels, (name, size)],
            "matches": [*self._state["matches"], matches_dir],
        }
        self._manifest.write_json(state)
        self._state = state
        for obsolete_level in self._made.keys() - dict(state["levels"]).keys():
            self._made.pop(obsolete_level).remove()

    def _write_level(self, rows: DataFrame) -> str:
        name = f"suffix_level_{uuid.uuid4().hex}"
        self._made[name] = (self._folder / name).make_new_folder()
        with self._opened(name):
            rows.write.insertInto(name)
        return name

    @contextmanager
    def _opened(self, name: str) -> Iterator[DataFrame]:
        """Temporarily register a level as an external table, since Spark reads bucketing only from its catalog."""
        self._spark.sql(
            f"CREATE TABLE {name} (head binary, place struct<{_LOCATION_SCHEMA}>) USING parquet "
            f"CLUSTERED BY (head) SORTED BY (head) INTO {self._state['buckets']} BUCKETS "
            f"LOCATION {str(self._folder / name)!r}"
        )
        try:
            yield self._spark.table(name)
        finally:
            self._spark.sql(f"DROP TABLE {name}")


def _build_suffix_array(suffixes: DataFrame) -> DataFrame:
    unique_location = when(
        count("*") == 1, struct(*(F.min(name).alias(name) for name in LOCATION_COLUMNS))
    )
    return suffixes.groupBy("head").agg(unique_location.alias("place"))


def _match_within_batch(suffixes: DataFrame, suffix_array: DataFrame) -> DataFrame:
    """Return the locations of suffixes whose head is duplicated within the batch. Heads are shuffled only as hashes."""
    join_key = xxhash64("head").alias("key")
    duplicate_keys = suffix_array.filter(col("place").isNull()).select(join_key)
    return (
        suffixes.select(join_key, *LOCATION_COLUMNS)
        .join(duplicate_keys, "key", "left_semi")
        .select(*LOCATION_COLUMNS)
    )


def _merge_scan(suffix_array: DataFrame, level: DataFrame) -> DataFrame:
    matched_df = suffix_array.toDF("head", "new").join(
        level.toDF("head", "old").hint("merge"), "head"
    )
    return matched_df.select(inline(array_compact(array("new", "old"))))


def _merge(suffix_array: DataFrame, level: DataFrame) -> DataFrame:
    new_head = col("new.head")
    old_head = col("old.head")
    location = when(old_head.isNull(), col("new.place")).when(
        new_head.isNull(), col("old.place")
    )
    joined_df = suffix_array.alias("new").join(
        level.alias("old").hint("merge"), new_head == old_head, "full"
    )
    return joined_df.select(
        coalesce(new_head, old_head).alias("head"), location.alias("place")
    )


def _sample_suffix_batches(batches: Batches, length: int) -> Batches:
    for block in slice_text_batches(batches, _BLOCK_BYTES):
        data, offsets = as_bytes(block["text"])
        first, anchor, anchor_hash = _select_anchors(data, length)
        doc_idx = np.searchsorted(offsets, anchor, "right") - 1
        last = np.minimum(
            np.append(first[1:] - 1, len(data)), offsets[doc_idx + 1] - length
        )
        first = np.maximum(first, offsets[doc_idx])
        doc_idx, anchor, anchor_hash, first, last = (
            column[first <= last]
            for column in (doc_idx, anchor, anchor_hash, first, last)
        )
        doc_start = offsets[doc_idx]

        period = np.where(
            run_start_mask(doc_idx, anchor_hash), 0, np.diff(anchor, prepend=0)
        )
        period[first - period < doc_start] = 0
        is_periodic = _repeats_earlier_bytes(data, first, last + length, period)
        range_doc_idx, start, end = merge_ranges(
            doc_idx[is_periodic],
            (first - period - doc_start)[is_periodic],
            (last + 1 - doc_start)[is_periodic],
        )
        yield _build_suffix_batch(
            block,
            range_doc_idx,
            (start, start, end - 1),
            pa.nulls(len(range_doc_idx), pa.binary()),
        )

        heads = sliding_window_view(data, HEAD_BYTES)[anchor[~is_periodic]]
        locations = [
            (column - doc_start)[~is_periodic] for column in (anchor, first, last)
        ]
        yield _build_suffix_batch(
            block,
            doc_idx[~is_periodic],
            locations,
            binary_array(heads, np.arange(len(heads) + 1) * HEAD_BYTES),
        )


def _build_suffix_batch(
    block: pa.RecordBatch, doc_idx: np.ndarray, locations: tuple | list, heads: pa.Array
) -> pa.RecordBatch:
    columns = [
        *(block[name].take(doc_idx) for name in IDENTITY_COLUMNS),
        *(column.astype(np.int32) for column in locations),
        heads,
    ]
    return pa.record_batch(columns, names=[*LOCATION_COLUMNS, "head"])


def _select_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Return the first window, anchor and anchor hash of each run of windows sharing an anchor. Ties break leftmost."""
    chunk_results = []
    n_candidates = length - HEAD_BYTES + 1
    for start in range(0, len(data) - length + 1, _MAX_CHUNK_WINDOWS):
        chunk = data[start : start + _MAX_CHUNK_WINDOWS + length - 1]
        hashes = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=1) * GOLDEN_GAMMA
        for width in (8, 16, 32):
            hashes = (
                (hashes[:-width] >> 29 ^ hashes[:-width]) + hashes[width:]
            ) * GOLDEN_GAMMA
        window_min = hashes.view(np.int64) & -(1 << _OFFSET_BITS) | np.arange(
            len(hashes)
        )
        window_size = 1
        while window_size < n_candidates:
            step = min(window_size, n_candidates - window_size)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            window_size = window_size + step
        first = np.flatnonzero(run_start_mask(window_min))
        anchor_hash, offset = np.divmod(window_min[first], 1 << _OFFSET_BITS)
        chunk_results.append((start + first, start + offset, anchor_hash))
    first, anchor, anchor_hash = map(np.concatenate, zip(*chunk_results))
    is_run_start = run_start_mask(anchor)
    return first[is_run_start], anchor[is_run_start], anchor_hash[is_run_start]


def _repeats_earlier_bytes(
    data: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray
) -> np.ndarray:
    """Check whether each of the sorted byte ranges equals the one ``period`` bytes before it; false for period 0."""
    is_repeat = np.zeros(len(period), bool)
    for low, high in iter_runs(period):
        if shift := period[low]:
            begin, stop = start[low], end[high - 1]
            mismatches = begin + np.flatnonzero(
                data[begin:stop] != data[begin - shift : stop - shift]
            )
            is_repeat[low:high] = np.searchsorted(
                mismatches, start[low:high]
            ) == np.searchsorted(mismatches, end[low:high])
    return is_repeat
