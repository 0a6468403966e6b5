"""NumPy and Arrow helpers for the code that runs inside tasks.

Lists of lists are held flat, as ``values`` and ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]
RaggedArray = tuple[np.ndarray, np.ndarray]

# An odd multiplier without structure: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Tables for bytes.translate that mark the bytes which belong to a word.
NON_WHITESPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each value, the number of the list that holds it."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each of the ranges, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def take_lists(
    values: np.ndarray, offsets: np.ndarray, chosen: np.ndarray
) -> RaggedArray:
    starts = offsets[chosen]
    lengths = offsets[chosen + 1] - starts
    return values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Mark the rows that differ from the row before in any of the ``keys``."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def iter_runs(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """``(start, stop)`` of each stretch of rows with equal ``keys``."""
    return pairwise([*np.flatnonzero(run_start_mask(*keys)).tolist(), len(keys[0])])


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """``(start, stop)`` of consecutive stretches that weigh less than ``limit`` without their last row."""
    return iter_runs(lengths_to_offsets(weights)[:-1] // limit)


def merge_ranges(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Unite the half-open ranges of each owner that overlap or touch. All numbers are below 2**31."""
    lifted = owners.astype(np.int64) << 32
    starts = np.sort(lifted + starts)
    ends = np.sort(lifted + ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return (
        starts[opens] >> 32,
        starts[opens] & 0xFFFFFFFF,
        ends[np.roll(opens, -1)] & 0xFFFFFFFF,
    )


def slice_text_batches(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Batches:
    """Cut batches into slices with about ``max_bytes`` of ``text``, which bounds a task's working memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        for start, stop in chunk_by_weight(sizes, max_bytes):
            yield batch.slice(start, stop - start)


def rebatch_by_group(batches: Batches, *keys: str) -> Batches:
    """Recut batches that are sorted by ``keys`` so that no group, which must be of bounded size, spans two."""
    held = None
    for batch in filter(len, batches):
        rows = batch if held is None else pa.concat_batches([held, batch])
        last = np.flatnonzero(run_start_mask(*(rows[key].to_numpy() for key in keys)))[
            -1
        ]
        if last:
            yield rows.slice(0, last)
        held = rows.slice(last)
    if held is not None:
        yield held


def as_bytes(texts: pa.Array) -> RaggedArray:
    """The UTF-8 bytes of texts or binary values. A null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_ragged_array(lists: pa.Array) -> RaggedArray:
    """The numbers of an Arrow list column. A null list is empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(
    texts: pa.Array, word_bytes: bytes, lower: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """The maximal runs of ``word_bytes`` in all texts, and each text's offsets into them. ``lower`` folds A-Z."""
    data, offsets = as_bytes(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    inside = np.frombuffer(raw.translate(word_bytes), bool)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[offsets < len(data)]
    begins[firsts] = inside[firsts]
    letters = np.frombuffer(raw, np.uint8)[inside]
    words = binary_array(
        letters, np.append(np.flatnonzero(begins[inside]), len(letters))
    )
    return words, np.searchsorted(np.flatnonzero(begins), offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the constants of the SplitMix64 generator."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_values(values: pa.Array) -> np.ndarray:
    """A 64-bit polynomial hash of each binary value, from one running sum over all their bytes."""
    data, offsets = as_bytes(values)
    powers = np.cumprod(np.full(len(data) + 1, GOLDEN_GAMMA))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[:-1], out=sums[1:])
    aligned = np.diff(sums[offsets]) * powers[len(data) - offsets[:-1]]
    return mix64(
        aligned * np.uint64(pow(int(GOLDEN_GAMMA), -len(data), 2**64))
        + np.diff(offsets).astype(np.uint64)
    )


def hash_ngrams(hashes: np.ndarray, offsets: np.ndarray, width: int) -> RaggedArray:
    """A hash of every ``width`` consecutive values of each list. A shorter list, even an empty one, gives one."""
    lengths = np.diff(offsets)
    starts = lengths_to_offsets(lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = hashes
    rolled = np.zeros(starts[-1], np.uint64)
    for step in range(width):
        rolled = rolled * GOLDEN_GAMMA + padded[step : step + len(rolled)]
    counts = np.maximum(lengths - width + 1, 1)
    return mix64(rolled[concat_ranges(starts[:-1], counts)]), lengths_to_offsets(counts)
