"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document: each segment holds the postings for a few megabytes of text. Building it needs no
shuffle, and the postings of even the most frequent word are spread across all segments. A search reads only the
posting lists of its query terms and intersects them per segment, starting from each phrase's rarest term.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.pandas.types import from_arrow_schema

from tallyward.llm.arrays import (
    ALPHANUMERIC,
    Batches,
    as_bytes,
    binary_array,
    merge_ranges,
    lengths_to_offsets,
    parent_indices,
    chunk_by_weight,
    concat_ranges,
    split_words,
    slice_text_batches,
)
from tallyward.llm.columns import IDENTITY_COLUMNS, identity_columns
from tallyward.llm.resident import SelfContainedBroadcast
from tallyward.plans.lineage import stage
from tallyward.plans.shapes import union_by_name

# A row is either a posting list (term, gaps) or a document of the segment (place and the columns after it).
_INDEX_SCHEMA = pa.schema(
    {"segment": pa.int64(), "term": pa.binary(), "gaps": pa.binary()}
    | dict.fromkeys(["place", "doc_id", *IDENTITY_COLUMNS, "n_words"], pa.int64())
)
_MATCH_SCHEMA = "segment long, place long, item_id string, start long, end long"

# The empty term is a sentinel before the first word of every document, so its postings mark the document boundaries.
_BOUNDARY = pa.array([b""], pa.binary())
_MAX_CHUNK_CANDIDATES = 1 << 20
_POSITION_MASK = 0xFFFFFFFF


class _PhraseBlock(NamedTuple):
    """A block of search phrases. Each is ``codes[start:start + length]``; codes index the block's term dictionary."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


class PhraseIndex:
    """A positional inverted index stored as Parquet in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._rows = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(folder)

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str, segment_bytes: int = 8 << 20
    ) -> "PhraseIndex":
        """Index every word of every row of ``docs`` into a new ``folder``."""
        texts = docs.select(col("doc_id").cast("bigint"), *identity_columns(), "text")
        segments = texts.mapInArrow(
            partial(_build_inverted_index, segment_bytes=segment_bytes),
            from_arrow_schema(_INDEX_SCHEMA),
        )
        segments.write.option("parquet.enable.dictionary", False).parquet(folder)
        return cls(docs.sparkSession, folder)

    def documents(self) -> DataFrame:
        """Return each indexed row's ``segment``, ``place`` within it, ``doc_id``, identity columns and ``n_words``."""
        return self._rows.where(col("place").isNotNull()).drop("term", "gaps")

    def search(
        self, items: DataFrame, window: int, slop: int = 0, block_bytes: int = 4 << 20
    ) -> DataFrame:
        """Find any ``window`` consecutive words of each item (``item_id``, ``text``), or the whole item if shorter.

        The words must appear in order, with at most ``slop`` intervening words in total. Overlapping or adjacent
        matches of one item are merged into a single span: ``segment``, ``place``, ``item_id`` (as a string), and
        ``start`` and ``end`` as 0-based word offsets. Items are broadcast in blocks of ``block_bytes``, with one pass
        over the index per block.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be positive and slop not negative")
        block_matches = [
            self._search_block(block, window, slop)
            for block in _iter_item_blocks(items, block_bytes)
        ]
        return (
            union_by_name(block_matches)
            if block_matches
            else self._spark.createDataFrame([], _MATCH_SCHEMA)
        )

    def _search_block(self, items: list[tuple], window: int, slop: int) -> DataFrame:
        item_ids, texts = (pa.array(column, pa.string()) for column in zip(*items))
        words, offsets = split_words(texts, ALPHANUMERIC, lower=True)
        encoded = pa.concat_arrays([_BOUNDARY, words]).dictionary_encode()
        n_words = np.diff(offsets)
        n_windows = np.where(n_words > window, n_words - window + 1, n_words > 0)
        item_indices = parent_indices(n_windows)
        starts = concat_ranges(offsets[:-1], n_windows)
        lengths = np.minimum(n_words, window)[item_indices]
        codes = encoded.indices.to_numpy()[1:]
        phrase_broadcast = SelfContainedBroadcast(
            self._spark, _PhraseBlock(codes, starts, lengths, item_indices, item_ids)
        )

        terms = pa.table(
            {"term": encoded.dictionary, "code": np.arange(len(encoded.dictionary))}
        )
        postings = self._rows.join(
            broadcast(self._spark.createDataFrame(terms)), "term"
        )
        by_segment = postings.select("segment", "code", "gaps").groupBy("segment")
        matches = stage(
            by_segment.applyInArrow(
                lambda posting_lists: _match_segment(
                    posting_lists, phrase_broadcast, slop
                ),
                _MATCH_SCHEMA,
            ),
            "matches",
        )
        phrase_broadcast.release()
        return matches


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple]]:
    block, n_bytes = [], 0
    nonempty_items = items.where(col("text") != "").select(
        col("item_id").cast("string"), "text"
    )
    for item_id, text in nonempty_items.toLocalIterator():
        block.append((item_id, text))
        n_bytes += len(text.encode()) + len(item_id or "")
        if n_bytes >= block_bytes:
            yield block
            block, n_bytes = [], 0
    if block:
        yield block


def _build_inverted_index(batches: Batches, segment_bytes: int) -> Batches:
    for block_index, block in enumerate(slice_text_batches(batches, segment_bytes)):
        segment = TaskContext.get().partitionId() << 32 | block_index
        words, offsets = split_words(block["text"], ALPHANUMERIC, lower=True)
        encoded = words.dictionary_encode()
        n_words = np.diff(offsets)
        codes = np.insert(
            encoded.indices.to_numpy().astype(np.int64) + 1, offsets[:-1], 0
        )
        list_offsets = lengths_to_offsets(np.bincount(codes))
        positions = np.sort(codes << 32 | np.arange(len(codes))) & _POSITION_MASK
        gaps = np.diff(positions, prepend=0)
        gaps[list_offsets[:-1]] = positions[list_offsets[:-1]]

        terms = pa.concat_arrays([_BOUNDARY, encoded.dictionary])
        yield _build_index_batch(
            segment, term=terms, gaps=binary_array(gaps.astype("<u4"), list_offsets * 4)
        )
        keys = {name: block[name] for name in ("doc_id", *IDENTITY_COLUMNS)}
        yield _build_index_batch(
            segment, place=np.arange(len(block)), n_words=n_words, **keys
        )


def _build_index_batch(
    segment: int, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    columns["segment"] = np.full(n_rows, segment)
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in _INDEX_SCHEMA
        ],
        schema=_INDEX_SCHEMA,
    )


def _match_segment(
    posting_lists: pa.Table,
    phrase_broadcast: SelfContainedBroadcast[_PhraseBlock],
    slop: int,
) -> pa.Table:
    """Return a segment's matching spans. A posting is ``code << 32 | position``, so all lists form one sorted array."""
    phrases = phrase_broadcast.value
    posting_lists = posting_lists.sort_by("code")
    data, offsets = as_bytes(posting_lists["gaps"].combine_chunks())
    prefix_sums = lengths_to_offsets(data.view("<u4"))
    list_offsets = offsets // 4
    codes = posting_lists["code"].to_numpy()
    postings = prefix_sums[1:] + np.repeat(
        (codes << 32) - prefix_sums[list_offsets[:-1]], np.diff(list_offsets)
    )
    list_starts = np.searchsorted(
        postings, np.arange(phrases.codes.max(initial=0) + 2) << 32
    )
    doc_boundaries = postings[: list_starts[1]]
    postings = np.append(postings, np.iinfo(np.int64).max)

    spans = (np.empty(0, np.int64),) * 3
    for length in np.unique(phrases.lengths):
        same_length_indices = np.flatnonzero(phrases.lengths == length)
        for chunk_start, chunk_stop in chunk_by_weight(
            phrases.lengths[same_length_indices], _MAX_CHUNK_CANDIDATES
        ):
            chunk_indices = same_length_indices[chunk_start:chunk_stop]
            terms = phrases.codes[
                phrases.starts[chunk_indices, None] + np.arange(length)
            ].astype(np.int64)
            for phrase_index, start, end in _intersect_postings(
                postings, list_starts, terms, slop
            ):
                in_same_doc = np.searchsorted(doc_boundaries, start) == np.searchsorted(
                    doc_boundaries, end
                )
                new_spans = (
                    phrases.items[chunk_indices[phrase_index[in_same_doc]]],
                    start[in_same_doc],
                    end[in_same_doc],
                )
                spans = merge_ranges(*map(np.concatenate, zip(spans, new_spans)))

    item_index, start, end = spans
    doc_index = np.searchsorted(doc_boundaries, start) - 1
    doc_start = doc_boundaries[doc_index] + 1
    columns = {
        "place": doc_index,
        "item_id": phrases.item_ids.take(item_index),
        "start": start - doc_start,
        "end": end - doc_start,
    }
    return pa.table(
        {"segment": np.full(len(item_index), posting_lists["segment"][0].as_py())}
        | columns
    )


def _intersect_postings(
    postings: np.ndarray, list_starts: np.ndarray, terms: np.ndarray, slop: int
) -> Iterator[tuple]:
    """Yield phrase occurrences in chunks of ``(row, start, end)`` arrays. Each row of ``terms`` is one phrase."""

    def find_next_position(term: np.ndarray, position: np.ndarray) -> np.ndarray:
        return postings[np.searchsorted(postings, (term << 32) + position)] - (
            term << 32
        )

    frequencies = np.diff(list_starts)[terms]
    frequency_order = np.argsort(frequencies, axis=1)
    min_frequency = frequencies.min(axis=1)
    for chunk_start, chunk_stop in chunk_by_weight(
        min_frequency * (slop + 1), _MAX_CHUNK_CANDIDATES
    ):
        rows = np.arange(chunk_start, chunk_stop)
        seed_positions = (
            postings[
                concat_ranges(
                    list_starts[terms[rows, frequency_order[rows, 0]]],
                    min_frequency[rows],
                )
            ]
            & _POSITION_MASK
        )
        rows = np.repeat(rows, min_frequency[rows])
        start = np.maximum(
            (seed_positions - frequency_order[rows, 0])[:, None] - np.arange(slop + 1),
            0,
        ).ravel()
        rows = np.repeat(rows, slop + 1)
        for rank in range(1, terms.shape[1]):
            offset = frequency_order[rows, rank]
            within_slop = (
                find_next_position(terms[rows, offset], start + offset)
                <= start + offset + slop
            )
            rows = rows[within_slop]
            start = start[within_slop]

        # Terms within slop of their expected positions may still be out of order, so verify candidates left to right.
        end = start
        for offset in range(terms.shape[1]):
            position = find_next_position(terms[rows, offset], end)
            in_order = position <= start + offset + (slop if offset else 0)
            rows = rows[in_order]
            start = start[in_order]
            end = position[in_order] + 1
        yield rows, start, end
