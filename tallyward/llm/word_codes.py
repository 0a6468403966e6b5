"""Encode each word as a fixed-width code, so that a byte-level index can measure passage length in words.

Words are split on ASCII whitespace. Codes are 32-bit hashes, so two words collide about once in four billion pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, ceil, floor, size, struct, transform, when
from pyspark.sql.pandas.types import from_arrow_type

from tallyward.llm.arrays import (
    NON_WHITESPACE,
    Batches,
    binary_array,
    hash_values,
    split_words,
    slice_text_batches,
)
from tallyward.llm.columns import IDENTITY_COLUMNS, select_identity_and_text

# Half of each code is zero padding. Longer windows yield fewer anchors and zeros compress well, halving the index size.
CODE_BYTES = 8

_BLOCK_BYTES = 1 << 19
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def encode_word_codes(docs: DataFrame) -> DataFrame:
    """Return the identity columns, with ``text`` replaced by its word codes. Null and blank texts have no codes."""
    return select_identity_and_text(docs).mapInArrow(
        _encode_batches, "id long, version long, text binary"
    )


def to_word_spans(spans: Column) -> Column:
    """Convert byte spans of an encoded text to word spans, including only words whose codes are fully covered."""

    def to_word_span(span: Column) -> Column:
        return struct(
            ceil(span.start / CODE_BYTES).alias("start"),
            floor(span.end / CODE_BYTES).alias("end"),
        )

    return transform(spans, to_word_span)


def to_byte_spans(text: Column, spans: Column) -> Column:
    """Convert a text's word spans to UTF-8 byte spans. Only texts with at least one span are sent to Python."""
    locate_udf = arrow_udf(_locate_byte_spans, from_arrow_type(_SPANS_TYPE))
    return locate_udf(when(size(spans) > 0, text.cast("binary")), spans)


def _encode_batches(batches: Batches) -> Batches:
    for block in slice_text_batches(batches, _BLOCK_BYTES):
        words, offsets = split_words(block["text"], NON_WHITESPACE)
        codes = binary_array(
            (hash_values(words) >> 32).astype(f"<u{CODE_BYTES}"), offsets * CODE_BYTES
        )
        yield block.select(IDENTITY_COLUMNS).append_column("text", codes)


def _locate_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    byte_spans = [
        _document_byte_spans(text.as_py(), word_spans) if word_spans else []
        for text, word_spans in zip(texts, spans.to_pylist())
    ]
    return pa.array(byte_spans, _SPANS_TYPE)


def _document_byte_spans(data: bytes, spans: list[dict]) -> list[dict]:
    is_word_byte = np.frombuffer(data.translate(NON_WHITESPACE), bool)
    starts, ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    return [
        {"start": starts[span["start"]], "end": ends[span["end"] - 1]} for span in spans
    ]
