"""Exact byte-level deduplication of long substrings in a corpus, using a suffix-array index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    concat,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyward.llm.columns import (
    IDENTITY_COLUMNS,
    select_identity_and_text,
    identity_columns,
    bind_once,
    collect_merged_spans,
    packed,
    total_span_length,
    merge_span_arrays,
    text_or_empty,
)
from tallyward.llm.match_extension import WINDOW_COLUMNS, find_repeated_windows
from tallyward.llm.suffix_index import HEAD_BYTES, SuffixIndex, sample_suffixes
from tallyward.llm.word_codes import (
    CODE_BYTES,
    encode_word_codes,
    to_byte_spans,
    to_word_spans,
)
from tallyward.llm.workspace import Workspace, workspace
from tallyward.plans.lineage import stage
from tallyward.plans.shapes import evaluate_once


def repeated_spans(
    docs: DataFrame, length: int = 400, n_batches: int = 4, crowd: int = 256
) -> DataFrame:
    """Return the identity columns and ``spans`` of each document that contains a duplicate substring.

    Spans are maximal ``(start, end)`` ranges of UTF-8 bytes covered by substrings of ``length`` bytes that also occur
    elsewhere, in the same document or another. Documents are indexed in ``n_batches`` batches, and skewed groups of
    more than ``crowd`` matching suffixes are split across tasks. Neither setting affects the result.
    """
    with workspace(docs.sparkSession, "suffix-index") as scratch:
        return _covered(
            select_identity_and_text(docs), length, n_batches, crowd, scratch
        )


def repeated_word_spans(
    docs: DataFrame, n_words: int, n_batches: int = 4, crowd: int = 256
) -> DataFrame:
    """Like :func:`repeated_spans`, but return word ranges covered by duplicate sequences of ``n_words`` words.

    The index is built on fixed-width word codes, so word lengths and the whitespace between words have no effect.
    """
    if n_words * CODE_BYTES < HEAD_BYTES:
        raise ValueError(
            f"a repeat must have at least {HEAD_BYTES // CODE_BYTES} words"
        )
    with workspace(docs.sparkSession, "word-suffix-index") as scratch:
        spans_df = _covered(
            scratch.table(encode_word_codes(docs)),
            n_words * CODE_BYTES,
            n_batches,
            crowd,
            scratch,
        )
    return spans_df.withColumn("spans", to_word_spans(col("spans")))


def find_repeats(
    docs: DataFrame,
    length: int = 400,
    n_batches: int = 4,
    crowd: int = 256,
    n_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the :func:`repeated_spans`, ``n_removed`` and the ``kept`` bytes per input row.

    Every occurrence of a duplicate is removed, including the first. Null text is treated as empty, and texts shorter
    than ``length`` are unchanged. Duplicate rows match each other, a null ``doc_id`` is preserved, other columns are
    ignored, and empty input returns no rows. Texts are never truncated for indexing.

    If ``n_words`` is set, also return the :func:`repeated_word_spans` as ``word_spans`` and their word count as
    ``n_repeated_words``. These also catch duplicates made of many short words, and do not affect the other columns.
    """
    data, spans = col("row.data"), col("spans")
    df = docs.select(
        struct("doc_id", text_or_empty().cast("binary").alias("data")).alias("row"),
        *identity_columns(),
    )
    word_columns = []
    if n_words is not None:
        df = _with_spans(df, repeated_word_spans(docs, n_words, n_batches, crowd))
        df = df.withColumnRenamed("spans", "word_spans")
        word_columns = [
            "word_spans",
            total_span_length(col("word_spans")).alias("n_repeated_words"),
        ]
    return _with_spans(df, repeated_spans(docs, length, n_batches, crowd)).select(
        "row.doc_id",
        octet_length(data).cast("bigint").alias("n_bytes"),
        spans,
        total_span_length(spans).alias("n_removed"),
        array_join(_between_spans(data, spans), "").cast("binary").alias("kept"),
        *word_columns,
    )


def cut_repeats(
    docs: DataFrame, length: int = 400, n_batches: int = 4, n_words: int | None = None
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each document's ``text``, leaving other columns unchanged.

    If ``n_words`` is set, the :func:`repeated_word_spans` are also removed, regardless of byte length. Both span types
    are computed on the original input. Partially covered characters are removed to keep the text valid UTF-8. Documents
    containing only duplicates and whitespace are dropped. Texts with no duplicates, even null or blank, are unchanged.
    """

    def trim_partial_characters(segment: Column) -> Column:
        trimmed = btrim(make_valid_utf8(segment), lit("\N{REPLACEMENT CHARACTER}"))
        return when(is_valid_utf8(segment), segment).otherwise(trimmed)

    text = col("row.text")
    has_no_spans = size("spans") == 0
    df = _with_spans(
        packed(docs, *identity_columns()), repeated_spans(docs, length, n_batches)
    )
    if n_words is not None:
        df = _with_spans(
            df.withColumnRenamed("spans", "byte_spans"),
            repeated_word_spans(docs, n_words, n_batches),
        )
        df = df.select(
            "row",
            concat("byte_spans", to_byte_spans(text, col("spans"))).alias("spans"),
        )
        df = df.withColumn(
            "spans", merge_span_arrays(col("spans.start"), col("spans.end"))
        )
    remainder = array_join(
        transform(
            _between_spans(text.cast("binary"), col("spans")), trim_partial_characters
        ),
        "",
    )
    return (
        evaluate_once(
            df.select("row", when(~has_no_spans, remainder).alias("rest")), "rest"
        )
        .filter(col("rest").isNull() | col("rest").rlike(r"\S"))
        .select(col("row").withField("text", coalesce("rest", text)).alias("row"))
        .select("row.*")
    )


def _covered(
    texts: DataFrame, length: int, n_batches: int, crowd: int, scratch: Workspace
) -> DataFrame:
    batch_col = pmod(xxhash64(*IDENTITY_COLUMNS), lit(n_batches))
    suffixes = scratch.table(
        sample_suffixes(texts, length).withColumn("batch", batch_col), "batch"
    )
    index = SuffixIndex(texts.sparkSession, scratch.new_path())
    for batch_id in range(n_batches):
        index.add(suffixes.filter(col("batch") == batch_id))

    periodic_windows = suffixes.filter(col("head").isNull()).select(*WINDOW_COLUMNS)
    windows = find_repeated_windows(
        texts, index.matches(), length, crowd, scratch
    ).unionByName(periodic_windows)
    spans_df = windows.withColumn("end", col("last") + length)
    return stage(
        spans_df.groupBy(*IDENTITY_COLUMNS).agg(
            collect_merged_spans("first", "end").alias("spans")
        ),
        "repeated-spans",
    )


def _with_spans(df: DataFrame, spans_df: DataFrame) -> DataFrame:
    return df.join(spans_df.hint("shuffle_hash"), IDENTITY_COLUMNS, "left").withColumn(
        "spans", coalesce("spans", array())
    )


def _between_spans(data: Column, spans: Column) -> Column:
    """Return the byte segments before, between and after the spans, as strings that may not be valid UTF-8."""
    starts = array_prepend(spans["end"], lit(0).cast("bigint"))
    ends = array_append(spans["start"], octet_length(data).cast("bigint"))

    def extract_segments(content: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(content, start + 1, end - start).cast(
                "string"
            ),
        )

    return bind_once(data, extract_segments)
