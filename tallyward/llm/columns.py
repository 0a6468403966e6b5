"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

IDENTITY_COLUMNS = ["id", "version"]

_BROADCAST_THRESHOLD_BYTES = 16 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def identity_columns() -> list[Column]:
    """Return a composite key of two non-null longs that identifies a document even if ``doc_id`` is null or duplicated.

    Rows share a key only if both ``doc_id`` and ``text`` are equal.
    """
    doc_id = col("doc_id").cast("bigint")
    version = xxhash64(doc_id.isNull(), col("text").isNull(), "text")
    return [coalesce(doc_id, lit(0)).alias("id"), version.alias("version")]


def select_identity_and_text(docs: DataFrame) -> DataFrame:
    """Select the identity columns and ``text``."""
    return docs.select(*identity_columns(), "text")


def packed(docs: DataFrame, *columns: Column) -> DataFrame:
    """Pack each document into a ``row`` struct alongside ``columns``, to avoid collisions with input column names."""
    return docs.select(struct("*").alias("row"), *columns)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it in a higher-order function."""
    return transform(array(value), func)[0]


def collect_merged_spans(start: str, end: str) -> Column:
    """Aggregate half-open ranges into a sorted array of ``(start, end)`` spans, merging any that overlap or touch."""
    return merge_span_arrays(collect_list(start), collect_list(end))


def merge_span_arrays(starts: Column, ends: Column) -> Column:
    """Merge ranges like :func:`collect_merged_spans`, but within one row, given arrays of their starts and ends."""

    def merge_sorted(bounds: Column) -> Column:
        span_starts = F.filter(
            bounds.starts,
            lambda pos, i: coalesce(get(bounds.ends, i - 1) < pos, lit(True)),
        )
        span_ends = F.filter(
            bounds.ends,
            lambda pos, i: coalesce(get(bounds.starts, i + 1) > pos, lit(True)),
        )
        return zip_with(
            span_starts,
            span_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return bind_once(
        struct(sort_array(starts).alias("starts"), sort_array(ends).alias("ends")),
        merge_sorted,
    )


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of an array of ``(start, end)`` spans."""
    return aggregate(
        spans, lit(0).cast("bigint"), lambda total, span: total + span.end - span.start
    )


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Broadcast ``df`` if ``size_bytes``, an upper bound on its size, is small enough. Otherwise its joins shuffle."""
    return broadcast(df) if size_bytes <= _BROADCAST_THRESHOLD_BYTES else df
