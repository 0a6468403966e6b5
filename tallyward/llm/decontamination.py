"""Detect and drop training documents that contain text from an evaluation benchmark."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_set, sort_array

from tallyward.llm.columns import (
    IDENTITY_COLUMNS,
    identity_columns,
    collect_merged_spans,
    packed,
    total_span_length,
)
from tallyward.llm.phrase_index import PhraseIndex
from tallyward.llm.workspace import workspace
from tallyward.plans.lineage import stage


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Index ``docs`` and return :func:`contamination_report`. For several benchmarks, reuse one index instead."""
    with workspace(docs.sparkSession, "phrase-index") as work:
        index = PhraseIndex.build(docs, work.new_path())
        return stage(
            contamination_report(index, benchmark, window, slop), "contamination"
        )


def contamination_report(
    index: PhraseIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, the identity columns, ``n_words``, ``spans``, ``n_hit`` and ``item_ids`` for each indexed row.

    A word is a hit if it falls within a match of ``window`` consecutive words of a benchmark item (or the entire item,
    if shorter), allowing at most ``slop`` inserted words. ``spans`` holds the merged ranges of matched words and
    ``item_ids`` the distinct ids of the matched items, sorted lexicographically.

    Null and empty texts have no words, in both documents and items. Duplicate documents each get a row, and a null
    ``doc_id`` stays null. Items that share an id count as one; an item without an id produces hits but is not listed.
    Other columns are ignored. An empty corpus yields no rows, and an empty benchmark yields no hits. Texts are never
    truncated.
    """
    hits = (
        index.search(benchmark, window, slop)
        .groupBy("segment", "place")
        .agg(
            collect_merged_spans("start", "end").alias("spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    spans, item_ids = (
        coalesce(name, array()).alias(name) for name in ("spans", "item_ids")
    )
    report = index.documents().join(hits, ["segment", "place"], "left")
    return report.select(
        "doc_id",
        *IDENTITY_COLUMNS,
        "n_words",
        spans,
        total_span_length(spans).alias("n_hit"),
        item_ids
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows that have no hits in :func:`contamination_report`, with all columns unchanged."""
    hits = (
        find_contamination(docs, benchmark, window, slop)
        .filter(col("n_hit") > 0)
        .select(*IDENTITY_COLUMNS)
    )
    return (
        packed(docs, *identity_columns())
        .join(hits.hint("shuffle_hash"), IDENTITY_COLUMNS, "left_anti")
        .select("row.*")
    )
