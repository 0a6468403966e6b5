"""Group documents whose sets of word n-grams have a high Jaccard similarity.

Documents with identical sets collapse into one node. The chosen-path search connects nodes into candidate clusters,
and the links within each cluster are then counted exactly from the texts. Pairs are never shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
)

from tallyward.llm.arrays import Batches, binary_array, mix64, slice_text_batches
from tallyward.llm.chosen_path import EMBEDDING, find_candidate_links, embed
from tallyward.llm.columns import IDENTITY_COLUMNS, identity_columns, packed
from tallyward.llm.link_counts import count_links
from tallyward.llm.shingles import shingle_sets
from tallyward.llm.workspace import Workspace, workspace
from tallyward.plans.components import connected_components, with_group_minimum
from tallyward.plans.lineage import stage

_BLOCK_BYTES = 1 << 19


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    n_words: int = 5,
    recall: float = 0.9999,
    bucket_size: int = 2048,
    block_size: int = 256,
) -> DataFrame:
    """Return ``doc_id``, the identity columns, ``class_id``, ``n_links`` and ``is_first`` for each input row.

    Two documents are linked if their sets of ``n_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. Words are split on ASCII whitespace, with A-Z lowercased. There are no false positives. A link
    exactly at the threshold is found with probability ``recall``, which rises with similarity. ``n_links`` counts the
    other rows linked to this one, including exact duplicates. A class is a connected component, and ``class_id`` is the
    ``doc_id`` of its first document, the one with the smallest id. A task compares up to ``bucket_size`` sketches, or
    two blocks of ``block_size`` texts.

    A text shorter than ``n_words`` is a single shingle, so null, empty and blank texts are duplicates of each other.
    Identical rows count as duplicates and share ``is_first``. Null ids sort last, so ``class_id`` is null only if every
    id in the class is null. Other columns are ignored, and empty input returns no rows. Texts are never truncated.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and n_words >= 1):
        raise ValueError(
            "threshold must be in (0, 1], recall in (0, 1) and n_words positive"
        )
    with workspace(docs.sparkSession, "jaccard-join") as work:
        texts = docs.select(col("doc_id").cast("bigint"), *identity_columns(), "text")
        schema = f"doc_id long, id long, version long, digest binary, n_shingles long, {EMBEDDING}"
        signatures = texts.mapInArrow(
            partial(_compute_signatures, n_words=n_words), schema
        )
        rank = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "version")
        ranked_docs = work.table(
            signatures.withColumns(
                {"node": monotonically_increasing_id(), "rank": rank}
            )
        )
        representative = min_by(
            struct(*ranked_docs.drop("digest", "doc_id").columns), "rank"
        ).alias("first")
        deduplicated = ranked_docs.groupBy("digest").agg(
            representative, count("*").alias("copies")
        )
        distinct_sets = work.table(deduplicated.select("digest", "copies", "first.*"))

        clusters = connected_components(
            find_candidate_links(distinct_sets, threshold, recall, bucket_size, work)
        )
        clustered_sets = (
            clusters.toDF("node", "cluster")
            .join(distinct_sets, "node")
            .hint("shuffle_hash")
        )
        members = texts.join(clustered_sets, IDENTITY_COLUMNS).dropDuplicates(
            IDENTITY_COLUMNS
        )
        members = work.table(
            members.select("node", "cluster", "copies", "n_shingles", "text")
        )
        verified_links = count_links(members, threshold, n_words, block_size, work)
        classes = work.table(_assign_classes(distinct_sets, verified_links, work))
        is_first = (col("rank") == col("minimum")).alias("is_first")
        class_id = col("minimum.doc_id").alias("class_id")
        result = ranked_docs.join(classes, "digest").select(
            "doc_id", *IDENTITY_COLUMNS, class_id, "n_links", is_first
        )
        return stage(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, n_words: int = 5
) -> DataFrame:
    """Keep exactly one row, the first, from each :func:`jaccard_join` class, with all its columns unchanged."""
    representatives = (
        jaccard_join(docs, threshold, n_words)
        .filter("is_first")
        .select(*IDENTITY_COLUMNS)
    )
    retained_docs = packed(docs, *identity_columns()).join(
        representatives.hint("shuffle_hash"), IDENTITY_COLUMNS, "left_semi"
    )
    return retained_docs.dropDuplicates(IDENTITY_COLUMNS).select("row.*")


def _assign_classes(
    distinct_sets: DataFrame, verified_links: DataFrame, work: Workspace
) -> DataFrame:
    """For each ``digest``, return the ``n_links`` of its documents and the ``minimum`` rank in its class."""
    link_counts = verified_links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(verified_links.select("node", "root"))
    n_links = col("copies") - 1 + coalesce("n_links", lit(0))
    nodes = distinct_sets.join(link_counts, "node", "left").join(roots, "node", "left")
    nodes = nodes.select(
        "digest",
        "rank",
        coalesce("root", "node").alias("root"),
        n_links.alias("n_links"),
    )
    return with_group_minimum(work.table(nodes), "root", "rank").select(
        "digest", "n_links", "minimum"
    )


def _compute_signatures(batches: Batches, n_words: int) -> Batches:
    for block in slice_text_batches(batches, _BLOCK_BYTES):
        shingles, offsets = shingle_sets(block["text"], n_words)
        hash_sums = np.stack(
            [
                np.add.reduceat(hashes, offsets[:-1])
                for hashes in (shingles, mix64(shingles))
            ],
            axis=1,
        )
        keys = {name: block[name] for name in ("doc_id", *IDENTITY_COLUMNS)}
        summary = {
            "digest": binary_array(hash_sums, np.arange(len(offsets)) * 16),
            "n_shingles": np.diff(offsets),
        }
        yield pa.record_batch(keys | summary | embed(shingles, offsets))
