"""Compute exact links within clusters of candidate near duplicates, as counts and a spanning forest instead of pairs.

Most clusters are small and are compared in one task. In a large one, sets that are close enough to the centroid are
guaranteed to be linked to each other. Links in this *core* are counted without pairwise comparisons, so the cost of a
huge group of near duplicates is linear. The remaining *fringe* is compared with the whole cluster in bounded tiles.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyward.llm.arrays import (
    Batches,
    lengths_to_offsets,
    parent_indices,
    chunk_by_weight,
    run_start_mask,
    iter_runs,
    rebatch_by_group,
)
from tallyward.llm.chosen_path import union_components
from tallyward.llm.shingles import shingle_sets
from tallyward.llm.workspace import Workspace

_MAX_CHUNK_BYTES = 1 << 19
_SHINGLES_PER_BLOCK = 1 << 19
_MAX_CHUNK_CELLS = 1 << 22
_TILE_KEY = ["cluster", "low", "high"]


def count_links(
    members: DataFrame,
    threshold: float,
    n_words: int,
    block_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Return rows of ``node``, a connected ``root`` and ``n_links``, which sums per node to its linked document count.

    ``members`` is a materialized table of each node's ``cluster``, ``text``, ``n_shingles`` and number of ``copies``.
    """
    is_core = col("is_core")
    block_counts = workspace.table(
        members.groupBy("cluster").agg(
            _n_blocks(lit(True), block_size).alias("n_blocks")
        )
    )
    core_nodes = workspace.table(
        _find_core_nodes(
            members, block_counts.filter(col("n_blocks") > 1), threshold, n_words
        )
    )
    flagged_members = members.join(core_nodes, "node", "left").withColumn(
        "is_core", is_core.isNotNull()
    )
    cluster_stats = flagged_members.groupBy("cluster").agg(
        _n_blocks(~is_core, block_size).alias("fringe_blocks"),
        _n_blocks(is_core, block_size).alias("core_blocks"),
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
        F.min(when(is_core, col("node"))).alias("root"),
    )
    members_with_stats = flagged_members.join(workspace.table(cluster_stats), "cluster")
    core_links = members_with_stats.filter(is_core).select(
        "node", "root", (col("core_copies") - col("copies")).alias("n_links")
    )
    compare = partial(_compare_tiles, threshold=threshold, n_words=n_words)
    return workspace.table(
        _build_tiles(members_with_stats)
        .mapInArrow(compare, "node long, root long, n_links long")
        .unionByName(core_links)
    )


def _n_blocks(condition: Column, block_size: int) -> Column:
    total_shingles = F.sum(when(condition, col("n_shingles")))
    return ceil(
        greatest(count_if(condition) / block_size, total_shingles / _SHINGLES_PER_BLOCK)
    )


def _find_core_nodes(
    members: DataFrame, large_clusters: DataFrame, threshold: float, n_words: int
) -> DataFrame:
    """Return ``node`` and ``is_core`` for every set in a cluster's core.

    Two sets containing ``a`` and ``b`` of a centroid's ``c`` shingles share at least ``a + b - c``, and are linked if
    they share ``threshold / (1 + threshold)`` of their summed sizes. A set is in the core if it meets its half of that
    bound. Any centroid gives a correct result; a good one is the majority shingles of the cluster's first block.
    """

    def compute_centroid(block: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            shingle_sets(block["text"].combine_chunks(), n_words)[0], return_counts=True
        )
        centroid = pa.array([shingles[2 * counts > len(block)].tobytes()])
        return (
            block.select(["cluster", "n_blocks"])
            .slice(0, 1)
            .append_column("centre", centroid)
        )

    def select_core_nodes(block: pa.Table, centroids: pa.Table) -> pa.Table:
        centroid = np.frombuffer(b"".join(centroids["centre"].to_pylist()), np.uint64)
        shingles, offsets = shingle_sets(block["text"].combine_chunks(), n_words)
        overlap = np.diff(lengths_to_offsets(np.isin(shingles, centroid))[offsets])
        is_core = (
            overlap - len(centroid) / 2
            > np.diff(offsets) * threshold / (1 + threshold) + 1e-6
        )
        return pa.table({"node": block["node"], "is_core": is_core}).filter(is_core)

    blocks = members.join(large_clusters, "cluster").withColumn(
        "block", pmod(xxhash64("node"), "n_blocks")
    )
    first_blocks = blocks.filter(col("block") == 0).groupBy("cluster")
    centroids = first_blocks.applyInArrow(
        compute_centroid, "cluster long, n_blocks long, centre binary"
    )
    replicated_centroids = centroids.withColumn(
        "block", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    cogrouped = blocks.groupBy("cluster", "block").cogroup(
        replicated_centroids.groupBy("cluster", "block")
    )
    return cogrouped.applyInArrow(select_core_nodes, "node long, is_core boolean")


def _build_tiles(members: DataFrame) -> DataFrame:
    """Return texts sorted by tile: a pair of blocks ``low`` and ``high`` in one cluster, with ``low`` in the fringe."""
    is_core = col("is_core")
    fringe_blocks = col("fringe_blocks")
    node_hash = xxhash64("node")
    block = when(is_core, fringe_blocks + pmod(node_hash, "core_blocks")).otherwise(
        pmod(node_hash, fringe_blocks)
    )
    n_paired_blocks = fringe_blocks + when(is_core, 0).otherwise(col("core_blocks"))
    return (
        members.filter(fringe_blocks > 0)
        .withColumn("block", block)
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(*_TILE_KEY, "block", "node", "copies", "text")
        .repartitionByRange(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "node")
    )


def _compare_tiles(batches: Batches, threshold: float, n_words: int) -> Batches:
    for batch in rebatch_by_group(batches, *_TILE_KEY):
        tile_offsets = np.append(
            np.flatnonzero(
                run_start_mask(*(batch[key].to_numpy() for key in _TILE_KEY))
            ),
            len(batch),
        )
        text_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        for start, stop in chunk_by_weight(
            np.diff(text_offsets[tile_offsets]), _MAX_CHUNK_BYTES
        ):
            yield _count_tile_links(
                batch[tile_offsets[start] : tile_offsets[stop]], threshold, n_words
            )


def _count_tile_links(
    tiles: pa.RecordBatch, threshold: float, n_words: int
) -> pa.RecordBatch:
    """Return each linked node's linked document count and smallest reachable node per tile. Tiles must be complete."""
    shingles, offsets = shingle_sets(tiles["text"], n_words)
    cluster, low, high, block, node, copies = (
        tiles[name].to_numpy() for name in (*_TILE_KEY, "block", "node", "copies")
    )
    sizes = np.diff(offsets)
    n_links = np.zeros(len(node), np.int64)
    roots = np.arange(len(node))
    for start, stop in iter_runs(cluster, low, high):
        left, right = (
            np.flatnonzero(block[start:stop] == side[start]) for side in (low, high)
        )
        overlap = _intersection_sizes(
            shingles[offsets[start] : offsets[stop]], sizes[start:stop], left, right
        )
        left, right = left + start, right + start
        is_linked = (
            overlap / (sizes[left, None] + sizes[right] - overlap) >= threshold
        ) & (left[:, None] != right)
        n_links[left], n_links[right] = (
            is_linked @ copies[right],
            copies[left] @ is_linked,
        )
        left_indices, right_indices = np.nonzero(is_linked)
        union_components(roots, left[left_indices], right[right_indices])
    return pa.record_batch(
        {"node": node, "root": node[roots], "n_links": n_links}
    ).filter(n_links > 0)


def _intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of ``left`` and ``right`` sets by multiplying 0/1 incidence matrices."""
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_repeated = ~(is_run_start & np.roll(is_run_start, -1))
    row = parent_indices(sizes)[order][is_repeated]
    column = np.cumsum(is_run_start[is_repeated]) - 1
    overlap = np.zeros((len(left), len(right)))
    for start, stop in iter_runs(column // max(_MAX_CHUNK_CELLS // len(sizes), 1)):
        matrix = np.zeros(
            (len(sizes), column[stop - 1] - column[start] + 1), np.float32
        )
        matrix[row[start:stop], column[start:stop] - column[start]] = 1
        overlap += matrix[left] @ matrix[right].T
    return overlap
