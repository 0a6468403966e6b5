"""Chosen Path candidate generation for a set similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is embedded as a MinHash signature of 128 tokens. A run starts with all sets in one bucket. Each bucket draws
``1 / threshold**k`` samples of ``k`` token positions, and sets that match on a sample's tokens form a child bucket, so
a similar pair is expected to collide in one child while a dissimilar pair is quickly separated. Small buckets are
compared by brute force, as are dense buckets, whose sets are too similar for splitting to shrink them. The rest are
split recursively. Runs are repeated until the target recall is reached, given the actual recursion depth.
"""

import math
from collections import Counter
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyward.llm.arrays import (
    Batches,
    binary_array,
    list_array,
    mix64,
    rebatch_by_group,
)
from tallyward.llm.workspace import Workspace
from tallyward.plans.shapes import union_by_name

EMBEDDING = "tokens array<int>, sketch binary, bits int"

_NUM_TOKENS = 128
_DENSITY_BITS = 16
# Every level costs a shuffle, and a common line of text often causes collisions on a single token. Each sample
# therefore uses as many tokens as possible while assigning each set to at most this many child buckets.
_MAX_BRANCHING_FACTOR = 3.5
# A bucket that is still large at this depth is compared by brute force.
_MAX_DEPTH = 8
# Probabilities that a pair at the threshold shares too few tokens to pass the sketch test, or to survive splitting.
_SKETCH_RISK, _BRANCHING_RISK = 1e-6, 2e-3


def embed(elements: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """MinHash non-empty sets of hashes into ``tokens``, ``sketch`` (a byte each) and ``bits`` (a bit each from 16)."""
    elements = elements.astype(np.uint32)
    masks, factors = (
        mix64(np.arange(1, 2 * _NUM_TOKENS + 1)).astype(np.uint32).reshape(2, -1)
    )
    minhashes = [
        np.minimum.reduceat((elements ^ m) * (factor | 1), offsets[:-1])
        for m, factor in zip(masks, factors)
    ]
    tokens = np.stack(minhashes, axis=1)
    sketch = mix64(tokens).astype(np.uint8)
    token_offsets = np.arange(len(offsets)) * _NUM_TOKENS
    return {
        "tokens": list_array(tokens.view(np.int32).ravel(), token_offsets),
        "sketch": binary_array(sketch, token_offsets),
        "bits": pa.array(
            (sketch[:, :_DENSITY_BITS] & 1) @ (1 << np.arange(_DENSITY_BITS)),
            pa.int32(),
        ),
    }


def expected_recall(threshold: float, depths: list[int]) -> float:
    """Return the probability that a pair exactly at the threshold shares a leaf bucket in any run of these depths."""
    n_shared = np.arange(_NUM_TOKENS + 1)
    miss_probs = _shared_token_pmf(threshold)
    for run_depth, n_runs in Counter(depths).items():
        survival_prob = 1.0
        for depth in range(run_depth, 0, -1):
            n_tokens, n_samples = _branching_params(threshold, depth)
            extra_branch_prob, n_branches = math.modf(n_samples)
            child_prob = survival_prob * (n_shared / _NUM_TOKENS) ** n_tokens
            survival_prob = 1 - (1 - child_prob) ** n_branches * (
                1 - extra_branch_prob * child_prob
            )
        miss_probs *= (1 - survival_prob) ** n_runs
    return 1 - miss_probs.sum()


def find_candidate_links(
    sets: DataFrame, threshold: float, recall: float, bucket_size: int, work: Workspace
) -> DataFrame:
    """Return candidate links between the ``node`` ids of embedded sets, such that similar sets are connected.

    The links form a spanning forest of each bucket rather than all its pairs, and may include false positives.
    """
    depths: list[int] = []
    small_buckets, links = [], []
    while expected_recall(threshold, depths) < recall:
        # All pairs use the same first-level samples, so sampling error there does not average out. Assuming a depth
        # of at least two leaves a safety margin.
        depth_estimate = [max([2, *depths])]
        n_runs = next(
            n
            for n in count(1)
            if expected_recall(threshold, depths + depth_estimate * n) >= recall
        )
        root_paths = sequence(lit(len(depths)), lit(len(depths) + n_runs - 1)).cast(
            "array<bigint>"
        )
        members = sets.withColumn("path", explode(root_paths))
        for depth in count(1):
            dense_cutoff = 0.8 * threshold if depth < _MAX_DEPTH else 0
            classified = _classify_buckets(
                _split_buckets(members, threshold, depth),
                dense_cutoff,
                bucket_size,
                work,
            )
            small_buckets.append(
                classified.filter(col("fate") == "small").select("path", "node")
            )
            links.append(
                classified.filter(col("fate") == "dense").select("node", "root")
            )
            to_split = classified.filter(col("fate") == "split")
            if to_split.isEmpty():
                depths += [depth] * n_runs
                break
            members = to_split.select("path", "node").join(sets, "node")

    buckets = union_by_name(small_buckets).join(sets.select("node", "sketch"), "node")
    compare = partial(
        _link_within_buckets, min_agreement=_min_shared_tokens(threshold, _SKETCH_RISK)
    )
    sketch_links = (
        buckets.repartition("path")
        .sortWithinPartitions("path")
        .mapInArrow(compare, "node long, root long")
    )
    return work.table(union_by_name([sketch_links, *links]).distinct())


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each ``left``/``right`` pair in place. ``roots`` maps each node to the smallest node in its component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _shared_token_pmf(threshold: float) -> np.ndarray:
    """Return the binomial PMF of the number of tokens shared by a pair at the threshold."""
    n_shared = np.arange(_NUM_TOKENS + 1)
    coefficients = np.array([float(math.comb(_NUM_TOKENS, n)) for n in n_shared])
    return (
        coefficients * threshold**n_shared * (1 - threshold) ** (_NUM_TOKENS - n_shared)
    )


def _min_shared_tokens(threshold: float, risk: float) -> int:
    return max(int(np.searchsorted(np.cumsum(_shared_token_pmf(threshold)), risk)), 1)


def _branching_params(threshold: float, depth: int) -> tuple[int, float]:
    """Return the number of tokens per sample and the mean number of samples per bucket.

    After the first level, buckets branch enough even for a pair whose signatures underestimate its similarity.
    Otherwise such pairs would be missed, and the number of runs would grow quickly with depth.
    """
    similarity = (
        threshold
        if depth == 1
        else _min_shared_tokens(threshold, _BRANCHING_RISK) / _NUM_TOKENS
    )
    n_tokens = max(
        (
            n
            for n in range(1, _NUM_TOKENS // 4)
            if similarity**-n <= _MAX_BRANCHING_FACTOR
        ),
        default=1,
    )
    return n_tokens, similarity**-n_tokens


def _split_buckets(members: DataFrame, threshold: float, depth: int) -> DataFrame:
    """Assign each set to its child buckets. Sampling is seeded by the path hash, so it is consistent across tasks."""
    n_tokens, n_samples = _branching_params(threshold, depth)
    draw = pmod(xxhash64("path"), lit(1 << 20)) / (1 << 20)
    sampled = (
        get("tokens", pmod(F.hash("path", "branch", lit(n)), lit(_NUM_TOKENS)))
        for n in range(n_tokens)
    )
    branches = members.withColumn(
        "branch", explode(sequence(lit(1), floor(n_samples + draw)))
    )
    return branches.select(
        xxhash64("path", "branch", *sampled).alias("path"), "node", "bits"
    )


def _classify_buckets(
    members: DataFrame, dense_cutoff: float, bucket_size: int, work: Workspace
) -> DataFrame:
    """Drop singleton buckets and label each member with its bucket's smallest node (``root``) and class (``fate``).

    If a one-bit MinHash is 1 for a fraction ``p`` of a bucket's sets, ``(2p - 1)**2`` estimates their mean similarity.
    Buckets are therefore classified from aggregates alone, without collecting a large bucket in a single task.
    """
    bit_fractions = [
        F.sum(getbit("bits", lit(bit))) / F.count("*") for bit in range(_DENSITY_BITS)
    ]
    similarity = (
        sum((2 * fraction - 1) ** 2 for fraction in bit_fractions) / _DENSITY_BITS
    )
    label = (
        when(F.count("*") <= bucket_size, "small")
        .when(similarity >= dense_cutoff, "dense")
        .otherwise("split")
    )
    buckets = members.groupBy("path").agg(
        F.count("*").alias("n"), F.min("node").alias("root"), label.alias("fate")
    )
    non_singletons = work.table(buckets.filter(col("n") > 1).drop("n"))
    return work.table(members.drop("bits").join(non_singletons, "path"))


def _link_within_buckets(batches: Batches, min_agreement: int) -> Batches:
    """Link similar sketches within buckets, vectorised per batch by comparing rows at distance 1, 2, and so on."""
    for batch in rebatch_by_group(batches, "path"):
        path = batch["path"].to_numpy()
        nodes, node_idx = np.unique(batch["node"].to_numpy(), return_inverse=True)
        sketches = np.frombuffer(
            b"".join(batch["sketch"].to_pylist()), np.uint8
        ).reshape(-1, _NUM_TOKENS)
        roots = np.arange(len(nodes))
        rows = np.arange(len(path))
        n_following = np.searchsorted(path, path, "right") - rows - 1
        for distance in range(1, n_following.max() + 1):
            rows = rows[n_following[rows] >= distance]
            left = rows[roots[node_idx[rows]] != roots[node_idx[rows + distance]]]
            matches = left[
                (sketches[left] == sketches[left + distance]).sum(
                    axis=1, dtype=np.uint8
                )
                >= min_agreement
            ]
            union_components(roots, node_idx[matches], node_idx[matches + distance])
        is_linked = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[is_linked], "root": nodes[roots[is_linked]]}
        )
