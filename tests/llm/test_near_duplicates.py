import random

import pytest

from tallyward.llm.chosen_path import expected_recall
from tallyward.llm.near_duplicates import drop_near_duplicates, jaccard_join
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    ascii_lower,
    make_edge_case_rows,
    documents,
    generate_text,
    split_on_whitespace,
    words,
)


def reference_similarity_join(rows, threshold=0.8, n_words=5):
    token_lists = [split_on_whitespace(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[pos : pos + n_words])
            for pos in range(max(len(tokens) - n_words + 1, 1))
        }
        for tokens in token_lists
    ]

    def is_similar(left, right):
        return (n_shared := len(left & right)) / (
            len(left) + len(right) - n_shared
        ) >= threshold

    adjacency = [
        {n for n, right in enumerate(shingle_sets) if is_similar(left, right)}
        for left in shingle_sets
    ]
    for (doc_id, _), neighbours in zip(rows, adjacency):
        component = neighbours
        while (
            expanded := set().union(*(adjacency[n] for n in component))
        ) != component:
            component = expanded
        yield doc_id, min({rows[n][0] for n in component} - {None}, default=None), len(
            neighbours
        ) - 1


def replace_random_words(tokens, n_edits, seed):
    positions = random.Random(seed).sample(range(len(tokens)), n_edits)
    return " ".join(
        f"edit{seed}" if pos in positions else word for pos, word in enumerate(tokens)
    )


def test_join_matches_reference_for_threshold_boundary_chains_and_edge_cases(spark):
    chain_words = words(400, 2)
    texts = [
        generate_text(104, 1),
        generate_text(84, 1),
        generate_text(104, 3),
        generate_text(83, 3),
        "Two  Words",
        "two\nwords",
        "two words more",
    ]
    texts += [" ".join(chain_words[pos : pos + 100]) for pos in range(0, 200, 10)]
    rows = [*enumerate(texts), (None, generate_text(104, 1)), *make_edge_case_rows()]
    joined = jaccard_join(documents(spark, rows))
    assert_same_rows(
        joined.select("doc_id", "class_id", "n_links").collect(),
        reference_similarity_join(rows),
    )


@pytest.mark.parametrize("threshold, n_words", [(0.8, 5), (0.6, 3)])
def test_splitting_and_tiling_large_buckets_preserves_all_pairs(
    spark, threshold, n_words
):
    texts = [replace_random_words(words(150, 1), 1 + n % 3, n) for n in range(90)] + [
        generate_text(150, 1)
    ] * 60
    texts += [
        generate_text(30, 2) + " " + generate_text(60, 100 + n // 2) + " end" * (n % 2)
        for n in range(120)
    ]
    texts += [replace_random_words(words(200, 3), 1, n // 2) for n in range(100)]
    rows = list(enumerate(texts))
    joined = jaccard_join(
        documents(spark, rows), threshold, n_words, bucket_size=16, block_size=16
    )
    assert_same_rows(
        joined.select("doc_id", "class_id", "n_links").collect(),
        reference_similarity_join(rows, threshold, n_words),
    )


def test_lower_target_recall_is_met_at_threshold(spark):
    rows = [
        (2 * n + truncated, generate_text(104 - 20 * truncated, n))
        for n in range(500)
        for truncated in (0, 1)
    ]
    assert (
        jaccard_join(documents(spark, rows), recall=0.9).filter("n_links = 1").count()
        >= 900
    )


def test_expected_recall_decreases_with_depth_and_increases_with_runs():
    assert (
        expected_recall(0.8, [6])
        < expected_recall(0.8, [1])
        < expected_recall(0.8, [1, 1])
        < 1
    )
    assert expected_recall(1, [9]) == 1


def test_deduplication_keeps_one_row_per_cluster(spark):
    representatives = [
        (1, generate_text(100, 1)),
        (None, generate_text(100, 2)),
        (4, None),
    ]
    duplicates = [
        (1, generate_text(100, 1)),
        (2, generate_text(99, 1)),
        (None, generate_text(100, 1)),
        (5, ""),
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(documents(spark, duplicates + representatives))
    ) == collect_sorted_rows(documents(spark, representatives))


def test_empty_input(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()
