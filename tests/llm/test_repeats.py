import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallyward.llm import match_extension, suffix_index
from tallyward.llm.columns import select_identity_and_text
from tallyward.llm.repeats import cut_repeats, find_repeats, repeated_word_spans
from tallyward.llm.suffix_index import LOCATION_COLUMNS, SuffixIndex, sample_suffixes
from tallyward.plans.lineage import stage
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import make_edge_case_rows, documents, generate_text


def reference_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(data[pos : pos + length]) for pos in range(len(data) - length + 1)]
        for data in texts
    ]
    hash_counts = Counter(key for doc_hashes in window_hashes for key in doc_hashes)
    for (doc_id, _), data, doc_hashes in zip(rows, texts, window_hashes):
        mask = bytearray(len(data))
        for pos, key in enumerate(doc_hashes):
            if hash_counts[key] > 1:
                mask[pos : pos + length] = b"\1" * length
        spans = [run.span() for run in re.finditer(b"\1+", mask)]
        yield doc_id, len(data), spans, sum(mask), bytes(
            byte for byte, is_repeated in zip(data, mask) if not is_repeated
        )


def reference_remove_spans(rows, length, n_words):
    texts = [(text or "").encode() for _, text in rows]
    word_matches = [list(re.finditer(rb"\S+", data)) for data in texts]
    word_lists = [data.split() for data in texts]
    ngram_hashes = [
        [hash(tuple(words[i : i + n_words])) for i in range(len(words) - n_words + 1)]
        for words in word_lists
    ]
    hash_counts = Counter(key for doc_hashes in ngram_hashes for key in doc_hashes)
    for row, data, matches, doc_hashes, (_, _, spans, *_) in zip(
        rows, texts, word_matches, ngram_hashes, reference_repeats(rows, length)
    ):
        spans += [
            (matches[i].start(), matches[i + n_words - 1].end())
            for i, key in enumerate(doc_hashes)
            if hash_counts[key] > 1
        ]
        removed_positions = {pos for start, end in spans for pos in range(start, end)}
        remaining = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )
        if not spans:
            yield row
        elif remaining.strip():
            yield row[0], remaining.decode(errors="ignore")


def random_letters(n, seed):
    return "".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz", k=n))


def test_find_repeats_handles_length_threshold_and_edge_cases(spark):
    exact = random_letters(400, 1)
    short = random_letters(399, 2)
    inner = random_letters(450, 3)
    split = random_letters(500, 4)
    texts = [
        f"<{exact}>",
        exact,
        f"<{short}>",
        f"[{short}]",
        f"{inner}|{inner}",
        split,
        split[:250],
        split[250:],
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "lo " * 2000 + generate_text(90, 5),
        generate_text(90, 6) + "lo " * 134,
        "c" * 1_200_000,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert_same_rows(
        find_repeats(documents(spark, rows)).collect(), reference_repeats(rows, 400)
    )


@pytest.mark.parametrize("length, n_batches, crowd", [(400, 3, 20), (70, 1, 1000)])
def test_find_repeats_handles_near_duplicates_and_frequent_passages(
    spark, length, n_batches, crowd
):
    rng = random.Random(length)
    original = generate_text(400, 1)
    passage = generate_text(100, 2)
    texts = [
        generate_text(rng.randrange(80), n)
        + passage
        + generate_text(rng.randrange(80), -n)
        for n in range(10, 70)
    ]
    for _ in range(40):
        edited = list(original)
        for pos in rng.sample(range(len(edited)), 3000 // length):
            edited[pos] = rng.choice(["", "x", "é"])
        texts.append("".join(edited))
    texts += [
        "".join(
            rng.choice(["ab", "abc", "a"]) * rng.randrange(length // 2)
            for _ in range(9)
        )
        for _ in range(3)
    ]
    rows = list(enumerate(texts))
    repeats_df = find_repeats(documents(spark, rows), length, n_batches, crowd)
    assert_same_rows(repeats_df.collect(), reference_repeats(rows, length))


def test_large_near_duplicate_group_is_split_in_one_pass(spark, monkeypatch):
    # Synthetic data: each copy has one substitution, so a window of the original occurs in zero, one or many copies.
    original = random_letters(402, 1)
    rows = list(
        enumerate(
            f"{original[:pos]}#{original[pos + 1 :]}" for pos in [*range(400), 200]
        )
    )
    original_numbered = match_extension._numbered
    row_counts = []

    def numbered_spy(pieces, work):
        assert len(row_counts) < 2, "the crowd is compared a second time"
        numbered_df = original_numbered(pieces, work)
        row_counts.append(numbered_df.count())
        return numbered_df

    monkeypatch.setattr(match_extension, "_numbered", numbered_spy)
    repeats_df = find_repeats(documents(spark, rows), n_batches=1, crowd=20)
    assert_same_rows(repeats_df.collect(), reference_repeats(rows, 400))
    assert len(row_counts) == 2 and row_counts[1] <= 1.1 * row_counts[0]


def test_index_merges_equal_size_levels_and_recovers_from_failed_batch(
    spark, tmp_path, monkeypatch
):
    rows = [
        (n, generate_text(40, n) + " " + generate_text(60, 100 + n % 7))
        for n in range(12)
    ]
    suffixes = stage(
        sample_suffixes(select_identity_and_text(documents(spark, rows)), 100),
        "suffixes",
    )
    sizes = []
    for batch in range(4):
        index = SuffixIndex(spark, str(tmp_path / "the index"), buckets=3)
        if batch == 1:
            with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
                patch.setattr(suffix_index, "_merge", lambda *levels: 1 / 0)
                index.add(suffixes)
        index.add(suffixes.filter(col("id") % 4 == batch))
        sizes.append(index.level_sizes())
    assert sizes == [[1], [2], [2, 1], [4]]
    duplicate_heads = suffixes.groupBy("head").count().filter("count > 1")
    assert (
        collect_sorted_rows(index.matches())
        == collect_sorted_rows(
            suffixes.join(duplicate_heads, "head"), *LOCATION_COLUMNS
        )
        != []
    )


def test_cut_repeats_preserves_valid_utf8_and_other_columns(spark):
    passage = random_letters(400, 1)
    rows = [
        (1, f"one {passage}é two"),
        (2, f"three.{passage}è four"),
        (3, passage),
        (4, None),
        (None, ""),
    ]
    expected = [(1, "one  two"), (2, "three. four"), (4, None), (None, "")]
    assert collect_sorted_rows(
        cut_repeats(documents(spark, rows), n_batches=1)
    ) == collect_sorted_rows(documents(spark, expected))


def test_removes_repeated_word_ngrams_regardless_of_whitespace(spark):
    at_threshold, below_threshold, common = (
        " ".join(random_letters(n, seed)) for seed, n in enumerate([51, 50, 70])
    )
    unspaced = random_letters(420, 4)
    rewrapped = common.replace(" ", " \r\n", 30)
    texts = [
        f"één {at_threshold} twee",
        f"{at_threshold}\tdrie",
        f" {at_threshold}\n",
        f"one {below_threshold} two",
        f"three {below_threshold} four",
    ]
    texts += [
        f"<{unspaced}> {rewrapped} end",
        f"[{unspaced}] then {common} and {at_threshold}",
        "ho " * 51,
        "ha " * 52 + "!",
    ]
    texts += [f"first{n} {common} {n}last" for n in range(300)]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    expected = list(reference_remove_spans(rows, 400, 51))
    assert expected[:4] == [(0, "één  twee"), (1, "\tdrie"), rows[3], rows[4]]
    deduplicated_df = cut_repeats(documents(spark, rows), n_batches=2, n_words=51)
    assert_same_rows(deduplicated_df.collect(), documents(spark, expected).collect())


def test_repeated_word_spans_rejects_n_words_below_minimum(spark):
    with pytest.raises(ValueError, match="at least 8 words"):
        repeated_word_spans(documents(spark, []), n_words=7)


def test_find_repeats_handles_empty_input(spark):
    assert find_repeats(documents(spark, []), n_batches=2).isEmpty()
