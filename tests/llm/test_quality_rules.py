import re
from collections import Counter

from tallyward.llm.quality_rules import (
    COUNT_COLUMNS,
    drop_low_quality,
    evaluate_quality_rules,
    learn_thresholds,
    sketch_groups,
    compute_text_counts,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    split_on_whitespace,
    words,
)


def reference_quality_counts(text):
    tokens = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    base_failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def table(seed):
    return " | ".join(words(80, seed))


def test_counts_match_python_reference(spark):
    half_repeated = " ".join(words(15, 1) + words(30, 2) + words(15, 1))
    texts = [
        "a a a a",
        "a b c a b",
        "a b c x a b c",
        "x #\n\nx #\n \n \nx #\r\n<b>",
        generate_text(49, 3),
        half_repeated,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    results = evaluate_quality_rules(documents(spark, rows))
    expected = [(doc_id, *reference_quality_counts(text)) for doc_id, text in rows]
    assert_same_rows(
        results.select("doc_id", *COUNT_COLUMNS, "base_failed").collect(), expected
    )
    assert results.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_thresholds_are_per_source_with_fallback_for_small_groups(spark):
    rows = [(n, generate_text(80, n), "en", "news") for n in range(60)]
    rows += [(n, table(n), "en", "tables") for n in range(60, 72)]
    rows += [
        (100, table(100), "en", "news"),
        (101, table(101), "en", None),
        (102, generate_text(80, 102), None, None),
    ]
    results = {
        row.doc_id: row
        for row in evaluate_quality_rules(documents(spark, rows), min_docs=10).collect()
    }
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {100, 101}
    assert "symbols" in results[100].failed_rules
    assert [results[doc_id].scope for doc_id in (60, 100, 101, 102)] == [
        "source",
        "source",
        "language",
        "corpus",
    ]


def test_merged_batch_sketches_give_same_thresholds_as_full_dataset(spark):
    counts = compute_text_counts(
        documents(
            spark, [(n, generate_text(60, n), "en", f"s{n % 2}") for n in range(80)]
        )
    )
    merged = sketch_groups(counts.filter("doc_id < 30")).union(
        sketch_groups(counts.filter("doc_id >= 30"))
    )
    expected = learn_thresholds(sketch_groups(counts), min_docs=30)
    assert sorted(learn_thresholds(merged, min_docs=30).collect()) == sorted(
        expected.collect()
    )


def test_drop_low_quality_preserves_columns_and_duplicate_rows(spark):
    clean_rows = [(n, generate_text(80, n)) for n in range(20)] + [
        (3, generate_text(80, 3)),
        (None, generate_text(80, 50)),
    ]
    docs = documents(
        spark,
        [*clean_rows, (3, generate_text(80, 51).upper()), (None, "short"), (21, None)],
    )
    filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns
    assert_same_rows(filtered.collect(), documents(spark, clean_rows).collect())


def test_empty_input(spark):
    assert evaluate_quality_rules(documents(spark, [])).isEmpty()
