import random

import pytest

from tallyward.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_contamination,
)
from tallyward.llm.phrase_index import PhraseIndex
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    tokenise_normalised,
    generate_text,
    words,
)

REPORT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids"]


def make_benchmark(spark, items):
    return spark.createDataFrame(
        [(*item, 0) for item in items], "item_id long, text string, segment int"
    )


def build_reference_report(rows, items, window, slop):
    phrases = [
        (item_id, item_tokens[pos : pos + window])
        for item_id, text in items
        if (item_tokens := tokenise_normalised(text))
        for pos in range(max(len(item_tokens) - window + 1, 1))
    ]
    for doc_id, text in rows:
        tokens, hit_positions, item_ids = tokenise_normalised(text), set(), set()
        for item_id, phrase in phrases:
            for start in (pos for pos, word in enumerate(tokens) if word == phrase[0]):
                candidates = enumerate(
                    tokens[start : start + len(phrase) + slop], start
                )
                positions = [
                    next((pos for pos, word in candidates if word == term), None)
                    for term in phrase
                ]
                if None not in positions:
                    hit_positions.update(range(start, positions[-1] + 1))
                    item_ids.add(item_id)
        yield doc_id, len(tokens), len(hit_positions), sorted(
            map(str, item_ids - {None})
        )


def test_contamination_matches_reference_for_quotations_and_edge_cases(spark):
    item = words(30, 1)
    items = [
        (2, " ".join(item)),
        (10, " ".join(item[5:20])),
        (10, "Short item!"),
        (3, None),
        (4, "..."),
        (None, "x"),
    ]
    items.append((5, generate_text(12, 902)))
    texts = [
        ", ".join(item).title(),
        " ".join(item[:9]),
        " ".join(item[9:18]),
        "a SHORT-item",
        "short, an item",
    ]
    rows = [
        *enumerate(texts),
        (5, generate_text(50, 2) + "\n" + " ".join(item[20:])),
        *make_edge_case_rows(),
    ]
    report = find_contamination(documents(spark, rows), make_benchmark(spark, items))
    assert_same_rows(
        report.select(*REPORT_COLUMNS).collect(),
        build_reference_report(rows, items, 10, 0),
    )


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    """Build a multi-segment index over texts with a tiny vocabulary, so that every term is frequent."""
    rng = random.Random(2)
    rows = [
        (n, " ".join(rng.choices("abcdef", k=rng.randrange(60)))) for n in range(80)
    ]
    items = [
        (n, " ".join(rng.choices("abcdefg", k=rng.randint(3, 8)))) for n in range(12)
    ]
    folder = str(tmp_path_factory.mktemp("phrases") / "index")
    return (
        rows,
        items,
        PhraseIndex.build(documents(spark, rows), folder, segment_bytes=300),
    )


@pytest.mark.parametrize("window, slop", [(1, 0), (4, 0), (4, 1), (6, 5)])
def test_phrase_and_proximity_search_on_stored_index(spark, indexed, window, slop):
    rows, items, index = indexed
    report = contamination_report(index, make_benchmark(spark, items), window, slop)
    assert_same_rows(
        report.select(*REPORT_COLUMNS).collect(),
        build_reference_report(rows, items, window, slop),
    )


def test_search_results_are_independent_of_block_size(spark, indexed):
    _, items, index = indexed
    benchmark = make_benchmark(spark, items)
    assert (
        collect_sorted_rows(index.search(benchmark, 4, block_bytes=50))
        == collect_sorted_rows(index.search(benchmark, 4))
        != []
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    clean_rows = [(1, generate_text(30, 1)), (1, generate_text(30, 1)), (None, None)]
    docs = documents(
        spark, [*clean_rows, (1, generate_text(30, 2)), (None, generate_text(11, 2))]
    )
    assert collect_sorted_rows(
        drop_contaminated(docs, make_benchmark(spark, [(1, generate_text(10, 2))]))
    ) == collect_sorted_rows(documents(spark, clean_rows))


def test_empty_inputs(spark):
    assert find_contamination(
        documents(spark, []), make_benchmark(spark, [(1, "a")])
    ).isEmpty()
    for items in ([], [(1, "?")]):
        report = find_contamination(
            documents(spark, [(1, "a")]), make_benchmark(spark, items)
        )
        assert collect_sorted_rows(report, *REPORT_COLUMNS) == [(1, 1, 0, [])]
