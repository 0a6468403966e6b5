"""Test the built-in queries and the pipeline against plain Python, SQL and the tokenizer libraries."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tallyward.llm import queries
from tallyward.llm.tokenizing import resolve_tokenizer_path
from tallyward.sources.tables import table_path
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    tokenise_normalised,
    generate_text,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(table_path(data_dir, "documents")).to_pylist()
    }


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def write_corpus(spark, folder, rows, items):
    documents(spark, rows).write.parquet(table_path(str(folder), "documents"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        table_path(str(folder), "benchmark")
    )
    return str(folder)


def test_contamination_matches_sql_definition(spark, data_dir):
    result = queries.benchmark_contamination(spark, data_dir)
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        assert_same_rows(
            result.collect(),
            conn.execute(queries.BENCHMARK_CONTAMINATION_SQL).fetchall(),
        )
    assert not result.filter("contaminated").isEmpty()


def test_base_license_positions_match_python_reference(spark, data_dir, texts):
    phrases = {
        "cc-by": "cc by",
        "gpl": "general public license",
        "reserved": "all rights reserved",
    }
    scanned = queries.license_labels(spark, data_dir).collect()
    assert sorted(row.doc_id for row in scanned) == sorted(texts)
    for row in scanned:
        words = tokenise_normalised(texts[row.doc_id])
        labels_by_pos = {
            pos: label
            for label, phrase in phrases.items()
            for pos in range(len(words))
            if words[pos : pos + len(phrase.split())] == phrase.split()
        }
        position_bounds = min(labels_by_pos, default=None), max(
            labels_by_pos, default=None
        )
        assert row[1:6] == (
            len(words),
            len(labels_by_pos),
            *position_bounds,
            ",".join(sorted(set(labels_by_pos.values()))),
        )
        assert set(labels_by_pos.values()) <= set(row.labels.split(","))


def test_classifier_predicts_held_out_quality_labels(spark, data_dir):
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    labelled = queries.quality_scores(spark, data_dir).join(labels, "doc_id")
    confusion_matrix = Counter(
        collect_sorted_rows(labelled.filter("held_out"), "quality", "predicted")
    )
    assert all(
        confusion_matrix[label, label] > 9 * confusion_matrix[label, 1 - label]
        for label in (0, 1)
    )


def test_quality_rules_match_labels_when_base_checks_pass(spark, data_dir):
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    labelled = (
        queries.quality_verdicts(spark, data_dir)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    assert set(collect_sorted_rows(labelled, "quality", "kept")) == {
        (0, False),
        (1, True),
    }


def test_sharding_preserves_text(spark, data_dir, texts):
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            queries.balanced_shards(spark, data_dir), "doc_id", "size", "text_crc32"
        ),
        expected,
    )


def test_reports_repeated_passages_over_fifty_words_regardless_of_byte_length(
    spark, tmp_path
):
    # Synthetic passages of 51 and 50 short words, plus a single 400-byte word.
    above_threshold = " ".join(map(str, range(1000, 1051)))
    at_threshold = " ".join(map(str, range(2000, 2050)))
    long_word = "".join(map(str, range(3000, 3100)))
    texts = [
        f"a {above_threshold} b",
        f"c {above_threshold}",
        f"d {at_threshold} e",
        f"f {at_threshold}",
        f"<{long_word}>",
        f"[{long_word}]",
        None,
    ]
    result = queries.repeated_passages(
        spark, write_corpus(spark, tmp_path, list(enumerate(texts)), [])
    )
    assert collect_sorted_rows(result) == [
        (0, 258, 0, 0, sha256(texts[0]), 51, True),
        (1, 256, 0, 0, sha256(texts[1]), 51, True),
        (2, 253, 0, 0, sha256(texts[2]), 0, False),
        (3, 251, 0, 0, sha256(texts[3]), 0, False),
        (4, 402, 400, 1, sha256("<>"), 0, True),
        (5, 402, 400, 1, sha256("[]"), 0, True),
        (6, 0, 0, 0, sha256(""), 0, False),
    ]


def test_pipeline_applies_every_stage(spark, tmp_path):
    long_passage = generate_text(90, 50)
    quotation = generate_text(12, 51)
    short_passage = " ".join(map(str, range(1000, 1051)))
    clean_rows = [(n, generate_text(150, n)) for n in range(20)]
    # Synthetic cases: low-quality text, exact and near duplicates, a benchmark quotation, and shared long and short passages.
    dirty_rows = [
        (30, generate_text(150, 30).replace(" ", "### ")),
        (31, generate_text(150, 1)),
        (32, generate_text(148, 2)),
    ]
    dirty_rows += [(33, f"{generate_text(150, 33)} {quotation}")]
    dirty_rows += [
        (34, f"{generate_text(150, 34)}:{long_passage}"),
        (35, f"{generate_text(150, 35)};{long_passage}"),
    ]
    dirty_rows += [(n, f"{generate_text(150, n)} {short_passage}") for n in (36, 37)]
    folder = write_corpus(
        spark,
        tmp_path,
        clean_rows + dirty_rows + make_edge_case_rows(),
        [(1, quotation)],
    )
    result = corpus_pipeline.run(spark, folder)

    long_edge_case_rows = {
        row for row in make_edge_case_rows() if len(row[1] or "") > 400
    }
    expected_docs = [
        *clean_rows,
        *long_edge_case_rows,
        (34, f"{generate_text(150, 34)}:"),
        (35, f"{generate_text(150, 35)};"),
    ]
    expected_docs += [(n, f"{generate_text(150, n)} ") for n in (36, 37)]
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    expected = [
        (doc_id, text, tokenizer.encode(text, add_eos=True))
        for doc_id, text in expected_docs
    ]
    assert_same_rows(collect_sorted_rows(result, "doc_id", "text", "ids"), expected)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [(1, "an item")])
    ).isEmpty()
