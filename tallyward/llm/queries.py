"""Predefined corpus queries that take ``(spark, data_dir)`` and read ``documents``, ``benchmark`` and ``labels``.

Each applies one operator to the whole corpus and returns one row per document, with digests in place of texts and ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from tallyward.llm.decontamination import find_contamination
from tallyward.llm.licenses import scan_licenses
from tallyward.llm.near_duplicates import jaccard_join
from tallyward.llm.quality_classifier import score_quality
from tallyward.llm.quality_rules import COUNT_COLUMNS, evaluate_quality_rules
from tallyward.llm.repeats import find_repeats
from tallyward.llm.sentence_pieces import PieceCodec
from tallyward.llm.sharding import assign_shards
from tallyward.llm.token_records import read_records, write_records
from tallyward.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tallyward.plans.lineage import scratch_folder
from tallyward.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"

# DuckDB equivalent of benchmark_contamination, using the text of each n-gram as the join key.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE kind = 'item' AND len(words) > 0
), windows AS (
    SELECT kind, id, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM worded JOIN widths ON kind = 'document' OR width = least(len(words), 10)
), hit_words AS (
    SELECT d.id, i.id::VARCHAR AS item_id, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows i USING (phrase) WHERE d.kind = 'document' AND i.kind = 'item'
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE kind = 'document'
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the quality rules for its language and source."""
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    results = evaluate_quality_rules(read_corpus_table(spark, data_dir))
    return results.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", failed_rules, "scope"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions and the first and last match positions of the three base phrases."""
    base_detections = F.filter("detections", lambda detection: detection.kind == "base")
    scanned = scan_licenses(read_corpus_table(spark, data_dir)).withColumn(
        "base", base_detections
    )
    return scanned.select(
        "doc_id",
        "n_words",
        _size("base").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 400-byte substrings, and a digest of the remainder.

    A passage of over 50 words can be shorter than 400 bytes. ``n_repeated_words`` counts the words in all duplicate
    passages of over 50 words, and ``has_repeat`` flags documents with either a byte-level or a word-level duplicate.
    """
    summary_columns = [
        _size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    ]
    has_repeat = ((col("n_removed") > 0) | (col("n_repeated_words") > 0)).alias(
        "has_repeat"
    )
    repeats = find_repeats(read_corpus_table(spark, data_dir), n_words=51)
    return repeats.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        *summary_columns,
        "n_repeated_words",
        has_repeat
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    report = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        _size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score. Labels for a third of the ids are held out for evaluation."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scores = score_quality(
        read_corpus_table(spark, data_dir),
        labels.select("doc_id", col("quality").alias("label")),
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it directly matches."""
    return jaccard_join(read_corpus_table(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of eight shards of roughly equal byte size."""
    return assign_shards(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), n_shards=8
    ).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def stored_token_records(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as binary records of token ids, then read them back and summarise each document."""
    output_dir = scratch_folder(spark, "records")
    encoder = TextEncoder(
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id=2
    )
    write_records(read_corpus_table(spark, data_dir), output_dir, encoder)
    return read_records(spark, output_dir).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and decoded text."""
    codec = PieceCodec(spark, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return codec.round_trip(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        _size("ids").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _size(array_col: str) -> Column:
    return size(array_col).cast("bigint")
