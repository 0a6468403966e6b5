"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Each stage's output is
written to Parquet and read back as the next stage's input, so executor loss never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tallyward.llm.decontamination import drop_contaminated
from tallyward.llm.near_duplicates import drop_near_duplicates
from tallyward.llm.quality_rules import drop_low_quality
from tallyward.llm.queries import PIECE_MODEL, read_corpus_table
from tallyward.llm.repeats import cut_repeats
from tallyward.llm.sentence_pieces import PieceCodec
from tallyward.llm.tokenizing import resolve_tokenizer_path
from tallyward.llm.workspace import workspace
from tallyward.plans.lineage import stage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same outcome."""
    return drop_low_quality(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per cluster: the one with the smallest id (nulls last)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated spans of at least 400 bytes or more than 50 words, and recompute ``n_chars``.

    Documents that become blank are dropped. Null and empty texts are kept, and duplicate rows count as duplicated spans.
    """
    return cut_repeats(docs, length=400, n_words=51).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Texts with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids``, ``n_tokens`` and the decoded ``text`` (empty for null input)."""
    encoded = PieceCodec(spark, resolve_tokenizer_path(PIECE_MODEL)).round_trip(docs)
    return encoded.withColumnRenamed("decoded", "text").withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_quotes),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Empty input returns no rows."""
    *cleaning_stages, (_, encode) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    with workspace(spark, "corpus-pipeline") as scratch:
        for _, clean in cleaning_stages:
            docs = scratch.table(clean(spark, docs, sf_dir))
        return stage(encode(spark, docs, sf_dir), "training-tokens")
