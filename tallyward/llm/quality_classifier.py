"""Document quality scoring with an additive model trained on a labelled subset.

The features describe text structure rather than vocabulary, so one model works for all languages.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from tallyward.llm.additive_model import AdditiveModel, fit_additive_model
from tallyward.llm.arrays import (
    NON_WHITESPACE,
    Batches,
    as_bytes,
    hash_ngrams,
    hash_values,
    parent_indices,
    run_start_mask,
    split_words,
    slice_text_batches,
)
from tallyward.plans.lineage import stage

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_ends": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&|<>{}[]=_~^\\",
    "non_ascii": "".join(map(chr, range(128, 256))),
}
FEATURES = [
    "n_words",
    "word_length",
    "new_words",
    "new_trigrams",
    "new_lines",
    "stutters",
    *_BYTE_CLASSES,
]

_BYTE_CLASS_LOOKUP = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values(), 1)
            if chr(byte) in members
        ),
        0,
    )
    for byte in range(256)
)
_NOT_LINE_END = bytes(byte != ord("\n") for byte in range(256))
_BLOCK_BYTES = 1 << 19


def score_quality(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 50_000
) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each input row: the probability of label 1, predicted from the text alone.

    ``labels`` has columns ``doc_id`` and ``label``. The model is trained on at most ``max_training_rows`` labelled
    documents, sampled uniformly if there are more. Every document is scored.

    Labels other than 0 or 1, or with no matching document, are ignored; conflicting labels are averaged. With no valid
    labels, every score is 0.5. Null text is treated as empty. Duplicate rows are each scored, a null ``doc_id`` is
    preserved, other columns are ignored, and empty input returns no rows. Texts are never truncated.
    """
    features = stage(text_features(docs), "text-features")
    return apply_model(features, train_model(features, labels, max_training_rows))


def text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``FEATURES`` columns for each document."""
    schema = ", ".join(["doc_id long", *(f"{name} double" for name in FEATURES)])
    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        _extract_features, schema
    )


def train_model(
    features: DataFrame, labels: DataFrame, max_training_rows: int = 50_000
) -> AdditiveModel:
    """Fit a model on at most ``max_training_rows`` rows of :func:`text_features`, sampled by a hash of ``doc_id``."""
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    sample_key = pmod(xxhash64("doc_id"), lit(1 << 40)) / (1 << 40)
    labelled = features.join(valid_labels, "doc_id").withColumn("draw", sample_key)
    # Downsample first so the sort and limit do not fetch max_training_rows rows from every partition.
    downsampled = labelled.filter(
        col("draw") * labelled.count() < 1.2 * max_training_rows
    )
    sample = downsampled.orderBy("draw", *FEATURES).limit(max_training_rows).toArrow()
    return fit_additive_model(_feature_matrix(sample), sample["label"].to_numpy())


def apply_model(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and the predicted ``score`` for each row of :func:`text_features`."""

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": model.predict(_feature_matrix(batch)),
                }
            )

    return features.mapInArrow(score_batches, "doc_id long, score double")


def _feature_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack([rows[name].to_numpy() for name in FEATURES], axis=1)


def _extract_features(batches: Batches) -> Batches:
    for block in slice_text_batches(batches, _BLOCK_BYTES):
        features = _word_features(block["text"]) | _byte_class_ratios(block["text"])
        yield pa.record_batch(
            {"doc_id": block["doc_id"]} | {name: features[name] for name in FEATURES}
        )


def _word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words, offsets = split_words(texts, NON_WHITESPACE)
    lines, line_offsets = split_words(texts, _NOT_LINE_END)
    hashes = hash_values(words)
    n_words = np.diff(offsets)
    doc_indices = parent_indices(n_words)
    inv_n_words = 1 / np.maximum(n_words, 1)
    return {
        "n_words": n_words.astype(float),
        "word_length": np.diff(as_bytes(words)[1][offsets]) * inv_n_words,
        "new_words": _distinct_ratio(hashes, offsets),
        "new_trigrams": _distinct_ratio(*hash_ngrams(hashes, offsets, 3)),
        "new_lines": _distinct_ratio(hash_values(lines), line_offsets),
        "stutters": np.bincount(
            doc_indices[~run_start_mask(doc_indices, hashes)], minlength=len(texts)
        )
        * inv_n_words,
    }


def _distinct_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each list's ratio of distinct to total values, using one sort with the list index in the top 20 bits."""
    lengths = np.diff(offsets)
    list_indices = parent_indices(lengths)
    sorted_keys = np.sort(list_indices.astype(np.uint64) << 44 | hashes >> 20)
    return np.bincount(
        list_indices[run_start_mask(sorted_keys)], minlength=len(lengths)
    ) / np.maximum(lengths, 1)


def _byte_class_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = as_bytes(texts)
    sizes = np.diff(offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    bins = parent_indices(sizes) * n_classes + np.frombuffer(
        data.tobytes().translate(_BYTE_CLASS_LOOKUP), np.uint8
    )
    counts = np.bincount(bins, minlength=len(texts) * n_classes).reshape(-1, n_classes)
    return {
        name: counts[:, class_id] / np.maximum(sizes, 1)
        for class_id, name in enumerate(_BYTE_CLASSES, 1)
    }
