"""Encoding and decoding with a SentencePiece BPE model.

Token ids are computed by :mod:`tallyward.llm.prefix_table` and match those of the ``sentencepiece`` library. The
library itself handles model loading, normalisation and decoding.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from tallyward.llm.arrays import (
    Batches,
    RaggedArray,
    as_bytes,
    to_ragged_array,
    binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from tallyward.llm.prefix_table import UNKNOWN, PrefixTableEncoder, decode_code_points
from tallyward.llm.resident import SelfContainedBroadcast
from tallyward.llm.tokenizing import WordCache

_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_BLOCK_BYTES = 4 << 20


class PieceCodec:
    """Column functions for a SentencePiece model, which is read on the driver and broadcast to the workers."""

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        serialized = Path(model_path).read_bytes()
        _require_supported(SentencePieceProcessor(model_proto=serialized), model_path)
        self._model = SelfContainedBroadcast(spark, _WorkerModel(serialized))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids followed by the EOS id. Null text is treated as empty and yields only the EOS id."""
        model = self._model

        def encode_pieces(texts: pa.Array) -> pa.Array:
            return model.value.encode(texts)

        return arrow_udf(encode_pieces, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. Control ids and null arrays decode to an empty string."""
        model = self._model

        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return model.value.decode(id_lists)

        return arrow_udf(decode_pieces, "string")(ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode each input row in one pass, returning ``doc_id``, token ``ids`` and the ``decoded`` text.

        Null and empty texts yield only the EOS id and decode to an empty string. Duplicate rows are each processed, a
        null ``doc_id`` is preserved, other columns are ignored, and empty input returns no rows. Texts and words are
        never truncated, and encoding time scales with their length.
        """
        model = self._model

        def encode_and_decode(batches: Batches) -> Batches:
            for block in slice_text_batches(batches, _BLOCK_BYTES):
                ids = model.value.encode(block["text"])
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "ids": ids,
                        "decoded": model.value.decode(ids),
                    }
                )

        texts = docs.select(col("doc_id").cast("bigint"), "text")
        return texts.mapInArrow(
            encode_and_decode, "doc_id long, ids array<int>, decoded string"
        )


class _WorkerModel:
    """A worker-side model. Its lookup tables are built lazily and, like its word cache, reused across tasks."""

    def __init__(self, serialized: bytes) -> None:
        self._library = SentencePieceProcessor(model_proto=serialized)
        self._byte_ids = np.array(
            [self._library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._encoder: PrefixTableEncoder | None = None
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        blocks = slice_text_batches([pa.record_batch({"text": texts})], _BLOCK_BYTES)
        encoded = [
            self._cache.encode_texts(
                *self._words(block["text"]), self._library.eos_id()
            )
            for block in blocks
        ]
        return pa.chunked_array(
            [list_array(*id_lists) for id_lists in encoded], pa.list_(pa.int32())
        ).combine_chunks()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = to_ragged_array(id_lists)
        return pa.array(
            [
                self._library.decode(ids[start:end])
                for start, end in zip(offsets, offsets[1:])
            ],
            pa.string(),
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise texts and split before each run of spaces, a boundary no piece crosses.

        The SentencePiece whitespace marker is replaced with a plain space.
        """
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        normalised = [
            (
                self._library.normalize(text).replace(_SPACE.encode(), b" ")
                if text
                else b""
            )
            for text in raw
        ]
        data, offsets = as_bytes(pa.array(normalised, pa.large_binary()))
        is_word_start = data == ord(" ")
        is_word_start[1:] &= ~is_word_start[:-1]
        is_word_start[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(is_word_start)
        return binary_array(data, np.append(starts, len(data))), np.searchsorted(
            starts, offsets
        )

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        self._encoder = self._encoder or self._build_encoder()
        data, offsets = as_bytes(words)
        code_points, word_offsets, byte_offsets = decode_code_points(data, offsets)
        tokens, ends = self._encoder.encode(code_points, word_offsets)

        # Byte fallback: encode out-of-vocabulary characters as their UTF-8 bytes.
        is_unknown = tokens == UNKNOWN
        id_counts = np.where(is_unknown, np.diff(byte_offsets)[ends], 1)
        ids = np.repeat(tokens, id_counts)
        ids[ids == UNKNOWN] = self._byte_ids[
            data[concat_ranges(byte_offsets[ends[is_unknown]], id_counts[is_unknown])]
        ]
        return ids, lengths_to_offsets(id_counts)[np.searchsorted(ends, word_offsets)]

    def _build_encoder(self) -> PrefixTableEncoder:
        ids = _get_normal_pieces(self._library)
        return PrefixTableEncoder(
            ids, {piece: self._library.get_score(token) for piece, token in ids.items()}
        )


def _get_normal_pieces(processor: SentencePieceProcessor) -> dict[str, int]:
    special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
    tokens = [
        token
        for token in range(processor.vocab_size())
        if not any(check(token) for check in special_checks)
    ]
    return {
        processor.id_to_piece(token).replace(_SPACE, " "): token for token in tokens
    }


def _require_supported(processor: SentencePieceProcessor, path: str) -> None:
    """Raise ``ValueError`` if the model is unsupported.

    User-defined pieces are detected by the sign bit: a BPE model scores them 0.0, and scores normal pieces with their
    negated rank, starting at -0.0.
    """
    pieces = _get_normal_pieces(processor)
    scores = np.array([processor.get_score(token) for token in pieces.values()])
    requirements = {
        "be of the BPE type": _is_bpe_model(processor),
        "fall back to bytes": processor.is_byte(processor.piece_to_id("<0x00>")),
        "have an end id": processor.eos_id() >= 0,
        "mark spaces": _SPACE in processor.normalize("a b") and " " in pieces,
        "have no user-defined pieces": np.signbit(scores).all(),
        "have no unused pieces": not any(map(processor.is_unused, pieces.values())),
        "have a piece for each character of its pieces": set("".join(pieces))
        <= pieces.keys(),
        "have spaces only at the start of pieces": not any(
            " " in piece.lstrip(" ") for piece in pieces
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model {path} must {' and '.join(unmet)}")


def _is_bpe_model(processor: SentencePieceProcessor) -> bool:
    """Infer the model type, which the library does not expose: only unigram models support n-best encoding."""
    try:
        return not processor.nbest_encode("a b", nbest_size=2)
    except RuntimeError:
        return True
