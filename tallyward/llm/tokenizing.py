"""Tokenize texts, caching token ids so that each distinct word is encoded only once per worker."""

import os
import string
from collections.abc import Callable, Container, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyward.llm.arrays import (
    NON_WHITESPACE,
    Batches,
    RaggedArray,
    as_bytes,
    binary_array,
    hash_values,
    lengths_to_offsets,
    split_words,
    take_lists,
    slice_text_batches,
)

_BLOCK_BYTES = 4 << 20
_MAX_CHUNK_WORDS = 1 << 15
_CACHE_BYTES = 64 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return str(Path(folder, name))


class WordCache:
    """A cache of token ids by word, backed by flat arrays. ``encode`` is called only on cache misses.

    The cache stops growing once it reaches ``max_bytes``; by then it already contains the frequent words.
    """

    def __init__(
        self, encode: Callable[[pa.Array], RaggedArray], max_bytes: int = _CACHE_BYTES
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        # Entry 0 is a sentinel (the empty word with the maximum hash) that keeps every lookup in bounds.
        self._words = pa.array([b""])
        self._ids = np.empty(0, np.int32)
        self._offsets = np.zeros(2, np.int64)
        self._hashes = np.full(1, np.iinfo(np.uint64).max)
        self._entries = np.zeros(1, np.int32)

    def encode_texts(
        self, words: pa.Array, offsets: np.ndarray, end_id: int
    ) -> RaggedArray:
        """Encode texts that are already split into words, appending ``end_id`` to each text."""
        dict_encoded = words.dictionary_encode()
        ids, word_offsets = take_lists(
            *self._encode_distinct(dict_encoded.dictionary),
            dict_encoded.indices.to_numpy(),
        )
        bounds = word_offsets[offsets]
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _encode_distinct(self, words: pa.Array) -> RaggedArray:
        hashes = hash_values(words)
        order = np.argsort(hashes)
        slots = np.empty_like(order)
        slots[order] = np.searchsorted(self._hashes, hashes[order])
        entries = self._entries[slots]
        misses = order[
            pc.not_equal(self._words.take(entries), words).to_numpy(
                zero_copy_only=False
            )[order]
        ]
        entries[misses] = len(self._words) + np.arange(len(misses))

        encoded = [
            self._encode(words.take(misses[start : start + _MAX_CHUNK_WORDS]))
            for start in range(0, len(misses), _MAX_CHUNK_WORDS)
        ]
        ids = np.concatenate([self._ids, *(ids for ids, _ in encoded)], dtype=np.int32)
        offsets = lengths_to_offsets(
            np.concatenate(
                [np.diff(self._offsets), *(np.diff(bounds) for _, bounds in encoded)]
            )
        )
        cache_arrays = (
            self._words,
            self._ids,
            self._offsets,
            self._hashes,
            self._entries,
        )
        if sum(array.nbytes for array in cache_arrays) < self._max_bytes:
            self._words, self._ids, self._offsets = (
                pa.concat_arrays([self._words, words.take(misses)]),
                ids,
                offsets,
            )
            self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
            self._entries = np.insert(self._entries, slots[misses], entries[misses])
        return take_lists(ids, offsets, entries)


class TextEncoder:
    """Encodes texts with a ``tokenizers`` tokenizer file, matching that library's ids without adding special tokens.

    If the tokenizer discards whitespace, texts are encoded word by word through a :class:`WordCache`. Otherwise each
    whole text is treated as one word. ``plain_text`` encodes special token strings as ordinary text, so that their
    ids cannot occur inside a document. Keep the encoder resident on the worker to reuse its cache across tasks.
    """

    def __init__(self, path: str, end_id: int, plain_text: bool = False) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._plain_text = plain_text
        self._cache: WordCache | None = None
        tokenizer = self._tokenizer()
        added_token_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._by_word = set(added_token_chars).isdisjoint(
            string.whitespace
        ) and _discards_whitespace(tokenizer)
        self._marks = [
            mark
            for mark in string.punctuation
            if mark not in added_token_chars and _is_word_boundary(tokenizer, mark)
        ]
        self.end_id = end_id
        self.id_type = np.dtype(
            "<u2" if max(tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"
        )

    def encode_blocks(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield batch slices, each with the token ids and offsets of its ``text``. Null text is treated as empty."""
        if self._cache is None:
            tokenizer = self._tokenizer()
            self._cache = WordCache(lambda words: _encode_each(tokenizer, words))
        for block in slice_text_batches(batches, _BLOCK_BYTES):
            yield block, *self._cache.encode_texts(
                *self._words(block["text"]), self.end_id
            )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split on whitespace and word-ending punctuation, so that "end," and "end." reuse the cached "end"."""
        if not self._by_word:
            return split_words(texts, b"\1" * 256)
        words, offsets = split_words(texts, NON_WHITESPACE)
        data, bounds = as_bytes(words)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = _byte_mask(data[:-1], string.ascii_letters) & _byte_mask(
            data[1:], self._marks
        )
        is_word_start[bounds] = True
        starts = np.flatnonzero(is_word_start)
        return binary_array(data, starts), np.searchsorted(starts, bounds[offsets])

    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._plain_text
        return tokenizer


def _encode_each(tokenizer: Tokenizer, words: pa.Array) -> RaggedArray:
    encodings = tokenizer.encode_batch_fast(
        words.cast(pa.string()).to_pylist(), add_special_tokens=False
    )
    ids = [encoding.ids for encoding in encodings]
    return np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(
        np.fromiter(map(len, ids), np.int64)
    )


def _byte_mask(data: np.ndarray, characters: Container[str]) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(chr(byte) in characters for byte in range(256))),
        bool,
    )


def _encodes_as_parts(tokenizer: Tokenizer, text: str, parts: list[str]) -> bool:
    ids, offsets = _encode_each(tokenizer, pa.array([text, *parts]))
    return np.array_equal(ids[: offsets[1]], ids[offsets[1] :])


def _discards_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether whitespace only separates words, without producing or changing any token ids."""
    words = ["The", "year's", "12", "naïve,", "(", "words", "end."]
    sample_text = "".join(
        space + word
        for space, word in zip(["\n", " ", "  ", "\t", "\r\n", "\v", "\f"], words)
    )
    return _encodes_as_parts(tokenizer, sample_text, words)


def _is_word_boundary(tokenizer: Tokenizer, mark: str) -> bool:
    """Check whether the tokenizer starts a new word at a punctuation mark that follows a letter."""
    examples = [
        ["it", f"{mark}s"],
        ["The", mark],
        ["e", f"{mark}g"],
        ["word", f"{mark}{mark}1"],
    ]
    return all(
        _encodes_as_parts(tokenizer, "".join(parts), parts) for parts in examples
    )
