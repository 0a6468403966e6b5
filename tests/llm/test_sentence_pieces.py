import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyward.llm.arrays import lengths_to_offsets
from tallyward.llm.prefix_table import UNKNOWN, PrefixTableEncoder
from tallyward.llm.queries import PIECE_MODEL
from tallyward.llm.sentence_pieces import PieceCodec
from tallyward.llm.tokenizing import resolve_tokenizer_path
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import make_edge_case_rows, documents


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec(spark, resolve_tokenizer_path(PIECE_MODEL))


def reference_bpe_merge(word, scores):
    parts = list(word)
    while pairs := [
        (-scores[a + b], pos)
        for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in scores
    ]:
        _, pos = min(pairs)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=2, max_size=5), st.integers(0, 6), max_size=60
    ),
    st.integers(1, 200),
)
def test_prefix_table_matches_reference_bpe_for_any_scores_and_ties(merges, n_words):
    scores = dict.fromkeys("abc", 0) | merges
    ids = {piece: token for token, piece in enumerate(scores)}
    rng = random.Random(n_words)
    words = [
        "".join(rng.choices("abc?", [9, 6, 3, 1], k=rng.randint(1, 25)))
        for _ in range(n_words)
    ]
    code_points = np.array([ord(character) for word in words for character in word])
    tokens, _ = PrefixTableEncoder(ids, scores).encode(
        code_points, lengths_to_offsets([len(word) for word in words])
    )
    assert tokens.tolist() == [
        ids.get(part, UNKNOWN)
        for word in words
        for part in reference_bpe_merge(word, scores)
    ]


def test_token_ids_and_decoded_text_match_sentencepiece(spark, codec):
    reference = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    rng = random.Random(1)
    pieces = [
        reference.id_to_piece(token).replace("▁", " ")
        for token in range(reference.vocab_size())
    ]
    texts = ["".join(rng.choices(pieces, k=60)) for _ in range(400)]
    texts += [" " * n + "a" + " " * (n // 2) + "\n b" for n in range(70)] + [
        "a" * 20_001,
        "then" * 5000,
        " " * 3000,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    encoded = [
        (doc_id, reference.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    expected = [(doc_id, ids, reference.decode(ids)) for doc_id, ids in encoded]
    assert_same_rows(codec.round_trip(documents(spark, rows)).collect(), expected)


def test_encode_and_decode_columns_round_trip(spark, codec):
    docs = documents(spark, [(1, "  naïve 😀\n"), (2, None)])
    assert collect_sorted_rows(
        docs.select("doc_id", codec.decode(codec.encode("text")))
    ) == [(1, "  naïve 😀\n"), (2, "")]
    assert collect_sorted_rows(
        spark.createDataFrame([(None,)], "ids array<int>").select(codec.decode("ids"))
    ) == [("",)]


def test_round_trip_handles_empty_input(spark, codec):
    assert codec.round_trip(documents(spark, [])).isEmpty()


def test_rejects_non_bpe_model(spark, tmp_path):
    # A later field overrides an earlier one in a model file; these bytes set the type to unigram.
    (tmp_path / "other.model").write_bytes(
        Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="must be of the BPE type"):
        PieceCodec(spark, str(tmp_path / "other.model"))
