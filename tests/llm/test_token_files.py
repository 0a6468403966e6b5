import random
import string
import struct
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring_index, url_decode
from tokenizers import Tokenizer

from tallyward.llm.arrays import NON_WHITESPACE, as_bytes, split_words
from tallyward.llm.prefix_scan import with_exclusive_scan
from tallyward.llm.queries import WORD_TOKENIZER
from tallyward.llm.token_counts import count_tokens, list_token_files
from tallyward.llm.token_records import read_records, write_records
from tallyward.llm.tokenizing import TextEncoder, WordCache, resolve_tokenizer_path
from tallyward.session import configured
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import make_edge_case_rows, documents, generate_text

MANY_FILES_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
}


def write_token_dataset(spark, rows, folder, tokenizer=WORD_TOKENIZER, end_id=2):
    with configured(spark, MANY_FILES_CONF):
        write_records(
            documents(spark, rows),
            str(folder),
            TextEncoder(resolve_tokenizer_path(tokenizer), end_id),
            2,
        )
    return str(folder)


@pytest.mark.parametrize(
    "tokenizer, end_id", [(WORD_TOKENIZER, 2), ("byte_bpe_50k.json", 70_000)]
)
def test_records_match_reference_tokenizer_in_doc_id_order(
    spark, tmp_path, tokenizer, end_id
):
    rows = [
        (n * 37 % 60, generate_text(n, n) + " It's #1,\n ́ΟΔΟΣ 20%") for n in range(60)
    ] + make_edge_case_rows()
    folder = write_token_dataset(
        spark, rows, tmp_path / "my records", tokenizer, end_id
    )

    reference = Tokenizer.from_file(resolve_tokenizer_path(tokenizer))
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    encoded = [
        reference.encode(text or "", add_special_tokens=False).ids + [end_id]
        for _, text in rows
    ]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        for (doc_id, _), ids, start in zip(
            rows, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    assert_same_rows(read_records(spark, folder).drop("file").collect(), expected)


def test_splitting_on_whitespace_and_punctuation_preserves_token_ids():
    rng = random.Random(1)
    parts = [
        *string.punctuation,
        *string.whitespace,
        *"abstT12éΣ\u0301\u0338\xa0",
        "re",
        "ll",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices([*parts, *"aes" * 9], k=rng.randrange(30)))
        for _ in range(5000)
    ]
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    reference = Tokenizer.from_file(path)
    encoder = TextEncoder(path, 2)
    [(_, ids, offsets)] = encoder.encode_blocks([pa.record_batch({"text": texts})])
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        reference.encode(text).ids + [2] for text in texts
    ]


def test_binary_layout_and_corruption_detection(spark, tmp_path):
    folder = write_token_dataset(spark, [(7, None)], tmp_path)
    [records_path], [index_path] = tmp_path.glob("*.records"), tmp_path.glob("*.index")

    def masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32
        )

    length = struct.pack("<Q", 12)
    payload = struct.pack("<q?BH", 7, True, 2, 2)
    record = length + masked_crc(length) + payload + masked_crc(payload)
    assert (
        records_path.read_bytes() == record
        and index_path.read_bytes() == struct.pack("<2Q", 0, 28)
    )

    # These files are deliberately corrupted for the test.
    for corrupted in (
        b"\1" + record[1:],
        record[:22] + b"\3" + record[23:],
        record[:-1],
    ):
        records_path.write_bytes(corrupted)
        with pytest.raises(
            PythonException, match=f"CorruptRecord.*{records_path.stem}"
        ):
            read_records(spark, folder).collect()
    with pytest.raises(FileExistsError):
        write_token_dataset(spark, [], tmp_path)


def test_shuffled_reads_preserve_records_and_are_deterministic_per_seed(
    spark, tmp_path
):
    folder = write_token_dataset(
        spark, [(n, generate_text(5, n)) for n in range(50)], tmp_path
    )
    in_order, shuffled, same_seed, other_seed = (
        read_records(spark, folder, seed).collect() for seed in (None, 1, 1, 2)
    )
    assert in_order == sorted(shuffled) != shuffled == same_seed != other_seed


def test_empty_input_produces_no_records(spark, tmp_path):
    assert read_records(spark, write_token_dataset(spark, [], tmp_path)).isEmpty()


def test_word_cache_eviction_does_not_change_token_ids():
    cache = WordCache(as_bytes, max_bytes=600)
    for seed in (1, 2, 1):
        ids, offsets = cache.encode_texts(
            *split_words(pa.array([generate_text(90, seed), None]), NON_WHITESPACE),
            end_id=0,
        )
        assert (
            bytes(ids.tolist())
            == generate_text(90, seed).replace(" ", "").encode() + b"\0\0"
        )
        assert offsets.tolist() == [0, len(ids) - 1, len(ids)]


@pytest.mark.parametrize(
    "id_type, block_tokens", [("<u2", 1), ("<u2", 7), ("<u4", 4096)]
)
def test_count_tokens_handles_documents_spanning_blocks(
    spark, tmp_path, id_type, block_tokens
):
    ids_by_file = {
        "mixed.bin": np.random.default_rng(0).choice([2, 512, 514, 0], 300).tolist()
        + [2],
        "long document.bin": [5] * 200 + [2, 2, 2] + [6] * 30,
        "endless.bin": [9] * 20,
        "empty.bin": [],
    }
    expected = []
    for name, ids in ids_by_file.items():
        np.array(ids, id_type).tofile(tmp_path / name)
        bounds = sorted(
            {0, len(ids)} | {pos + 1 for pos, token in enumerate(ids) if token == 2}
        )
        expected += [
            (name, n, start, end - start, ids[end - 1] == 2)
            for n, (start, end) in enumerate(pairwise(bounds))
        ]

    files = list_token_files(spark, str(tmp_path))
    nulls = spark.createDataFrame(
        [(None, 2), ("unknown", None)], "file string, n_bytes long"
    )
    counts = count_tokens(
        files.union(files).union(nulls).withColumn("block", lit("mine")),
        2,
        id_type,
        block_tokens,
    )
    assert_same_rows(
        counts.withColumn(
            "file", url_decode(substring_index("file", "/", -1))
        ).collect(),
        expected,
    )


def test_count_tokens_handles_empty_folder_and_rejects_truncated_file(spark, tmp_path):
    assert count_tokens(list_token_files(spark, str(tmp_path)), 2).isEmpty()
    (tmp_path / "cut.bin").write_bytes(b"\2\0\2")
    with pytest.raises(PythonException, match="cut.bin ends inside an id"):
        count_tokens(list_token_files(spark, str(tmp_path)), 2)


def test_exclusive_scan_accumulates_across_chunks(spark):
    values = [3, 0, 9, 1, 4, 12, 2, 2, 7, 5]
    df = spark.createDataFrame(
        [(key, *row) for key in "ab" for row in enumerate(values)], ["key", "n", "v"]
    )
    scanned_df = with_exclusive_scan(
        df, ["key"], ["n"], {"total": (F.sum, "v"), "most": (F.max, "v")}, stretch=3
    )
    expected = [
        (key, n, sum(values[:n]), max(values[:n], default=0))
        for key in "ab"
        for n in range(10)
    ]
    assert collect_sorted_rows(scanned_df, "key", "n", "total", "most") == expected
