"""Retry tests for tasks that write files directly and so are not protected by Spark's commit protocol."""

import os
from concurrent.futures import ProcessPoolExecutor
from itertools import accumulate
from multiprocessing import get_context

import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from tallyward.llm.queries import WORD_TOKENIZER
from tallyward.llm.task_files import create_file
from tallyward.llm.token_records import read_records, write_records
from tallyward.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tallyward.session import build_session
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import documents, generate_text


class CrashingEncoder(TextEncoder):
    """Encoder that kills its worker process mid-file on each task's first attempt."""

    def encode_blocks(self, batches):
        for block_index, block in enumerate(super().encode_blocks(batches)):
            if block_index == 3 and TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            yield block


def write_with_retries(rows, folder):
    spark = build_session(
        "lost-workers",
        "local[2,3]",
        **{"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    )
    write_records(
        documents(spark, rows),
        folder,
        CrashingEncoder(resolve_tokenizer_path(WORD_TOKENIZER), 2),
        blocks_per_file=2,
    )
    spark.stop()


def test_records_are_complete_after_worker_crashes_mid_file(spark, tmp_path):
    rows = [(n, generate_text(20, n)) for n in range(60)]
    # Local mode configures task retries in the master URL, so the writer needs a separate process.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(write_with_retries, rows, str(tmp_path)).result()
    assert list(tmp_path.glob(".*.tmp")), "the dead worker leaves its draft"

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    encoded = [
        tokenizer.encode(text, add_special_tokens=False).ids + [2] for _, text in rows
    ]
    expected = zip(range(60), accumulate(map(len, encoded), initial=0), encoded)
    assert_same_rows(
        collect_sorted_rows(
            read_records(spark, str(tmp_path)), "doc_id", "start", "ids"
        ),
        expected,
    )


def test_failed_write_preserves_existing_file_and_removes_temp_file(tmp_path):
    file = tmp_path / "ids.bin"
    with create_file(file.as_uri()) as stream:
        stream.write(b"whole")
    with pytest.raises(OSError, match="disk full"), create_file(
        file.as_uri()
    ) as stream:
        stream.write(b"ha")
        raise OSError("disk full")
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]
